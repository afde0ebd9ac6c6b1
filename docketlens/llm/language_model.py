"""Cross-entropy difference: how much better a target model predicts a text than a background model does."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlens.llm.exchange import MESSAGE, by_doc_id, chunked, messages, replies, settle
from docketlens.llm.words import Words, mix

#: Chance that both models give a word nobody has counted, before smoothing.
EVEN_SHARE = 2.0**-24
_FOLLOWS = np.uint64(0xA24BAED4963EE407)


class _Grams:
    """One chunk's single words and word pairs as sorted distinct keys, with their places."""

    def __init__(self, table: pa.Table):
        ids = table.filter(table["mark"])["doc_id"].combine_chunks()
        self.table = by_doc_id(table.filter(pc.invert(table["mark"])))
        self.words = words = Words(self.table["text"], lower=True)
        word = words.hash
        after = np.flatnonzero(words.row[1:] == words.row[:-1]) if len(word) else np.zeros(0, np.int64)
        single = mix(word + np.uint64(1))
        double = mix(mix(word[after] * _FOLLOWS + np.uint64(2)) + word[after + 1])
        #: The second word of each pair; which[: words] are the keys of words, the rest those of pairs.
        self.second = after + 1
        self.keys, self.which = np.unique(np.concatenate((single, double)), return_inverse=True)
        self.row = np.concatenate((words.row, words.row[after]))
        self.target = pc.is_in(self.table["doc_id"], ids).to_numpy().astype(bool)


def _totals(which, distinct, sender, keys, target, all_):
    return [np.bincount(which, x, distinct).astype(np.uint32)[which] for x in (target, all_)]


def cross_entropy_difference(docs: DataFrame, target: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Score every document by bigram models of the target documents, those whose doc_id is in target, and of all documents.

    Both models have the same vocabulary, order and smoothing: a pair's estimate falls back to the word's by smoothing
    pseudo-counts, a word's to an even share. A document's own counts are taken out of both models before it is scored,
    so training texts get no better scores than new ones. Counts cover the whole corpus.

    Returns doc_id, n_words, target_loss and background_loss (nats per word) and difference, the first less the second:
    the lower, the closer to the target. Without words the losses are null. Upper and lower case A-Z count as one.
    A document with a null doc_id is no target.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = target.select(F.col("doc_id").cast(kind), F.lit(True).alias("mark")).where("doc_id is not null").distinct()
    # Only lengths are joined to the marks. To the texts, marks come as rows of their own in the one shuffle by chunk.
    lengths = docs.select("doc_id", F.octet_length("text").alias("size"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    size, target_words, words = lengths.join(marks, "doc_id", "left").agg(F.sum("size"), F.sum(F.when(F.col("mark"), F.col("words"))), F.sum("words")).first()
    rows = docs.select("doc_id", "text", F.lit(False).alias("mark")).unionByName(marks, allowMissingColumns=True)
    texts, parts = chunked(rows, size or 0)
    shape = f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double"
    result = to_arrow_schema(StructType.fromDDL(shape))
    sizes, even = (target_words or 0, words or 0), EVEN_SHARE

    def count(table: pa.Table) -> pa.Table:
        grams = _Grams(table)
        counts = [np.bincount(grams.which, x, len(grams.keys)).astype(np.uint32) for x in (grams.target[grams.row], None)]
        return messages(table["chunk"][0].as_py(), parts, grams.keys, *counts)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(table)
        if not grams.table.num_rows:
            return result.empty_table()
        rows, n = len(grams.target), len(grams.words.row)
        # How often each word or pair stands in its own document.
        _, place, own = np.unique(grams.row * len(grams.keys) + grams.which, return_inverse=True, return_counts=True)
        own, length = own[place], np.diff(grams.words.first)
        losses = []
        for counts, total, counted in zip(replies(answers, 2, [np.uint32] * 2), sizes, (grams.target, np.ones(rows, bool))):
            left = counts[grams.which] - own * counted[grams.row]
            others = (total - length * counted)[grams.words.row]
            chance = (left[:n] + smoothing * even) / (others + smoothing)
            chance[grams.second] = (left[n:] + smoothing * chance[grams.second]) / (left[:n][grams.second - 1] + smoothing)
            losses.append(np.bincount(grams.words.row, -np.log(chance), rows) / np.where(length, length, np.nan))
        values = [pa.array(x, from_pandas=True) for x in (*losses, losses[0] - losses[1])]
        return pa.table([grams.table["doc_id"], pa.array(length), *values], result.names).cast(result)

    by_chunk = texts.groupBy("chunk")
    totals = settle(by_chunk.applyInArrow(count, MESSAGE), _totals)
    return by_chunk.cogroup(totals.groupBy("chunk")).applyInArrow(score, shape)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document is to those labelled as good, compared with the corpus at large."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return cross_entropy_difference(docs, good)
