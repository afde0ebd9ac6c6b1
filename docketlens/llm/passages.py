"""Removal of word passages that repeat across a corpus, found from fixed-block anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlens.llm.exchange import MESSAGE, by_doc_id, chunked, messages, replies, settle
from docketlens.llm.words import Words, text_column


class _Chunk:
    """One chunk's words in the order of doc_id, and its distinct sequences of a given length."""

    def __init__(self, table: pa.Table):
        self.table = by_doc_id(table)
        self.chunk = table["chunk"][0].as_py()
        self.words = Words(self.table["text"])

    def distinct(self, size: int):
        """Start of each sequence; the sorted distinct hashes, the first place, index and count of each."""
        at, hashes = self.words.sequences(size)
        return at, *np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)


def _anchor_answer(which, distinct, sender, keys, blocks):
    """Whether another chunk has indexed a block with the probe's words."""
    indexed = np.bincount(which, blocks, distinct)
    return [indexed[which] - blocks > 0]


def _first_answer(which, distinct, sender, keys, doc_id):
    """The hashes that stand in an earlier document of another chunk."""
    first = np.full(distinct, np.iinfo(np.int64).max)
    np.minimum.at(first, which, doc_id)
    return [keys, first[which] < doc_id]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every word out of text that a window of that many words covers which also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier word of the same document; windows are judged on the input. Blocks
    of half a window, side by side, index each document; any window holds a whole block wherever it starts. Every
    rolling block-length sequence probes that index. Windows around a hit are then compared over their full length, and
    overlapping repeated windows merge into maximal repeats.

    Returns the columns of docs with text cut, n_words and n_removed (columns of these names are replaced). Words that
    stay keep the white space between them. A null text has no words and stays null; so do texts shorter than a
    window stay as they are. Rows that share a doc_id are told apart by their text; a null doc_id counts as the last.
    """
    block = window // 2
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("other"))
    texts, parts = chunked(texts, size)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def probes(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        at, keys, _, which, _ = chunk.distinct(block)
        aligned = (at - chunk.words.first[chunk.words.row[at]]) % block == 0
        return messages(chunk.chunk, parts, keys, np.bincount(which[aligned], minlength=len(keys)).clip(max=255).astype(np.uint8))

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return messages(0, parts, np.zeros(0, np.uint64))
        chunk = _Chunk(table)
        at, keys, _, which, count = chunk.distinct(block)
        hit, = replies(answers, 1, [bool])
        hits = np.zeros(len(chunk.words.hash) + 1, np.int64)
        hits[at + 1] = hit[which] | (count > 1)[which]
        hits = np.cumsum(hits)
        at, hashes = chunk.words.sequences(window)
        near = hits[at + window - block + 1] > hits[at]
        keys, first = np.unique(hashes[near], return_index=True)
        ids = chunk.table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        return messages(chunk.chunk, parts, keys, ids[chunk.words.row[at[near][first]]], wide=True)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        chunk = _Chunk(table)
        words, rows = chunk.words, chunk.table.num_rows
        at, keys, first, which, _ = chunk.distinct(window)
        earlier, before = replies(answers, 2, [np.uint64, bool])
        repeated = np.isin(keys, earlier[before])[which]
        repeated |= first[which] != np.arange(len(at))
        cover = np.zeros(len(words.hash) + 1, np.int32)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        # A word goes with the white space up to the next word of its text.
        until = np.minimum(np.append(words.start[1:], len(words.data)), words.limits[1:][words.row])
        edges = np.zeros(len(words.data) + 1, np.int8)
        np.add.at(edges, words.start[gone], 1)
        np.add.at(edges, until[gone], -1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        limits = np.concatenate(([0], np.cumsum(kept)))[words.limits]
        text = text_column(words.data[kept], limits)
        text = pc.if_else(chunk.table["text"].combine_chunks().is_null(), None, text)
        return pa.table({
            "doc_id": chunk.table["doc_id"], "text": text.cast(pa.string()), "other": chunk.table["other"],
            "n_words": np.diff(words.first), "n_removed": np.bincount(words.row[gone], minlength=rows),
        }).cast(result)

    shape = f"doc_id {kind}, text string, other {texts.schema['other'].dataType.simpleString()}, n_words long, n_removed long"
    result = to_arrow_schema(StructType.fromDDL(shape))
    by_chunk = texts.groupBy("chunk")
    hits = settle(by_chunk.applyInArrow(probes, MESSAGE), _anchor_answer)
    firsts = settle(by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(candidates, MESSAGE), _first_answer)
    done = by_chunk.cogroup(firsts.groupBy("chunk")).applyInArrow(cut, shape)
    return done.select("doc_id", "text", *(F.col("other")[c].alias(c) for c in others), "n_words", "n_removed")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
