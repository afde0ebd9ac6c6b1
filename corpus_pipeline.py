"""From raw documents to packed token sequences: the stages of a training corpus, each run on what the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from docketlens.llm.lines import remove_repeated_lines
from docketlens.llm.membership import split_by_membership
from docketlens.llm.near_duplicates import near_duplicates
from docketlens.llm.packing import SEQUENCE, pack_sequences, token_pieces
from docketlens.llm.passages import remove_repeated_passages
from docketlens.llm.storage import stored
from docketlens.llm.toxicity import held_out, score_toxicity, train_toxicity

TOXIC = 0.7


def _without_emptied(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """Documents as they were cut, but for those that nothing is left of; n_chars follows the text."""
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model of labelled documents does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, train_toxicity(docs, labels)).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that stand earlier; later copies of a whole document go."""
    return _without_emptied(docs, remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and all others."""
    copies = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "copies")
    some, others = split_by_membership(docs, copies, ["doc_id"])
    return some.join(copies, "doc_id", "left_anti").select(docs.columns).union(others)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus."""
    return _without_emptied(docs, remove_repeated_passages(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(stored(token_pieces(docs.select("doc_id", "text"), path), "pieces"), **SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to documents; each result is written to shared storage and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
