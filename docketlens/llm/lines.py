"""Removal of repeated runs of lines across a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from docketlens.llm.membership import split_by_membership
from docketlens.llm.storage import stored

RUN = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut lines out of text that a window of three consecutive lines covers which also stands earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier line of the same document; the first occurrence stays, and windows
    are judged on the input. Windows of blank lines alone do not count, and texts of fewer than three lines have none.

    Returns the columns of docs with text cut, n_lines and n_removed (columns of these names are replaced). A null text
    has no lines and stays null. Rows equal in doc_id and text count as one occurrence; a null doc_id comes first.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    keyed = docs.select("doc_id", F.struct(F.lit(0).alias("_"), *others).alias("_other"), "text", F.xxhash64("text").alias("_text"))
    lines = F.split("text", "\n", -1)

    def window(i):
        run = [F.element_at("_lines", i + k) for k in range(1, RUN + 1)]
        blank = F.length(F.trim(F.concat(*run))) == 0
        # Two hashes with different first values make 128 bits.
        return F.when(~blank, F.struct(i.alias("at"), F.xxhash64(*run).alias("h1"), F.xxhash64(F.lit(1), *run).alias("h2")))

    windows = (
        keyed.select("doc_id", "_text", lines.alias("_lines")).where(F.size("_lines") >= RUN)
        .select("doc_id", "_text", F.explode(F.transform(F.sequence(F.lit(0), F.size("_lines") - RUN), window)).alias("w"))
        .where("w is not null").select(F.struct("doc_id", "_text", "w.at").alias("place"), "w.h1", "w.h2")
    )
    firsts = windows.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = windows.join(firsts, ["h1", "h2"]).where("place > first").select("place.*")

    # Overlapping and touching windows merge into one span of lines.
    order = Window.partitionBy("doc_id", "_text").orderBy("at")
    spans = (
        later.distinct().withColumn("_new", (F.col("at") > F.lag("at", 1, -RUN - 1).over(order) + RUN).cast("int"))
        .withColumn("_span", F.sum("_new").over(order))
        .groupBy("doc_id", "_text", "_span").agg(F.min("at").alias("from"), (F.max("at") + RUN).alias("to"))
        .groupBy("doc_id", "_text").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("_spans"))
    )
    # Only texts that may have lines to cut are moved to their spans.
    spans = stored(spans, "line-spans")
    some, whole = split_by_membership(keyed, spans, ["doc_id", "_text"])
    cut = spans.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), "_spans")
    joined = (
        some.join(cut, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_text").eqNullSafe(F.col("_hash")), "left").drop("_id", "_hash")
        .union(whole.withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType)))
    )

    # What stays: the lines before the first span and those that follow each span.
    size = F.size("_lines")
    after = F.transform("_spans", lambda s, i: F.slice(
        "_lines", s["to"] + 1, F.coalesce(F.try_element_at("_spans", i + 2)["from"], size) - s["to"]))
    kept = F.concat(F.slice("_lines", F.lit(1), F.element_at("_spans", 1)["from"]), F.flatten(after))
    removed = F.aggregate("_spans", F.lit(0), lambda n, s: n + s["to"] - s["from"])
    return joined.withColumn("_lines", lines).select(
        "doc_id", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        *(F.col("_other")[c].alias(c) for c in others),
        F.when(F.col("text").isNull(), 0).otherwise(size).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
