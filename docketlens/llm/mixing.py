"""Mixing the sources of a corpus to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from docketlens.llm.storage import stored
from docketlens.operators.ranking import global_positions

#: Weights of the sources in code-point order, null last; they repeat.
WEIGHTS = (5, 2, 1)
#: Random offsets that each source can choose from.
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls tab to carriage return; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Give each source (source, source_size, n_docs) its target: a share of all sizes by weight, at most most times its own.

    What a source can't take is shared among the others by weight. The sources that end at their limit are those with
    the smallest limit per weight, so running sums in that order find the level that all others share, in one pass.
    Also returns before, the number of documents in earlier sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sizes.withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_n") % len(weights) + 1).cast("int")))
        .withColumn("before", F.sum("n_docs").over(by_name) - F.col("n_docs"))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    )
    by_limit, everyone = Window.orderBy(F.col("_limit") / F.col("_weight"), "_n"), Window.partitionBy()
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that stays below its limit sets the level.
    levels = ranked.withColumn("_level", left / weight).withColumn("_below", F.col("_level") * F.col("_weight") <= F.col("_limit"))
    level = F.min(F.when(F.col("_below"), F.struct(F.col("_limit") / F.col("_weight"), "_n", "_level"))).over(everyone)["_level"]
    return levels.withColumn("target", F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit")))).select("source", "source_size", "before", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, seed: int = 42) -> DataFrame:
    """Take documents (doc_id, text, source) so often that each source brings its target number of words.

    Every document of a source is expected target / source_size times, at most most times. The expected copies are summed
    in the order of size, a random offset is added, and a document is taken once per whole number that the sum passes
    at it. In that order a source's words miss its target by no more than about its longest document. Of a few random
    offsets each source uses the one that brings it nearest.

    Returns one row per row of docs with doc_id, size (words; a null text has none), source_size, target and taken (words
    taken, copies counted). A null source is a source of its own, the last. Sources without words have the target 0.
    Repeated rows count each; an empty table gives an empty one. The same rows and seed give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), weights, most)
    sources = stored(sources.withColumnRenamed("source", "_source"), "sources")
    placed = global_positions(sized, [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("doc_id").asc()], "_place")
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def offset(k: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "_source", k), F.lit(2**30)) / F.lit(float(2**30))

    def taken(at: Column) -> Column:
        place = F.col("_place") - F.col("before")
        times = F.floor(place * copies + at) - F.floor((place - 1) * copies + at)
        return (times * F.col("size")).cast("long")

    tried = placed.groupBy("_source").agg(
        *(F.sum(taken(offset(F.lit(k)))).alias(f"_{k}") for k in range(OFFSETS)), F.first("target").alias("target"))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k).alias("k")) for k in range(OFFSETS))))
    chosen = tried.select(F.col("_source").alias("_chosen"), nearest["k"].alias("_k"))
    return (
        placed.join(chosen, F.col("_source").eqNullSafe(F.col("_chosen")))
        .select("doc_id", "size", "source_size", "target", taken(offset(F.col("_k"))).alias("taken"))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mix of their sources by the weights 5, 2, 1 takes of each."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source"))
