"""Helpers of the vector searches: usable vectors, classes of equal vectors, and queries met with rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 2048


def usable(vector: Column) -> Column:
    """Neither null nor with a null, infinite or not-a-number component."""
    limit = F.lit(float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector of rows (vec_id, vector): member, its smallest vec_id, and its keep smallest as ids.

    No result list is longer than keep, so further copies can't appear in one. Spark drops them before the shuffle.
    """
    # Two hashes with different first values make 128 bits.
    keyed = rows.select("vec_id", "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    first = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))
    few = keyed.distinct().withColumn("_n", first).where(F.col("_n") <= keep)
    return few.groupBy("h1", "h2").agg(F.min("vec_id").alias("member"), F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector"))


def matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(values), -1)


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def in_blocks(rows: DataFrame, queries: DataFrame, counts: tuple[int, int], by: list[str], compare: Callable, shape: str) -> DataFrame:
    """compare(rows, queries) for every block of rows and every block of queries that agree in the columns by.

    rows and queries have the ids member and query; counts are the largest numbers of them for one value of by.
    """
    slots, blocks = (1 + n // size for n, size in zip(counts, (BLOCK_ROWS, BLOCK_QUERIES)))
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("member"), F.lit(slots)).cast("int")).withColumn("block", _each(blocks))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("slot", _each(slots))
    keys = [*by, "slot", "block"]
    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(compare, shape)


def ranked(scores: DataFrame, members: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """Result lists of all queries from scores (query, member, score) of distinct vectors.

    queries are (query_id, query): rows that ask with the same vector share its scores. A query's own row is left out;
    equal scores rank by vec_id.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (
        scores.join(members.select("member", "ids"), "member").select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= keep + 1)
    )
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(lists, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")
    )
