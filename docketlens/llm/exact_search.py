"""Exact nearest neighbours by inner product with a vector-approximation file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from docketlens.llm.storage import stored
from docketlens.llm.vectors import distinct_vectors, in_blocks, matrix, ranked, usable

#: Cells per dimension; a cell number fits in a byte.
CELLS = 64


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def exact_top_k(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """For every row of vectors (vec_id, vector of integers) for which asks holds, the k others with the largest inner product.

    Each dimension is cut into equal cells between its extremes, and the file of cell numbers is scanned for the highest
    and lowest product that a vector in its cells can have. Exact vectors are read in the order of the highest possible
    products: first as many as a result needs, then those that could still beat the last of them.

    Returns query_id, rank, vec_id and score; equal scores rank by vec_id, and fewer rows come back where there are fewer
    others. Null vectors take no part; all vectors must have one length, and products must fit in 64 bits. Rows equal in
    vec_id and vector count once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    members = stored(distinct_vectors(vectors, k + 1), "vectors")
    sizes = members.select(F.count("*"), F.max(F.size("vector"))).first()
    dims = sizes[1] or 0
    parts = [f(F.element_at("vector", i + 1)) for f in (F.min, F.max) for i in range(dims)]
    ends = np.array(members.select(*parts).first() if dims else [], float).reshape(2, -1)
    width = np.maximum(1, np.ceil((ends[1] - ends[0] + 1) / CELLS)) if dims else ends[:1]

    cells = members.select("member", "vector").mapInArrow(lambda batches: _approximate(batches, ends[0], width), "member long, cells binary")
    asking = vectors.where(asks).select("vec_id", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")).distinct()
    queries = stored(asking.join(members.select("h1", "h2", "member"), ["h1", "h2"]).select(F.col("vec_id").alias("query_id"), F.col("member").alias("query")), "queries")
    needles = members.join(queries.select(F.col("query").alias("member")).distinct(), "member").select(F.col("member").alias("query"), F.col("vector").alias("needle"))
    needles = stored(needles, "needles")

    def scan(rows: pa.Table, needles: pa.Table) -> pa.Table:
        names = ["query", "member", "low", "high"]
        if not rows.num_rows or not needles.num_rows:
            return pa.table([pa.array([], x) for x in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], names)
        cell = np.frombuffer(b"".join(rows["cells"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        least = ends[0] + cell * width
        most = least + width - 1
        member, query, out = rows["member"].to_numpy(), needles["query"].to_numpy(), []
        whole = matrix(needles["needle"])
        for at in range(0, len(query), 256):
            up, down = np.maximum(whole[at:at + 256], 0), np.minimum(whole[at:at + 256], 0)
            high, low = up @ most.T + down @ least.T, up @ least.T + down @ most.T
            # Sums of doubles may be off in their last digits.
            slack = 1e-9 * (np.abs(high) + np.abs(low) + 1)
            high, low = high + slack, low - slack
            need = np.partition(low, -(k + 1), axis=1)[:, -(k + 1)] if low.shape[1] > k else np.full(len(low), -np.inf)
            q, m = np.nonzero(high >= need[:, None])
            out.append((query[at + q], member[m], low[q, m], high[q, m]))
        return pa.table([np.concatenate(x) for x in zip(*out)], names)

    bounds = stored(in_blocks(cells, needles, (sizes[0], needles.count()), [], scan, "query long, member long, low double, high double"), "bounds")
    surest = Window.partitionBy("query").orderBy(F.desc("low"), "member")
    need = bounds.withColumn("n", F.row_number().over(surest)).where(F.col("n") <= k + 1).groupBy("query").agg(F.min("low").alias("low"), F.count("*").alias("n"))
    possible = bounds.drop("low").join(need, "query").where((F.col("high") >= F.col("low")) | (F.col("n") <= k))

    def read(found: DataFrame) -> DataFrame:
        exact = found.join(members.select("member", "vector"), "member").join(needles, "query")
        return exact.select("query", "member", _product("vector", "needle").alias("score"))

    order = Window.partitionBy("query").orderBy(F.desc("high"), "member")
    possible = stored(possible.select("query", "member", "high", F.row_number().over(order).alias("n")), "possible")
    first = stored(read(possible.where(F.col("n") <= k + 1)), "scores")
    certain = first.groupBy("query").agg(F.min("score").alias("least"))
    rest = read(possible.where(F.col("n") > k + 1).join(certain, "query").where("high >= least").select("query", "member"))
    return ranked(first.union(rest), members, queries, k)


def _approximate(batches, low: np.ndarray, width: np.ndarray):
    for batch in batches:
        cell = ((matrix(batch["vector"]) - low) // width).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch["member"], pa.array([x.tobytes() for x in cell], pa.binary())], ["member", "cells"])


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, by the inner product of components in steps of 1/256."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    whole = rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    return exact_top_k(whole, F.col("vec_id") % 50 == 0, 5)
