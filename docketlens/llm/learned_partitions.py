"""Approximate nearest neighbours by inner product, with partitions learned from a neighbour graph."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docketlens.llm.storage import bounded_sample, stored
from docketlens.llm.vectors import distinct_vectors, in_blocks, matrix, ranked, usable


@dataclass(frozen=True)
class Router:
    """A linear classifier over partitions, and how many of the most probable ones a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _nearest(queries: np.ndarray, rows: np.ndarray, k: int, own: bool) -> np.ndarray:
    """Indices of the k rows with the largest inner product; own: queries are the rows, and leave themselves out."""
    out = []
    for at in range(0, len(queries), 128):
        score = queries[at:at + 128] @ rows.T
        if own:
            score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        out.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_partition(graph: np.ndarray, vectors: np.ndarray, parts: int, sweeps: int = 15, slack: float = 1.05) -> np.ndarray:
    """Parts of nearly equal size that cut few edges of graph, which lists each node's neighbours.

    Nodes start in a balanced order by halving along the direction of greatest spread, then move to the part that holds
    most of their neighbours while it has room.
    """
    n = len(graph)
    part, groups = np.zeros(n, np.int64), [np.arange(n)]
    while len(groups) < parts:
        halves = []
        for rows in groups:
            x = vectors[rows] - vectors[rows].mean(axis=0)
            along = x @ np.linalg.eigh(x.T @ x)[1][:, -1]
            halves += np.array_split(rows[np.argsort(along, kind="stable")], 2)
        groups = halves
    for i, rows in enumerate(groups):
        part[rows] = i
    source, to = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    room = int(slack * n / parts) + 1
    for _ in range(sweeps):
        votes = np.bincount(np.concatenate((source * parts + part[to], to * parts + part[source])), minlength=n * parts).reshape(n, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i], moved = best[i], moved + 1
        if not moved:
            break
    return part


def train_router(sample: np.ndarray, parts: int, k: int, recall: float, steps: int = 300) -> Router:
    """Partition the neighbour graph of a sample and fit a softmax classifier to where each vector's neighbours lie.

    A fifth of the sample is kept out of the fit. Its nearest rows in the rest tell how many partitions a query must
    visit to find the share recall of them.
    """
    dims = sample.shape[1]
    known, asked = sample[len(sample) // 5:], sample[: len(sample) // 5]
    if len(known) < 20 * parts or parts < 2:
        return Router(np.zeros((dims, 1)), np.zeros(1), 1)
    graph = _nearest(known, known, 10, True)
    part = balanced_partition(graph, known, parts)
    share = np.stack([(part[graph] == i).sum(axis=1) + (part == i) for i in range(parts)], axis=1) / 11.0
    x = np.column_stack([_unit(known) * np.sqrt(dims), np.ones(len(known))])
    w, mean, square = np.zeros((dims + 1, parts)), 0.0, 0.0
    for step in range(1, steps + 1):
        p = x @ w
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        slope = x.T @ (p - share) / len(x) + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(w[:-1] * np.sqrt(dims), w[-1], parts)
    place = np.argsort(router.order(asked), axis=1)
    home = router.order(known)[:, 0]
    needed = np.take_along_axis(place, home[_nearest(asked, known, min(k, len(known)), False)], axis=1)
    covered = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(router.weights, router.bias, int(np.searchsorted(covered, recall)) + 1)


def approximate_top_k(vectors: DataFrame, asks: Column, k: int, parts: int = 32, sample: int = 10_000, recall: float = 0.95) -> DataFrame:
    """For every row of vectors (vec_id, vector) for which asks holds, about the k others with the largest inner product.

    The router is fitted on at most sample distinct vectors, chosen by hash. Every vector is stored in its most probable
    of parts partitions (a power of two); a query is compared exactly with all vectors of as many partitions as the
    sample needs for recall. Where the sample is too small to learn from there is one partition, and results are exact.

    Returns query_id, rank, vec_id and score, computed in double precision on the given vectors; equal scores rank by
    vec_id. Null and zero vectors take no part; all vectors must have one length. Rows equal in vec_id and vector count
    once.
    """
    usable_rows = F.col("vec_id").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    vectors = vectors.where(usable_rows).select("vec_id", "vector")
    members = stored(distinct_vectors(vectors, k + 1), "vectors")
    chosen = bounded_sample(members.select("h1", "vector"), F.col("h1"), sample).toArrow()["vector"]
    router = train_router(matrix(chosen) if len(chosen) else np.zeros((0, 1)), parts, k, recall)

    def route(column: str, visits: int):
        def run(batches):
            for batch in batches:
                order = router.order(matrix(batch[1]))[:, :visits].astype(np.int32)
                part = pa.ListArray.from_arrays(pa.array(np.arange(0, order.size + 1, order.shape[1]), pa.int32()), pa.array(order.ravel()))
                yield pa.RecordBatch.from_arrays([batch[0], batch[1], part], [column, "vector", "parts"])
        return run

    homes = members.select("member", "vector").mapInArrow(route("member", 1), "member long, vector array<double>, parts array<int>")
    homes = stored(homes.select("member", "vector", F.explode("parts").alias("part")), "partitions")
    asking = vectors.where(asks).select("vec_id", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")).distinct()
    asking = asking.join(members.select("h1", "h2", "member", "vector"), ["h1", "h2"])
    queries = stored(asking.select(F.col("vec_id").alias("query_id"), F.col("member").alias("query"), "vector"), "queries")
    needles = queries.groupBy("query").agg(F.first("vector").alias("vector")).mapInArrow(route("query", router.visits), "query long, vector array<double>, parts array<int>")
    needles = needles.select("query", F.col("vector").alias("needle"), F.explode("parts").alias("part"))

    def compare(rows: pa.Table, needles: pa.Table) -> pa.Table:
        names, out = ["query", "member", "score"], []
        if not rows.num_rows or not needles.num_rows:
            return pa.table([pa.array([], x) for x in (pa.int64(), pa.int64(), pa.float64())], names)
        rows = rows.sort_by("member")
        member, query = rows["member"].to_numpy(), needles["query"].to_numpy()
        held, asked = matrix(rows["vector"]), matrix(needles["needle"])
        for at in range(0, len(query), 256):
            score = asked[at:at + 256] @ held.T
            need = np.partition(score, -(k + 1), axis=1)[:, -(k + 1)] if score.shape[1] > k else np.full(len(score), -np.inf)
            # Sums of doubles may be off in their last digits; what is close is scored again below.
            q, m = np.nonzero(score >= (need - 1e-9 * (np.abs(need) + 1))[:, None])
            exact = np.einsum("ij,ij->i", asked[at + q], held[m])
            out.append((query[at + q], member[m], exact))
        return pa.table([np.concatenate(x) for x in zip(*out)], names)

    largest = [x.groupBy("part").count().agg(F.max("count")).first()[0] or 0 for x in (homes, needles)]
    scores = in_blocks(homes, needles, tuple(largest), ["part"], compare, "query long, member long, score double")
    return ranked(scores, members, queries.select("query_id", "query"), k)


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest rows of every twentieth embedding."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return approximate_top_k(rows.where(usable(F.col("vector"))), F.col("vec_id") % 20 == 0, 20)
