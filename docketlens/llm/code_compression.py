"""Short codes for vectors: a codebook for each part of them, learned by Lloyd rounds over cover trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StructType

from docketlens.llm.storage import stored
from docketlens.llm.vectors import matrix, usable

#: Nodes with so few points are not divided further.
LEAF = 16
_TREES = ArrayType(StructType().add("points", "binary").add("places", "binary").add("nodes", "binary"))


def _node(width: int) -> np.dtype:
    return np.dtype([("centre", np.int64, width), ("radius", float), ("start", np.int32), ("end", np.int32), ("child", np.int32), ("children", np.int32)])


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A cover tree over integer points: an order of them, and nodes that each hold a run of that order.

    A node's first child has the node's own centre; the centres of its children are more than half its radius apart, and
    every point belongs to the first child whose centre is within that distance. Children stand side by side.
    """
    distance = lambda rows, centre: np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
    order, nodes = np.arange(len(points)), [(0, distance(np.arange(len(points)), 0).max(), 0, len(points), 0, 0)]
    at = 0
    while at < len(nodes):
        centre, radius, start, end, _, _ = nodes[at]
        if radius > 0 and end - start > LEAF:
            rest, child, place = order[start:end].copy(), len(nodes), start
            while len(rest):
                off = distance(rest, centre)
                inside = off <= radius / 2
                own = rest[inside]
                order[place:place + len(own)] = own
                nodes.append((centre, off[inside].max(), place, place + len(own), 0, 0))
                place, rest = place + len(own), rest[~inside]
                centre = rest[0] if len(rest) else centre
            nodes[at] = (*nodes[at][:4], child, len(nodes) - child)
        at += 1
    table = np.zeros(len(nodes), _node(points.shape[1]))
    centres, *others = (np.array(x) for x in zip(*nodes))
    table["centre"] = points[centres]
    for name, values in zip(("radius", "start", "end", "child", "children"), others):
        table[name] = values
    return order, table


def _squared(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    points, book = points.astype(float), book.astype(float)
    return (points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1)


def nearest_entries(points: np.ndarray, nodes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of tree-ordered points with their nearest entry of book, as starts, ends and entries; ties go to the first entry.

    A whole node takes the entry nearest to its centre if, by the triangle inequality, no other can be as near to any of
    its points. Other nodes are opened; the points of undecided leaves are compared one by one.
    """
    found, open_ = [], np.zeros(1, np.int64)
    while len(open_):
        some = nodes[open_]
        squared = _squared(some["centre"], book)
        entry = squared.argmin(axis=1)
        near = np.sqrt(squared.min(axis=1))
        squared[np.arange(len(some)), entry] = np.inf
        # A little more than twice the radius, as roots are rounded.
        sure = (some["radius"] == 0) | ((near + 2 * some["radius"]) * (1 + 1e-12) < np.sqrt(squared.min(axis=1)))
        found.append((some["start"][sure], some["end"][sure], entry[sure]))
        leaf = ~sure & (some["children"] == 0)
        size = some["end"][leaf] - some["start"][leaf]
        single = np.repeat(some["start"][leaf] - np.cumsum(size) + size, size) + np.arange(size.sum())
        found.append((single, single + 1, _squared(points[single], book).argmin(axis=1)))
        inner = some[~sure & ~leaf]
        size = inner["children"]
        open_ = np.repeat(inner["child"] - np.cumsum(size) + size, size) + np.arange(size.sum())
    return tuple(np.concatenate(x) for x in zip(*found))


def _planted(rows: DataFrame, parts: int) -> DataFrame:
    """One row per batch of rows: its other columns as a list, and a cover tree for each part of its vectors."""
    kept = rows.drop("vector").schema
    names = kept.names

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = []
            for points in np.split(matrix(batch["vector"], np.int64), parts, axis=1):
                order, nodes = cover_tree(points)
                trees.append({"points": points[order].astype(np.int32).tobytes(), "places": order.astype(np.int32).tobytes(), "nodes": nodes.tobytes()})
            others = pa.StructArray.from_arrays([batch[c] for c in names], names)
            kind = pa.list_(pa.struct([(x, pa.binary()) for x in ("points", "places", "nodes")]))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), others), pa.array([trees], kind)], ["kept", "trees"])

    shape = StructType().add("kept", ArrayType(kept)).add("trees", _TREES)
    return rows.select(*names, "vector").mapInArrow(plant, shape)


def _trees(trees: pa.Scalar, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for tree in trees.as_py():
        yield np.frombuffer(tree["points"], np.int32).reshape(-1, width).astype(np.int64), np.frombuffer(tree["places"], np.int32), np.frombuffer(tree["nodes"], _node(width))


def _moved(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the floor of its points' mean, or as it was if it has none."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, (points, _, nodes) in enumerate(_trees(trees, width)):
                    start, end, entry = nearest_entries(points, nodes, books[part])
                    # Sums up to each point give the sum of any run by one subtraction.
                    sums = np.concatenate((np.zeros((1, width), np.int64), points.cumsum(axis=0)))
                    np.add.at(total[part], entry, np.column_stack((sums[end] - sums[start], end - start)))
        used = np.flatnonzero(total[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.reshape(-1, width + 1)[used].tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

    sums = planted.select("trees").mapInArrow(add_up, "entry long, sums array<long>")
    books = books.reshape(-1, width).copy()
    for row in sums.groupBy("entry").agg(F.array(*(F.sum(F.element_at("sums", i + 1)) for i in range(width + 1))).alias("sums")).collect():
        books[row["entry"]] = [x // row["sums"][-1] for x in row["sums"][:-1]]
    return books.reshape(parts, size, width)


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of rows (vec_id, vector of integers, any other columns), and the codebooks (part, entry, component).

    Vectors are cut into equal parts. The codebook of a part starts with that part of the smallest vec_ids and is moved by
    rounds of Lloyd's method. Cover trees are built once over the vectors of each batch and stored; every round reads them.
    Only the codebooks and their sums meet on the driver.

    Returns rows without vector, with entry (the number of the nearest entry of each part, one byte each) and error (the
    squared distances to them, summed). Ties go to the lower number. Rows that repeat a vec_id get codes of their own; the
    smallest of their vectors can start a codebook. Rows with a null vec_id start none. With fewer vec_ids than entries
    codebooks are shorter, and if there are none, all rows are left out. Vectors must not be null, must have one length,
    which parts divides, and components below 2**20 in size.
    """
    first = rows.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    seeds = rows.join(F.broadcast(first), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    names = rows.drop("vector").columns
    shape = StructType(rows.drop("vector").schema.fields).add("entry", "binary").add("error", "long")
    if not seeds:
        return rows.sparkSession.createDataFrame([], shape), np.zeros((parts, 0, 0), np.int64)
    books = np.array([s["vector"] for s in seeds], np.int64)
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(books, parts, axis=1))
    width = books.shape[2]
    planted = stored(_planted(rows, parts), "cover-trees")
    for _ in range(rounds):
        books = _moved(planted, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for others, trees in zip(batch["kept"], batch["trees"]):
                codes, error = np.zeros((len(others), parts), np.uint8), np.zeros(len(others), np.int64)
                for part, (points, places, nodes) in enumerate(_trees(trees, width)):
                    start, end, entry = nearest_entries(points, nodes, books[part])
                    by_start = np.argsort(start)
                    entry = np.repeat(entry[by_start], (end - start)[by_start])
                    codes[places, part] = entry
                    error[places] += ((points - books[part][entry]) ** 2).sum(axis=1)
                columns = [*others.values.flatten(), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "entry", "error"])

    return planted.mapInArrow(encode, shape), books


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings in steps of 1/256, with each code's error and that of all rows with its label."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    codes, books = compress(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("long"))))
    codes = stored(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("entry")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
