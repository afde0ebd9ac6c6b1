"""Questions that the documents of one chunk ask about the hashed items of all others.

A corpus has about as many word windows as words; a shuffled row for each would be many times the size of the text. So
documents are dealt into chunks of a few megabytes. A chunk sends each distinct hash once, in packed arrays sorted by
hash, one array for each range of hashes; the task of a range compares the arrays of all chunks and answers each in its
own order. A hash shared by a third of all documents costs one entry per chunk. Texts are shuffled once: Spark reuses
the exchange by chunk for every pass over them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHUNK_BYTES = 6 << 20
MESSAGE = "chunk long, part long, fields array<binary>"


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: planes of small or sorted numbers repeat, so the shuffle's compression shrinks them."""
    if values.dtype == bool:
        return b"b1" + bytes([-len(values) % 8]) + np.packbits(values).tobytes()
    kind = np.dtype(values.dtype).str[1:].encode()
    return kind + np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    if data[:2] == b"b1":
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=3)).view(bool)
        return bits[:len(bits) - data[2]]
    kind = np.dtype(bytes(data[:2]).decode())
    planes = np.frombuffer(data, np.uint8, offset=2).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def chunked(docs: DataFrame, text_bytes: int) -> tuple[DataFrame, int]:
    """docs with the column chunk, and the number of chunks; rows of one doc_id share a chunk."""
    chunks = 1 + text_bytes // CHUNK_BYTES
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))), chunks


def by_doc_id(table: pa.Table) -> pa.Table:
    """Rows in the order of doc_id, nulls last; the order of equal ids follows the text, so that it is repeatable."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table


def messages(chunk: int, parts: int, keys: np.ndarray, *fields: np.ndarray, wide: bool = False) -> pa.Table:
    """Sorted distinct 64-bit keys and what goes with each, one message per hash range that has any.

    Within a range the lower 32 bits tell keys apart, or all 64 if wide.
    """
    part = part_of(keys, parts)
    cuts = np.searchsorted(part, np.arange(parts + 1))
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    sent = keys if wide else keys.astype(np.uint32)
    return pa.table({
        "chunk": pa.array([chunk] * len(rows), pa.int64()),
        "part": pa.array([i for i, _, _ in rows], pa.int64()),
        "fields": pa.array([[pack(x[a:b]) for x in (sent, *fields)] for _, a, b in rows], pa.list_(pa.binary())),
    })


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def settle(sent: DataFrame, answer: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Answers to all messages of each range.

    answer gets the index of each entry's key among the range's distinct keys, their number, the sender of each entry,
    the entries' keys and the fields; it returns arrays with a value for each entry, or keys with a mask to send back.
    """

    def one(table: pa.Table) -> pa.Table:
        rows = [[unpack(x.as_py()) for x in fields] for fields in table["fields"]]
        sizes = [len(x[0]) for x in rows]
        columns = [np.concatenate(x) for x in zip(*rows)]
        distinct, which = np.unique(columns[0], return_inverse=True)
        sender = np.repeat(np.arange(len(rows)), sizes)
        replies = answer(which, len(distinct), sender, *columns)
        cuts = np.cumsum(sizes)[:-1]
        split = zip(*(np.split(x, cuts) for x in replies))
        return pa.table({
            "chunk": table["chunk"], "part": table["part"],
            "fields": pa.array([[pack(x) for x in row] for row in split], pa.list_(pa.binary())),
        })

    return sent.groupBy("part").applyInArrow(one, MESSAGE)


def replies(table: pa.Table, fields: int, kinds: list) -> list[np.ndarray]:
    """The answers to one chunk, in the order of its sorted keys."""
    if not table.num_rows:
        return [np.zeros(0, kind) for kind in kinds]
    rows = [[unpack(x.as_py()) for x in row] for row in table.sort_by("part")["fields"]]
    return [np.concatenate([row[i] for row in rows]) for i in range(fields)]
