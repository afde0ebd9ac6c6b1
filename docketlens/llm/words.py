"""Words of whole Arrow text columns, with 64-bit hashes of words and word sequences, computed in numpy.

A word is a run of bytes other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and each row's limits in it; a null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[limits[0]:limits[-1]], limits - limits[0]


def text_column(data: np.ndarray, limits: np.ndarray) -> pa.Array:
    """The inverse of text_bytes."""
    return pa.LargeStringArray.from_buffers(
        len(limits) - 1, pa.py_buffer(np.ascontiguousarray(limits, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )


class Words:
    """The words of a text column: start and end byte of each, the row it stands in, and its hash."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        self.data, self.limits = text_bytes(column)
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.limits] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        #: Words before each row, and in all.
        self.first = np.searchsorted(self.start, self.limits)
        self.row = np.repeat(np.arange(len(self.limits) - 1), np.diff(self.first))
        self._bytes = _LOWER if lower else _BYTE

    @cached_property
    def hash(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, self._bytes)

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first word, and hash, of every run of size words within one row."""
        hashes = sequence_hashes(self.hash, size)
        at = np.flatnonzero(self.row[: len(hashes)] == self.row[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        return at, hashes[at]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of the bytes from each start to its end; no span may be empty."""
    length = end - start
    powers = np.cumprod(np.full(int(length.max(initial=0)) + 1, _STEP))
    out = np.empty(len(length), np.uint64)
    total = np.concatenate(([0], np.cumsum(length)))
    at = 0
    while at < len(length):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _SLICE_BYTES)) - 1)
        sizes, first = length[at:to], total[at:to] - total[at]
        inner = np.arange(total[to] - total[at]) - np.repeat(first, sizes)
        out[at:to] = np.add.reduceat(table[data[np.repeat(start[at:to], sizes) + inner]] * powers[inner], first)
        at = to
    return mix(out + length.astype(np.uint64))


def sequence_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of size consecutive values, by doubling."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, width = np.full(count, np.uint64(size)), 0, values, 1
    while done < size:
        if size & width:
            out = mix(out * _STEP + block[done:done + count])
            done += width
        if done < size:
            block = mix(block[:-width] * _STEP + block[width:])
            width *= 2
    return out
