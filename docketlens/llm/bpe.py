"""Byte-pair encoding of whole text columns: ranked merges folded over their distinct words, all words at once.

A corpus has far fewer distinct words than words. Each batch is reduced to the words not seen before in the task; one
numpy step per merge then advances all of them together, and every text is put together from its words' ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketlens.llm.words import mix, span_hashes

#: Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Longer pieces go to the tokenizer library, whose merging of one piece does not slow down with its square.
LONG_PIECE = 64
#: Words remembered by a task; it starts afresh beyond that.
REMEMBERED = 1_500_000
_NONE = np.int64(2**31 - 1)


class Merges:
    """Ranked merges of adjacent ids, in a hash table that numpy probes for many pairs at a time."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, made: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.bits = int(len(keys)).bit_length() + 2
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.rank = np.full(1 << self.bits, _NONE)
        self.made = np.zeros(1 << self.bits, np.int64)
        todo, at, self.probes = np.arange(len(keys)), self._slot(keys), 0
        while len(todo):
            self.probes += 1
            free = self.keys[at] == 2**64 - 1
            self.keys[at[free]] = keys[todo[free]]
            placed = self.keys[at] == keys[todo]
            self.rank[at[placed]], self.made[at[placed]] = rank[todo[placed]], made[todo[placed]]
            todo, at = todo[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; an unmergeable pair ranks last."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = self._slot(keys)
        seen = self.keys[at]
        open_ = np.flatnonzero((seen != keys) & (seen != 2**64 - 1))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            seen = self.keys[at[open_]]
            open_ = open_[(seen != keys[open_]) & (seen != 2**64 - 1)]
        return np.where(self.keys[at] == keys, self.rank[at], _NONE), self.made[at]

    def fold(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked, leftmost pair of every word until no word has a mergeable pair."""
        word, done = np.repeat(np.arange(len(sizes)), sizes), []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            rank, made = self.find(ids[:-1], ids[1:])
            rank[first[1:] - 1] = _NONE
            best = np.minimum.reduceat(np.append(rank, _NONE) << 32 | np.arange(len(ids)), first)
            merging = best >> 32 < _NONE
            at = best[merging] & 0xFFFFFFFF
            ids[at] = made[at]
            stays = np.repeat(merging, np.diff(np.append(first, len(ids))))
            done.append((ids[~stays], word[~stays]))
            stays[at + 1] = False
            ids, word = ids[stays], word[stays]
        if not done:
            return ids, sizes
        ids, word = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs that begin at start."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about SLICE_BYTES; a longer text stands alone."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(size):
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


class Encoder:
    """Ids of text columns.

    spans cuts a column's texts into parts that are encoded alike wherever they stand: it gives the bytes, and start,
    end and row of each part. encode gives ids, and their number for each part, of parts joined in one byte string.
    """

    def __init__(self, spans: Callable, encode: Callable):
        self.spans, self.encode = spans, encode
        self._forget()

    def _forget(self) -> None:
        self.keys, self.size, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and the number of ids of each text."""
        data, start, end, row = self.spans(column)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        distinct, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = np.append(self.keys, np.uint64(0))[np.searchsorted(self.keys, distinct)] != distinct
        if new.any():
            first = first[new]
            length = end[first] - start[first]
            ids, size = self.encode(data[ragged(start[first], length)], np.cumsum(length))
            keys = np.concatenate((self.keys, distinct[new]))
            order = np.argsort(keys, kind="stable")
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(size) - size))[order]
            self.size = np.concatenate((self.size, size))[order]
            self.keys, self.ids = keys[order], np.concatenate((self.ids, ids.astype(np.int32)))
        at = np.searchsorted(self.keys, distinct)[which]
        sizes = self.size[at]
        return self.ids[ragged(self.start[at], sizes)], np.bincount(row, sizes, len(column)).astype(np.int64)


def encode_pieces(merges: Merges, ids: np.ndarray, sizes: np.ndarray, encode_long: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Fold the merges over pieces given as first ids; encode_long gives the ids of the piece at an index."""
    long = np.flatnonzero(sizes > LONG_PIECE)
    if not len(long):
        return merges.fold(ids, sizes)
    short = sizes <= LONG_PIECE
    merged, count = merges.fold(ids[np.repeat(short, sizes)], sizes[short])
    others = [np.asarray(encode_long(i), np.int64) for i in long]
    size = np.zeros(len(sizes), np.int64)
    size[short], size[long] = count, [len(x) for x in others]
    start = np.zeros(len(sizes), np.int64)
    start[short] = np.cumsum(count) - count
    start[long] = len(merged) + np.cumsum(size[long]) - size[long]
    return np.concatenate((merged, *others))[ragged(start, size)], size


def id_column(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary value for each run of ids: little-endian 32-bit integers."""
    limits = np.concatenate(([0], np.cumsum(sizes))) * 4
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(limits.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
    ).cast(pa.binary())
