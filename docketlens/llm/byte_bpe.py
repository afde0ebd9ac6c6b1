"""Byte-level BPE: texts to ids by a table of ranked byte strings, and back."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from docketlens.llm.bpe import Encoder, Merges, encode_pieces, id_column, ragged, slices
from docketlens.llm.words import Words

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, in UTF-8.
_WIDE_SPACE = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks from a file of lines with a base64 string and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


def spaced_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Words with the white space before them, and the white space that ends a text as a part of its own.

    No match of the split pattern runs from a word into white space, so these parts can be encoded one by one. White
    space beyond ASCII may stretch over several words; a text that has any is one part.
    """
    words = Words(column)
    data, limits, row = words.data, words.limits, words.row
    start = np.maximum(np.concatenate(([0], words.end[:-1]))[: len(row)], limits[row])
    last = np.where(np.diff(words.first) > 0, np.append(words.end, 0)[words.first[1:] - 1], limits[:-1])
    tail = np.flatnonzero(last < limits[1:])
    start, end, row = np.concatenate((start, last[tail])), np.concatenate((words.end, limits[1:][tail])), np.concatenate((row, tail))
    if wide := [m.start() for m in _WIDE_SPACE.finditer(data)]:
        whole = np.unique(np.searchsorted(limits, wide, "right") - 1)
        other = ~np.isin(row, whole)
        start, end = np.concatenate((start[other], limits[whole])), np.concatenate((end[other], limits[whole + 1]))
        row = np.concatenate((row[other], whole))
    order = np.argsort(start, kind="stable")
    return data, start[order], end[order], row[order]


class ByteEncoder(Encoder):
    """Ids of texts as the vocabulary's own library gives them, special tokens being ordinary text."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        super().__init__(spaced_words, self._encode)
        self.split = regex.compile(split)
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.merges = Merges(left, right, rank, rank)
        self.library = None

    def _encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Words that begin with white space can be split in one go; other parts would run into their neighbours.
        starts = np.concatenate(([0], ends[:-1]))
        joined = np.isin(data[starts], (9, 10, 11, 12, 13, 32)) & ~np.isin(data[ends - 1], (9, 10, 11, 12, 13, 32))
        joined[np.searchsorted(ends, [m.start() for m in _WIDE_SPACE.finditer(data)], "right")] = False
        order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
        sizes = (ends - starts)[order]
        data = data[ragged(starts[order], sizes)]
        ends = np.cumsum(sizes)
        cut = int(sizes[: joined.sum()].sum())
        pieces = self.split.findall(data[:cut].tobytes().decode())
        for a, b in zip((ends - sizes)[joined.sum():], ends[joined.sum():]):
            pieces += self.split.findall(data[a:b].tobytes().decode())
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        piece_ends = letters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        ids, count = encode_pieces(self.merges, self.byte[data], np.diff(piece_ends, prepend=0), lambda i: self._long(pieces[i]))
        part = np.searchsorted(ends, piece_ends)
        count_of = np.bincount(part, count, len(ends)).astype(np.int64)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return ids[ragged((np.cumsum(count_of) - count_of)[back], count_of[back])], count_of[back]

    def _long(self, piece: str) -> list[int]:
        if self.library is None:
            import tiktoken
            self.library = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        return self.library.encode_ordinary(piece)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace text by ids, a binary of little-endian 32-bit integers, and n_tokens; other columns stay.

    Null and empty texts have no ids. ranks_path is read once, where the job is started; the ranks (a vocabulary, so
    bounded) travel with the code.
    """
    ranks = read_ranks(ranks_path)
    others = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks)
        for batch in slices(batches):
            ids, sizes = encoder(batch["text"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), id_column(ids, sizes), pa.array(sizes)], [*others, "ids", "n_tokens"])

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(encode, ", ".join([*types, "ids binary", "n_tokens long"]))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add decoded, the bytes that the ids stand for, joined; null ids give null."""
    ranks = read_ranks(ranks_path)
    shape = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded"), "decoded binary"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(ranks, key=ranks.get)
        data, size = np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens))
        start, place = np.cumsum(size) - size, np.full(max(ranks.values()) + 1, -1)
        place[[ranks[t] for t in tokens]] = np.arange(len(tokens))
        for batch in slices(batches, "ids"):
            column = batch["ids"].cast(pa.large_binary())
            _, limits, ids = column.buffers()
            limits = np.frombuffer(limits, np.int64, len(column) + 1, column.offset * 8)
            at = place[np.frombuffer(ids, "<u4", (limits[-1] - limits[0]) // 4, limits[0])] if limits[-1] > limits[0] else np.zeros(0, np.int64)
            ends = np.concatenate(([0], np.cumsum(size[at])))[(limits - limits[0]) // 4]
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(data[ragged(start[at], size[at])])])
            text = pc.if_else(column.is_null(), None, text).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "decoded"), text], [*(c for c in batch.schema.names if c != "decoded"), "decoded"])

    return encoded.mapInArrow(decode, ", ".join(shape))


def byte_encoding(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the bytes they decode to.

    ranks_path defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
