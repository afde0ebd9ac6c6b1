"""Token sequences of a fixed length for training, packed by vector best-fit."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlens.llm.bpe import Encoder, Merges, encode_pieces, id_column, ragged, slices
from docketlens.llm.storage import stored
from docketlens.llm.words import Words

#: Pieces that one task packs together; each such group leaves at most about one sequence partly empty.
GROUP_PIECES = 8192
#: Pieces of the vocabulary's texts, which drop white space; the line feed stands between the words given at once.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary's file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


def plain_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    words = Words(column)
    return words.data, words.start, words.end, words.row


class WordEncoder(Encoder):
    """Ids of a lower-case vocabulary with word ends, read from a tokenizer file, without special tokens."""

    def __init__(self, path: str):
        super().__init__(plain_words, self._encode)
        self.path, self.library = path, None
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, letters = model["vocab"], _byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.final = np.array([ids[letters[b] + "</w>"] for b in range(256)])
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right, made = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3).T
        self.merges = Merges(left, right, np.arange(len(pairs)), made)

    def _encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lines = np.insert(data, ends, 10).tobytes().decode()
        # The vocabulary lower-cases letter by letter, so a final sigma is an ordinary one.
        pieces = _PIECES.findall(unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower())
        is_end = np.fromiter((x == "\n" for x in pieces), bool, len(pieces))
        part = np.cumsum(is_end)[~is_end]
        pieces = [x for x in pieces if x != "\n"]
        text = np.frombuffer("".join(pieces).encode(), np.uint8)
        letters = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        piece_ends = letters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        first = self.inner[text]
        first[piece_ends - 1] = self.final[text[piece_ends - 1]]
        ids, count = encode_pieces(self.merges, first, np.diff(piece_ends, prepend=0), lambda i: self._long(pieces[i]))
        return ids, np.bincount(part, count, len(ends)).astype(np.int64)

    def _long(self, piece: str) -> list[int]:
        if self.library is None:
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_file(self.path)
            self.library.encode_special_tokens = True
        return self.library.encode(piece, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as ids followed by end_id, cut into pieces of length ids where they are longer.

    Returns the columns of docs but text, with piece (from 0), start, length and ids (little-endian 32-bit integers).
    Null and empty texts are one piece that holds end_id alone. The tokenizer file must be readable on every executor.
    """
    names = ["piece", "start", "length", "ids"]
    others = [c for c in docs.columns if c not in ("text", *names)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for batch in slices(batches):
            ids, sizes = encoder(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes = sizes + 1
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = ragged(np.zeros(len(pieces), np.int64), pieces)
            held = np.minimum(length, sizes[row] - piece * length)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in others), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(held), id_column(ids, held)],
                [*others, *names],
            )

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(encode, ", ".join([*types, "piece int, start long, length long, ids binary"]))


def best_fit(sizes: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, for items and capacities of several dimensions; no bin exceeds any capacity.

    Items go largest first, each to the open bin where it fits in every dimension and, measured in shares of the
    capacities, leaves the smallest weighted norm of what remains ("norm") or has the largest weighted dot product with
    what remains ("dot"). An item that alone exceeds a capacity gets a bin of its own. Ties take the oldest bin.
    """
    share = np.where(np.isfinite(capacity), sizes / np.where(np.isfinite(capacity), capacity, 1), 0.0)
    fits_exactly = np.isfinite(capacity)
    order = np.argsort(-(share * weights).sum(axis=1), kind="stable")
    bins, used = np.empty(len(sizes), np.int64), 0
    left = np.empty((len(sizes), sizes.shape[1]))
    rest = np.empty_like(left)
    open_ = np.zeros(0, np.int64)
    smallest = sizes.min(axis=0, initial=np.inf)
    for n, i in enumerate(order):
        at = open_[(left[open_][:, fits_exactly] >= sizes[i, fits_exactly]).all(axis=1)] if len(open_) else open_
        if len(at):
            value = ((rest[at] - share[i]) ** 2 * weights).sum(axis=1) if rule == "norm" else -(rest[at] * share[i] * weights).sum(axis=1)
            b = at[np.argmin(value)]
        else:
            b, used = used, used + 1
            left[b], rest[b] = capacity, 1.0
            open_ = np.append(open_, b)
        bins[i] = b
        left[b] -= sizes[i]
        rest[b] -= share[i]
        if (left[b][fits_exactly] < smallest[fits_exactly]).any():
            open_ = open_[open_ != b]
    return bins


#: Capacities of a training sequence. What fits by tokens has no more documents and costs no more attention than this, so
#: all three measures choose the bin and tokens alone fill it.
SEQUENCE = {"tokens": 4096, "documents": 4096, "attention": 4096**2}


def pack_sequences(
    pieces: DataFrame, tokens: int = 4096, documents: int | None = None, attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm",
) -> DataFrame:
    """Give every piece a sequence_id and its offset there; pieces follow each other without gaps from offset 0.

    A sequence holds at most tokens ids, documents pieces and attention, the sum of squared lengths (None: no limit).
    Pieces are dealt at random, but repeatably, into groups of about GROUP_PIECES that are packed apart. length must
    not be null. Other columns stay; sequence_id and offset are replaced.
    """
    groups = 1 + pieces.count() // GROUP_PIECES
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    shape = ", ".join([*(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns), "sequence_id long, offset long"])
    result = to_arrow_schema(StructType.fromDDL(shape))
    capacity = np.array([tokens, documents or np.inf, attention or np.inf], float)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(columns)
        length = table["length"].to_numpy().astype(np.int64)
        bins = best_fit(np.stack([length, np.ones_like(length), length**2], axis=1).astype(float), capacity, np.array(weights), rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[order])
        first = np.concatenate(([True], np.diff(bins[order]) > 0)) if len(order) else np.zeros(0, bool)
        begin = np.maximum.accumulate(np.where(first, ends - length[order], 0))
        sequence = bins[order] * groups + key[0].as_py()
        return table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(ends - length[order] - begin)).cast(result)

    names = [F.col(f"`{c}`") for c in columns if c != "ids"]
    return pieces.select(*(F.col(f"`{c}`") for c in columns), F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group")).groupBy("_group").applyInArrow(pack, shape)


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's ids in sequences of 4096, with a checksum of each piece's ids.

    tokenizer_path defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    pieces = stored(token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_sequences(pieces, **SEQUENCE)
