"""Tokenizing, packing, vector searches and archives against the libraries, brute force and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketlens.llm import byte_bpe, packing
from docketlens.llm.exact_search import exact_top_k
from docketlens.llm.learned_partitions import approximate_top_k
from docketlens.llm.storage import shared_folder
from docketlens.llm.warc import read_warc, write_warc

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Random strings of letters, marks, digits and white space of several kinds, and some extremes."""
    rng = random.Random(1)
    signs = "ab'st  \n\n\t\r  é中1２٣.,!́'LLre's<|endoftext|>😀ΣİS"
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 50))) for _ in range(2000)] + ["a" * 3000, "ab" * 2000 + " x", None, "", " ", "the same", "the same"]


def test_byte_encoding_matches_the_library_and_decodes(spark, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded.decode() == (texts[r.doc_id] or "") and r.n_tokens * 4 == len(r.ids)


def test_pieces_match_the_library_and_fill_sequences(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack_sequences(packing.token_pieces(docs, WORDS, 100), 100, documents=5).orderBy("doc_id", "piece").collect()
    ids, held = {}, {}
    for r in rows:
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4 <= 100
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(ids[i] == [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts))
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 100 and len(places) <= 5


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    sizes = np.random.default_rng(0).integers(1, 60, (300, 1)) ** np.array([[1, 0, 2]])
    capacity = np.array([100.0, 4, 4000])
    bins = packing.best_fit(sizes.astype(float), capacity, np.ones(3), rule)
    totals = np.stack([np.bincount(bins, sizes[:, d]) for d in range(3)], axis=1)
    assert (totals <= capacity).all() and len(totals) <= 1.15 * (sizes.sum(axis=0) / capacity).max() + 1


def _brute(rows, asks, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % asks == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), score[j]) for j in order]
    return out


def _lists(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_with_copies_and_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3 - i % 7 * 40, 4 + i % 7 * 40, 8).tolist()) for i in range(500)] + [(i, [5] * 8) for i in range(500, 800)]
    df = spark.createDataFrame([*rows, (900, None)], "vec_id long, vector array<long>")
    assert _lists(exact_top_k(df, F.col("vec_id") % 25 == 0, 5)) == _brute(rows, 25, 5)
    assert _lists(exact_top_k(df.where("vec_id < 3"), F.lit(True), 5)) == _brute(rows[:3], 1, 5)
    assert not exact_top_k(df.limit(0), F.lit(True), 5).count()


def test_approximate_search_finds_most(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(4000, 16)) + 2 * rng.normal(size=(20, 16))[np.arange(4000) % 20])]
    df = spark.createDataFrame([*rows, (5000, [0.0] * 16), (5001, None)], "vec_id long, vector array<double>")
    got, want = _lists(approximate_top_k(df, F.col("vec_id") % 20 == 0, 10, parts=16)), _brute(rows, 20, 10)
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9
    assert not approximate_top_k(df.limit(0), F.lit(True), 10).count()


def test_archives_read_in_splits_reject_records_inside_payloads(spark):
    # A made-up record inside a page's text, with a length that fits.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rng, pages = random.Random(3), []
    for i in range(200):
        html = [None, "", "same page", "x" * rng.randint(0, 3000) + inner * 3 + "é" * rng.randint(0, 900), f"page {i}" * 200, "WARC/1.0\r\n"][i % 6]
        pages.append((i, None if i % 5 == 0 else f"http://x/{i}\r\nInjected: 1", html))
    path = shared_folder(spark, "archive")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path, compression="none")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        records = {r.record_id: r for r in read_warc(spark, path).collect()}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(records) == len(pages)
    for i, _, html in pages:
        last, r = max(j for j, _, x in pages if (x or "") == (html or "")), records[f"<urn:page:{i}>"]
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", f"<urn:page:{last}>"))
        assert bytes(r.payload) == ((html or "").encode() if last == i else b"")


def test_pipeline_on_small_tables(spark, small):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small)
    assert packed.count() and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
