"""The corpus jobs on small tables: every column they return against plain Python, the tokenizer libraries or brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from docketlens.llm import byte_bpe, exact_search, learned_partitions, mixing, near_duplicates, packing, passages, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def documents():
    """Invented texts by id: shared passages, near copies, blanks, unusual white space and a missing text."""
    rng = random.Random(11)
    words = [f"word{i}" for i in range(300)] + ["É", "Ünï", "x y", "STOP", "stop"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(["  ", " ", "\n", "\t", "\x0b"]) for _ in range(n))
    shared = text(45)
    texts = [None, "", " \n ", "one", "One", text(5000)] + [text(rng.randint(3, 120)) for _ in range(30)]
    texts += [text(9) + shared + text(9) for _ in range(6)] + [shared + shared]
    texts += [t.replace("word1", "Word1", 1) + " end" for t in texts[6:16]]
    return {3 * i - 5: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def embeddings():
    """Vectors by id, among them copies, which tie."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]
    return dict(enumerate(vectors))


@pytest.fixture(scope="module")
def pages():
    return {i: [None, "", "<p>same</p>", f"<p>é {i}</p>", "<p>same</p>"][i % 5] for i in range(60)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, documents, embeddings, pages):
    folder = tmp_path_factory.mktemp("tables")
    bad = [(1000, None, 1), (1050, [None] + [1.0] * 7, 1), (1100, [float("inf")] * 8, 1)]
    rows = {
        "documents": [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in documents.items()],
        "labels": [(i, 1, int(i % 2 == 0)) for i in documents],
        "pages": [(i, f"http://example.org/{i}", html) for i, html in pages.items()],
        "embeddings": [(i, v.tolist(), None) for i, v in embeddings.items()] + bad,
    }
    for name, shape in SHAPES.items():
        spark.createDataFrame(rows[name], shape).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_archived_pages(spark, tables, pages):
    rows = warc.page_archive(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = (pages[r.page_id] or "").encode()
        last = max(i for i, html in pages.items() if (html or "").encode() == payload)
        kind = ("response", None) if last == r.page_id else ("revisit", last)
        assert tuple(r)[1:] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)


def test_packed_documents(spark, tables, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows, held = packing.sequence_packing(spark, tables).orderBy("doc_id", "piece").collect(), {}
    expected = []
    for i, text in documents.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i, k, 4096 * k, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows] == expected
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(held) <= math.ceil(sum(r.length for r in rows) / 4096) + 1


def test_byte_encoded_documents(spark, tables, documents):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.byte_encoding(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    ids = {i: np.array(library.encode_ordinary(t or ""), "<u4") for i, t in documents.items()}
    assert sorted(map(tuple, rows)) == [(i, len(x), _sha256(x.tobytes()), _sha256((documents[i] or "").encode())) for i, x in sorted(ids.items())]


def test_grouped_documents(spark, tables, documents):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in documents.items():
        words = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(words[a:a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.document_groups(spark, tables).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), group[i], group[i] == i) for i, s in sorted(sets.items())]
    assert len(set(group.values())) < len(group)


def test_documents_without_repeated_passages(spark, tables, documents):
    seen, expected = set(), []
    for i, text in sorted(documents.items()):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected.append((i, len(words), len(gone), _sha256(" ".join(w for at, w in enumerate(words) if at not in gone).encode())))
    rows = passages.passage_removal(spark, tables).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, rows)) == expected and sum(x[2] for x in expected) > 200


def test_nearest_embeddings(spark, tables, embeddings):
    ids, x = np.array(list(embeddings)), np.array(list(embeddings.values()), float)
    whole = np.floor(x * 256).astype(np.int64)

    def nearest(vectors, step, k):
        score = vectors @ vectors.T
        order = {q: [j for j in np.lexsort((ids, -score[q])) if j != q][:k] for q in ids[::step]}
        return [(int(q), rank + 1, int(j), score[q, j]) for q, own in order.items() for rank, j in enumerate(own)]

    exact = exact_search.exact_neighbours(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, exact)) == nearest(whole, 50, 5)
    # So few rows are one partition, so nothing is missed.
    near = sorted(map(tuple, learned_partitions.near_neighbours(spark, tables).select("query_id", "rank", "vec_id", "score").collect()))
    expected = nearest(x, 20, 20)
    assert [r[:2] for r in near] == [r[:2] for r in expected] and [r[3] for r in near] == pytest.approx([r[3] for r in expected])
    assert {r[0]: r[2] for r in near if r[1] == 1 and r[0] in (100, 120)} == {100: 101, 120: 100}


def test_scored_documents(spark, tables, documents):
    rows = toxicity.toxicity_scores(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in documents}
    assert len(rows) == len(documents) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_mixed_documents(spark, tables, documents):
    rows = mixing.source_mix(spark, tables).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in documents.items()}
    assert sum({r.target for r in rows}) == pytest.approx(sum(r.size for r in rows))


def test_jobs_on_tables_without_rows(spark, tmp_path):
    for name, shape in SHAPES.items():
        spark.createDataFrame([], shape).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (warc.page_archive, packing.sequence_packing, byte_bpe.byte_encoding, near_duplicates.document_groups, passages.passage_removal,
                exact_search.exact_neighbours, learned_partitions.near_neighbours, toxicity.toxicity_scores, mixing.source_mix):
        assert job(spark, str(tmp_path)).collect() == [], job
