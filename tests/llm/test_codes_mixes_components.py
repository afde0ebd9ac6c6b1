"""Vector codes, source mixes and whitening against plain numpy and Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from docketlens.llm.code_compression import compress, compressed_embeddings, cover_tree, nearest_entries
from docketlens.llm.mixing import mix_sources, source_targets
from docketlens.llm.whitening import Spectrum, add_outer_product, fit_whitening, identity_error, whiten, whitened_embeddings


def _lloyd(points: np.ndarray, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    book = points[:size].copy()
    for turn in range(rounds + 1):
        squared = ((points[:, None] - book) ** 2).sum(axis=2)
        entry = squared.argmin(axis=1)
        for e in set(entry) if turn < rounds else ():
            book[e] = points[entry == e].sum(axis=0) // (entry == e).sum()
    return book, entry, squared.min(axis=1)


def test_cover_tree_invariants_and_nearest_entries():
    rng = np.random.default_rng(3)
    points = np.concatenate((rng.integers(-90, 90, (900, 3)), np.full((200, 3), 7), rng.integers(0, 4, (300, 3))))
    order, nodes = cover_tree(points)
    assert sorted(order) == list(range(len(points)))
    for node in nodes:
        held = points[order[node["start"]:node["end"]]]
        assert np.sqrt(((held - node["centre"]) ** 2).sum(axis=1)).max() <= node["radius"]
        below = nodes[node["child"]:node["child"] + node["children"]]
        assert not len(below) or (below["end"] - below["start"]).sum() == len(held)
        for i, child in enumerate(below):
            assert all(((child["centre"] - other["centre"]) ** 2).sum() > node["radius"] ** 2 / 4 for other in below[:i])
    # Two equal entries and one in the middle of two points make ties.
    book = np.array([[0, 0, 0], [40, -40, 9], [0, 0, 0], [7, 7, 7], [8, 7, 7], [2, 0, 0]])
    start, end, entry = nearest_entries(points[order], nodes, book)
    got = np.full(len(points), -1)
    for a, b, e in zip(start, end, entry):
        assert (got[order[a:b]] == -1).all()
        got[order[a:b]] = e
    assert (got == ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert len(start) < len(points)


def test_codes_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (700, 6))
    vectors[300:500] = vectors[2]
    # The columns bear names that the operator uses too.
    rows = [(i, vectors[i].tolist(), i % 3 or None, "x") for i in range(700)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, trees int, kept string").repartition(5)
    codes, books = compress(table, parts=3, entries=20, rounds=2)
    codes = sorted(codes.collect())
    expected = [_lloyd(part, 20, 2) for part in np.split(vectors, 3, axis=1)]
    assert np.array_equal(books, np.stack([book for book, _, _ in expected]))
    assert [list(r.entry) for r in codes] == np.stack([entry for _, entry, _ in expected], axis=1).tolist()
    assert [r.error for r in codes] == sum(error for _, _, error in expected).tolist()
    assert [(r.trees, r.kept) for r in codes] == [(r[2], "x") for r in rows]


def test_codes_of_few_repeated_and_no_rows(spark):
    shape = "vec_id long, vector array<long>"
    assert compress(spark.createDataFrame([], shape), parts=2)[0].collect() == []
    same = spark.createDataFrame([(4, [1, 2]), (4, [1, 2]), (None, [9, 9]), (5, [1, 9])], shape)
    codes, books = compress(same, parts=2)
    assert books.tolist() == [[[9], [1]], [[2], [9]]]
    assert codes.count() == 4 and codes.where("vec_id = 4").distinct().count() == 1
    with pytest.raises(ValueError):
        compress(same, parts=3)


def _targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share by weight, fix those above three times their size, share the rest again."""
    fixed = {}
    while True:
        left, weight = sum(sizes) - sum(fixed.values()), sum(w for i, w in enumerate(weights) if i not in fixed)
        level = {i: left * w / weight for i, w in enumerate(weights) if i not in fixed}
        above = {i: 3.0 * sizes[i] for i, x in level.items() if x > 3 * sizes[i] + 1e-9}
        if not above:
            return [fixed.get(i, level.get(i)) for i in range(len(sizes))]
        fixed |= above


@pytest.mark.parametrize("sizes", [[5, 1000, 3, 10, 700, 0, 20, 30], [9], [0, 0], [1, 1, 100000], [70, 70, 70, 70]])
def test_targets_share_what_small_sources_cannot_take(spark, sizes):
    rows = [(None if i == len(sizes) - 1 else f"s{i}", x, 1) for i, x in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long, n_docs long")).collect()
    got = {r.source: r for r in got}
    assert [got[r[0]].target for r in rows] == pytest.approx(_targets(sizes, [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]))
    assert [got[r[0]].before for r in rows] == list(range(len(sizes)))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    docs = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.paretovariate(1.2) * 9) % 900)), rng.choice(["a", "b", "b", "b", None, "é"]), 1) for i in range(3000)]
    docs += [(3000, None, "a", 1), (3001, " \t\n", "b", 1), (3002, "x y z", "b", 1), (7, "again", "b", 1), (7, "again", "b", 1), (None, "no id", "c", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, target int")
    got = mix_sources(table).collect()
    assert len(got) == len(docs) and {r.doc_id: r.size for r in got if r.doc_id and r.doc_id >= 3000} == {3000: 0, 3001: 0, 3002: 2}
    assert all(r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) for r in got)
    for source_size, target in {(r.source_size, r.target) for r in got}:
        own = [r for r in got if (r.source_size, r.target) == (source_size, target)]
        assert sum(r.size for r in own) == source_size
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    again = mix_sources(table.repartition(7)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.taken)
    assert sorted(got, key=key) == sorted(again, key=key)
    assert mix_sources(table.limit(0)).collect() == []


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    values, vectors, scatter = np.zeros(12), np.eye(12), np.zeros((12, 12))
    # Single axes, repeated, tiny and zero vectors leave eigenvalues equal or untouched.
    steps = [*np.eye(12)[:5], *np.eye(12)[:3], *rng.normal(size=(30, 12)), np.zeros(12), 1e-9 * np.ones(12), *np.full((3, 12), 2.0)]
    for v in steps:
        values, vectors = add_outer_product(values, vectors, v)
        scatter += np.outer(v, v)
        assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
        assert np.abs(vectors * values @ vectors.T - scatter).max() < 1e-11
    rows = rng.integers(0, 99, (500, 12))
    parts = [Spectrum.empty(12) for _ in range(3)]
    for part, some in zip(parts, (rows[:3], rows[3:400], rows[400:])):
        part.add(some)
    parts[0].merge(parts[1])
    parts[0].merge(Spectrum.unpacked(parts[2].packed(), 12))
    assert parts[0].n == 500 and parts[0].sums.tolist() == rows.sum(axis=0).tolist()
    assert parts[0].values == pytest.approx(np.linalg.eigvalsh(np.cov(rows.T, bias=True) * 500))


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(8)
    x = np.rint(rng.normal(size=(900, 10)) * np.arange(10) * 9).astype(np.int64) + 1000000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>").repartition(40)
    model = fit_whitening(table, 10)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    # The first dimension does not vary.
    assert model.values == pytest.approx([*values[:0:-1], 0]) and model.trace == pytest.approx(values.sum())
    expected = (x - x.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = {(r.vec_id, r.component): r for r in whiten(table, model).collect()}
    mine = np.array([[got[i, k + 1].whitened for k in range(9)] for i in range(900)])
    assert np.abs(np.abs(mine) - np.abs(expected)).max() < 1e-9 and np.abs(mine.T @ mine / 900 - np.eye(9)).max() < 1e-9
    assert all(got[i, 10].whitened is None for i in range(900)) and identity_error(table, model) < 1e-9
    assert [got[i, 1].deviation for i in range(900)] == ((900 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    shape = "vec_id long, vector array<long>"
    assert fit_whitening(spark.createDataFrame([], shape)) is None
    one = spark.createDataFrame([(1, [5, 6]), (None, [5, 6])], shape)
    model = fit_whitening(one)
    assert identity_error(one, model) is None
    assert {(r.component, r.deviation, r.whitened) for r in whiten(one, model).collect()} == {(1, 0, None), (2, 0, None)}


def test_embedding_jobs_leave_out_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=32).tolist(), i % 2 or None) for i in range(80)]
    rows += [(100, None, 1), (101, [None] + [0.0] * 31, 1), (102, [float("nan")] * 32, 1), (103, [float("-inf")] * 32, 1), (5, rows[5][1], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    codes = compressed_embeddings(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in codes) == sorted([*range(80), 5]) and {len(r.code) for r in codes} == {32}
    assert sum({r.label_error for r in codes}) == sum(r.error for r in codes)
    white = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(white) == 81 * 16 and {r.n for r in white} == {80} and max(r.identity_error for r in white) < 1e-9
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert compressed_embeddings(spark, str(tmp_path / "none")).collect() == whitened_embeddings(spark, str(tmp_path / "none")).collect() == []
