"""Evaluation operators on small made-up label/prediction tables."""

from __future__ import annotations

import pytest

from docketlens.operators import evaluation


def test_compare_metrics_published_example(spark):
    a = spark.createDataFrame([("accuracy", 214 / 242)], "metric string, value double")
    b = spark.createDataFrame([("accuracy", 215 / 242)], "metric string, value double")
    r = evaluation.compare_metrics(a, b).first()
    assert (r["Similar Model"], r["Improved Model"], r["Improvement"], r["Winner"]) == \
        ("0.8843", "0.8884", "+0.47%", "IMPROVED ✓")


def test_compare_metrics_missing_and_zero(spark):
    a = spark.createDataFrame([("m", 0.0), ("only_a", 0.5)], "metric string, value double")
    b = spark.createDataFrame([("m", 0.0)], "metric string, value double")
    got = {r.Metric: (r.Improvement, r.Winner) for r in evaluation.compare_metrics(a, b).collect()}
    assert got == {"m": ("+0.00%", "TIE"), "only_a": ("-100.00%", "SIMILAR")}


def test_classification_report_zero_divisors(spark):
    # Made-up labels: class C is predicted but never true, class B never predicted.
    rows = [("A", "A"), ("A", "C"), ("B", "A"), ("A", "A")]
    df = spark.createDataFrame(rows, "l string, p string")
    rep = {r.class_name: r for r in evaluation.classification_report(df, "l", "p").collect()}
    assert rep["B"].precision == 0.0 and rep["B"].recall == 0.0 and rep["B"].f1 == 0.0
    assert rep["C"].support == 0 and rep["C"].precision == 0.0
    assert rep["accuracy"].f1 == pytest.approx(0.5) and rep["accuracy"].precision is None
    assert rep["A"].precision == pytest.approx(2 / 3) and rep["A"].recall == pytest.approx(2 / 3)
    assert rep["weighted avg"].f1 == pytest.approx(3 / 4 * 2 / 3)


def test_undertrial_recall_without_positives(spark):
    df = spark.createDataFrame([(False, True, 10.0)], "undertrial_flag boolean, overstay_final boolean, priority_score double")
    r = evaluation.undertrial_recall(df).first()
    assert (r.positives, r.recall) == (0, 0.0)


def test_spearman_ties_and_constant(spark):
    scored = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0)], "case_id long, priority_score double")
    reviews = spark.createDataFrame(
        [(1, 1, 10.0, "2025-01-01 00:00:00"), (2, 2, 20.0, "2025-01-01 00:00:00"), (3, 3, 20.0, "2025-01-01 00:00:00"),
         (4, 4, 40.0, "2025-01-01 00:00:00"), (5, 4, None, "2026-01-01 00:00:00")],
        "review_id long, case_id long, review_score double, reviewed_at string")
    r = evaluation.rank_agreement(scored, reviews).first()
    assert r.pairs == 4 and r.spearman == pytest.approx(1.0)
    flat = spark.createDataFrame([(1, 5.0), (2, 5.0)], "case_id long, priority_score double")
    assert evaluation.rank_agreement(flat, reviews).first().spearman is None
