"""Clean case records, detention alerts, recovered sections, label benchmark and fairness audit."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketlens.functions.text import section_tokens
from docketlens.operators import data_quality, evaluation, ml
from docketlens.plans import backlog, model_jobs, quality_jobs
from docketlens.schemas import CORE_CASES, DETENTION, FACETS
from oracle import compare


def _facets(spark, core):
    """Made-up facets: the given core rows, and one detention row each for cases 1 to 4."""
    facets = {name: spark.createDataFrame([], schema) for name, schema in FACETS.items()}
    facets["core_cases"] = spark.createDataFrame(core, CORE_CASES)
    facets["detention"] = spark.createDataFrame([(i, 10, 20, 0, "No", float("nan")) for i in range(1, 5)], DETENTION)
    return {name: data_quality.clean_facet(df) for name, df in facets.items()}


def test_rows_conflict_only_if_they_still_differ_once_cleaned(spark):
    facets = _facets(spark, [
        (1, None, "302", " Theft ", "YES", "undertrial", ""), (1, "", "302", "theft", " 1", "UNDERTRIAL", None),
        (2, "text", "302", "theft", "no", None, None), (2, None, "302", "theft", "no", None, None),
        (3, "a", "1", "hurt", None, None, None), (3, "a", "1", "hurt", "maybe", None, None),
        (None, "lost", "1", "hurt", "no", None, None),
    ])
    reconciled = data_quality.reconcile_facets(facets)
    found = {r.case_id: r for r in reconciled.collect()}
    absent = ["temporal", "demographics", "nlp_features"]
    assert {i: (r.missing, r.conflicting) for i, r in found.items()} == {
        1: (absent, []), 2: (absent, ["core_cases"]), 3: (absent, []), 4: (["core_cases", *absent], [])}
    assert found[1].core_cases.asDict() == {
        "case_id": 1, "summary": None, "ipc_section": "302", "offense_type": "theft", "bailable": "true", "legal_status": "undertrial", "case_type": None}
    assert found[1].detention.detention_ratio is None

    aside = data_quality.rows_set_aside(facets, reconciled)["core_cases"].collect()
    assert Counter(r.case_id for r in aside) == {1: 1, 2: 2, 3: 1, None: 1}
    reasons = {r.case_id: r.reason for r in aside}
    assert reasons[2] == f"missing: {', '.join(absent)}; conflicting: core_cases" and reasons[None] == "case_id is NULL"


def test_delivering_facets_twice_changes_nothing(spark, small):
    facets = {name: data_quality.clean_facet(df) for name, df in backlog.read_case_sources(spark, small).items()}
    once = data_quality.reconcile_facets(facets)
    twice = data_quality.reconcile_facets({name: df.unionByName(df) for name, df in facets.items()})
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_clean_run_writes_every_case_once_or_aside(spark, odd, tmp_path):
    cases = quality_jobs.clean_backlog_run(spark, odd, str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/clean_cases").select("case_id")
    aside = spark.read.parquet(*(f"{tmp_path}/set_aside/{name}" for name in FACETS)).select("case_id").distinct()
    both = clean.unionByName(aside)
    assert both.count() == cases.count() and both.exceptAll(cases.select("case_id")).isEmpty()
    assert clean.count() == cases.where("recommended_hearing_order is not null").count() > 0


def test_alerts_count_rows_and_name_cases_without_detention(spark):
    # Made-up rows: most people served ten days of a hundred; the fences of both fields are their common values.
    usual = [(i, 10, 100, 0, "no", 0.1) for i in range(10, 30)]
    rows = [(1, 10, 0, 0, " ", None), (1, 10, 0, 0, None, 0.5), (2, 11, 100, 0, "no", 0.1), (3, 10, 101, 0, "YES ", 0.1)]
    core = spark.createDataFrame([(i, *[None] * 6) for i in (1, 2, 3, 4, 4, None)], CORE_CASES)
    alerts = data_quality.detention_alerts(core, spark.createDataFrame(usual + rows, DETENTION)).collect()
    assert {(r.case_id, r.field, r.alert): r.affected_rows for r in alerts} == {
        (1, "detention_ratio", "missing"): 1, (1, "overstay_flag", "missing"): 2, (1, "expected_sentence_days", "missing"): 2,
        (2, "detention_days", "outlier"): 1, (3, "expected_sentence_days", "outlier"): 1, (3, "overstay_flag", "conflict"): 1,
        (4, "case_id", "missing"): 0}
    assert data_quality.detention_alerts(core.limit(0), spark.createDataFrame([], DETENTION)).isEmpty()


def test_sections_come_from_texts_only_where_the_own_list_names_no_statute(spark):
    cases = spark.createDataFrame(
        [(1, "379, 9999", "302"), (2, "x1", "302 x2"), (3, "x1 x3", "x2"), (4, "", ""), (2, "x1", "302 x2")], "case_id long, ipc_section string, found string")
    lookup = spark.createDataFrame([("379",), ("302",), ("302",)], "section string")
    out = data_quality.recover_sections(cases, lookup, "found").select("case_id", "section_source", "ipc_section_used")
    assert sorted(map(tuple, out.collect())) == [
        (1, "own", "379, 9999"), (2, "text", "302 x2"), (2, "text", "302 x2"), (3, "none", "x1 x3"), (4, "none", "")]
    assert {tuple(r) for r in data_quality.unknown_sections(cases, lookup).collect()} == {("9999", 1), ("X1", 2), ("X3", 1)}


def test_recovery_changes_only_cases_with_recovered_sections(spark, odd, tmp_path):
    out = quality_jobs.section_recovery_run(spark, odd, str(tmp_path)).cache()
    before = backlog.case_scores(spark, odd).select("case_id", "priority_score", "priority_bucket")
    assert before.exceptAll(out.select("case_id", "score_before", "bucket_before")).isEmpty() and out.count() == before.count()
    moved = out.where("score_before <> score_after or bucket_before <> bucket_after")
    assert {r[0] for r in moved.select("section_source").distinct().collect()} == {"text"}
    queue = spark.read.parquet(f"{tmp_path}/queue")
    assert queue.agg(F.countDistinct("recommended_hearing_order"), F.max("recommended_hearing_order")).first() == (out.count(),) * 2
    known = {r[0] for r in backlog.statute_lookup(spark, odd).select("section").collect()}
    expected = {}
    for r in backlog.merged_cases(spark, odd).select("case_id", F.explode(section_tokens(F.col("ipc_section"))).alias("token")).collect():
        if r.token not in known:
            expected.setdefault(r.token, set()).add(r.case_id)
    listed = {r.section: r.cases for r in spark.read.parquet(f"{tmp_path}/unknown_sections").collect()}
    assert listed == {token: len(ids) for token, ids in expected.items()}


def test_benchmark_lists_every_class_without_cases(spark):
    none = spark.createDataFrame([], "expert string, rule string")
    rows = evaluation.label_benchmark(none, "expert", {"rule": "rule"}, ["High", "Low"]).collect()
    assert [tuple(r) for r in rows] == [("rule", "High", 0, 0, 0, 0.0, 0.0), ("rule", "Low", 0, 0, 0, 0.0, 0.0)]


def test_errors_are_counted_per_group(spark):
    rows = [(" F", "High", "Low"), ("f", "High", "High"), ("m", "Low", "High"), ("", "Low", "Low"), (None, "Medium", "Low")]
    out = evaluation.errors_by_group(spark.createDataFrame(rows, "gender string, label string, pred string"), ["gender"], "label", "pred").collect()
    assert {r.class_name: tuple(r)[2:] for r in out} == {
        "f": (2, 2, 1, 0, 1, 0.5), "m": (1, 0, 0, 1, 0, None), "unknown": (2, 0, 0, 0, 1, None)}


def test_audit_judges_every_case_by_a_model_that_never_saw_it(spark, odd, small):
    cases = model_jobs.labelled_cases(spark, odd)
    folded = ml.grouped_folds(cases, "urgency_label", "case_id").checkpoint()
    assert folded.count() == cases.count()
    assert folded.groupBy("case_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").isEmpty()
    shares = [tuple(r)[1:] for r in folded.groupBy("fold").agg(F.count("*"), F.count_if(F.col("urgency_label") == "High")).collect()]
    assert len(shares) == 5 and all(max(x) < 1.25 * min(x) for x in zip(*shares))

    audit = model_jobs.fairness_audit(spark, small, ml.ForestSettings(num_trees=20, max_depth=8)).cache()
    sums = {tuple(r)[1:] for r in audit.groupBy("class_dimension").agg(
        *(F.sum(c) for c in ("cases", "high_cases", "missed_high", "wrongly_high", "correct_cases"))).collect()}
    labels = Counter(r[0] for r in backlog.urgency_labels(spark, small).select("urgency_label").collect())
    assert len(sums) == 1
    total, high, _, _, correct = sums.pop()
    assert total == sum(labels.values()) and high == labels["High"] and correct > max(labels.values())
