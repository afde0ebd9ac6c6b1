"""Reports in reading order, switched-off weights, the refreshed queue, late records and appended cases."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docketlens.operators import evaluation, intake, reports, scoring
from docketlens.plans import backlog, intake_jobs
from docketlens.schemas import CASE_INTAKE
from docketlens.sources.sinks import table_versions
from docketlens.sources.tables import conform, read_table

ROOT = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))


def test_classes_are_placed_by_critical_cases_and_by_size(spark):
    # Made up for the test: a class of each kind of tie, and classes without a name.
    rows = [("theft", "Critical"), ("theft", "Low"), ("hurt", "Critical"), ("fraud", "Low"), ("fraud", "Low"), ("fraud", "Low"),
            ("arson", "Critical"), ("", "Low"), (None, "Low")]
    out = reports.ordered_reports(spark.createDataFrame(rows, "offense_type string, priority_bucket string"),
                                  ["offense_type", "priority_bucket"]).collect()
    offense = {r.class_name: tuple(r)[2:] for r in out if r.class_dimension == "offense_type"}
    assert offense == {
        "theft": (2, 1, 50.0, 22.22, 1, 3), "arson": (1, 1, 100.0, 11.11, 2, 4), "hurt": (1, 1, 100.0, 11.11, 3, 5),
        "fraud": (3, 0, 0.0, 33.33, 4, 1), "Unknown": (2, 0, 0.0, 22.22, 5, 2)}
    bucket = {r.class_name: tuple(r)[2:] for r in out if r.class_dimension == "priority_bucket"}
    assert bucket == {"Critical": (3, 3, 100.0, 33.33, 1, 2), "Low": (6, 0, 0.0, 66.67, 2, 1),
                      "High": (0, 0, None, 0.0, 3, 3), "Medium": (0, 0, None, 0.0, 4, 4)}


def test_switched_off_weights_match_scores_worked_out_by_hand(spark, odd):
    scored = backlog.scored_cases(spark, odd)
    expected = defaultdict(list)
    for r in scored.collect():
        for scenario in ("no_age", "no_gender", "no_health", "no_vulnerability"):
            parts = {"no_age": 0.4 * r.age_vulnerable, "no_gender": 0.3 * r.gender_vulnerable, "no_health": 0.3 * r.health_vulnerable}
            component = max(sum(v for k, v in parts.items() if k != scenario), r.vulnerability_score)
            score = (50 * r.overstay_final + 25 * r.detention_ratio_exp_norm + 15 * r.offense_priority_component
                     + (0 if scenario == "no_vulnerability" else 10 * component) + 3 * r.stale_case_flag)
            if r.undertrial_flag and r.overstay_final:
                score = max(score, 95)
            score = round(min(max(score, 0), 100), 2)
            to = next((name for top, name in ((40, "Low"), (65, "Medium"), (85, "High")) if score <= top), "Critical")
            expected[scenario, r.priority_bucket, to].append(score - r.priority_score)
    found = {(r.scenario, r.from_bucket, r.to_bucket): r for r in reports.weight_sensitivity(scored).collect()}
    assert found.keys() == expected.keys()
    for key, changes in expected.items():
        assert found[key].cases == len(changes)
        assert found[key].mean_change == pytest.approx(sum(changes) / len(changes), abs=0.011)


def test_rank_agreement_on_ties(spark):
    cases = spark.createDataFrame([(i, s) for i, s in enumerate([95.0, 95.0, 95.0, 40.0, 10.0])], "case_id long, priority_score double")
    reviews = spark.createDataFrame([(i, i, s, 1) for i, s in enumerate([90.0, 80.0, 80.0, 85.0, 5.0])],
                                    "review_id long, case_id long, review_score double, reviewed_at int")
    # Average ranks are 4, 4, 4, 2, 1 and 5, 2.5, 2.5, 4, 1.
    row = evaluation.rank_agreement(cases, reviews).first()
    assert row.pairs == 5 and row.spearman == pytest.approx(4 / (8 * 9.5) ** 0.5)
    same = evaluation.rank_agreement(cases.withColumn("priority_score", F.lit(1.0)), reviews).first()
    assert same.pairs == 5 and same.spearman is None
    assert tuple(evaluation.rank_agreement(cases.limit(0), reviews).first()) == (0, None)


def test_refreshed_queue_keeps_the_one_before(spark, small):
    folder = tempfile.mkdtemp(prefix="queue-", dir="/tmp")
    moves = intake_jobs.nightly_queue_refresh(spark, small, folder).collect()
    assert table_versions(spark, folder) == [1, 2]
    before, after = ({r.case_id: r.p for r in df.groupBy("case_id").agg(F.min("recommended_hearing_order").alias("p")).collect()}
                     for df in (backlog.hearing_queue(spark, small), spark.read.parquet(f"{folder}/version=2")))
    assert {r.case_id: r.order_after for r in moves} == after and before.keys() <= after.keys()
    assert {r.case_id: r.order_before for r in moves if r.order_before is not None} == before
    updated = {r.case_id for r in intake_jobs.backlog_upsert(spark, small).where("last_intake_id is not null").collect()}
    assert {r.case_id for r in moves if r.order_before is None} <= updated

    # The kept counts are those of the whole merged backlog, and give its cut-off.
    cases = backlog.merged_cases(spark, small)
    cases = intake.upsert_backlog(cases, intake_jobs.completed_intake(spark, small, cases)).checkpoint()
    kept = spark.read.parquet(f"{folder}/gap_counts/version=2")
    assert sorted(kept.collect()) == sorted(scoring.gap_counts(cases).collect())
    assert scoring.stale_threshold_from_counts(kept).first() == scoring.stale_threshold(cases).first()


def test_completed_intake_does_not_read_the_backlog_again(spark):
    folder = tempfile.mkdtemp(prefix="backlog-", dir="/tmp")
    spark.createDataFrame([(7,), (5,)], "case_id long").write.parquet(f"{folder}/cases")
    records = conform(spark.createDataFrame([(1, None), (2, 3), (4, None)], "intake_id long, case_id long"), CASE_INTAKE)
    completed = intake.complete_intake(records, spark.read.parquet(f"{folder}/cases"))
    assert {r.intake_id: r.case_id for r in completed.collect()} == {1: 8, 2: 3, 4: 9}
    assert completed.inputFiles() == []


def test_combined_queue_takes_section_lists_from_the_sources(spark, small, monkeypatch):
    given = {}

    def score(cases, lookup, **options):
        given.update(options, cases=cases)
        return scoring.score_cases(cases, lookup, **options)

    monkeypatch.setattr(intake_jobs, "score_cases", score)
    intake_jobs.combined_queue(spark, small)
    lists = given["section_lists"]
    assert {os.path.basename(f) for f in lists.inputFiles()} == {"core_cases.parquet", "case_intake.parquet"}
    assert given["cases"].select("ipc_section").subtract(lists.fillna("")).isEmpty()


def test_counts_of_no_cases_have_no_cut_off(spark):
    none = spark.createDataFrame([(None,)], "last_hearing_gap long")
    some = spark.createDataFrame([(3,), (3,), (9,), (None,)], "last_hearing_gap long")
    assert scoring.stale_threshold_from_counts(scoring.gap_counts(none)).first()[0] is None
    assert scoring.changed_gap_counts(scoring.gap_counts(some), some, none).isEmpty()
    assert sorted(scoring.changed_gap_counts(scoring.gap_counts(some), some.where("last_hearing_gap = 9"), some).collect()) == [(3, 4), (9, 1)]


def test_late_records_are_scored_once_and_compared_with_the_backlog(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    folder = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    rows = intake_jobs.late_intake_scoring(spark, tables, output_dir=folder).collect()
    assert sorted(intake_jobs.late_intake_scoring(spark, tables, output_dir=folder).collect()) == sorted(rows)
    merged = {r.case_id: r.last_intake_id for r in intake_jobs.backlog_upsert(spark, tables).where("last_intake_id is not null").collect()}
    late = {r.intake_id: r for r in spark.read.parquet(f"{tables}/late_intake.parquet").collect()}
    sent = {r.intake_id: r.submitted_at for r in read_table(spark, tables, "case_intake").collect()}
    assert Counter(r.intake_id for r in rows) == Counter(i for i, r in late.items() if r.case_id in merged)
    for r in rows:
        assert r.backlog_intake_id == merged[r.case_id]
        assert r.supersedes == ((late[r.intake_id].submitted_at, r.intake_id) > (sent[r.backlog_intake_id], r.backlog_intake_id))
    assert {r.supersedes for r in rows} == {True, False}


def test_stream_goes_on_in_a_new_application(small):
    folder = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    program = (
        "import sys; from docketlens.session import local_session; from docketlens.plans.intake_jobs import case_stream_scoring\n"
        "out = case_stream_scoring(local_session(), sys.argv[1], output_dir=sys.argv[2])\n"
        "print('rows', out.count(), out.select('intake_id').distinct().count(), len(out.inputFiles()))"
    )
    runs = [subprocess.run([sys.executable, "-c", program, small, folder], cwd=ROOT, capture_output=True, text=True, timeout=300)
            for _ in range(2)]
    said = [[x for x in r.stdout.splitlines() if x.startswith("rows")] for r in runs]
    assert said[0] and said[0] == said[1], runs[1].stderr[-2000:]
    rows, distinct = said[0][0].split()[1:3]
    assert rows == distinct != "0"
