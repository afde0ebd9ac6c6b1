"""Scoring rules on hand-built rows: published demo cases and one test per edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketlens.operators.merge import conform_case_record
from docketlens.operators.scoring import score_cases, stale_threshold, urgency_labels
from docketlens.operators.statutes import (
    build_statute_lookup, case_sections, normalize_statute_lookup, statutory_enrichment,
)
from docketlens.policy import FLAG_HEALTH, FLAG_OVERSTAY, FLAG_STALE
from docketlens.schemas import CASE_COLUMNS

# Statute master rows: section, punishment type, stated years, bailability.
STATUTES = [
    ("34", "finite", "0", "contextual"), ("120B", "finite", "6", "contextual"),
    ("302", "death", None, "non-bailable"), ("376", "life", None, "non-bailable"),
    ("379", "finite", "3", "bailable"), ("392", "finite", "10", "non-bailable"),
    ("406", "finite", "3", "bailable"), ("409", "life", None, "non-bailable"),
    ("420", "finite", "7", "non-bailable"), ("447", "finite", "0.25", "bailable"),
    ("498", "finite", "2", "non-bailable"),
]


def lookup_of(spark, rows=STATUTES):
    master = spark.createDataFrame(
        [(s, "IPC", "d", p, y, b) for s, p, y, b in rows],
        "section string, law_code string, description string, punishment_type string, "
        "max_sentence_years string, bailability string")
    return normalize_statute_lookup(build_statute_lookup(master))


BASE = dict(
    summary="", ipc_section="", offense_type="theft", bailable="no", legal_status="undertrial",
    case_type="criminal", detention_days=10, expected_sentence_days=100, life_sentence_flag=0,
    overstay_flag="False", detention_ratio=0.1, days_pending=100, last_hearing_gap=10, number_of_trials=1,
    trial_status="active", no_of_adjournments=1, age=30, gender="M", health_flag=0, disability_flag=0,
    vulnerability_score=0.0, summary_nlp="", urgency_nlp="low", bail_eligibility_nlp=0, case_complexity="medium",
    keywords="", synthetic_demo_case=False, data_source="base_dataset", medical_notes="",
)


def cases_of(spark, rows):
    names = [n for n, _ in CASE_COLUMNS]
    records = [tuple({**BASE, "case_id": i + 1, **r}[n] for n in names) for i, r in enumerate(rows)]
    ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in CASE_COLUMNS)
    return conform_case_record(spark.createDataFrame(records, ddl))


def score(spark, rows, threshold=379.0, lookup=True):
    t = spark.createDataFrame([(threshold,)], "stale_threshold double")
    return {r.case_id: r for r in score_cases(cases_of(spark, rows), lookup_of(spark) if lookup else None, t).collect()}


# The six published demo cases: all undertrials with health_flag 1 and vulnerability 1.
GOLDEN = [
    dict(ipc_section="302", offense_type="murder", detention_days=2190, expected_sentence_days=3650,
         detention_ratio=0.60, last_hearing_gap=410, age=68, gender="M", disability_flag=0, case_complexity="high"),
    dict(ipc_section="376", offense_type="rape", detention_days=1620, expected_sentence_days=9125,
         detention_ratio=0.18, last_hearing_gap=300, age=61, gender="F", disability_flag=1, case_complexity="high"),
    dict(ipc_section="409", offense_type="criminal breach of trust", detention_days=3020,
         expected_sentence_days=9125, detention_ratio=0.33, last_hearing_gap=520, age=72, gender="M",
         disability_flag=1, case_complexity="medium"),
    dict(ipc_section="379", offense_type="theft", detention_days=1400, expected_sentence_days=1095,
         detention_ratio=1.28, last_hearing_gap=245, age=29, gender="F", disability_flag=0, case_complexity="low",
         bailable="yes", overstay_flag="True", bail_eligibility_nlp=1, case_type="fast-track"),
    dict(ipc_section="447", offense_type="trespass", detention_days=120, expected_sentence_days=91,
         detention_ratio=1.32, last_hearing_gap=210, age=17, gender="M", disability_flag=0, case_complexity="low",
         bailable="yes", overstay_flag="True", bail_eligibility_nlp=1, case_type="fast-track"),
    dict(ipc_section="302 34", offense_type="murder", detention_days=980, expected_sentence_days=3650,
         detention_ratio=0.27, last_hearing_gap=360, age=45, gender="M", disability_flag=0, case_complexity="high"),
]
EXPECTED = [
    (None, None, 0.043075, 0.40, 20.08, "Low", "Regular-Criminal", FLAG_STALE),
    (9125.0, None, 0.010333, 0.40, 16.26, "Low", "Regular-Criminal", FLAG_HEALTH),
    (9125.0, None, 0.020485, 0.48, 20.71, "Low", "Regular-Criminal", FLAG_STALE),
    (1095.0, 1095.0, 0.135778, 0.96, 95.00, "Critical", "Critical-Review", FLAG_OVERSTAY),
    (91.0, 91.0, 0.143485, 0.96, 95.00, "Critical", "Critical-Review", FLAG_OVERSTAY),
    (0.0, None, 0.016241, 0.40, 16.41, "Low", "Regular-Criminal", FLAG_HEALTH),
]


def test_published_demo_cases(spark):
    rows = [{**g, "health_flag": 1, "vulnerability_score": 1.0} for g in GOLDEN]
    out = score(spark, rows)
    for i, (stat, final, norm, offense, s, bucket, track, reason) in enumerate(EXPECTED, start=1):
        r = out[i]
        assert r.statutory_max_sentence_days == stat
        assert r.sentence_days_final == final
        assert r.detention_ratio_exp_norm == pytest.approx(norm, abs=1e-6)
        assert r.offense_priority_component == pytest.approx(offense, abs=1e-9)
        assert r.priority_score == s
        assert (r.priority_bucket, r.recommended_track, r.flag_reason) == (bucket, track, reason)


def test_boolean_spellings(spark):
    out = score(spark, [dict(bailable=v) for v in (" YES ", "1", "y", "1.0", None, "\ttrue\t", "No")])
    assert [out[i].bailable_flag for i in range(1, 8)] == [True, True, False, False, False, True, False]


def test_half_year_rounds_half_to_even(spark):
    lk = lookup_of(spark, [("1", "finite", "0.5", "bailable")]).first()
    assert lk.max_sentence_days == 182.0


def test_section_tokens(spark):
    df = spark.createDataFrame([(1, "120b, 406"), (2, "120-B"), (3, ""), (4, None), (5, "447+392")],
                               "case_id long, ipc_section string")
    got = {}
    for r in case_sections(df).collect():
        got.setdefault(r.case_id, []).append(r.token)
    assert got == {1: ["120B", "406"], 2: ["120", "B"], 5: ["447", "392"]}


def test_enrichment_of_lists(spark):
    lists = spark.createDataFrame([("447+392",), ("999",), ("498A",), (None,)], "ipc_section string")
    got = {r.ipc_section: r for r in statutory_enrichment(lists, lookup_of(spark)).collect()}
    assert (got["447+392"].statutory_max_sentence_days, got["447+392"].statutory_non_finite_sentence,
            got["447+392"].statutory_bailability) == (3650.0, False, "non-bailable")
    assert (got["999"].statutory_max_sentence_days, got["999"].statutory_bailability) == (None, "contextual")
    assert got["498A"].statutory_max_sentence_days is None
    assert "" in got


def test_section_34_makes_any_detention_an_overstay(spark):
    r = score(spark, [dict(ipc_section="34", detention_days=1, detention_ratio=0.5)])[1]
    assert r.detention_ratio_calc == 0.5 and r.overstay_final


def test_non_finite_clears_computed_overstay_only(spark):
    r = score(spark, [dict(ipc_section="302", overstay_flag="true", detention_days=99999)])[1]
    assert r.computed_overstay is False and r.overstay_final is True


def test_vulnerability_component(spark):
    assert score(spark, [dict(age=41, gender="F")])[1].vulnerability_component == pytest.approx(0.3)


def test_bucket_and_label_edges(spark):
    df = spark.createDataFrame([(s, "x") for s in (40.0, 65.0, 85.0, 85.01, 64.99)],
                               "priority_score double, urgency_nlp string")
    got = [(r.priority_score, r.urgency_label) for r in urgency_labels(df).collect()]
    assert dict(got) == {40.0: "Low", 65.0: "Medium", 85.0: "High", 85.01: "High", 64.99: "Low"}
    out = score(spark, [dict()])
    assert out[1].priority_bucket in ("Low", "Medium", "High", "Critical")


def test_stale_threshold_interpolates(spark):
    df = spark.createDataFrame([(g,) for g in (1, 2, 3, 10)] + [(None,)], "last_hearing_gap long")
    assert stale_threshold(df).first()[0] == 4.75


def test_missing_flag_is_an_error(spark):
    with pytest.raises(Exception):
        score(spark, [dict(health_flag=None)])
    assert score(spark, [dict()], lookup=False)[1].statutory_bailability == "contextual"


def test_scores_stay_in_range_and_overstaying_undertrials_reach_95(spark):
    rows = [dict(detention_days=d, expected_sentence_days=e, legal_status=s)
            for d in (1, 500, 5000) for e in (0, 100, 1000) for s in ("undertrial", "bail")]
    out = score(spark, rows).values()
    assert all(0 <= r.priority_score <= 100 for r in out)
    assert all(r.priority_score >= 95 for r in out if r.undertrial_flag and r.overstay_final)
