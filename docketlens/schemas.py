"""Declared schemas of the case tables and the column sets derived from them.

Every reader binds columns by name against these declarations, so a file whose
columns come in another order, or carry extra columns, still lands in the same
typed layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CORE_CASES = _struct(
    ("case_id", L), ("summary", S), ("ipc_section", S), ("offense_type", S),
    ("bailable", S), ("legal_status", S), ("case_type", S),
)
DETENTION = _struct(
    ("case_id", L), ("detention_days", L), ("expected_sentence_days", L),
    ("life_sentence_flag", L), ("overstay_flag", S), ("detention_ratio", D),
)
TEMPORAL = _struct(
    ("case_id", L), ("days_pending", L), ("last_hearing_gap", L), ("number_of_trials", L),
    ("trial_status", S), ("no_of_adjournments", L),
)
DEMOGRAPHICS = _struct(
    ("case_id", L), ("age", L), ("gender", S), ("health_flag", L), ("disability_flag", L),
    ("vulnerability_score", D),
)
NLP_FEATURES = _struct(
    ("case_id", L), ("summary", S), ("urgency_nlp", S), ("bail_eligibility_nlp", L),
    ("case_complexity", S), ("keywords", S),
)

# The five case facets in join order.
FACETS: dict[str, T.StructType] = {
    "core_cases": CORE_CASES,
    "detention": DETENTION,
    "temporal": TEMPORAL,
    "demographics": DEMOGRAPHICS,
    "nlp_features": NLP_FEATURES,
}

# Columns whose NULL makes a facet row unusable for scoring.
QUARANTINE_COLUMNS: dict[str, tuple[str, ...]] = {
    "core_cases": (),
    "detention": (),
    "temporal": (),
    "demographics": ("health_flag", "disability_flag", "vulnerability_score"),
    "nlp_features": ("bail_eligibility_nlp",),
}

STATUTES = _struct(
    ("section", S), ("law_code", S), ("description", S), ("punishment_type", S),
    ("max_sentence_years", S), ("bailability", S),
)

MODEL_RESPONSES = _struct(
    ("response_id", L), ("case_id", L), ("endpoint", S), ("received_at", TS), ("body", S),
)

CASE_INTAKE = _struct(
    ("intake_id", L), ("submitted_at", TS), ("form", S), ("case_id", L),
    ("summary", S), ("ipc_section", S), ("offense_type", S), ("bailable", S),
    ("legal_status", S), ("case_type", S), ("detention_days", L), ("expected_sentence_days", L),
    ("days_pending", L), ("last_hearing_gap", L), ("number_of_trials", L), ("no_of_adjournments", L),
    ("trial_status", S), ("age", L), ("gender", S), ("health_flag", L), ("disability_flag", L),
    ("vulnerability_score", D), ("urgency_nlp", S), ("bail_eligibility_nlp", L),
    ("case_complexity", S), ("medical_notes", S),
)

JUDICIAL_REVIEWS = _struct(
    ("review_id", L), ("case_id", L), ("reviewer_code", S), ("review_score", D), ("reviewed_at", TS),
)

TABLES: dict[str, T.StructType] = {
    **FACETS,
    "statutes": STATUTES,
    "model_responses": MODEL_RESPONSES,
    "case_intake": CASE_INTAKE,
    "judicial_reviews": JUDICIAL_REVIEWS,
}

# The merged case record: the 27 facet columns (the NLP summary renamed), then provenance.
CASE_COLUMNS: list[tuple[str, T.DataType]] = (
    [(f.name, f.dataType) for f in CORE_CASES.fields]
    + [(f.name, f.dataType) for f in DETENTION.fields[1:]]
    + [(f.name, f.dataType) for f in TEMPORAL.fields[1:]]
    + [(f.name, f.dataType) for f in DEMOGRAPHICS.fields[1:]]
    + [("summary_nlp", S)]
    + [(f.name, f.dataType) for f in NLP_FEATURES.fields[2:]]
    + [("synthetic_demo_case", B), ("data_source", S), ("medical_notes", S)]
)
CASE_COLUMN_NAMES: list[str] = [n for n, _ in CASE_COLUMNS]
CASE_SCHEMA = _struct(*CASE_COLUMNS)

# Text columns of the merged record whose NULL reads as ''. urgency_nlp keeps NULL, so an
# absent label stays distinguishable from an empty one.
TEXT_COLUMNS: list[str] = [n for n, t in CASE_COLUMNS if t == S and n != "urgency_nlp"]

# Classifier inputs.
NUMERIC_FEATURES = [
    "detention_days", "sentence_days_final", "detention_ratio_calc", "days_pending",
    "last_hearing_gap", "number_of_trials", "no_of_adjournments", "age", "vulnerability_component",
]
CATEGORICAL_FEATURES = ["offense_type", "legal_status", "trial_status", "case_complexity", "bailable", "ipc_section"]

# Clustering inputs.
CLUSTER_FEATURES = [
    "priority_score", "detention_ratio_exp_norm", "days_pending", "last_hearing_gap",
    "vulnerability_component", "offense_severity_index",
]

BUCKETS = ["Low", "Medium", "High", "Critical"]
URGENCY_CLASSES = ["High", "Medium", "Low"]
TRACKS = ["Critical-Review", "Bail-Eligible", "Fast-Track", "Civil", "Regular-Criminal"]
