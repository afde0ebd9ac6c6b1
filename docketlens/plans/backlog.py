"""Backlog jobs over a folder of case tables: merge, enrich, score and rank.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; the folder holds
one table per name (``core_cases``, ``detention``, ``temporal``, ``demographics``,
``nlp_features``, ``statutes``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.text import normalize_bool
from docketlens.operators import queue as queue_ops
from docketlens.operators import reports
from docketlens.operators.merge import merge_case_sources
from docketlens.operators.ranking import average_ranks, hearing_order, top_queue
from docketlens.operators.scoring import (
    score_cases, stale_threshold as stale_threshold_of, stale_threshold_approx as stale_threshold_approx_of,
    status_flags, urgency_labels as urgency_labels_of,
)
from docketlens.operators.statutes import (
    build_statute_lookup, case_enrichment, case_sections, normalize_statute_lookup,
    statutory_enrichment as enrichment_of,
)
from docketlens.policy import DEFAULT_POLICY, ScoringPolicy
from docketlens.sources.tables import read_case_sources, read_table


def merged_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column case record of every case present in all five facets."""
    f = read_case_sources(spark, tables_dir)
    return merge_case_sources(f["core_cases"], f["detention"], f["temporal"], f["demographics"], f["nlp_features"])


def statute_lookup(spark: SparkSession, tables_dir: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """The normalised sentence lookup built from the statute master."""
    master = read_table(spark, tables_dir, "statutes")
    return normalize_statute_lookup(build_statute_lookup(master, policy.life_years))


def scored_cases(spark: SparkSession, tables_dir: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merged cases with every scoring-rule column.

    Section lists are enriched from the core table directly into a narrow per-case table that
    joins back on ``case_id``, so the wide case rows are shuffled only by the facet joins.
    """
    f = read_case_sources(spark, tables_dir)
    merged = merge_case_sources(f["core_cases"], f["detention"], f["temporal"], f["demographics"], f["nlp_features"])
    enrichment = case_enrichment(f["core_cases"], statute_lookup(spark, tables_dir, policy))
    return score_cases(merged, None, policy=policy, enrichment=enrichment)


def ranked_cases(spark: SparkSession, tables_dir: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Scored cases numbered in hearing order."""
    return hearing_order(scored_cases(spark, tables_dir, policy))


# ---- registered jobs -------------------------------------------------------------------

def case_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the five raw case facets into the 30-column case record."""
    return merged_cases(spark, tables_dir)


def case_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean status flags of each merged case."""
    return status_flags(merged_cases(spark, tables_dir)).select(
        "case_id", "bailable_flag", "overstay_flag_input", "undertrial_flag", "bail_eligibility_nlp_flag",
        "health_flag", "disability_flag",
    )


def boolean_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of the two yes/no columns with the truth value it is read as and its row count.

    Each table is counted by spelling before the two are put together.
    """
    sources = (("core_cases", "bailable"), ("detention", "overstay_flag"))
    counts = [
        read_table(spark, tables_dir, table).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(column).alias("column_name"), "raw_value", F.coalesce(normalize_bool(F.col("raw_value")), F.lit(False)).alias("value"), "rows")
        for table, column in sources
    ]
    return counts[0].unionByName(counts[1])


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased section tokens of each core case row, with their 1-based position."""
    return case_sections(read_table(spark, tables_dir, "core_cases"))


def statutory_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statutory maximum, non-finite flag and bailability per distinct section list."""
    return enrichment_of(read_table(spark, tables_dir, "core_cases"), statute_lookup(spark, tables_dir))


def stale_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 0.75 quantile of days since the last hearing over the backlog."""
    return stale_threshold_of(merged_cases(spark, tables_dir))


def stale_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-pass approximation of the stale-hearing quantile with 0.1% rank error."""
    return stale_threshold_approx_of(merged_cases(spark, tables_dir))


def case_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence ceiling, ratio, overstay, bailability, vulnerability, severity, pressure and staleness."""
    return scored_cases(spark, tables_dir).select(
        "case_id", "sentence_days_final", "detention_ratio_calc", "overstay_final", "bailable_legal_flag",
        "vulnerability_component", "minor_offense_flag", "offense_severity_index", "detention_ratio_exp_norm",
        "stale_case_flag",
    )


def case_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority score, bucket, recommended track and flag reason of every merged case."""
    return scored_cases(spark, tables_dir).select(
        "case_id", "statutory_max_sentence_days", "statutory_non_finite_sentence", "statutory_bailability",
        "sentence_days_final", "detention_ratio_calc", "overstay_final", "vulnerability_component",
        "offense_severity_index", "detention_ratio_exp_norm", "stale_case_flag", "offense_priority_component",
        "priority_score", "priority_bucket", "recommended_track", "flag_reason",
    )


def urgency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training urgency label and normalised text urgency label of every scored case."""
    return urgency_labels_of(scored_cases(spark, tables_dir)).select(
        "case_id", "priority_score", "urgency_label", "nlp_urgency_label"
    )


def hearing_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored case numbered 1..N in recommended hearing order."""
    keys = scored_cases(spark, tables_dir).select("case_id", "priority_score", "detention_ratio_calc", "days_pending")
    return hearing_order(keys).select("recommended_hearing_order", *keys.columns)


def top_cases(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The first ``k`` cases of the hearing queue with the columns that explain their place."""
    return top_queue(scored_cases(spark, tables_dir), k).select(
        "recommended_hearing_order", "case_id", "priority_score", "priority_bucket", "recommended_track",
        "ipc_section", "offense_type", "detention_ratio_calc", "flag_reason", "medical_notes",
    )


def score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average ranks of the priority score, ties sharing their mean rank."""
    return average_ranks(scored_cases(spark, tables_dir), "priority_score")


def next_case_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next free case id: the largest merged case id plus one, 1 for an empty backlog."""
    return merged_cases(spark, tables_dir).agg(
        F.coalesce(F.max("case_id") + F.lit(1), F.lit(1)).cast("long").alias("next_case_id")
    )


# ---- queue filters and views -------------------------------------------------------------

def flagged_undertrial_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undertrials who overstay or are Critical, with their global hearing positions."""
    return queue_ops.flagged_undertrials(ranked_cases(spark, tables_dir)).select(
        "recommended_hearing_order", "case_id", "priority_score", "priority_bucket", "flag_reason")


def urgent_undertrial_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undertrials in the High or Critical bucket."""
    return queue_ops.urgent_undertrials(scored_cases(spark, tables_dir)).select(
        "case_id", "priority_score", "priority_bucket")


def filtered_queue(spark: SparkSession, tables_dir: str, buckets=("Critical", "High"), tracks=None,
                   statuses=("undertrial",), sources=None) -> DataFrame:
    """The queue filtered by bucket, track, legal status and source lists, with the match count."""
    return queue_ops.filter_queue(ranked_cases(spark, tables_dir), buckets, tracks, statuses, sources).select(
        "recommended_hearing_order", "case_id", "priority_bucket", "recommended_track", "legal_status",
        "matched_count")


def signal_filtered_queue(spark: SparkSession, tables_dir: str, flagged: bool = True, medical: bool = True,
                          non_finite: bool = False) -> DataFrame:
    """Flagged undertrials with a medical or disability signal."""
    return queue_ops.filter_queue_signals(ranked_cases(spark, tables_dir), flagged, medical, non_finite).select(
        "recommended_hearing_order", "case_id", "flag_reason", "priority_score")


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewer's queue view."""
    return queue_ops.queue_view(ranked_cases(spark, tables_dir), "review")


def case_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six readable signal/value rows per ranked case."""
    return queue_ops.explain_cases(ranked_cases(spark, tables_dir))


def complete_scored_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored cases with every model input, the score and the track present."""
    from docketlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
    cols = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "priority_score", "recommended_track"]
    return queue_ops.complete_cases(scored_cases(spark, tables_dir), cols).select(
        "case_id", "priority_score", "recommended_track")


# ---- reports ----------------------------------------------------------------------------

def headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline numbers."""
    return reports.headline_counts(scored_cases(spark, tables_dir))


def critical_rate(spark: SparkSession, tables_dir: str, dimension: str = "offense_type") -> DataFrame:
    """Critical share per class of one dimension."""
    return reports.critical_rate(scored_cases(spark, tables_dir), dimension)


def critical_rates_stacked(spark: SparkSession, tables_dir: str,
                           dimensions=tuple(reports.STATUS_DIMENSIONS)) -> DataFrame:
    """Critical rates of several dimensions in one pass, stacked."""
    return reports.critical_rates(scored_cases(spark, tables_dir), dimensions)


def ordered_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class report in reading order: places by Critical cases and by size."""
    return reports.ordered_reports(scored_cases(spark, tables_dir))


def weight_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of scores and buckets with each demographic weight switched off."""
    return reports.weight_sensitivity(scored_cases(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str, dimension: str = "case_complexity") -> DataFrame:
    """Number and share of cases per class of one dimension."""
    return reports.distribution(scored_cases(spark, tables_dir), dimension)


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per priority bucket, all four listed."""
    return reports.bucket_counts(scored_cases(spark, tables_dir))


def track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per recommended track."""
    return reports.track_counts(scored_cases(spark, tables_dir))


def vulnerability_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the three vulnerability segments."""
    return reports.vulnerability_segments(scored_cases(spark, tables_dir))


def bucket_mix(spark: SparkSession, tables_dir: str, dimension: str = "recommended_track") -> DataFrame:
    """Counts by class and bucket."""
    return reports.bucket_mix(scored_cases(spark, tables_dir), dimension)


def status_staleness(spark: SparkSession, tables_dir: str, dimension: str = "trial_status") -> DataFrame:
    """Average hearing gap and days pending per status class."""
    return reports.status_staleness(scored_cases(spark, tables_dir), dimension)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values offered by the queue filters."""
    return reports.facet_values(scored_cases(spark, tables_dir))
