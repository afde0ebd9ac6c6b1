"""The triage scoring rules: status flags, risk factors, priority score, bucket, track, reason.

Everything here is a projection over the case record except the stale-hearing threshold,
which is one exact quantile over the whole backlog, attached to every row by a one-row
broadcast join. Arithmetic keeps the published order of operations so that doubles round
the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.functions.text import normalize_bool
from docketlens.operators.statutes import attach_case_enrichment, attach_statutory_enrichment
from docketlens.policy import (
    DEFAULT_POLICY, FLAG_HEALTH, FLAG_NONE, FLAG_OVERSTAY, FLAG_STALE, ScoringPolicy,
)

STATUS_FLAG_COLUMNS = [
    "bailable_flag", "overstay_flag_input", "undertrial_flag", "bail_eligibility_nlp_flag",
    "health_flag", "disability_flag",
]
STATUTORY_COLUMNS = ["statutory_max_sentence_days", "statutory_non_finite_sentence", "statutory_bailability"]
RISK_COLUMNS = [
    "sentence_days_final", "detention_ratio_calc", "computed_overstay", "overstay_final",
    "bailable_legal_flag", "age_vulnerable", "gender_vulnerable", "health_vulnerable",
    "vulnerability_component", "minor_offense_flag", "severe_offense_flag", "offense_severity_index",
    "detention_ratio_capped", "detention_ratio_exp_norm", "stale_case_flag",
]
SCORE_COLUMNS = ["offense_priority_component", "priority_score", "priority_bucket", "recommended_track", "flag_reason"]


def _required_flag(name: str) -> Column:
    """A 0/1 flag that must be present: true for 1, false otherwise, an error when NULL."""
    c = F.col(name)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{name} is NULL; the case cannot be scored"))).otherwise(c == 1)


def status_flags(cases: DataFrame) -> DataFrame:
    """Boolean status flags; ``health_flag`` and ``disability_flag`` become booleans in place."""
    return cases.withColumns({
        "bailable_flag": normalize_bool(F.col("bailable")),
        "overstay_flag_input": normalize_bool(F.col("overstay_flag")),
        "undertrial_flag": F.coalesce(F.lower(F.col("legal_status")) == "undertrial", F.lit(False)),
        "bail_eligibility_nlp_flag": _required_flag("bail_eligibility_nlp"),
        "health_flag": _required_flag("health_flag"),
        "disability_flag": _required_flag("disability_flag"),
    })


def stale_threshold(cases: DataFrame, quantile: float = DEFAULT_POLICY.stale_quantile) -> DataFrame:
    """One row: the exact, linearly interpolated quantile of ``last_hearing_gap`` (NULLs skipped).

    ``percentile`` keeps one counter per distinct value, and day counts have few distinct
    values, so the partial aggregates stay small however many cases there are.
    """
    return cases.agg(F.percentile(F.col("last_hearing_gap"), quantile).cast("double").alias("stale_threshold"))


def gap_counts(cases: DataFrame) -> DataFrame:
    """``cases`` per ``last_hearing_gap``, NULLs left out: a small table that can be kept and brought up to date."""
    return cases.where(F.col("last_hearing_gap").isNotNull()).groupBy("last_hearing_gap").agg(F.count(F.lit(1)).alias("cases"))


def changed_gap_counts(counts: DataFrame, gone: DataFrame, added: DataFrame) -> DataFrame:
    """``gap_counts`` once the case rows ``gone`` have left and ``added`` have come in; no other row is read."""
    left = gap_counts(gone).withColumn("cases", -F.col("cases"))
    merged = counts.unionByName(gap_counts(added)).unionByName(left).groupBy("last_hearing_gap").agg(F.sum("cases").alias("cases"))
    return merged.where("cases > 0")


def stale_threshold_from_counts(counts: DataFrame, quantile: float = DEFAULT_POLICY.stale_quantile) -> DataFrame:
    """``stale_threshold`` of the cases that ``counts`` stands for, the same value."""
    return counts.agg(F.percentile(F.col("last_hearing_gap"), quantile, F.col("cases")).cast("double").alias("stale_threshold"))


def stale_threshold_approx(cases: DataFrame, quantile: float = DEFAULT_POLICY.stale_quantile,
                           relative_error: float = 0.001) -> DataFrame:
    """One-pass approximate quantile of ``last_hearing_gap`` with bounded rank error.

    The value returned is one that occurs in the data; its rank is within
    ``relative_error * n`` of the requested rank.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    return cases.agg(
        F.percentile_approx(F.col("last_hearing_gap"), quantile, accuracy).cast("double")
        .alias("stale_threshold_approx")
    )


def _b(c: Column) -> Column:
    return c.cast("double")


def vulnerability_component(policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Weighted sum of the age, gender and health signals, but at least the supplied vulnerability score."""
    supplied = F.col("vulnerability_score")
    return F.greatest(
        F.lit(policy.age_weight) * _b(F.col("age_vulnerable"))
        + F.lit(policy.gender_weight) * _b(F.col("gender_vulnerable"))
        + F.lit(policy.health_weight) * _b(F.col("health_vulnerable")),
        F.when(supplied.isNull(), F.raise_error(F.lit("vulnerability_score is NULL"))).otherwise(supplied),
    )


def priority_score(vulnerability: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """The 0-100 score, rounded to two places, from the risk factors and a vulnerability component."""
    raw = (
        F.lit(policy.overstay_points) * _b(F.col("overstay_final"))
        + F.lit(policy.pressure_points) * F.col("detention_ratio_exp_norm")
        + F.lit(policy.offense_points) * F.col("offense_priority_component")
        + F.lit(policy.vulnerability_points) * vulnerability
        + F.lit(policy.stale_points) * _b(F.col("stale_case_flag"))
    )
    floored = F.when(F.col("undertrial_flag") & F.col("overstay_final"),
                     F.greatest(raw, F.lit(policy.overstay_undertrial_floor))).otherwise(raw)
    return F.rint(F.least(F.greatest(floored, F.lit(0.0)), F.lit(100.0)) * F.lit(100.0)) / F.lit(100.0)


def priority_bucket(score: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Low, Medium, High or Critical by the upper edges of the policy."""
    return F.when(score <= policy.low_max, "Low").when(score <= policy.medium_max, "Medium") \
        .when(score <= policy.high_max, "High").otherwise("Critical")


def risk_factors(cases: DataFrame, threshold: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sentence ceiling, detention ratio, overstay, bailability, vulnerability, severity, pressure, staleness.

    Needs the status flags and statutory columns; ``threshold`` is the stale-hearing cut-off.
    """
    p = policy
    offense = F.lower(F.col("offense_type"))
    final = F.when(F.col("statutory_non_finite_sentence"), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("statutory_max_sentence_days"), F.col("expected_sentence_days").cast("double"))
    )
    ratio = F.coalesce(
        F.try_divide(F.col("detention_days").cast("double"), F.nullif(F.col("sentence_days_final"), F.lit(0.0))),
        F.col("detention_ratio"),
        F.lit(0.0),
    )
    capped = F.least(F.greatest(F.col("detention_ratio_calc"), F.lit(0.0)), F.lit(p.ratio_cap))
    return (
        cases.withColumn("sentence_days_final", final)
        .withColumn("detention_ratio_calc", ratio)
        .withColumns({
            "computed_overstay": F.coalesce(F.col("detention_days") > F.col("sentence_days_final"), F.lit(False)),
            "bailable_legal_flag": F.when(F.col("statutory_bailability") == "bailable", F.lit(True))
            .when(F.col("statutory_bailability") == "non-bailable", F.lit(False))
            .otherwise(F.col("bailable_flag")),
            "age_vulnerable": F.coalesce(
                (F.col("age") >= p.senior_age) | (F.col("age") < p.juvenile_age), F.lit(False)),
            "gender_vulnerable": F.coalesce(F.upper(F.col("gender")) == "F", F.lit(False)),
            "health_vulnerable": F.col("health_flag") | F.col("disability_flag"),
            "minor_offense_flag": F.coalesce(offense.isin(*p.minor_offenses), F.lit(False)),
            "severe_offense_flag": F.coalesce(offense.isin(*p.severe_offenses), F.lit(False)),
            "detention_ratio_capped": capped,
        })
        .withColumns({
            "overstay_final": F.col("computed_overstay") | F.col("overstay_flag_input"),
            "vulnerability_component": vulnerability_component(p),
            "offense_severity_index": F.when(F.col("severe_offense_flag"), F.lit(p.severe_index))
            .when(F.col("minor_offense_flag"), F.lit(p.minor_index)).otherwise(F.lit(p.other_index)),
            "detention_ratio_exp_norm": (F.exp(F.col("detention_ratio_capped")) - F.lit(1.0))
            / (F.exp(F.lit(p.ratio_cap)) - F.lit(1.0)),
            "stale_case_flag": F.coalesce(F.col("last_hearing_gap") >= threshold, F.lit(False)),
        })
    )


def priority(cases: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Offense priority, the 0-100 priority score, bucket, recommended track and flag reason."""
    p = policy
    undertrial = F.col("undertrial_flag")
    bail_ok = F.col("bailable_legal_flag") | F.col("bail_eligibility_nlp_flag")
    offense_priority = (
        F.lit(p.undertrial_weight) * _b(undertrial)
        + F.lit(p.bail_weight) * _b(bail_ok)
        + F.lit(p.minor_weight) * _b(F.col("minor_offense_flag"))
        + F.lit(p.severity_weight) * (F.lit(1.0) - F.col("offense_severity_index"))
    )
    return (
        cases.withColumn("offense_priority_component", F.least(F.greatest(offense_priority, F.lit(0.0)), F.lit(1.0)))
        .withColumn("priority_score", priority_score(F.col("vulnerability_component"), p))
        .withColumns({
            "priority_bucket": priority_bucket(F.col("priority_score"), p),
            "recommended_track": F.when(undertrial & F.col("overstay_final"), "Critical-Review")
            .when(undertrial & bail_ok, "Bail-Eligible")
            .when(F.col("minor_offense_flag") & (F.lower(F.col("case_complexity")) == "low"), "Fast-Track")
            .when(F.lower(F.col("case_type")) == "civil", "Civil")
            .otherwise("Regular-Criminal"),
            "flag_reason": F.when(undertrial & F.col("overstay_final"), FLAG_OVERSTAY)
            .when(undertrial & F.col("stale_case_flag"), FLAG_STALE)
            .when(undertrial & F.col("health_vulnerable"), FLAG_HEALTH)
            .otherwise(FLAG_NONE),
        })
    )


def score_cases(cases: DataFrame, lookup: DataFrame | None, threshold: DataFrame | None = None,
                policy: ScoringPolicy = DEFAULT_POLICY, section_lists: DataFrame | None = None,
                enrichment: DataFrame | None = None) -> DataFrame:
    """Apply every scoring rule to merged cases.

    ``threshold`` is a one-row frame with ``stale_threshold``; by default it is computed from
    ``cases`` themselves. ``section_lists`` is any frame whose ``ipc_section`` values cover the
    cases' (for example the raw core table, which avoids re-running the facet joins); by
    default the cases' own lists. ``enrichment`` (from ``case_enrichment``) instead attaches
    precomputed per-case statutory columns by case key. Output: the case columns, then status
    flags, statutory columns, risk factors and score columns.
    """
    base_cols = cases.columns
    if threshold is None:
        threshold = stale_threshold(cases, policy.stale_quantile)
    flagged = status_flags(cases)
    if enrichment is not None:
        enriched = attach_case_enrichment(flagged, enrichment)
    else:
        enriched = attach_statutory_enrichment(flagged, lookup, section_lists)
    with_t = enriched.crossJoin(F.broadcast(threshold.select(F.col("stale_threshold").alias("_stale_t"))))
    scored = priority(risk_factors(with_t, F.col("_stale_t"), policy), policy)
    extra = [c for c in STATUS_FLAG_COLUMNS if c not in ("health_flag", "disability_flag")]
    return scored.select(*base_cols, *extra, *STATUTORY_COLUMNS, *RISK_COLUMNS, *SCORE_COLUMNS)


def urgency_label(score: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """High, Medium or Low by the lower limits of the policy."""
    return F.when(score >= policy.urgency_high_min, "High").when(score >= policy.urgency_medium_min, "Medium").otherwise("Low")


def urgency_labels(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Training target ``urgency_label`` from the score and ``nlp_urgency_label`` from the text label."""
    nlp = F.lower(F.col("urgency_nlp"))
    return scored.withColumns({
        "urgency_label": urgency_label(F.col("priority_score"), policy),
        "nlp_urgency_label": F.when(nlp == "low", "Low").when(nlp == "high", "High").otherwise("Medium"),
    })
