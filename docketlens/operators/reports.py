"""Backlog reports: grouped counts and rates over scored cases.

All of them are single aggregations with map-side partial aggregation, so a class holding a
large share of the backlog is combined inside each task before the shuffle. Totals needed
for shares come from the grouped result itself (one row), never from a window over the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.operators.scoring import priority_bucket, priority_score, vulnerability_component
from docketlens.policy import DEFAULT_POLICY, FLAG_NONE, ScoringPolicy
from docketlens.schemas import BUCKETS

UNKNOWN_CLASS = "Unknown"

# Dimension presets of the reporting pages.
CLASS_DIMENSIONS = [
    "priority_bucket", "recommended_track", "offense_type", "case_complexity", "legal_status", "trial_status",
    "statutory_bailability", "data_source",
]
STATUS_DIMENSIONS = ["legal_status", "trial_status", "statutory_bailability", "data_source"]


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round by scaling, half to even: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def class_name(c: Column) -> Column:
    """Report class of a stored value: the text as stored, 'Unknown' for NULL or ''."""
    s = c.cast("string")
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN_CLASS)).otherwise(s)


def headline_counts(scored: DataFrame) -> DataFrame:
    """All cases, Critical cases, flagged undertrials and non-finite-sentence cases, in one row."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("priority_bucket") == "Critical").alias("critical_cases"),
        F.count_if(F.col("undertrial_flag") & (F.col("flag_reason") != FLAG_NONE)).alias("flagged_undertrials"),
        F.count_if(F.col("statutory_non_finite_sentence")).alias("non_finite_cases"),
    )


def critical_rates(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per (dimension, class): total cases, Critical cases and the Critical share in percent.

    Several dimensions are stacked into one long table in a single pass: each row is expanded
    into one (dimension, class) pair per dimension and all pairs are aggregated together.
    Unknown dimension names contribute no rows.
    """
    dims = [d for d in dimensions if d in scored.columns]
    if not dims:
        return scored.sparkSession.createDataFrame(
            [], "class_dimension string, class_name string, total_cases bigint, critical_cases bigint, "
                "critical_rate_pct double")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("class_dimension"), class_name(F.col(d)).alias("class_name")) for d in dims
    ]))
    stacked = scored.select(pairs.alias("p"), (F.col("priority_bucket") == "Critical").alias("_crit")).select("p.*", "_crit")
    return (
        stacked.groupBy("class_dimension", "class_name")
        .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if("_crit").alias("critical_cases"))
        .withColumn("critical_rate_pct", round_half_even(
            F.lit(100.0) * F.col("critical_cases") / F.col("total_cases")))
    )


def critical_rate(scored: DataFrame, dimension: str) -> DataFrame:
    """Critical rate per class of one dimension."""
    return critical_rates(scored, [dimension])


def ordered_reports(scored: DataFrame, dimensions: Sequence[str] = CLASS_DIMENSIONS) -> DataFrame:
    """Counts, Critical rate and share of every class, with its place by Critical cases and by size.

    All dimensions are counted in one pass; places are given on the counted classes, of which there are few.
    The four priority buckets are always listed; an empty one has no rate. Ties go by class name.
    """
    buckets = scored.sparkSession.createDataFrame(
        [("priority_bucket", b, 0, 0) for b in BUCKETS if "priority_bucket" in dimensions],
        "class_dimension string, class_name string, total_cases bigint, critical_cases bigint")
    counts = critical_rates(scored, dimensions).drop("critical_rate_pct").unionByName(buckets).groupBy(
        "class_dimension", "class_name").agg(F.sum("total_cases").alias("total_cases"), F.sum("critical_cases").alias("critical_cases"))
    within = Window.partitionBy("class_dimension")
    total, critical, name = F.col("total_cases").desc(), F.col("critical_cases").desc(), F.col("class_name").asc()
    percent = F.lit(100.0) * F.col("critical_cases") / F.nullif(F.col("total_cases"), F.lit(0))
    share = F.lit(100.0) * F.col("total_cases") / F.greatest(F.sum("total_cases").over(within), F.lit(1))
    return counts.withColumns({
        "critical_rate_pct": round_half_even(percent),
        "share_pct": round_half_even(share),
        "critical_position": F.row_number().over(within.orderBy(critical, total, name)).cast("long"),
        "size_position": F.row_number().over(within.orderBy(total, name)).cast("long"),
    })


def weight_sensitivity(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """How scores and buckets shift when one demographic weight of the rules is set to 0.

    One row per scenario and pair of buckets before and after: cases, those whose score changes, and the mean change.
    Every case is scored under all scenarios in the same pass.
    """
    scenarios = {
        "no_age": replace(policy, age_weight=0.0), "no_gender": replace(policy, gender_weight=0.0),
        "no_health": replace(policy, health_weight=0.0), "no_vulnerability": replace(policy, vulnerability_points=0.0),
    }
    scores = F.array(*[F.struct(F.lit(name).alias("scenario"), priority_score(vulnerability_component(p), p).alias("score"))
                       for name, p in scenarios.items()])
    rescored = scored.select("priority_score", F.col("priority_bucket").alias("from_bucket"), F.explode(scores).alias("s"))
    change = F.col("s.score") - F.col("priority_score")
    return rescored.groupBy(
        F.col("s.scenario").alias("scenario"), "from_bucket", priority_bucket(F.col("s.score"), policy).alias("to_bucket"),
    ).agg(F.count(F.lit(1)).alias("cases"), F.count_if(change != 0).alias("changed_cases"), F.avg(change).alias("mean_change"))


def distribution(scored: DataFrame, dimension: str) -> DataFrame:
    """Number and share (percent of all rows) of cases per class of one dimension."""
    if dimension not in scored.columns:
        return scored.sparkSession.createDataFrame([], "class_name string, case_count bigint, share_pct double")
    counts = scored.groupBy(class_name(F.col(dimension)).alias("class_name")).agg(
        F.count(F.lit(1)).alias("case_count"))
    total = counts.agg(F.greatest(F.coalesce(F.sum("case_count"), F.lit(0)), F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "class_name", "case_count",
        round_half_even(F.lit(100.0) * F.col("case_count") / F.col("_total")).alias("share_pct"),
    )


def bucket_counts(scored: DataFrame) -> DataFrame:
    """Cases per priority bucket; all four buckets are listed, empty ones with 0."""
    domain = scored.sparkSession.createDataFrame([(b, i) for i, b in enumerate(BUCKETS)], "priority_bucket string, _ord int")
    counts = scored.groupBy("priority_bucket").agg(F.count(F.lit(1)).alias("case_count"))
    return (
        F.broadcast(domain).join(counts, "priority_bucket", "left")
        .select("priority_bucket", F.coalesce(F.col("case_count"), F.lit(0)).cast("long").alias("case_count"))
    )


def track_counts(scored: DataFrame) -> DataFrame:
    """Cases per recommended track that occurs."""
    return scored.groupBy("recommended_track").agg(F.count(F.lit(1)).alias("case_count"))


def vulnerability_segments(scored: DataFrame, senior_age: int = 60, juvenile_age: int = 18) -> DataFrame:
    """Counts of three overlapping segments: senior or juvenile, female, medical or disability."""
    counts = scored.agg(
        F.count_if((F.col("age") >= senior_age) | (F.col("age") < juvenile_age)).alias("a"),
        F.count_if(F.upper(F.col("gender")) == "F").alias("b"),
        F.count_if(F.col("health_flag") | F.col("disability_flag")).alias("c"),
    )
    return counts.select(F.explode(F.array(
        F.struct(F.lit("Senior/Juvenile").alias("segment"), F.col("a").alias("case_count")),
        F.struct(F.lit("Female").alias("segment"), F.col("b").alias("case_count")),
        F.struct(F.lit("Medical/Disability").alias("segment"), F.col("c").alias("case_count")),
    )).alias("s")).select("s.*")


def bucket_mix(scored: DataFrame, dimension: str) -> DataFrame:
    """Long-form counts by (class of ``dimension``, priority bucket); only observed pairs."""
    return scored.groupBy(class_name(F.col(dimension)).alias("class_name"), F.col("priority_bucket")).agg(
        F.count(F.lit(1)).alias("case_count"))


def status_staleness(scored: DataFrame, dimension: str) -> DataFrame:
    """Mean days since last hearing (NULLs skipped) and mean days pending per status class."""
    return scored.groupBy(class_name(F.col(dimension)).alias("status_class")).agg(
        F.avg("last_hearing_gap").alias("avg_last_hearing_gap"),
        F.avg(F.col("days_pending").cast("double")).alias("avg_days_pending"),
    )


FACET_COLUMNS = ["priority_bucket", "recommended_track", "legal_status", "data_source"]


def facet_values(queue: DataFrame, facets: Sequence[str] = FACET_COLUMNS) -> DataFrame:
    """Distinct non-NULL stored values of each filter column, as (facet, value) rows."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets
    ]))
    return queue.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
