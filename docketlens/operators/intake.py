"""New-case intake: completing partial records, form derivations, appending and upserting.

Intake records arrive with any subset of the case fields. They are completed to the full
case record with documented defaults, and new cases without an id get one that continues
the backlog's numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.operators.ranking import global_positions
from docketlens.schemas import CASE_COLUMNS

# Defaults for fields an intake record leaves NULL or lacks.
INTAKE_DEFAULTS: dict[str, object] = {
    "summary": "", "ipc_section": "", "offense_type": "", "summary_nlp": "", "keywords": "", "medical_notes": "",
    "detention_days": 0, "expected_sentence_days": 0, "life_sentence_flag": 0, "detention_ratio": 0.0,
    "days_pending": 0, "last_hearing_gap": 0, "number_of_trials": 0, "no_of_adjournments": 0,
    "health_flag": 0, "disability_flag": 0, "vulnerability_score": 0.0, "bail_eligibility_nlp": 0,
    "overstay_flag": "false", "synthetic_demo_case": False,
    "bailable": "no", "legal_status": "undertrial", "case_type": "criminal", "trial_status": "active",
    "age": 30, "gender": "M", "urgency_nlp": "medium", "case_complexity": "medium",
    "data_source": "manual_prediction",
}

# Tag the full form stores in ``keywords``.
FULL_FORM_KEYWORDS = "manual_intake"


def next_case_id(backlog: DataFrame) -> DataFrame:
    """One row: the largest backlog case id plus one (1 for an empty backlog)."""
    return backlog.agg(F.coalesce(F.max("case_id") + F.lit(1), F.lit(1)).cast("long").alias("next_case_id"))


def distinct_intake(intake: DataFrame) -> DataFrame:
    """One row per ``intake_id``; repeated deliveries of a record are identical copies."""
    return intake.dropDuplicates(["intake_id"])


def fill_intake(records: DataFrame, defaults: dict[str, object] = INTAKE_DEFAULTS) -> DataFrame:
    """Complete each record to ``intake_id`` plus the case record; ``case_id`` is left as supplied."""
    cols: list[Column] = [F.col("intake_id")]
    for name, dtype in CASE_COLUMNS:
        if name == "case_id":
            cols.append(F.col("case_id").cast("long").alias("case_id"))
            continue
        default = F.lit(defaults[name]).cast(dtype)
        supplied = F.col(name).cast(dtype) if name in records.columns else None
        cols.append((default if supplied is None else F.coalesce(supplied, default)).alias(name))
    extra = [c for c in ("form", "submitted_at") if c in records.columns]
    return records.select(*cols, *extra)


def complete_intake(intake: DataFrame, backlog: DataFrame, defaults: dict[str, object] = INTAKE_DEFAULTS) -> DataFrame:
    """Complete intake records to ``intake_id`` plus the 30-column case record.

    Supplied non-NULL values win. A missing ``case_id`` becomes the backlog's next id plus the
    0-based rank of the record's ``intake_id`` among id-less records. That next id is one number, kept
    at once, so that later reads of the completed records don't merge the backlog again.
    """
    completed = fill_intake(distinct_intake(intake), defaults)
    missing = completed.filter(F.col("case_id").isNull())
    numbered = global_positions(missing, [F.col("intake_id").asc()], "_rank")
    next_id = next_case_id(backlog).checkpoint(eager=True)
    assigned = numbered.crossJoin(F.broadcast(next_id)).withColumn(
        "case_id", F.col("next_case_id") + F.col("_rank") - F.lit(1)
    ).drop("_rank", "next_case_id")
    return completed.filter(F.col("case_id").isNotNull()).unionByName(assigned)


def _overstay_and_ratio(d: Column, e: Column) -> dict[str, Column]:
    return {
        "overstay_flag": F.when(e > 0, F.when(d > e, F.lit("true")).otherwise(F.lit("false"))).otherwise(F.lit("false")),
        "detention_ratio": F.when(e > 0, d.cast("double") / e.cast("double")).otherwise(F.lit(0.0)),
    }


def derive_full_intake(completed: DataFrame) -> DataFrame:
    """Hints the full intake form derives: overstay, ratio, vulnerability, urgency, type, keywords."""
    d, e = F.col("detention_days"), F.col("expected_sentence_days")
    vulnerable = (F.col("health_flag") == 1) | (F.col("disability_flag") == 1) | (F.col("age") >= 60) \
        | (F.col("age") < 18) | (F.col("gender") == "F")
    return completed.withColumns({
        **_overstay_and_ratio(d, e),
        "vulnerability_score": F.when(F.coalesce(vulnerable, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)),
        "urgency_nlp": F.when(F.coalesce((F.col("health_flag") == 1) | (d > e), F.lit(False)), F.lit("high"))
        .otherwise(F.lit("medium")),
        "case_type": F.lit("criminal"),
        "life_sentence_flag": F.lit(0).cast("long"),
        "summary_nlp": F.col("summary"),
        "keywords": F.lit(FULL_FORM_KEYWORDS),
    })


def derive_short_intake(completed: DataFrame) -> DataFrame:
    """Hints the short form derives; it fixes trials, adjournments and gender."""
    d, e = F.col("detention_days"), F.col("expected_sentence_days")
    vulnerable = (F.col("health_flag") == 1) | (F.col("disability_flag") == 1) | (F.col("age") >= 60) \
        | (F.col("age") < 18)
    return completed.withColumns({
        "number_of_trials": F.lit(4).cast("long"),
        "no_of_adjournments": F.lit(5).cast("long"),
        "gender": F.lit("M"),
        **_overstay_and_ratio(d, e),
        "vulnerability_score": F.when(F.coalesce(vulnerable, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)),
        "urgency_nlp": F.when(F.coalesce(F.col("health_flag") == 1, F.lit(False)), F.lit("high"))
        .otherwise(F.lit("medium")),
        "bail_eligibility_nlp": F.when(F.col("bailable") == "yes", F.lit(1)).otherwise(F.lit(0)).cast("long"),
    })


def append_cases(backlog: DataFrame, extra: DataFrame, source: str = "synthetic_demo") -> DataFrame:
    """UNION ALL of ``extra`` onto the backlog's case record, by column name.

    Extra rows are tagged with ``source`` and ``synthetic_demo_case`` true. Columns ``extra``
    lacks default to false, 0 or '' by type; columns the backlog lacks are dropped.
    """
    typed_default = {"string": F.lit(""), "boolean": F.lit(False)}
    cols = []
    for name, dtype in CASE_COLUMNS:
        if name == "data_source":
            cols.append(F.lit(source).alias(name))
        elif name == "synthetic_demo_case":
            cols.append(F.lit(True).alias(name))
        elif name in extra.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(typed_default.get(dtype.simpleString(), F.lit(0)).cast(dtype).alias(name))
    return backlog.unionByName(extra.select(*cols))


def upsert_backlog(backlog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge completed intake records into the backlog, keyed by ``case_id``.

    For each case id carried by a candidate, the latest candidate (greatest ``submitted_at``,
    then greatest ``intake_id``) replaces every backlog row of that case with one row; other
    backlog rows stay. ``last_intake_id`` names the winning record, NULL for untouched rows.
    ``max_by`` keeps the winner selection a partial aggregation, so a case with very many
    candidates is reduced inside each task before the shuffle.
    """
    names = [n for n, _ in CASE_COLUMNS]
    winners = (
        candidates.groupBy("case_id")
        .agg(F.max_by(F.struct(*[F.col(n) for n in names if n != "case_id"], F.col("intake_id")),
                      F.struct(F.col("submitted_at"), F.col("intake_id"))).alias("w"))
        .select("case_id", "w.*")
        .withColumnRenamed("intake_id", "last_intake_id")
    )
    kept = backlog.join(winners.select("case_id"), "case_id", "left_anti").withColumn(
        "last_intake_id", F.lit(None).cast("long"))
    return kept.unionByName(winners.select(*names, "last_intake_id"))
