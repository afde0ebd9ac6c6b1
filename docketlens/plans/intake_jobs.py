"""Intake jobs: completing new-case records, appending them, upserting them and scoring them.

Every function takes ``(spark, tables_dir)``. New cases are scored against the backlog as it
stands: they share its statute lookup and its stale-hearing cut-off, and never affect each
other.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.text import citations, with_local_summary
from docketlens.operators import intake as intake_ops
from docketlens.operators import queue as queue_ops
from docketlens.operators.ranking import hearing_order
from docketlens.operators.scoring import changed_gap_counts, gap_counts, score_cases, stale_threshold_from_counts
from docketlens.plans.backlog import merged_cases, statute_lookup
from docketlens.policy import DEFAULT_POLICY, ScoringPolicy
from docketlens.schemas import CASE_COLUMN_NAMES
from docketlens.sources.sinks import shared_output_dir, table_versions, write_table_version
from docketlens.sources.tables import read_table


def completed_intake(spark: SparkSession, tables_dir: str, backlog: DataFrame | None = None) -> DataFrame:
    """Intake records completed to full case records, with fresh ids for id-less ones."""
    backlog = merged_cases(spark, tables_dir) if backlog is None else backlog
    return intake_ops.complete_intake(read_table(spark, tables_dir, "case_intake"), backlog)


def candidate_stale_threshold(backlog: DataFrame, quantile: float = DEFAULT_POLICY.stale_quantile) -> DataFrame:
    """The cut-off that gives a single added case the same stale flag as re-scoring the backlog.

    For n backlog gaps, a new case reaches the interpolated quantile of the n + 1 values
    exactly when its gap is at least the ``ceil(q * n)``-th smallest backlog gap, which is the
    backlog's discrete percentile. One value serves every candidate, so candidates never
    affect each other. With no backlog gaps every candidate is stale.
    """
    disc = F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY last_hearing_gap)").cast("double")
    return backlog.agg(F.coalesce(disc, F.lit(float("-inf"))).alias("stale_threshold"))


def score_candidates(candidates: DataFrame, backlog: DataFrame, lookup: DataFrame | None,
                     policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score completed candidate records against the backlog's threshold and the lookup."""
    return score_cases(candidates, lookup, threshold=candidate_stale_threshold(backlog, policy.stale_quantile),
                       policy=policy)


def scored_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    backlog = merged_cases(spark, tables_dir)
    candidates = completed_intake(spark, tables_dir, backlog)
    return score_candidates(candidates, backlog, statute_lookup(spark, tables_dir))


def section_lists(spark: SparkSession, tables_dir: str, candidates: DataFrame) -> DataFrame:
    """The section lists of the core table and of ``candidates``: all that backlog and intake can hold, without merging the facets."""
    return read_table(spark, tables_dir, "core_cases").select("ipc_section").unionByName(candidates.select("ipc_section"))


def combined_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog plus intake records appended as extra cases, scored and ranked together."""
    backlog = merged_cases(spark, tables_dir)
    extra = completed_intake(spark, tables_dir, backlog)
    combined = intake_ops.append_cases(backlog, extra)
    lists = section_lists(spark, tables_dir, extra)
    return hearing_order(score_cases(combined, statute_lookup(spark, tables_dir), section_lists=lists))


# ---- registered jobs -------------------------------------------------------------------

def intake_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial intake records completed to the 30-column case record."""
    return completed_intake(spark, tables_dir).select("intake_id", *CASE_COLUMN_NAMES)


def full_intake_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hints derived for records submitted through the full form."""
    rows = completed_intake(spark, tables_dir).filter(F.col("form") == "full")
    return intake_ops.derive_full_intake(rows).select(
        "intake_id", "overstay_flag", "detention_ratio", "vulnerability_score", "urgency_nlp", "case_type",
        "life_sentence_flag", "summary_nlp", "keywords")


def short_intake_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hints derived for records submitted through the short form."""
    rows = completed_intake(spark, tables_dir).filter(F.col("form") == "short")
    return intake_ops.derive_short_intake(rows).select(
        "intake_id", "number_of_trials", "no_of_adjournments", "gender", "overstay_flag", "detention_ratio",
        "vulnerability_score", "urgency_nlp", "bail_eligibility_nlp")


def appended_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog with intake records appended as tagged extra cases."""
    backlog = merged_cases(spark, tables_dir)
    extra = completed_intake(spark, tables_dir, backlog)
    return intake_ops.append_cases(backlog, extra).select(*CASE_COLUMN_NAMES)


def appended_queue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended cases with their positions in the combined queue."""
    return queue_ops.synthetic_cases(combined_queue(spark, tables_dir)).select(
        "recommended_hearing_order", "case_id", "data_source", "priority_score", "priority_bucket")


def demo_case_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended-case view of the combined queue."""
    return queue_ops.queue_view(queue_ops.synthetic_cases(combined_queue(spark, tables_dir)), "demo")


def new_case_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each intake record scored as if it alone were added to the backlog."""
    return scored_candidates(spark, tables_dir).select(
        "intake_id", "case_id", "priority_score", "priority_bucket", "recommended_track", "flag_reason",
        "stale_case_flag")


def backlog_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge intake records into the backlog and write the result as a new table version."""
    backlog = merged_cases(spark, tables_dir)
    candidates = completed_intake(spark, tables_dir, backlog)
    merged = intake_ops.upsert_backlog(backlog, candidates)
    path = write_table_version(merged, output_dir or shared_output_dir(spark, "case_backlog"))
    return spark.read.parquet(path).select(
        "case_id", "last_intake_id", "data_source", "detention_days", "last_hearing_gap")


def nightly_queue_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How every case moves in the hearing queue when intake is merged into the backlog.

    The new queue is written as the next version of the queue table; a table that does not exist yet
    gets the queue before as its first. A case with several rows counts with its first place.

    Each version has a table of cases per hearing gap beside it, under ``gap_counts``. The stale cut-off of
    the new queue comes from the counts before and the rows that intake replaced or added.
    """
    def queue(cases: DataFrame, counts: DataFrame) -> DataFrame:
        scored = score_cases(cases, statute_lookup(spark, tables_dir), stale_threshold_from_counts(counts), section_lists=lists)
        return hearing_order(scored.select("case_id", "priority_score", "priority_bucket", "detention_ratio_calc", "days_pending"))

    def places(ranked: DataFrame, when: str) -> DataFrame:
        first = F.min(F.struct("recommended_hearing_order", "priority_score", "priority_bucket")).alias("f")
        return ranked.groupBy("case_id").agg(first).select(
            "case_id", F.col("f.recommended_hearing_order").alias(f"order_{when}"), F.col("f.priority_score").alias(f"score_{when}"),
            F.col("f.priority_bucket").alias(f"bucket_{when}"))

    base = output_dir or shared_output_dir(spark, "hearing_queue")
    backlog = merged_cases(spark, tables_dir)
    candidates = completed_intake(spark, tables_dir, backlog)
    lists = section_lists(spark, tables_dir, candidates)
    counts = gap_counts(backlog).checkpoint(eager=True)
    before = queue(backlog, counts)
    if not table_versions(spark, base):
        write_table_version(before, base)
        write_table_version(counts, f"{base}/gap_counts")
    upserted = intake_ops.upsert_backlog(backlog, candidates)
    added = upserted.where("last_intake_id is not null").select("case_id", "last_hearing_gap").checkpoint(eager=True)
    gone = backlog.select("case_id", "last_hearing_gap").join(added, "case_id", "left_semi")
    counts = spark.read.parquet(write_table_version(changed_gap_counts(counts, gone, added), f"{base}/gap_counts"))
    after = spark.read.parquet(write_table_version(queue(upserted, counts), base))
    return places(after, "after").join(places(before, "before"), "case_id", "left").select(
        "case_id", "order_before", "order_after", "score_before", "score_after", "bucket_before", "bucket_after")


def intake_text_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake narratives mined for citations and a summary; found citations set the sections."""
    backlog = merged_cases(spark, tables_dir)
    candidates = completed_intake(spark, tables_dir, backlog)
    sections = citations(F.col("summary"))
    with_text = with_local_summary(candidates, "summary", "case_summary").withColumn(
        "ipc_section", F.when(F.size(sections) > 0, F.array_join(sections, " ")).otherwise(F.col("ipc_section")))
    scored = score_candidates(with_text, backlog, statute_lookup(spark, tables_dir))
    return scored.select(
        "intake_id", "case_id", F.col("ipc_section").alias("ipc_section_used"), "case_summary", "priority_score",
        "priority_bucket", "flag_reason")


def new_case_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake records scored against the backlog, with both classifiers' predictions.

    The classifiers are trained on the backlog only (stratified 80/20 splits, seed 42), as in
    the batch run; candidates never train.
    """
    from docketlens.operators import ml
    from docketlens.plans.model_jobs import labelled_cases, train_forests
    forests = train_forests(labelled_cases(spark, tables_dir))
    candidates = scored_candidates(spark, tables_dir)
    out = ml.predict(forests["urgency"][0], candidates)
    out = ml.predict(forests["track"][0], out)
    return out.select("intake_id", "case_id", "priority_score", "recommended_track", "predicted_urgency",
                      F.col("predicted_case_type").alias("predicted_track"))


def case_stream_scoring(spark: SparkSession, tables_dir: str, source: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Score intake records as a stream against the backlog at job start; return the sink.

    Runs until every available intake file has been processed. Re-running with the same
    output folder resumes from the checkpoint, so nothing is scored twice.
    """
    from docketlens.streaming.intake_stream import read_sink, start_intake_stream
    source = source or f"{tables_dir.rstrip('/')}/case_intake.parquet"
    folder = output_dir or shared_output_dir(spark, f"case_stream/{zlib.crc32(source.encode()):08x}")
    backlog = merged_cases(spark, tables_dir)
    threshold = candidate_stale_threshold(backlog).first()["stale_threshold"]
    query = start_intake_stream(spark, source, f"{folder}/sink", f"{folder}/checkpoint",
                                statute_lookup(spark, tables_dir), threshold)
    query.awaitTermination()
    return read_sink(spark, f"{folder}/sink")


def late_intake_scoring(spark: SparkSession, tables_dir: str, source: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Score records that arrive after their case was updated from intake, as a stream; return the sink.

    ``supersedes`` names the records that are newer than what the backlog holds. The backlog is the one
    that ``backlog_upsert`` makes, as it is at job start.
    """
    from docketlens.streaming.intake_stream import LATE_COLUMNS, read_sink, score_late_batch, start_scoring_stream
    source = source or f"{tables_dir.rstrip('/')}/late_intake.parquet"
    folder = output_dir or shared_output_dir(spark, f"late_stream/{zlib.crc32(source.encode()):08x}")
    backlog = merged_cases(spark, tables_dir)
    candidates = completed_intake(spark, tables_dir, backlog)
    threshold = candidate_stale_threshold(intake_ops.upsert_backlog(backlog, candidates)).checkpoint(eager=True)
    latest = F.max(F.struct("submitted_at", "intake_id")).alias("l")
    merged = candidates.groupBy("case_id").agg(latest).select(
        "case_id", F.col("l.submitted_at").alias("backlog_submitted_at"), F.col("l.intake_id").alias("backlog_intake_id")).checkpoint(eager=True)
    lookup = statute_lookup(spark, tables_dir).checkpoint(eager=True)
    start_scoring_stream(spark, source, f"{folder}/sink", f"{folder}/checkpoint",
                         lambda batch: score_late_batch(batch, merged, lookup, threshold)).awaitTermination()
    return read_sink(spark, f"{folder}/sink", LATE_COLUMNS)
