"""Data-quality jobs over a folder of case tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import data_quality as quality
from docketlens.operators.merge import normalize_text_columns
from docketlens.operators.ranking import hearing_order, require_checkpoint_dir
from docketlens.operators.scoring import score_cases, stale_threshold
from docketlens.operators.statutes import case_enrichment
from docketlens.operators.text import enrich_case_text
from docketlens.plans.backlog import merged_cases, statute_lookup
from docketlens.schemas import CASE_COLUMN_NAMES, CASE_SCHEMA
from docketlens.sources.sinks import shared_output_dir, write_parquet
from docketlens.sources.tables import read_case_sources, read_table

QUEUE_COLUMNS = ["case_id", "priority_score", "priority_bucket", "detention_ratio_calc", "days_pending"]


def clean_backlog_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the facets into one trusted record per case and rank the clean cases; the others are set aside.

    Written are ``clean_cases`` (the case records) and ``set_aside/<facet>`` (rows of incomplete and
    conflicting cases, with the reason). Every case is returned with what its facets lack or contradict.
    """
    out = output_dir or shared_output_dir(spark, "clean_backlog")
    facets = {name: quality.clean_facet(df) for name, df in read_case_sources(spark, tables_dir).items()}
    reconciled = require_checkpoint_dir(quality.reconcile_facets(facets)).checkpoint(eager=True)
    write_parquet(quality.clean_cases(reconciled), f"{out}/clean_cases")
    for name, rows in quality.rows_set_aside(facets, reconciled).items():
        write_parquet(rows, f"{out}/set_aside/{name}")

    clean = normalize_text_columns(spark.read.parquet(f"{out}/clean_cases"))
    scored = score_cases(clean, None, enrichment=case_enrichment(clean, statute_lookup(spark, tables_dir)))
    queue = hearing_order(scored.select(*QUEUE_COLUMNS))
    cases = reconciled.select(
        "case_id", F.size("missing").alias("missing_facets"), F.size("conflicting").alias("conflicting_facets"),
        F.when(quality.is_clean(), F.col("core_cases.legal_status")).alias("legal_status"))
    return cases.join(queue, "case_id", "left").select(
        *cases.columns, "priority_score", "priority_bucket", "recommended_hearing_order")


def detention_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, outlying and contradictory detention values, which would distort scores unnoticed."""
    return quality.detention_alerts(read_table(spark, tables_dir, "core_cases"), read_table(spark, tables_dir, "detention"))


def section_recovery_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take statute sections from case texts where a case's own list names no statute, then score and rank again.

    Written are ``queue`` (the whole backlog in its new hearing order) and ``unknown_sections`` (sections
    that no statute has, with their case counts, for legal review).
    """
    out = output_dir or shared_output_dir(spark, "section_recovery")
    lookup = statute_lookup(spark, tables_dir)
    texts = enrich_case_text(merged_cases(spark, tables_dir), read_table(spark, tables_dir, "model_responses"))
    rows = quality.recover_sections(texts.select(*CASE_COLUMN_NAMES, "ipc_section_out"), lookup, "ipc_section_out")
    rows = require_checkpoint_dir(rows.drop("ipc_section_out")).checkpoint(eager=True)
    write_parquet(quality.unknown_sections(rows, lookup), f"{out}/unknown_sections")

    # Both scorings add columns to the same rows, so repeated rows need no key to be brought together.
    used = rows.select("case_id", F.col("ipc_section_used").alias("ipc_section"))
    enrichment = case_enrichment(rows.select("case_id", "ipc_section").unionByName(used), lookup)
    threshold = stale_threshold(rows)
    before = score_cases(rows, None, threshold, enrichment=enrichment).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_SCHEMA if f.name != "ipc_section"),
        F.col("ipc_section").alias("ipc_section_own"), F.col("ipc_section_used").alias("ipc_section"), "section_source",
        F.col("priority_score").alias("score_before"), F.col("priority_bucket").alias("bucket_before"))
    after = score_cases(before, None, threshold, enrichment=enrichment)
    write_parquet(hearing_order(after).sortWithinPartitions("recommended_hearing_order"), f"{out}/queue")
    return spark.read.parquet(f"{out}/queue").select(
        "case_id", "section_source", F.col("ipc_section").alias("ipc_section_used"), "score_before",
        F.col("priority_score").alias("score_after"), "bucket_before", F.col("priority_bucket").alias("bucket_after"))
