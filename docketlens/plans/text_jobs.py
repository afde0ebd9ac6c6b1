"""Text jobs over case summaries and stored model responses; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import text as text_ops
from docketlens.sources.tables import read_table


def citation_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statute citations in each core case summary, in order of first appearance."""
    return text_ops.extract_citations(read_table(spark, tables_dir, "core_cases")).select("case_id", "sections")


def case_text_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offense, legal-status, delay and vulnerability tags of each case summary."""
    return text_ops.tag_case_text(read_table(spark, tables_dir, "core_cases")).select("case_id", "tags")


def case_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short local summary of each case."""
    return text_ops.summarize_cases(read_table(spark, tables_dir, "core_cases")).select("case_id", "case_summary")


def model_response_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated text of each stored model response."""
    return text_ops.unwrap_model_responses(read_table(spark, tables_dir, "model_responses")).select(
        "response_id", "case_id", "text")


def model_summary_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary and section list recovered from each response with text."""
    usable = text_ops.usable_model_responses(read_table(spark, tables_dir, "model_responses"))
    return text_ops.parse_model_summaries(usable).select(
        "response_id", "case_id", "summary", "sections")


def latest_model_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's most recent response carrying usable text."""
    return text_ops.latest_model_responses(read_table(spark, tables_dir, "model_responses")).select(
        "case_id", "response_id", "received_at", "endpoint")


def case_text_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary and citations per case, from its latest model response or from local rules."""
    cases = read_table(spark, tables_dir, "core_cases")
    responses = read_table(spark, tables_dir, "model_responses")
    return text_ops.enrich_case_text(cases, responses).select(
        "case_id", "source", "case_summary", "sections", "ipc_section_out")
