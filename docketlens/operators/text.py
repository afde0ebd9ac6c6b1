"""Text jobs over tables: citations, tags, summaries and stored model responses.

Each is a projection or a keyed aggregation; the per-row work is built-in expressions, so
long texts are processed whole inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.functions.responses import parse_summary_columns, unwrap_response
from docketlens.functions.text import citations, with_local_summary, with_tags


def extract_citations(df: DataFrame, col: str = "summary", out: str = "sections") -> DataFrame:
    """Add the statute citations found in ``col``."""
    return df.withColumn(out, citations(F.col(col)))


def tag_case_text(df: DataFrame, col: str = "summary", out: str = "tags") -> DataFrame:
    """Add the tag line of offense, legal-status, delay and vulnerability terms in ``col``."""
    return with_tags(df, col, out)


def summarize_cases(df: DataFrame, col: str = "summary", out: str = "case_summary") -> DataFrame:
    """Add a short local summary: the first two sentences, then the tag line.

    The whitespace-collapsed text is staged once; the lead and the tags both read it.
    """
    return with_local_summary(df, col, out)


def unwrap_model_responses(responses: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    """Add the generated text of each stored response body (NULL when there is none)."""
    return responses.withColumn(out, unwrap_response(F.col(col)))


def parse_model_summaries(df: DataFrame, col: str = "text") -> DataFrame:
    """Add ``summary`` and ``sections`` recovered from model output in ``col``."""
    return parse_summary_columns(df, col, "_parsed").withColumns({
        "summary": F.col("_parsed.summary"), "sections": F.col("_parsed.sections"),
    }).drop("_parsed")


def usable_model_responses(responses: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    """Responses whose body carries text, with that text in ``out``.

    Rows without text are dropped by exploding a compacted one-element array rather than by a
    filter, which the optimizer would push below the projection and so parse every body twice.
    """
    return responses.withColumn(out, F.explode(F.array_compact(F.array(unwrap_response(F.col(col))))))


def latest_model_responses(responses: DataFrame) -> DataFrame:
    """Per case, the most recent response whose body carries usable text.

    Latest means greatest ``received_at``, then greatest ``response_id``, so late deliveries
    compete by time, not file position. Responses without text get a NULL ordering key, which
    ``max_by`` skips, so each body is parsed once. ``max_by`` is a partial aggregation: a case
    with a huge number of retried responses is reduced inside each task before the shuffle.
    """
    unwrapped = unwrap_model_responses(responses)
    key = F.when(F.col("text").isNotNull(), F.struct("received_at", "response_id"))
    return (
        unwrapped.groupBy("case_id")
        .agg(F.max_by(F.struct("response_id", "received_at", "endpoint", "text"), key).alias("r"))
        .filter(F.col("r").isNotNull())
        .select("case_id", "r.response_id", "r.received_at", "r.endpoint", "r.text")
    )


def enrich_case_text(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Summary and citations per case, preferring its latest model response over local rules.

    ``source`` is 'model' when the latest response yields a non-empty summary, else 'local'.
    ``ipc_section_out`` is the found sections joined by spaces, or the stored section list.
    """
    latest = parse_model_summaries(latest_model_responses(responses)).select(
        "case_id", F.col("summary").alias("_m_summary"), F.col("sections").alias("_m_sections"))
    joined = with_local_summary(cases.join(latest, "case_id", "left"), "summary", "_local_summary")
    use_model = F.coalesce(F.col("_m_summary") != "", F.lit(False))
    sections = F.when(use_model, F.col("_m_sections")).otherwise(citations(F.col("summary")))
    return joined.select(
        "*",
        F.when(use_model, F.lit("model")).otherwise(F.lit("local")).alias("source"),
        F.when(use_model, F.col("_m_summary")).otherwise(F.col("_local_summary")).alias("case_summary"),
        sections.alias("sections"),
    ).drop("_local_summary").withColumn(
        "ipc_section_out",
        F.when(F.size("sections") > 0, F.array_join("sections", " ")).otherwise(F.coalesce(F.col("ipc_section"), F.lit(""))),
    ).drop("_m_summary", "_m_sections")
