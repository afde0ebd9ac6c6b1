"""Joining the five case facets into one case record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.schemas import CASE_COLUMNS, TEXT_COLUMNS


def merge_case_sources(core: DataFrame, detention: DataFrame, temporal: DataFrame,
                       demographics: DataFrame, nlp: DataFrame,
                       data_source: str = "base_dataset") -> DataFrame:
    """Inner-join the facets on ``case_id`` into the 30-column case record.

    A case missing from any facet is dropped; a case repeated in a facet multiplies, as an
    inner join does. All joins share the ``case_id`` hash partitioning, so each facet is
    shuffled once and the chain runs without re-shuffling the growing side. The NLP summary
    becomes ``summary_nlp``; provenance columns are added; text NULLs read as ''.

    The joins are asked to sort and merge. Where a job needs few columns, the planner takes a
    facet of millions of cases for small, by its compressed size, and would broadcast it.
    """
    if "summary" in nlp.columns:
        nlp = nlp.withColumnRenamed("summary", "summary_nlp")
    merged = (
        core.join(detention.hint("merge"), "case_id", "inner")
        .join(temporal.hint("merge"), "case_id", "inner")
        .join(demographics.hint("merge"), "case_id", "inner")
        .join(nlp.hint("merge"), "case_id", "inner")
    )
    merged = merged.withColumns({
        "synthetic_demo_case": F.lit(False),
        "data_source": F.lit(data_source),
        "medical_notes": F.lit(""),
    })
    return normalize_text_columns(conform_case_record(merged))


def conform_case_record(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the case record layout: named columns, declared types, fixed order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CASE_COLUMNS])


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Read NULL as '' in every text column of the case record except ``urgency_nlp``."""
    present = [c for c in TEXT_COLUMNS if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in present})
