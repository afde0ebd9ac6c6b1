"""Statute master to sentence lookup, and the statutory enrichment of case section lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.functions.text import normalize_bool, section_tokens, strip_ws
from docketlens.sources.sinks import read_csv

DAYS_PER_YEAR = 365

LOOKUP_COLUMNS = [
    "section", "law_code", "description", "punishment_type", "max_sentence_years",
    "max_sentence_years_effective", "max_sentence_days", "bailability", "is_non_finite_sentence",
]

# Columns of a lookup as the scoring rules consume it.
NORMALIZED_LOOKUP_COLUMNS = [
    "section", "max_sentence_years", "max_sentence_years_effective", "max_sentence_days",
    "punishment_type", "is_non_finite_sentence", "bailability",
]

NON_FINITE_TYPES = ("life", "death")


def _years(c: Column) -> Column:
    """Stated years as a double: NULL when missing, unparseable or not a finite number."""
    v = c.cast("string").try_cast(T.DoubleType())
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v)


def _days(years: Column) -> Column:
    """Years to days, rounded half-to-even (0.5 years is 182 days)."""
    return F.rint(years * F.lit(float(DAYS_PER_YEAR)))


def build_statute_lookup(master: DataFrame, life_years: float = 25.0) -> DataFrame:
    """Statute master to sentence lookup, one row per master row.

    Sections are stripped and upper-cased; punishment types stripped and lower-cased. Life
    and death are non-finite; a life sentence counts as ``life_years`` when a ceiling is
    needed, a death sentence has none.
    """
    ptype = F.lower(strip_ws(F.coalesce(F.col("punishment_type"), F.lit(""))))
    years = _years(F.col("max_sentence_years"))
    effective = (
        F.when(F.col("punishment_type") == "life", F.lit(float(life_years)))
        .when(F.col("punishment_type") == "death", F.lit(None).cast("double"))
        .otherwise(F.col("max_sentence_years"))
    )
    return (
        master.select(
            F.upper(strip_ws(F.col("section"))).alias("section"),
            F.col("law_code"), F.col("description"), ptype.alias("punishment_type"),
            years.alias("max_sentence_years"), F.col("bailability"),
        )
        .withColumn("max_sentence_years_effective", effective)
        .withColumn("max_sentence_days", _days(F.col("max_sentence_years_effective")))
        .withColumn("is_non_finite_sentence", F.col("punishment_type").isin(*NON_FINITE_TYPES))
        .select(*LOOKUP_COLUMNS)
    )


def normalize_statute_lookup(lookup: DataFrame) -> DataFrame:
    """Validate a stored lookup and normalise it for scoring.

    ``section`` and ``max_sentence_years`` are required. Absent optional columns default:
    effective years to stated years, type to 'finite', non-finite to a life or death type,
    bailability to 'contextual'. Day counts are always recomputed from effective years.
    """
    cols = set(lookup.columns)
    missing = [c for c in ("section", "max_sentence_years") if c not in cols]
    if missing:
        raise ValueError(f"statute lookup lacks required columns {missing}")
    years = F.coalesce(_years(F.col("max_sentence_years")), F.lit(0.0))
    ptype = (
        F.lower(strip_ws(F.coalesce(F.col("punishment_type").cast("string"), F.lit(""))))
        if "punishment_type" in cols else F.lit("finite")
    )
    out = lookup.select(
        F.upper(strip_ws(F.col("section").cast("string"))).alias("section"),
        years.alias("max_sentence_years"),
        (_years(F.col("max_sentence_years_effective")) if "max_sentence_years_effective" in cols
         else years).alias("max_sentence_years_effective"),
        ptype.alias("punishment_type"),
        (_non_finite_flag(lookup) if "is_non_finite_sentence" in cols
         else ptype.isin(*NON_FINITE_TYPES)).alias("is_non_finite_sentence"),
        (F.lower(strip_ws(F.coalesce(F.col("bailability").cast("string"), F.lit("")))) if "bailability" in cols
         else F.lit("contextual")).alias("bailability"),
    )
    return out.withColumn("max_sentence_days", _days(F.col("max_sentence_years_effective"))).select(
        *NORMALIZED_LOOKUP_COLUMNS
    )


def _non_finite_flag(lookup: DataFrame) -> Column:
    c = F.col("is_non_finite_sentence")
    if isinstance(lookup.schema["is_non_finite_sentence"].dataType, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    return normalize_bool(c.cast("string"))


def case_sections(cases: DataFrame, key: str = "case_id") -> DataFrame:
    """One row per section token of each case: ``key``, 1-based ``position``, ``token``."""
    return cases.select(
        F.col(key), F.posexplode(section_tokens(F.col("ipc_section"))).alias("pos", "token")
    ).select(F.col(key), (F.col("pos") + 1).cast("int").alias("position"), F.col("token"))


def statutory_enrichment(section_lists: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Statutory maximum, non-finite flag and bailability for each distinct section list.

    ``section_lists`` holds an ``ipc_section`` column (NULL counts as ''). The work runs once
    per distinct list, not per case: the distinct lists are tokenised and matched to the
    lookup, which a planner broadcasts when its measured size allows. A token matches every
    lookup row with that section, whatever its law code.
    """
    lists = section_lists.select(F.coalesce(F.col("ipc_section"), F.lit("")).alias("ipc_section")).distinct()
    if lookup is None:
        return lists.select(
            "ipc_section",
            F.lit(None).cast("double").alias("statutory_max_sentence_days"),
            F.lit(False).alias("statutory_non_finite_sentence"),
            F.lit("contextual").alias("statutory_bailability"),
        )
    tokens = lists.select("ipc_section", F.explode(section_tokens(F.col("ipc_section"))).alias("section"))
    keyed = lookup.select(
        "section", "max_sentence_days", "is_non_finite_sentence",
        (F.col("bailability") == "non-bailable").alias("_nb"), (F.col("bailability") == "bailable").alias("_b"),
    )
    matched = (
        tokens.join(keyed, "section", "inner")
        .groupBy("ipc_section")
        .agg(
            F.max("max_sentence_days").alias("statutory_max_sentence_days"),
            F.bool_or("is_non_finite_sentence").alias("_nf"),
            F.bool_or("_nb").alias("_nb"),
            F.bool_or("_b").alias("_b"),
        )
    )
    return lists.join(matched, "ipc_section", "left").select(
        "ipc_section",
        F.col("statutory_max_sentence_days").cast("double").alias("statutory_max_sentence_days"),
        F.coalesce(F.col("_nf"), F.lit(False)).alias("statutory_non_finite_sentence"),
        F.when(F.col("_nb"), "non-bailable").when(F.col("_b"), "bailable").otherwise("contextual")
        .alias("statutory_bailability"),
    )


def attach_statutory_enrichment(cases: DataFrame, lookup: DataFrame | None,
                                section_lists: DataFrame | None = None) -> DataFrame:
    """Add the three statutory columns to each case by joining on its section list.

    ``section_lists`` supplies the lists to enrich (a superset of the cases' lists is fine);
    by default the cases' own.
    """
    enrichment = statutory_enrichment(cases if section_lists is None else section_lists, lookup)
    return cases.join(enrichment, "ipc_section", "left")


def load_statute_lookup(spark, path: str | None) -> DataFrame | None:
    """Read and normalise a stored lookup (CSV folder with a header, or Parquet).

    ``None`` means no lookup: enrichment is off. A path that does not exist is an error, so a
    typo never silently turns enrichment off.
    """
    if path is None:
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"statute lookup not found: {path}")
    if path.rstrip("/").endswith(".parquet"):
        raw = spark.read.parquet(path)
    else:
        raw = read_csv(spark, path)
    return normalize_statute_lookup(raw)


def case_enrichment(core: DataFrame, lookup: DataFrame | None, key: str = "case_id") -> DataFrame:
    """Statutory columns per distinct (case, section list) of the core table.

    A narrow table: it is shuffled instead of the wide case rows, and it joins back on the case
    key, which the facet joins have already partitioned the cases by.
    """
    pairs = core.select(F.col(key), F.coalesce(F.col("ipc_section"), F.lit("")).alias("ipc_section")).distinct()
    return pairs.join(statutory_enrichment(core, lookup), "ipc_section", "left")


def attach_case_enrichment(cases: DataFrame, enrichment: DataFrame, key: str = "case_id") -> DataFrame:
    """Add the statutory columns from ``case_enrichment`` to each case row.

    The join key is the case key alone; the section-list match is a residual condition written
    as two range comparisons (equal for the non-NULL lists on both sides), which the planner does
    not turn into a second join key. The case rows therefore keep their ``case_id`` partitioning
    and only the narrow enrichment table moves.
    """
    e = enrichment.select(F.col(key).alias("_e_key"), F.col("ipc_section").alias("_e_sec"),
                          "statutory_max_sentence_days", "statutory_non_finite_sentence", "statutory_bailability")
    cond = (F.col(key) == F.col("_e_key")) & (F.col("ipc_section") >= F.col("_e_sec")) \
        & (F.col("ipc_section") <= F.col("_e_sec"))
    return cases.join(e, cond, "left").drop("_e_key", "_e_sec")
