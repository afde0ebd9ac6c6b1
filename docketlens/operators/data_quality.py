"""Trust in the source tables: conflicting and incomplete cases, implausible detention values, unknown sections.

Nothing is repaired by guessing. A case whose facets disagree is set aside with the reason, and an alert
names the field to look at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.functions.text import normalize_bool, section_tokens, strip_ws
from docketlens.operators.merge import conform_case_record
from docketlens.schemas import FACETS

# Columns with a fixed vocabulary, whose case and padding carry no meaning.
LABEL_COLUMNS = ("offense_type", "legal_status", "case_type", "trial_status", "gender", "urgency_nlp", "case_complexity")
YES_NO_COLUMNS = ("bailable", "overstay_flag")

OUTLIER_REACH = 1.5


# ---- one trusted record per case -----------------------------------------------------------

def clean_facet(facet: DataFrame) -> DataFrame:
    """Facet rows in one spelling: labels trimmed and lower-cased, yes/no columns 'true' or 'false', '' and NaN as NULL."""
    def clean(field: T.StructField) -> Column:
        c = F.col(field.name)
        if field.name in YES_NO_COLUMNS:
            return normalize_bool(c).cast("string")
        if field.name in LABEL_COLUMNS:
            c = F.lower(strip_ws(c))
        if isinstance(field.dataType, T.StringType):
            return F.nullif(c, F.lit(""))
        return F.nanvl(c, F.lit(None)) if isinstance(field.dataType, T.DoubleType) else c

    return facet.select(*(clean(f).alias(f.name) for f in facet.schema.fields))


def reconcile_facets(facets: dict[str, DataFrame]) -> DataFrame:
    """One row per case id of any facet: its row of each facet, and which facets lack or contradict it.

    ``missing`` and ``conflicting`` list facet names. Equal rows count once: a facet is in conflict if
    its smallest and largest row of the case differ. Both are partial aggregates, so a case repeated
    many times is reduced inside each task, and all facets share one shuffle. Rows without a case id
    are left out.
    """
    kinds = {name: df.schema for name, df in facets.items()}
    stacked = reduce(DataFrame.unionByName, (
        df.where(F.col("case_id").isNotNull()).select(
            "case_id", *((F.struct(*df.columns) if other == name else F.lit(None)).cast(kind).alias(other) for other, kind in kinds.items()))
        for name, df in facets.items()))
    rows = stacked.groupBy("case_id").agg(
        *(F.min(name).alias(name) for name in facets), *(F.max(name).alias(f"_last_{name}") for name in facets))

    def listed(test) -> Column:
        return F.array_compact(F.array(*(F.when(test(name), F.lit(name)) for name in facets)))

    return rows.select(
        "case_id", *facets,
        listed(lambda name: F.col(name).isNull()).alias("missing"),
        listed(lambda name: F.col(name) != F.col(f"_last_{name}")).alias("conflicting"))


def is_clean() -> Column:
    """True for a reconciled case that every facet has and none contradicts."""
    return (F.size("missing") == 0) & (F.size("conflicting") == 0)


def clean_cases(reconciled: DataFrame, data_source: str = "base_dataset") -> DataFrame:
    """The case records of the clean cases; what is unknown stays NULL."""
    columns = {"synthetic_demo_case": F.lit(False), "data_source": F.lit(data_source), "medical_notes": F.lit(None)}
    for name, schema in FACETS.items():
        for column in schema.names:
            out = "summary_nlp" if (name, column) == ("nlp_features", "summary") else column
            columns[out] = F.col(f"{name}.{column}")
    return conform_case_record(reconciled.where(is_clean()).select(*(c.alias(n) for n, c in columns.items())))


def rows_set_aside(facets: dict[str, DataFrame], reconciled: DataFrame) -> dict[str, DataFrame]:
    """Per facet, the distinct rows of all cases that aren't clean and the rows without a case id, each with its ``reason``."""
    reason = F.concat_ws("; ", *(
        F.when(F.size(kind) > 0, F.concat(F.lit(f"{kind}: "), F.array_join(kind, ", "))) for kind in ("missing", "conflicting")))
    unclean = reconciled.where(~is_clean()).select("case_id", reason.alias("reason"))
    return {
        name: df.join(unclean, "case_id").unionByName(
            df.where(F.col("case_id").isNull()).withColumn("reason", F.lit("case_id is NULL"))).distinct()
        for name, df in facets.items()
    }


# ---- alerts on detention values --------------------------------------------------------------

def _outside(value: Column, quartiles: Column) -> Column:
    """Whether a value lies more than ``OUTLIER_REACH`` quartile ranges below or above the middle half."""
    low, high = quartiles[0], quartiles[1]
    reach = F.lit(OUTLIER_REACH) * (high - low)
    return (value < low - reach) | (value > high + reach)


def detention_alerts(core: DataFrame, detention: DataFrame) -> DataFrame:
    """Missing, outlying and contradictory detention values: rows affected per case, field and alert.

    An expected sentence of no days counts as missing and takes no part in the quartiles of its field,
    which are exact. A case of ``core`` without any detention row is an alert of its own, on the field
    'case_id' with no affected rows.
    """
    served, expected, flag = F.col("detention_days"), F.col("expected_sentence_days"), F.col("overstay_flag")
    known = F.coalesce(expected > 0, F.lit(False))
    flagged = F.coalesce(strip_ws(flag) != "", F.lit(False))
    quartiles = detention.agg(
        F.percentile(served, [0.25, 0.75]).alias("_served"), F.percentile(F.when(known, expected), [0.25, 0.75]).alias("_expected"))
    checks = [
        ("detention_ratio", "missing", F.nanvl("detention_ratio", F.lit(None)).isNull()),
        ("overstay_flag", "missing", ~flagged),
        ("expected_sentence_days", "missing", ~known),
        ("detention_days", "outlier", _outside(served, F.col("_served"))),
        ("expected_sentence_days", "outlier", known & _outside(expected, F.col("_expected"))),
        ("overstay_flag", "conflict", flagged & known & (normalize_bool(flag) != (served > expected))),
    ]
    raised = F.array_compact(F.array(*(
        F.when(test, F.struct(F.lit(field).alias("field"), F.lit(alert).alias("alert"))) for field, alert, test in checks)))
    rows = detention.where(F.col("case_id").isNotNull()).crossJoin(F.broadcast(quartiles)).select("case_id", F.explode(raised).alias("a"))
    absent = core.where(F.col("case_id").isNotNull()).select("case_id").join(detention, "case_id", "left_anti").distinct()
    return rows.groupBy("case_id", "a.field", "a.alert").agg(F.count(F.lit(1)).alias("affected_rows")).unionByName(
        absent.select("case_id", F.lit("case_id").alias("field"), F.lit("missing").alias("alert"), F.lit(0).cast("long").alias("affected_rows")))


# ---- statute sections ------------------------------------------------------------------------

def known_section_lists(lists: DataFrame, lookup: DataFrame) -> DataFrame:
    """The distinct ``ipc_section`` lists that name at least one section of the lookup."""
    tokens = lists.select("ipc_section").distinct().select("ipc_section", F.explode(section_tokens(F.col("ipc_section"))).alias("section"))
    return tokens.join(lookup, "section", "left_semi").select("ipc_section").distinct()


def recover_sections(cases: DataFrame, lookup: DataFrame, found: str) -> DataFrame:
    """Add ``section_source`` and ``ipc_section_used``: the case's own list, or the one in ``found`` where only that names a statute.

    The source is 'own', 'text' or 'none'; with 'none' the own list stays in use.
    """
    lists = cases.select("ipc_section").unionByName(cases.select(F.col(found).alias("ipc_section")))
    known = known_section_lists(lists, lookup)
    own = known.select(F.col("ipc_section").alias("_own"))
    text = known.select(F.col("ipc_section").alias("_text"))
    matched = cases.join(own, F.col("ipc_section") == F.col("_own"), "left").join(text, F.col(found) == F.col("_text"), "left")
    source = F.when(F.col("_own").isNotNull(), "own").when(F.col("_text").isNotNull(), "text").otherwise("none")
    return matched.withColumn("section_source", source).withColumn(
        "ipc_section_used", F.when(F.col("section_source") == "text", F.col(found)).otherwise(F.col("ipc_section"))).drop("_own", "_text")


def unknown_sections(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Section tokens that no statute has, with the number of distinct cases citing each."""
    tokens = cases.select("case_id", F.explode(section_tokens(F.col("ipc_section"))).alias("section"))
    return tokens.join(lookup, "section", "left_anti").groupBy("section").agg(F.countDistinct("case_id").alias("cases"))
