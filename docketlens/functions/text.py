"""Column expressions for text: whitespace, flags, citations, tags and summaries.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
Patterns carry the ``(?U)`` flag: whitespace, digits and word boundaries are Unicode-aware,
so tabs, non-breaking spaces and full-width digits behave as they do in Python's ``re``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators of a free-form section list: whitespace, comma, semicolon, slash, pipe, plus, hyphen.
SECTION_DELIMITER = r"(?U)[\s,;/|+\-]+"

# A code-prefixed citation such as "IPC 302", "bns-120b" or "IPC:420"; group 1 is the section.
CODE_CITATION = r"(?iU)\b(?:IPC|BNS)\s*[-:/]?\s*(\d{1,4}[A-Za-z]?)\b"

# A pair of sections written "302/34"; groups 1 and 2 are the two halves.
PAIR_CITATION = r"(?U)\b(\d{1,4}[A-Za-z]?)\s*/\s*(\d{1,4}[A-Za-z]?)\b"

# Term lists used to tag case text, in the order they are reported.
TAG_LISTS: list[tuple[str, list[str]]] = [
    ("Offense", ["theft", "robbery", "cheating", "murder", "rape", "trespass", "kidnapping"]),
    ("Legal status", ["undertrial", "bail", "convicted", "non-bailable", "bailable"]),
    ("Delay context", ["detention", "pending", "delay", "adjournment", "hearing", "overstay"]),
    ("Vulnerability", ["medical", "illness", "disability", "pregnancy", "juvenile", "senior", "chronic"]),
]
TAG_HITS_PER_LIST = 3

EMPTY_SUMMARY = "No case details provided."

TRUE_SPELLINGS = ("1", "true", "yes")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse every run of Unicode whitespace to one space and strip the ends."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def normalize_bool(c: Column) -> Column:
    """Three-spelling yes/no flag: '1', 'true' or 'yes' in any case and padding is true."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*TRUE_SPELLINGS), F.lit(False))


def section_tokens(c: Column) -> Column:
    """Upper-cased tokens of a section list, empties dropped, duplicates and order kept."""
    return F.filter(F.split(F.upper(F.coalesce(c, F.lit(""))), SECTION_DELIMITER), lambda t: t != "")


def citations(c: Column) -> Column:
    """Statute citations in a text: code-prefixed ones first, then both halves of each pair.

    Upper-cased, first occurrence kept. NULL text gives an empty array.
    """
    text = F.coalesce(c, F.lit(""))
    code = F.regexp_extract_all(text, F.lit(CODE_CITATION), 1)
    left = F.regexp_extract_all(text, F.lit(PAIR_CITATION), 1)
    right = F.regexp_extract_all(text, F.lit(PAIR_CITATION), 2)
    pairs = F.flatten(F.zip_with(left, right, lambda a, b: F.array(a, b)))
    return F.array_distinct(F.transform(F.concat(code, pairs), lambda s: F.upper(s)))


def tag_line(lowered: Column, tag_lists: Sequence[tuple[str, Sequence[str]]] = TAG_LISTS,
             hits: int = TAG_HITS_PER_LIST) -> Column:
    """'<list>: <term>, <term> | <list>: ...' for each term list with a substring hit, '' if none.

    ``lowered`` is the text already whitespace-collapsed and lower-cased (``tag_text``); pass
    a column holding it, so the many substring tests read one prepared value.
    """
    parts = []
    for name, terms in tag_lists:
        found = F.slice(F.array_compact(F.array(*[F.when(F.instr(lowered, t) > 0, F.lit(t)) for t in terms])), 1, hits)
        parts.append(F.when(F.size(found) > 0, F.concat(F.lit(f"{name}: "), F.array_join(found, ", "))))
    return F.concat_ws(" | ", *parts)


def tag_text(c: Column) -> Column:
    """Text prepared for tagging: whitespace-collapsed and lower-cased, '' for NULL."""
    return F.lower(collapse_ws(F.coalesce(c, F.lit(""))))


def lead_sentences(collapsed: Column, n: int = 2) -> Column:
    """First ``n`` non-empty sentences of whitespace-collapsed text, joined by one space."""
    sentences = F.filter(F.split(collapsed, r"(?<=[.!?])\s+"), lambda s: s != "")
    return F.array_join(F.slice(sentences, 1, n), " ")


def local_summary(collapsed: Column, tags: Column) -> Column:
    """Short local summary from collapsed text and its tag line: lead sentences, then the tags."""
    lead = lead_sentences(collapsed)
    return (
        F.when(collapsed == "", F.lit(EMPTY_SUMMARY))
        .when(tags != "", F.concat(lead, F.lit("\n"), tags))
        .otherwise(lead)
    )


def with_tags(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the tag line of ``col`` as ``out``; the prepared text is staged as its own column."""
    return df.withColumn("_tag_text", tag_text(F.col(col))).withColumn(out, tag_line(F.col("_tag_text"))) \
        .drop("_tag_text")


def with_local_summary(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the short local summary of ``col`` as ``out``, staging collapsed text and tags once."""
    staged = df.withColumn("_collapsed", collapse_ws(F.coalesce(F.col(col), F.lit(""))))
    staged = staged.withColumn("_tag_text", F.lower(F.col("_collapsed")))
    staged = staged.withColumn("_tags", tag_line(F.col("_tag_text")))
    return staged.withColumn(out, local_summary(F.col("_collapsed"), F.col("_tags"))).drop(
        "_collapsed", "_tag_text", "_tags")
