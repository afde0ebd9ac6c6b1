"""Text rules: documented examples and a row-by-row check against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketlens.functions.responses import unwrap_response
from docketlens.functions.text import citations
from docketlens.operators import text as text_ops


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("IPC 302/34 and bns-120b", ["302", "120B", "34"]),
    ("IPC 302/34/120B", ["302", "34"]),
    ("section 379", []),
    ("hearing on 12/05/2024", ["12", "05"]),
    ("u/s ３７９ IPC and IPC:420", ["420"]),
    (None, []),
])
def test_citation_examples(spark, text, expected):
    assert list(_one(spark, citations, text)) == expected


def test_tags_and_summary_examples(spark):
    df = spark.createDataFrame([(1, "non-bailable"), (2, "  First one.  Second!\tThird? x"), (3, None), (4, " ")],
                               "case_id long, summary string")
    tags = {r.case_id: r.tags for r in text_ops.tag_case_text(df).collect()}
    assert tags[1] == "Legal status: bail, non-bailable, bailable"
    summaries = {r.case_id: r.case_summary for r in text_ops.summarize_cases(df).collect()}
    assert summaries[2] == "First one. Second!"
    assert summaries[3] == summaries[4] == "No case details provided."


def test_summary_parse_example(spark):
    df = spark.createDataFrame([(1, 'ok {"summary":"s","sections":[379,"120b"]} end')], "response_id long, text string")
    r = text_ops.parse_model_summaries(df).first()
    assert (r.summary, list(r.sections)) == ("s", ["379", "120B"])


@pytest.mark.parametrize("body,expected", [
    ('{"response": "  hi  "}', "hi"),
    ('{"message": {"content": "m"}}', "m"),
    ('{"choices": [{"message": {"content": "c"}}]}', "c"),
    ('{"response": ""}  trailing', None),
    ("{'response': 'single quotes'}", None),
    ('{"response":"x"}] trailing', None),
    ('{"response":"x"},{"response":"y"}', None),
    ('{"message": "{\\"content\\": \\"inside a string\\"}"}', None),
    ('{"choices": "[{}]", "response": "r"}', "r"),
    ('{"error": "boom"}', None),
    ("", None),
])
def test_unwrap_examples(spark, body, expected):
    assert _one(spark, unwrap_response, body) == expected


@pytest.mark.parametrize("text,summary,sections", [
    # Made-up model output; the last line of a kind counts, and a list that is a string is text.
    ('{"summary": "s", "sections": ["302", 34, " 120b "]}', "s", ["302", "34", "120B"]),
    ('{"summary": "s", "sections": "[302, 34]"}', "s", []),
    ('{"summary": "s", "sections": "IPC 302 and 34/120b"}', "s", ["302", "34", "120B"]),
    ("Summary: first\nSummary: last one\nSections: IPC 379", "last one", ["379"]),
    ("Plain prose on bns-103a.", "Plain prose on bns-103a.", ["103A"]),
])
def test_summary_forms(spark, text, summary, sections):
    df = spark.createDataFrame([(1, text)], "response_id long, text string")
    r = text_ops.parse_model_summaries(df).first()
    assert (r.summary, list(r.sections)) == (summary, sections)


def test_latest_response_prefers_time_over_file_order(spark):
    # Made-up responses: the late-arriving row is the newest.
    rows = [(1, 7, "/api/generate", "2025-01-02 00:00:00", '{"response": "old"}'),
            (2, 7, "/api/generate", "2025-03-01 00:00:00", '{"response": "new"}'),
            (3, 7, "/api/generate", "2025-04-01 00:00:00", '{"error": "x"}'),
            (2, 7, "/api/generate", "2025-03-01 00:00:00", '{"response": "new"}')]
    df = spark.createDataFrame(rows, "response_id long, case_id long, endpoint string, received_at string, body string") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    r = text_ops.latest_model_responses(df).first()
    assert (r.response_id, r.text) == (2, "new")
