"""Column expressions for stored language-model responses.

JSON is parsed strictly: trailing text, several concatenated objects and single-quoted
pseudo-JSON, which Spark's lenient defaults would accept, give no object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.functions.text import citations, strip_ws

STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Line breaks recognised when a response is read line by line.
LINE_BREAK = r"\r\n|[\n\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"


def strict_object(text: Column, fields: str) -> Column:
    """Parse ``text`` as exactly one JSON object with the given ``fields`` (a DDL struct body).

    NULL unless the whole text is one strict JSON object. The text is read as the first element of
    an array whose second element is a marker; text after the object would hide or move the marker.
    A field declared as a string receives other JSON values as their JSON text; one declared as a
    struct or array is NULL if the value has another type.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_last":true}]'))
    parsed = F.from_json(wrapped, f"array<struct<{fields}, _last: boolean>>", STRICT_JSON)
    whole = (F.size(parsed) == 2) & F.element_at(parsed, 2)["_last"] & F.element_at(parsed, 1)["_last"].isNull()
    return F.when(whole & F.ltrim(strip_ws(text)).startswith("{"), F.element_at(parsed, 1))


def _nonempty(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def unwrap_response(body: Column) -> Column:
    """Generated text of a response body in any of the three envelopes, or NULL.

    Tries the top-level ``response``, then ``message.content``, then the first choice's
    ``message.content``; the first non-empty (trimmed) value wins.
    """
    message = "struct<content: string>"
    obj = strict_object(body, f"response: string, message: {message}, choices: array<struct<message: {message}>>")
    return F.coalesce(
        _nonempty(obj["response"]),
        _nonempty(obj["message"]["content"]),
        _nonempty(F.try_element_at(obj["choices"], F.lit(1))["message"]["content"]),
    )


def _last_line_starting(lines: Column, prefix: str) -> Column:
    hits = F.filter(lines, lambda l: F.lower(strip_ws(l)).startswith(prefix))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1))


def parse_summary_columns(df: DataFrame, text: str, out: str = "_parsed") -> DataFrame:
    """Add ``out`` = ``struct<summary, sections>`` recovered from free-form model output in ``text``.

    The first JSON reading with a non-empty ``summary`` wins: the whole text as one object,
    then the span from the first '{' to the last '}'. A list of ``sections`` is kept element
    by element; any other value goes through citation extraction. Without usable JSON, the
    last line starting with 'section' gives the citations (else the whole text), and the
    part after the first ':' of the last line starting with 'summary' gives the summary
    (else the whole text).

    Each intermediate value is staged as its own column, so every parse and every pattern
    runs once per row and each projection stays small enough for whole-stage codegen.
    """
    t = F.col("_ps_t")
    start = F.instr(t, "{")
    end = F.length(t) - F.instr(F.reverse(t), "}") + F.lit(1)
    span = F.when((start > 0) & (F.instr(t, "}") > 0) & (end >= start), F.substring(t, start, end - start + 1))
    fields = "summary: string, sections: string"
    staged = (
        df.withColumn("_ps_t", strip_ws(F.col(text)))
        .withColumn("_ps_o1", strict_object(t, fields))
        .withColumn("_ps_s1", strip_ws(F.col("_ps_o1")["summary"]))
        .withColumn("_ps_o2", F.when(F.coalesce(F.col("_ps_s1"), F.lit("")) == "", strict_object(span, fields)))
        .withColumn("_ps_s2", strip_ws(F.col("_ps_o2")["summary"]))
        .withColumn("_ps_pick", F.when(F.coalesce(F.col("_ps_s1") != "", F.lit(False)), F.lit(1))
                    .when(F.coalesce(F.col("_ps_s2") != "", F.lit(False)), F.lit(2)).otherwise(F.lit(0)))
        .withColumns({
            "_ps_summary": F.when(F.col("_ps_pick") == 1, F.col("_ps_s1")).when(F.col("_ps_pick") == 2, F.col("_ps_s2")),
            "_ps_raw": F.when(F.col("_ps_pick") == 1, F.col("_ps_o1")["sections"])
            .when(F.col("_ps_pick") == 2, F.col("_ps_o2")["sections"]),
            "_ps_lines": F.when(F.col("_ps_pick") == 0, F.split(t, LINE_BREAK)),
        })
        # Typed as a list, a string that merely looks like one stays NULL.
        .withColumn("_ps_list", strict_object(
            F.when(F.col("_ps_pick") == 1, t).when(F.col("_ps_pick") == 2, span), "sections: array<string>")["sections"])
        .withColumns({
            "_ps_secline": _last_line_starting(F.col("_ps_lines"), "section"),
            "_ps_sumline": _last_line_starting(F.col("_ps_lines"), "summary"),
        })
        .withColumn("_ps_after", strip_ws(F.regexp_extract(F.coalesce(F.col("_ps_sumline"), F.lit("")),
                                                           r"^[^:]*:(.*)$", 1)))
        .withColumn("_ps_cite_src", F.when(F.col("_ps_pick") == 0, F.coalesce(F.col("_ps_secline"), t))
                    .when(F.col("_ps_list").isNull(), F.coalesce(F.col("_ps_raw"), F.lit(""))))
        .withColumn("_ps_cited", F.when(F.col("_ps_cite_src").isNotNull(), citations(F.col("_ps_cite_src"))))
    )
    listed = F.filter(F.transform(F.col("_ps_list"), lambda x: F.upper(strip_ws(x))),
                      lambda x: x.isNotNull() & (x != ""))
    result = F.struct(
        F.when(F.col("_ps_pick") > 0, F.col("_ps_summary"))
        .when(F.col("_ps_after") != "", F.col("_ps_after")).otherwise(t).alias("summary"),
        F.when(F.col("_ps_cite_src").isNotNull(), F.col("_ps_cited")).otherwise(listed).alias("sections"),
    )
    return staged.withColumn(out, result).drop(*[c for c in staged.columns if c.startswith("_ps_")])
