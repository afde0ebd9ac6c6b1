"""SQL statements (DuckDB dialect) of what the data-quality jobs in ``quality_jobs.py`` return."""

from __future__ import annotations

from docketlens.operators.data_quality import LABEL_COLUMNS, YES_NO_COLUMNS
from docketlens.plans.backlog_sql import BASE, strip_sql
from docketlens.schemas import FACETS

TRUTH = "coalesce(lower({}) IN ('1', 'true', 'yes'), false)"


def _cleaned(table: str) -> str:
    columns = []
    for column in FACETS[table].names:
        if column in YES_NO_COLUMNS:
            value = f"CAST({TRUTH.format(strip_sql(column))} AS VARCHAR)"
        elif column in LABEL_COLUMNS:
            value = f"nullif(lower({strip_sql(column)}), '')"
        elif FACETS[table][column].dataType.typeName() == "string":
            value = f"nullif({column}, '')"
        elif FACETS[table][column].dataType.typeName() == "double":
            value = f"CASE WHEN NOT isnan({column}) THEN {column} END"
        else:
            value = column
        columns.append(f"{value} AS {column}")
    return f"{table}_cleaned AS (SELECT DISTINCT {', '.join(columns)} FROM main.{table})"


# The clean rows take the names of the source tables, so the shared chain scores them as the whole backlog.
CLEAN_BACKLOG_SQL = "WITH " + ",\n".join([
    *(_cleaned(t) for t in FACETS),
    "held AS (" + " UNION ALL ".join(f"SELECT case_id, count(*) AS n FROM {t}_cleaned GROUP BY case_id" for t in FACETS) + ")",
    f"state AS (SELECT case_id, CAST({len(FACETS)} - count(*) AS INT) AS missing_facets, "
    "CAST(count(*) FILTER (WHERE n > 1) AS INT) AS conflicting_facets FROM held GROUP BY case_id)",
    *(f"{t} AS (SELECT * FROM {t}_cleaned WHERE case_id IN "
      "(SELECT case_id FROM state WHERE missing_facets = 0 AND conflicting_facets = 0))" for t in FACETS),
    BASE.removeprefix("WITH "),
]) + """
SELECT s.case_id, s.missing_facets, s.conflicting_facets, nullif(r.legal_status, '') AS legal_status,
  r.priority_score, r.priority_bucket, r.recommended_hearing_order
FROM state s LEFT JOIN ranked r ON r.case_id = s.case_id"""

DETENTION_ALERTS_SQL = f"""
WITH d AS (
  SELECT case_id, detention_days AS served, expected_sentence_days AS expected, detention_ratio AS ratio,
    coalesce({strip_sql('overstay_flag')}, '') AS flag FROM detention
),
q AS (
  SELECT quantile_cont(served, 0.25) AS s1, quantile_cont(served, 0.75) AS s3,
    quantile_cont(expected, 0.25) FILTER (WHERE expected > 0) AS e1, quantile_cont(expected, 0.75) FILTER (WHERE expected > 0) AS e3 FROM d
),
raised AS (
  SELECT case_id, 'detention_ratio' AS field, 'missing' AS alert FROM d WHERE ratio IS NULL OR isnan(ratio)
  UNION ALL SELECT case_id, 'overstay_flag', 'missing' FROM d WHERE flag = ''
  UNION ALL SELECT case_id, 'expected_sentence_days', 'missing' FROM d WHERE expected <= 0
  UNION ALL SELECT case_id, 'detention_days', 'outlier' FROM d, q WHERE served < s1 - 1.5 * (s3 - s1) OR served > s3 + 1.5 * (s3 - s1)
  UNION ALL SELECT case_id, 'expected_sentence_days', 'outlier' FROM d, q
    WHERE expected > 0 AND (expected < e1 - 1.5 * (e3 - e1) OR expected > e3 + 1.5 * (e3 - e1))
  UNION ALL SELECT case_id, 'overstay_flag', 'conflict' FROM d
    WHERE flag <> '' AND expected > 0 AND {TRUTH.format('flag')} <> (served > expected)
)
SELECT case_id, field, alert, count(*) AS affected_rows FROM raised GROUP BY ALL
UNION ALL
SELECT DISTINCT case_id, 'case_id', 'missing', 0 FROM core_cases WHERE case_id NOT IN (SELECT case_id FROM detention)"""
