"""SQL statements (DuckDB dialect) of what the run-quality jobs in ``evaluation_jobs.py`` return."""

from __future__ import annotations

from docketlens.plans.backlog_sql import BASE

UNDERTRIAL_RECALL_SQL = BASE + """
SELECT count(*) AS positives,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE priority_score >= 95))::DOUBLE / count(*) END AS recall
FROM scored_out WHERE undertrial_flag AND overstay_final"""

RANK_AGREEMENT_CTE = """,
per_case AS (SELECT case_id, max(priority_score) AS s FROM scored_out GROUP BY case_id),
rev AS (SELECT case_id, arg_max(review_score, (reviewed_at, review_id)) AS r FROM judicial_reviews
        WHERE review_score IS NOT NULL GROUP BY case_id),
pairs AS (SELECT p.case_id, p.s, v.r FROM per_case p JOIN rev v ON v.case_id = p.case_id),
rank_pairs AS (SELECT rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rs,
                  rank() OVER (ORDER BY r) + (count(*) OVER (PARTITION BY r) - 1) / 2.0 AS rr FROM pairs),
spear AS (SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(rs) > 0 AND stddev_pop(rr) > 0
       THEN covar_pop(rs, rr) / (stddev_pop(rs) * stddev_pop(rr)) END AS spearman FROM rank_pairs)"""

RANK_AGREEMENT_SQL = BASE + RANK_AGREEMENT_CTE + "\nSELECT pairs, spearman FROM spear"

LABEL_BENCHMARK_SQL = BASE + """,
experts AS (
  SELECT case_id, arg_max(review_score, (reviewed_at, review_id)) AS score FROM judicial_reviews
  WHERE review_score IS NOT NULL AND NOT isnan(review_score) GROUP BY case_id
),
labels AS (
  SELECT CASE WHEN e.score >= 85 THEN 'High' WHEN e.score >= 65 THEN 'Medium' ELSE 'Low' END AS expert,
    CASE WHEN s.priority_score >= 85 THEN 'High' WHEN s.priority_score >= 65 THEN 'Medium' ELSE 'Low' END AS rule,
    CASE lower(s.urgency_nlp) WHEN 'high' THEN 'High' WHEN 'low' THEN 'Low' ELSE 'Medium' END AS nlp
  FROM scored_out s JOIN experts e ON e.case_id = s.case_id
),
given AS (SELECT 'rule' AS source, expert, rule AS label FROM labels UNION ALL SELECT 'nlp', expert, nlp FROM labels),
classes AS (SELECT * FROM (VALUES ('rule'), ('nlp')) s(source), (VALUES ('High'), ('Medium'), ('Low')) c(class_name)),
counts AS (
  SELECT c.source, c.class_name, count(*) FILTER (WHERE g.expert = c.class_name) AS expert_cases,
    count(*) FILTER (WHERE g.label = c.class_name) AS labelled_cases,
    count(*) FILTER (WHERE g.expert = c.class_name AND g.label = c.class_name) AS matches
  FROM classes c LEFT JOIN given g ON g.source = c.source GROUP BY ALL
)
SELECT *, coalesce(matches / nullif(labelled_cases, 0), 0.0)::DOUBLE AS precision,
  coalesce(matches / nullif(expert_cases, 0), 0.0)::DOUBLE AS recall FROM counts"""
