"""SQL statements (DuckDB dialect) of what the intake jobs in ``intake_jobs.py`` return."""

from __future__ import annotations

from docketlens.plans.backlog_sql import LOOKUP_CTE, MERGED_CTE, ranked_cte, scored_cte

COMPLETED_CTE = """
next_id AS (SELECT coalesce(max(case_id) + 1, 1) AS n FROM merged),
intake AS (SELECT DISTINCT ON (intake_id) * FROM case_intake),
completed AS (
  SELECT intake_id,
    CASE WHEN case_id IS NULL
         THEN (SELECT n FROM next_id) + row_number() OVER (PARTITION BY case_id IS NULL ORDER BY intake_id) - 1
         ELSE case_id END AS case_id,
    coalesce(summary, '') AS summary, coalesce(ipc_section, '') AS ipc_section,
    coalesce(offense_type, '') AS offense_type, coalesce(bailable, 'no') AS bailable,
    coalesce(legal_status, 'undertrial') AS legal_status, coalesce(case_type, 'criminal') AS case_type,
    coalesce(detention_days, 0) AS detention_days, coalesce(expected_sentence_days, 0) AS expected_sentence_days,
    0::BIGINT AS life_sentence_flag, 'false' AS overstay_flag, 0.0::DOUBLE AS detention_ratio,
    coalesce(days_pending, 0) AS days_pending, coalesce(last_hearing_gap, 0) AS last_hearing_gap,
    coalesce(number_of_trials, 0) AS number_of_trials, coalesce(trial_status, 'active') AS trial_status,
    coalesce(no_of_adjournments, 0) AS no_of_adjournments, coalesce(age, 30) AS age, coalesce(gender, 'M') AS gender,
    coalesce(health_flag, 0) AS health_flag, coalesce(disability_flag, 0) AS disability_flag,
    coalesce(vulnerability_score, 0.0) AS vulnerability_score, '' AS summary_nlp,
    coalesce(urgency_nlp, 'medium') AS urgency_nlp, coalesce(bail_eligibility_nlp, 0) AS bail_eligibility_nlp,
    coalesce(case_complexity, 'medium') AS case_complexity, '' AS keywords, false AS synthetic_demo_case,
    'manual_prediction' AS data_source, coalesce(medical_notes, '') AS medical_notes,
    form, submitted_at
  FROM intake
)"""

CASE_COLS = """case_id, summary, ipc_section, offense_type, bailable, legal_status, case_type, detention_days,
  expected_sentence_days, life_sentence_flag, overstay_flag, detention_ratio, days_pending, last_hearing_gap,
  number_of_trials, trial_status, no_of_adjournments, age, gender, health_flag, disability_flag, vulnerability_score,
  summary_nlp, urgency_nlp, bail_eligibility_nlp, case_complexity, keywords, synthetic_demo_case, data_source,
  medical_notes"""

BASE = f"WITH {MERGED_CTE.strip()},\n{LOOKUP_CTE.strip()},\n{COMPLETED_CTE.strip()}"

INTAKE_COMPLETION_SQL = BASE + f"\nSELECT intake_id, {CASE_COLS} FROM completed"

FULL_INTAKE_DERIVATION_SQL = BASE + """
SELECT intake_id,
  CASE WHEN expected_sentence_days > 0 AND detention_days > expected_sentence_days THEN 'true' ELSE 'false' END
    AS overstay_flag,
  CASE WHEN expected_sentence_days > 0 THEN detention_days::DOUBLE / expected_sentence_days ELSE 0.0 END
    AS detention_ratio,
  CASE WHEN health_flag = 1 OR disability_flag = 1 OR age >= 60 OR age < 18 OR gender = 'F' THEN 1.0 ELSE 0.0 END
    AS vulnerability_score,
  CASE WHEN health_flag = 1 OR detention_days > expected_sentence_days THEN 'high' ELSE 'medium' END AS urgency_nlp,
  'criminal' AS case_type, 0::BIGINT AS life_sentence_flag, summary AS summary_nlp, 'manual_intake' AS keywords
FROM completed WHERE form = 'full'"""

SHORT_INTAKE_DERIVATION_SQL = BASE + """
SELECT intake_id, 4::BIGINT AS number_of_trials, 5::BIGINT AS no_of_adjournments, 'M' AS gender,
  CASE WHEN expected_sentence_days > 0 AND detention_days > expected_sentence_days THEN 'true' ELSE 'false' END
    AS overstay_flag,
  CASE WHEN expected_sentence_days > 0 THEN detention_days::DOUBLE / expected_sentence_days ELSE 0.0 END
    AS detention_ratio,
  CASE WHEN health_flag = 1 OR disability_flag = 1 OR age >= 60 OR age < 18 THEN 1.0 ELSE 0.0 END
    AS vulnerability_score,
  CASE WHEN health_flag = 1 THEN 'high' ELSE 'medium' END AS urgency_nlp,
  CASE WHEN bailable = 'yes' THEN 1 ELSE 0 END::BIGINT AS bail_eligibility_nlp
FROM completed WHERE form = 'short'"""

COMBINED_CTE = f"""
combined AS (
  SELECT * FROM merged
  UNION ALL BY NAME
  SELECT * EXCLUDE (intake_id, form, submitted_at, data_source, synthetic_demo_case),
    'synthetic_demo' AS data_source, true AS synthetic_demo_case FROM completed
)"""

APPEND_CASES_SQL = BASE + "," + COMBINED_CTE + f"\nSELECT {CASE_COLS} FROM combined"

COMBINED_BASE = (BASE + "," + COMBINED_CTE + ",\n" + scored_cte("combined").strip() + ",\n"
                 + ranked_cte().strip() + "\n")

SYNTHETIC_CASES_SQL = COMBINED_BASE + """
SELECT recommended_hearing_order, case_id, data_source, priority_score, priority_bucket FROM ranked
WHERE synthetic_demo_case"""

DEMO_CASE_VIEW_SQL = COMBINED_BASE + """
SELECT recommended_hearing_order, case_id, ipc_section, priority_bucket, statutory_non_finite_sentence, medical_notes,
  flag_reason FROM ranked WHERE synthetic_demo_case"""

CANDIDATE_THRESHOLD = """SELECT coalesce((SELECT max(last_hearing_gap)::DOUBLE FROM (
    SELECT last_hearing_gap, row_number() OVER (ORDER BY last_hearing_gap) AS rn, count(*) OVER () AS n
    FROM merged WHERE last_hearing_gap IS NOT NULL) WHERE rn = ceil(0.75 * n)), '-Infinity'::DOUBLE) AS t"""

NEW_CASE_SCORING_SQL = (BASE + ",\n" + scored_cte("completed", CANDIDATE_THRESHOLD, "cand").strip() + """
SELECT intake_id, case_id, priority_score, priority_bucket, recommended_track, flag_reason, stale_case_flag
FROM cand_out""")

BACKLOG_UPSERT_SQL = BASE + """,
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY submitted_at DESC, intake_id DESC) AS rn
                 FROM completed) WHERE rn = 1)
SELECT case_id, NULL::BIGINT AS last_intake_id, data_source, detention_days, last_hearing_gap
FROM merged m WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.case_id = m.case_id)
UNION ALL
SELECT case_id, intake_id AS last_intake_id, data_source, detention_days, last_hearing_gap FROM winners"""
