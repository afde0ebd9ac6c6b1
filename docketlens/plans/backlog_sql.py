"""SQL statements (DuckDB dialect) of what the backlog jobs return, over views named after the tables.

Each constant is a complete query that states what the matching job in ``backlog.py``
returns; tests run both and compare. The shared ``WITH`` chain builds the merged case
record, the statute lookup, the enrichment and the scored cases exactly as the rules read.
"""

from __future__ import annotations

# Unicode whitespace (Java's White_Space set) as an RE2 character class body.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def strip_sql(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


MERGED_CTE = """
merged AS (
  SELECT c.case_id,
    coalesce(c.summary, '') AS summary, coalesce(c.ipc_section, '') AS ipc_section,
    coalesce(c.offense_type, '') AS offense_type, coalesce(c.bailable, '') AS bailable,
    coalesce(c.legal_status, '') AS legal_status, coalesce(c.case_type, '') AS case_type,
    d.detention_days, d.expected_sentence_days, d.life_sentence_flag,
    coalesce(d.overstay_flag, '') AS overstay_flag,
    CASE WHEN isnan(d.detention_ratio) THEN NULL ELSE d.detention_ratio END AS detention_ratio,
    t.days_pending, t.last_hearing_gap, t.number_of_trials, coalesce(t.trial_status, '') AS trial_status,
    t.no_of_adjournments,
    g.age, coalesce(g.gender, '') AS gender, g.health_flag, g.disability_flag, g.vulnerability_score,
    coalesce(n.summary, '') AS summary_nlp, n.urgency_nlp, n.bail_eligibility_nlp,
    coalesce(n.case_complexity, '') AS case_complexity, coalesce(n.keywords, '') AS keywords,
    false AS synthetic_demo_case, 'base_dataset' AS data_source, '' AS medical_notes
  FROM core_cases c
  JOIN detention d ON d.case_id = c.case_id
  JOIN temporal t ON t.case_id = c.case_id
  JOIN demographics g ON g.case_id = c.case_id
  JOIN nlp_features n ON n.case_id = c.case_id
)"""

LOOKUP_CTE = f"""
lookup_built AS (
  SELECT upper({strip_sql('section')}) AS section, law_code, description,
    lower({strip_sql("coalesce(punishment_type, '')")}) AS punishment_type,
    CASE WHEN isnan(TRY_CAST(max_sentence_years AS DOUBLE)) OR isinf(TRY_CAST(max_sentence_years AS DOUBLE))
         THEN NULL ELSE TRY_CAST(max_sentence_years AS DOUBLE) END AS max_sentence_years,
    bailability
  FROM statutes
),
lookup_build AS (
  SELECT section, law_code, description, punishment_type, max_sentence_years,
    CASE WHEN punishment_type = 'life' THEN 25.0::DOUBLE WHEN punishment_type = 'death' THEN NULL::DOUBLE
         ELSE max_sentence_years END AS max_sentence_years_effective,
    round_even((CASE WHEN punishment_type = 'life' THEN 25.0::DOUBLE WHEN punishment_type = 'death' THEN NULL::DOUBLE
         ELSE max_sentence_years END) * 365.0, 0) AS max_sentence_days,
    bailability, punishment_type IN ('life', 'death') AS is_non_finite_sentence
  FROM lookup_built
),
lookup AS (
  SELECT section, coalesce(max_sentence_years, 0.0) AS max_sentence_years, max_sentence_years_effective,
    round_even(max_sentence_years_effective * 365.0, 0) AS max_sentence_days, punishment_type,
    is_non_finite_sentence, lower({strip_sql("coalesce(bailability, '')")}) AS bailability
  FROM lookup_build
)"""

SECTION_SPLIT = f"[{WS},;/|+\\-]+"


def enrichment_cte(source: str, name: str) -> str:
    """Statutory enrichment per distinct ``ipc_section`` of ``source``."""
    return f"""
{name}_lists AS (SELECT DISTINCT coalesce(ipc_section, '') AS ipc_section FROM {source}),
{name}_tokens AS (
  SELECT ipc_section, unnest(list_filter(regexp_split_to_array(upper(ipc_section), '{SECTION_SPLIT}'), lambda x: x <> '')) AS section
  FROM {name}_lists
),
{name}_matched AS (
  SELECT t.ipc_section, max(l.max_sentence_days) AS mx, bool_or(l.is_non_finite_sentence) AS nf,
    bool_or(l.bailability = 'non-bailable') AS nb, bool_or(l.bailability = 'bailable') AS b
  FROM {name}_tokens t JOIN lookup l ON l.section = t.section GROUP BY t.ipc_section
),
{name} AS (
  SELECT s.ipc_section, m.mx AS statutory_max_sentence_days, coalesce(m.nf, false) AS statutory_non_finite_sentence,
    CASE WHEN m.nb THEN 'non-bailable' WHEN m.b THEN 'bailable' ELSE 'contextual' END AS statutory_bailability
  FROM {name}_lists s LEFT JOIN {name}_matched m ON m.ipc_section = s.ipc_section
)"""


def _bool(expr: str) -> str:
    return f"coalesce(lower({strip_sql(expr)}) IN ('1', 'true', 'yes'), false)"


def scored_cte(source: str = "merged", threshold_sql: str | None = None, name: str = "scored") -> str:
    """Scoring rules over ``source`` (a merged-layout relation); the stale threshold is
    ``threshold_sql`` (a query returning one value ``t``), by default the exact 0.75 quantile
    of ``source``'s gaps."""
    ts = threshold_sql or f"SELECT quantile_cont(last_hearing_gap, 0.75) AS t FROM {source}"
    return f"""
{name}_thr AS ({ts}),
{enrichment_cte(source, name + '_enr').strip()},
{name}_f AS (
  SELECT m.*,
    {_bool('m.bailable')} AS bailable_flag,
    {_bool('m.overstay_flag')} AS overstay_flag_input,
    coalesce(lower(m.legal_status) = 'undertrial', false) AS undertrial_flag,
    m.bail_eligibility_nlp = 1 AS bail_eligibility_nlp_flag,
    m.health_flag = 1 AS health_b, m.disability_flag = 1 AS disability_b,
    e.statutory_max_sentence_days, e.statutory_non_finite_sentence, e.statutory_bailability,
    CASE WHEN e.statutory_non_finite_sentence THEN NULL::DOUBLE
         ELSE coalesce(e.statutory_max_sentence_days, m.expected_sentence_days::DOUBLE) END AS sentence_days_final,
    (SELECT t FROM {name}_thr) AS stale_t
  FROM {source} m JOIN {name}_enr e ON e.ipc_section = coalesce(m.ipc_section, '')
),
{name}_g AS (
  SELECT *,
    coalesce(CASE WHEN sentence_days_final IS NULL OR sentence_days_final = 0 THEN NULL
                  ELSE detention_days::DOUBLE / sentence_days_final END, detention_ratio, 0.0::DOUBLE) AS detention_ratio_calc,
    coalesce(detention_days > sentence_days_final, false) AS computed_overstay,
    CASE WHEN statutory_bailability = 'bailable' THEN true WHEN statutory_bailability = 'non-bailable' THEN false
         ELSE bailable_flag END AS bailable_legal_flag,
    coalesce(age >= 60 OR age < 18, false) AS age_vulnerable,
    coalesce(upper(gender) = 'F', false) AS gender_vulnerable,
    health_b OR disability_b AS health_vulnerable,
    coalesce(lower(offense_type) IN ('theft', 'petty theft', 'hurt', 'trespass', 'minor assault', 'nuisance',
      'public nuisance'), false) AS minor_offense_flag,
    coalesce(lower(offense_type) IN ('murder', 'rape', 'terror', 'kidnapping', 'armed robbery', 'dacoity',
      'robbery'), false) AS severe_offense_flag,
    coalesce(last_hearing_gap >= stale_t, false) AS stale_case_flag
  FROM {name}_f
),
{name}_h AS (
  SELECT *,
    computed_overstay OR overstay_flag_input AS overstay_final,
    greatest(0.4::DOUBLE * age_vulnerable::INT::DOUBLE + 0.3::DOUBLE * gender_vulnerable::INT::DOUBLE
             + 0.3::DOUBLE * health_vulnerable::INT::DOUBLE, vulnerability_score) AS vulnerability_component,
    CASE WHEN severe_offense_flag THEN 1.0::DOUBLE WHEN minor_offense_flag THEN 0.2::DOUBLE ELSE 0.6::DOUBLE END
      AS offense_severity_index,
    least(greatest(detention_ratio_calc, 0.0::DOUBLE), 3.0::DOUBLE) AS detention_ratio_capped
  FROM {name}_g
),
{name}_i AS (
  SELECT *,
    (exp(detention_ratio_capped) - 1.0::DOUBLE) / (exp(3.0::DOUBLE) - 1.0::DOUBLE) AS detention_ratio_exp_norm,
    least(greatest(0.4::DOUBLE * undertrial_flag::INT::DOUBLE
      + 0.2::DOUBLE * (bailable_legal_flag OR bail_eligibility_nlp_flag)::INT::DOUBLE
      + 0.2::DOUBLE * minor_offense_flag::INT::DOUBLE
      + 0.2::DOUBLE * (1.0::DOUBLE - offense_severity_index), 0.0::DOUBLE), 1.0::DOUBLE) AS offense_priority_component
  FROM {name}_h
),
{name}_j AS (
  SELECT *,
    50.0::DOUBLE * overstay_final::INT::DOUBLE + 25.0::DOUBLE * detention_ratio_exp_norm
      + 15.0::DOUBLE * offense_priority_component + 10.0::DOUBLE * vulnerability_component
      + 3.0::DOUBLE * stale_case_flag::INT::DOUBLE AS raw_score
  FROM {name}_i
),
{name} AS (
  SELECT * EXCLUDE (raw_score, health_b, disability_b, stale_t, health_flag, disability_flag),
    health_b AS health_flag, disability_b AS disability_flag,
    round_even(least(greatest(CASE WHEN undertrial_flag AND overstay_final THEN greatest(raw_score, 95.0::DOUBLE)
      ELSE raw_score END, 0.0::DOUBLE), 100.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS priority_score
  FROM {name}_j
),
{name}_out AS (
  SELECT *,
    CASE WHEN priority_score <= 40 THEN 'Low' WHEN priority_score <= 65 THEN 'Medium'
         WHEN priority_score <= 85 THEN 'High' ELSE 'Critical' END AS priority_bucket,
    CASE WHEN undertrial_flag AND overstay_final THEN 'Critical-Review'
         WHEN undertrial_flag AND (bailable_legal_flag OR bail_eligibility_nlp_flag) THEN 'Bail-Eligible'
         WHEN minor_offense_flag AND lower(case_complexity) = 'low' THEN 'Fast-Track'
         WHEN lower(case_type) = 'civil' THEN 'Civil' ELSE 'Regular-Criminal' END AS recommended_track,
    CASE WHEN undertrial_flag AND overstay_final THEN 'Undertrial overstay beyond statutory/derived sentence limit'
         WHEN undertrial_flag AND stale_case_flag THEN 'Undertrial with stale hearing history'
         WHEN undertrial_flag AND health_vulnerable THEN 'Health/disability vulnerable undertrial'
         ELSE 'No critical flag' END AS flag_reason
  FROM {name}
)"""


CASE_RECORD_TIES = (
    "ipc_section, offense_type, bailable, legal_status, case_type, detention_days, expected_sentence_days, "
    "life_sentence_flag, overstay_flag, detention_ratio, last_hearing_gap, number_of_trials, trial_status, no_of_adjournments, "
    "age, gender, health_flag, disability_flag, vulnerability_score, urgency_nlp, bail_eligibility_nlp, "
    "case_complexity, synthetic_demo_case, data_source"
)


def ranked_cte(source: str = "scored_out", name: str = "ranked") -> str:
    ties = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in CASE_RECORD_TIES.split(","))
    return f"""
{name} AS (
  SELECT *, row_number() OVER (ORDER BY priority_score DESC, detention_ratio_calc DESC, days_pending DESC,
    case_id ASC, {ties}) AS recommended_hearing_order
  FROM {source}
)"""


BASE = f"WITH {MERGED_CTE.strip()},\n{LOOKUP_CTE.strip()},\n{scored_cte().strip()},\n{ranked_cte().strip()}\n"

CASE_MERGE_SQL = f"WITH {MERGED_CTE.strip()}\nSELECT * FROM merged"

CASE_STATUS_FLAGS_SQL = BASE + """
SELECT case_id, bailable_flag, overstay_flag_input, undertrial_flag, bail_eligibility_nlp_flag, health_flag, disability_flag
FROM scored_out"""

SECTION_TOKENS_SQL = f"""
SELECT case_id, (pos + 1)::INT AS position, token FROM (
  SELECT case_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM (
    SELECT case_id, list_filter(regexp_split_to_array(upper(coalesce(ipc_section, '')), '{SECTION_SPLIT}'), lambda x: x <> '') AS toks
    FROM core_cases))"""

STATUTORY_ENRICHMENT_SQL = (
    f"WITH {LOOKUP_CTE.strip()},\n{enrichment_cte('core_cases', 'enr').strip()}\nSELECT * FROM enr"
)

STATUTE_LOOKUP_BUILD_SQL = f"WITH {LOOKUP_CTE.strip()}\nSELECT * FROM lookup_build"

STATUTE_LOOKUP_LOAD_SQL = f"WITH {LOOKUP_CTE.strip()}\nSELECT * FROM lookup"

STALE_THRESHOLD_SQL = (
    f"WITH {MERGED_CTE.strip()}\nSELECT quantile_cont(last_hearing_gap, 0.75)::DOUBLE AS stale_threshold FROM merged"
)

CASE_RISK_FACTORS_SQL = BASE + """
SELECT case_id, sentence_days_final, detention_ratio_calc, overstay_final, bailable_legal_flag, vulnerability_component,
  minor_offense_flag, offense_severity_index, detention_ratio_exp_norm, stale_case_flag
FROM scored_out"""

CASE_SCORES_SQL = BASE + """
SELECT case_id, statutory_max_sentence_days, statutory_non_finite_sentence, statutory_bailability, sentence_days_final,
  detention_ratio_calc, overstay_final, vulnerability_component, offense_severity_index, detention_ratio_exp_norm,
  stale_case_flag, offense_priority_component, priority_score, priority_bucket, recommended_track, flag_reason
FROM scored_out"""

URGENCY_LABELS_SQL = BASE + """
SELECT case_id, priority_score,
  CASE WHEN priority_score >= 85 THEN 'High' WHEN priority_score >= 65 THEN 'Medium' ELSE 'Low' END AS urgency_label,
  CASE lower(urgency_nlp) WHEN 'low' THEN 'Low' WHEN 'high' THEN 'High' ELSE 'Medium' END AS nlp_urgency_label
FROM scored_out"""

HEARING_ORDER_SQL = BASE + """
SELECT recommended_hearing_order, case_id, priority_score, detention_ratio_calc, days_pending FROM ranked"""

TOP_QUEUE_SQL = BASE + """
SELECT recommended_hearing_order, case_id, priority_score, priority_bucket, recommended_track, ipc_section, offense_type,
  detention_ratio_calc, flag_reason, medical_notes
FROM ranked WHERE recommended_hearing_order <= 25"""

AVERAGE_RANKS_SQL = BASE + """
SELECT priority_score, count(*) AS row_count,
  (sum(count(*)) OVER (ORDER BY priority_score) - count(*))::DOUBLE + (count(*) + 1) / 2.0 AS avg_rank
FROM scored_out WHERE priority_score IS NOT NULL GROUP BY priority_score"""

NEXT_CASE_ID_SQL = f"WITH {MERGED_CTE.strip()}\nSELECT coalesce(max(case_id) + 1, 1)::BIGINT AS next_case_id FROM merged"

FLAGGED_UNDERTRIALS_SQL = BASE + """
SELECT recommended_hearing_order, case_id, priority_score, priority_bucket, flag_reason FROM ranked
WHERE undertrial_flag AND (overstay_final OR priority_bucket = 'Critical')"""

URGENT_UNDERTRIALS_SQL = BASE + """
SELECT case_id, priority_score, priority_bucket FROM scored_out
WHERE undertrial_flag AND priority_bucket IN ('High', 'Critical')"""

FILTER_QUEUE_SQL = BASE + """,
m AS (SELECT * FROM ranked WHERE priority_bucket IN ('Critical', 'High') AND recommended_track IS NOT NULL
      AND legal_status IN ('undertrial') AND data_source IS NOT NULL)
SELECT recommended_hearing_order, case_id, priority_bucket, recommended_track, legal_status,
  (SELECT count(*) FROM m) AS matched_count FROM m"""

SIGNAL_FILTER_SQL = BASE + """
SELECT recommended_hearing_order, case_id, flag_reason, priority_score FROM ranked
WHERE undertrial_flag AND flag_reason <> 'No critical flag' AND (health_flag OR disability_flag)"""

REVIEW_QUEUE_VIEW_SQL = BASE + """
SELECT recommended_hearing_order, case_id, priority_score, priority_bucket, ipc_section, offense_type, detention_days,
  sentence_days_final, detention_ratio_calc, medical_notes, flag_reason FROM ranked"""

COMPLETE_CASES_SQL = BASE + """
SELECT case_id, priority_score, recommended_track FROM scored_out
WHERE detention_days IS NOT NULL AND sentence_days_final IS NOT NULL AND detention_ratio_calc IS NOT NULL
  AND days_pending IS NOT NULL AND last_hearing_gap IS NOT NULL AND number_of_trials IS NOT NULL
  AND no_of_adjournments IS NOT NULL AND age IS NOT NULL AND vulnerability_component IS NOT NULL
  AND offense_type IS NOT NULL AND legal_status IS NOT NULL AND trial_status IS NOT NULL
  AND case_complexity IS NOT NULL AND bailable IS NOT NULL AND ipc_section IS NOT NULL
  AND priority_score IS NOT NULL AND recommended_track IS NOT NULL"""

HEADLINE_COUNTS_SQL = BASE + """
SELECT count(*) AS total_cases, count(*) FILTER (WHERE priority_bucket = 'Critical') AS critical_cases,
  count(*) FILTER (WHERE undertrial_flag AND flag_reason <> 'No critical flag') AS flagged_undertrials,
  count(*) FILTER (WHERE statutory_non_finite_sentence) AS non_finite_cases
FROM scored_out"""


def _class(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col}::VARCHAR = '' THEN 'Unknown' ELSE {col}::VARCHAR END"


def critical_rate_sql(dimensions: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS class_dimension, {_class(d)} AS class_name, priority_bucket FROM scored_out"
        for d in dimensions)
    return BASE + f""", s AS ({parts})
SELECT class_dimension, class_name, count(*) AS total_cases,
  count(*) FILTER (WHERE priority_bucket = 'Critical') AS critical_cases,
  round_even(100.0::DOUBLE * count(*) FILTER (WHERE priority_bucket = 'Critical') / count(*) * 100.0, 0) / 100.0
    AS critical_rate_pct
FROM s GROUP BY ALL"""


CRITICAL_RATE_SQL = critical_rate_sql(["offense_type"])

CRITICAL_RATES_STACKED_SQL = critical_rate_sql(["legal_status", "trial_status", "statutory_bailability", "data_source"])

CLASS_DISTRIBUTION_SQL = BASE + f""", c AS (
  SELECT {_class('case_complexity')} AS class_name, count(*) AS case_count FROM scored_out GROUP BY ALL)
SELECT class_name, case_count,
  round_even(100.0::DOUBLE * case_count / greatest((SELECT sum(case_count) FROM c), 1) * 100.0, 0) / 100.0 AS share_pct
FROM c"""

BUCKET_COUNTS_SQL = BASE + """
SELECT b.priority_bucket, count(s.case_id)::BIGINT AS case_count
FROM (VALUES ('Low'), ('Medium'), ('High'), ('Critical')) b(priority_bucket)
LEFT JOIN scored_out s ON s.priority_bucket = b.priority_bucket GROUP BY ALL"""

TRACK_COUNTS_SQL = BASE + "SELECT recommended_track, count(*) AS case_count FROM scored_out GROUP BY ALL"

VULNERABILITY_SEGMENTS_SQL = BASE + """
SELECT 'Senior/Juvenile' AS segment, count(*) FILTER (WHERE age >= 60 OR age < 18) AS case_count FROM scored_out
UNION ALL SELECT 'Female', count(*) FILTER (WHERE upper(gender) = 'F') FROM scored_out
UNION ALL SELECT 'Medical/Disability', count(*) FILTER (WHERE health_flag OR disability_flag) FROM scored_out"""

BUCKET_MIX_SQL = BASE + f"""
SELECT {_class('recommended_track')} AS class_name, priority_bucket, count(*) AS case_count FROM scored_out GROUP BY ALL"""

STATUS_STALENESS_SQL = BASE + f"""
SELECT {_class('trial_status')} AS status_class, avg(last_hearing_gap)::DOUBLE AS avg_last_hearing_gap,
  avg(days_pending)::DOUBLE AS avg_days_pending FROM scored_out GROUP BY ALL"""

FACET_VALUES_SQL = BASE + """
SELECT DISTINCT facet, value FROM (
  SELECT 'priority_bucket' AS facet, priority_bucket AS value FROM scored_out
  UNION ALL SELECT 'recommended_track', recommended_track FROM scored_out
  UNION ALL SELECT 'legal_status', legal_status FROM scored_out
  UNION ALL SELECT 'data_source', data_source FROM scored_out) WHERE value IS NOT NULL"""
