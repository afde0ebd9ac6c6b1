"""Plan shape: no Python in the rule plans, pruned scans, no free text among the queue's sort keys."""

from __future__ import annotations

from docketlens.operators import ranking
from docketlens.plans import backlog, text_jobs
from docketlens.schemas import FACETS, TABLES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_and_text_plans_stay_in_the_jvm(spark, small):
    for df in (backlog.case_scores(spark, small), backlog.critical_rates_stacked(spark, small),
               text_jobs.case_text_enrichment(spark, small)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, small):
    df = backlog.section_tokens(spark, small)
    df.explain("formatted")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<case_id:bigint,ipc_section:string>" in text


def test_queue_is_not_sorted_by_free_text(spark, small):
    scored = backlog.scored_cases(spark, small)
    keys = scored.orderBy(*ranking._queue_order(scored))._jdf.queryExecution().analyzed().toString().splitlines()[0]
    assert "priority_score" in keys and "legal_status" in keys and "summary" not in keys and "medical_notes" not in keys


def test_facets_are_not_broadcast_where_few_columns_are_needed(spark, tmp_path):
    values = {"case_id": 1, "last_hearing_gap": 40}
    for name in FACETS:
        row = tuple(values.get(c) for c in TABLES[name].names)
        spark.createDataFrame([row], TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = backlog.stale_threshold(spark, str(tmp_path))
    assert "Broadcast" not in _plan(threshold) and _plan(threshold).count("SortMergeJoin") == 4
    assert threshold.first()["stale_threshold"] == 40.0
