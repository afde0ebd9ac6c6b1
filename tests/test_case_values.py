"""Values of explanations, standardised features, approximate thresholds, clusters and enriched texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketlens.operators import text
from docketlens.plans import backlog, model_jobs
from docketlens.schemas import CLUSTER_FEATURES


def test_standardised_features_equal_population_scores(spark, small):
    def columns(df, names):
        rows = df.select("case_id", *(F.col(c).cast("double") for c in names)).collect()
        return np.array(sorted(([np.nan if v is None else v for v in r] for r in rows), key=str), float)

    raw = columns(backlog.scored_cases(spark, small), CLUSTER_FEATURES)[:, 1:]
    found = columns(model_jobs.feature_standardization(spark, small), [f"z_{c}" for c in CLUSTER_FEATURES])[:, 1:]
    expected = np.nan_to_num((raw - np.nanmean(raw, axis=0)) / np.nanstd(raw, axis=0))
    assert np.isnan(raw).any() and np.sort(found, axis=0) == pytest.approx(np.sort(expected, axis=0), abs=1e-9)


def test_approximate_threshold_keeps_its_rank(spark, small):
    gaps = np.array([r[0] for r in backlog.merged_cases(spark, small).where("last_hearing_gap is not null").select("last_hearing_gap").collect()])
    value = backlog.stale_threshold_approx(spark, small).first()[0]
    n = len(gaps)
    assert value in gaps and (gaps < value).sum() <= 0.751 * n and (gaps <= value).sum() >= 0.749 * n


def test_hierarchical_clusters_are_placed_by_mean_score(spark, small):
    clusters = model_jobs.hierarchical_clustering(spark, small).collect()
    scores = backlog.scored_cases(spark, small).groupBy("case_id").agg(F.avg("priority_score"), F.count("*")).collect()
    single = {r[0]: r[1] for r in scores if r[2] == 1}
    held = {}
    for r in clusters:
        if r.case_id in single:
            held.setdefault((r.cluster_rank, r.cluster_id, r.cluster_label), []).append(single[r.case_id])
    assert len(clusters) == sum(r[2] for r in scores) and len(held) == 4
    means = [np.mean(held[k]) for k in sorted(held)]
    assert means == sorted(means, reverse=True)


def test_enriched_texts_prefer_the_latest_usable_response(spark):
    # Made-up cases and responses: one with model output, one whose only response is an error, one without any.
    cases = spark.createDataFrame([(1, "Held under IPC 379.", "379"), (2, "Held under IPC 302.", "1"), (3, None, "420")],
                                  "case_id long, summary string, ipc_section string")
    bodies = [(1, 1, '{"response": "{\\"summary\\": \\"older\\", \\"sections\\": [1]}"}'),
              (2, 1, '{"response": "{\\"summary\\": \\"From the model.\\", \\"sections\\": [\\"120b\\", 34]}"}'),
              (3, 2, '{"error": "boom"}')]
    responses = spark.createDataFrame(bodies, "response_id long, case_id long, body string").select(
        "*", F.lit("/api/generate").alias("endpoint"), F.timestamp_seconds("response_id").alias("received_at"))
    found = {r.case_id: (r.source, r.case_summary, r.ipc_section_out) for r in text.enrich_case_text(cases, responses).collect()}
    assert found == {1: ("model", "From the model.", "120B 34"), 2: ("local", "Held under IPC 302.", "302"),
                     3: ("local", "No case details provided.", "420")}
