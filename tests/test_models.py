"""Model invariants: exact splits, weight laws, quality floor, probabilities, storage, clusters."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from docketlens.operators import ml
from docketlens.plans import model_jobs


def test_split_quotas_and_reproducibility(spark, small):
    cases = model_jobs.labelled_cases(spark, small)
    a = ml.stratified_split(cases, "urgency_label")
    counts = {(r.urgency_label, r.split): r["count"] for r in a.groupBy("urgency_label", "split").count().collect()}
    n = cases.count()
    labels = {k[0] for k in counts}
    for label in labels:
        n_c = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * n_c) <= 1
    assert abs(sum(counts.get((lb, "test"), 0) for lb in labels) - math.ceil(0.2 * n)) <= 1
    b = ml.stratified_split(cases.repartition(7), "urgency_label")
    key = ["case_id", "priority_score", "days_pending", "split"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_balanced_weights_law(spark, small):
    cases = model_jobs.labelled_cases(spark, small)
    w = ml.balanced_weights(cases, "urgency_label").collect()
    assert sum(r.rows * r.weight for r in w) == cases.count()


def test_folds_spread_each_class(spark, small):
    folded = ml.stratified_folds(model_jobs.labelled_cases(spark, small), "urgency_label", 5)
    per = {}
    for r in folded.groupBy("urgency_label", "fold").count().collect():
        per.setdefault(r.urgency_label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())


def test_vocabulary_slots(spark, small):
    vocab = model_jobs.category_encoding(spark, small).collect()
    by_col = {}
    for r in vocab:
        by_col.setdefault(r.column_name, []).append(r)
    for rows in by_col.values():
        assert sorted(r.slot for r in rows) == list(range(rows[0].width))
        assert [r.value for r in sorted(rows, key=lambda r: r.slot)] == sorted(r.value for r in rows)


def test_forest_beats_majority_and_probabilities_are_consistent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    cases = model_jobs.labelled_cases(spark, tables)
    train, test = model_jobs.split_for(cases, "urgency_label")
    model = ml.train_forest(ml.with_balanced_weights(train, "urgency_label"), "urgency_label", "predicted_urgency")
    acc = {r.metric: r.value for r in ml.holdout_metrics(model, test, "urgency_label").collect()}["accuracy"]
    assert acc > ml.majority_share(train, test, "urgency_label").first()[0]
    sample = cases.dropDuplicates(["case_id"]).limit(200).checkpoint(eager=True)
    probs = ml.class_probabilities(model, sample)
    sums = probs.groupBy("case_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    top = {r.case_id: r.urgency for r in probs.filter("class_rank = 1").collect()}
    pred = {r.case_id: r.predicted_urgency for r in ml.predict(model, sample).collect()}
    assert all(top[k] == pred[k] for k in top)


def test_model_store_roundtrip(spark, small):
    folder = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    rows = model_jobs.model_store_roundtrip(spark, small, folder).collect()
    assert rows and all(r.urgency_before == r.urgency_after and r.track_before == r.track_after
                        and r.cluster_before == r.cluster_after for r in rows)


def test_kmeans_assignments_are_nearest_member_means(spark, small):
    cases = model_jobs.labelled_cases(spark, small)
    pipeline, clustered = ml.cluster_cases(cases, "kmeans", restarts=5)
    z = [c for c in clustered.columns if c.startswith("z_")]
    pts = clustered.select("cluster_id", *z).collect()
    groups = {}
    for p in pts:
        groups.setdefault(p.cluster_id, []).append([p[c] for c in z])
    assert len(groups) == 4
    means = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in groups.items()}
    for p in pts:
        x = [p[c] for c in z]
        d = {k: sum((a - b) ** 2 for a, b in zip(x, m)) for k, m in means.items()}
        assert d[p.cluster_id] <= min(d.values()) * (1 + 1e-6) + 1e-9
