"""Boosted classifiers, Ward clusters and the comparison of both model families."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from docketlens.operators import ml


def stages():
    return [VectorAssembler(inputCols=["a", "b"], outputCol="features")]


@pytest.fixture(scope="module")
def squares(spark):
    # Classes that no single feature tells apart; the rows are made up.
    rng = np.random.default_rng(6)
    rows = [(float(a), float(b), "odd" if (a > 5) != (b > 5) else "even", "high" if a + b > 12 else "mid" if a + b > 6 else "low")
            for a, b in rng.integers(0, 11, (1500, 2))]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a double, b double, parity string, size string")


def _ward(points: np.ndarray, k: int) -> list[set[int]]:
    """Join the pair of clusters that raises the squared error least, tried out for every pair."""
    error = lambda c: ((points[list(c)] - points[list(c)].mean(axis=0)) ** 2).sum()
    clusters = [{i} for i in range(len(points))]
    while len(clusters) > k:
        _, i, j = min((error(a | b) - error(a) - error(b), i, j) for i, a in enumerate(clusters) for j, b in enumerate(clusters) if i < j)
        clusters[i] |= clusters.pop(j)
    return clusters


def test_summarised_hierarchy_agrees_with_the_exact_one(spark):
    rng = np.random.default_rng(9)
    middles = np.array([[0, 0], [6, 0], [0, 7], [8, 8]])
    points = middles[rng.integers(0, 4, 160)] + rng.normal(size=(160, 2))
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id int, a double, b double")
    scaled = VectorAssembler(inputCols=["a", "b"], outputCol="_z").transform(table).checkpoint()
    rows = PipelineModel(stages=ml.fit_hierarchy(scaled, summaries=40)).transform(scaled).collect()
    found = {r.id: r.cluster_id for r in rows}
    exact = {i: n for n, c in enumerate(_ward(points, 4)) for i in c}
    same = [(found[i] == found[j]) == (exact[i] == exact[j]) for i in range(160) for j in range(i)]
    assert sum(same) / len(same) > 0.95
