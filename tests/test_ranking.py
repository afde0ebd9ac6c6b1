"""Global numbering laws: positions 1..N in key order, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from docketlens.operators.ranking import average_ranks, global_positions, hearing_order
from docketlens.plans.backlog import scored_cases


def _positions(df, parts):
    return hearing_order(df, num_partitions=parts).select("recommended_hearing_order", "case_id", "priority_score",
                                                          "detention_ratio_calc", "days_pending").collect()


def test_positions_are_a_permutation_in_key_order(spark, small):
    scored = scored_cases(spark, small)
    n = scored.count()
    for parts in (1, 3, 16):
        rows = sorted(_positions(scored, parts), key=lambda r: r.recommended_hearing_order)
        assert [r.recommended_hearing_order for r in rows] == list(range(1, n + 1))
        keys = [(-r.priority_score, -r.detention_ratio_calc, -r.days_pending, r.case_id) for r in rows]
        assert keys == sorted(keys)


def test_positions_do_not_depend_on_partitioning(spark, small):
    scored = scored_cases(spark, small)
    a = {(r.case_id, r.priority_score, r.detention_ratio_calc): r.recommended_hearing_order
         for r in _positions(scored.repartition(5), 2)}
    b = {(r.case_id, r.priority_score, r.detention_ratio_calc): r.recommended_hearing_order
         for r in _positions(scored.repartition(1), 9)}
    assert a == b


def test_identical_rows_take_consecutive_positions(spark):
    # Made-up rows: a heavily repeated row next to distinct ones.
    rows = [(1, 5.0)] * 50 + [(i, float(i)) for i in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, v double")
    out = global_positions(df, [F.col("v").desc(), F.col("k").asc()], "pos", num_partitions=4).collect()
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))
    dup = sorted(r.pos for r in out if r.k == 1)
    assert dup == list(range(dup[0], dup[0] + 50))


def test_average_ranks_law(spark, small):
    ranks = average_ranks(scored_cases(spark, small), "priority_score").collect()
    n = sum(r.row_count for r in ranks)
    assert sum(r.row_count * r.avg_rank for r in ranks) == n * (n + 1) / 2
