"""The intake stream scores like the batch job and survives a restart without loss or repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from docketlens.plans.backlog import merged_cases, statute_lookup
from docketlens.plans.intake_jobs import candidate_stale_threshold, new_case_scoring
from docketlens.streaming.intake_stream import read_sink, start_intake_stream
from docketlens.sources.tables import read_table


def test_restart_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, sink, ckpt = (os.path.join(work, n) for n in ("in", "sink", "ckpt"))
    intake = read_table(spark, small, "case_intake")
    ids = sorted(r.intake_id for r in intake.select("intake_id").distinct().collect())
    cut = ids[len(ids) // 2]
    backlog = merged_cases(spark, small)
    threshold = candidate_stale_threshold(backlog).first()[0]
    lookup = statute_lookup(spark, small)

    intake.filter(F.col("intake_id") <= cut).write.parquet(os.path.join(source, "part1"))
    start_intake_stream(spark, source + "/*", sink, ckpt, lookup, threshold).awaitTermination()
    first = read_sink(spark, sink).count()
    # The second delivery repeats every record of the first plus the rest.
    intake.write.parquet(os.path.join(source, "part2"))
    start_intake_stream(spark, source + "/*", sink, ckpt, lookup, threshold).awaitTermination()
    start_intake_stream(spark, source + "/*", sink, ckpt, lookup, threshold).awaitTermination()

    out = read_sink(spark, sink)
    assert first > 0
    assert out.count() == out.select("intake_id").distinct().count() == len(ids)
    batch = new_case_scoring(spark, small)
    cols = ["intake_id", "priority_score", "priority_bucket", "recommended_track", "flag_reason"]
    assert sorted(out.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    supplied = {r.intake_id: r.case_id for r in intake.filter(F.col("case_id").isNotNull()).collect()}
    got = {r.intake_id: r.case_id for r in out.collect()}
    assert all(got[i] == c for i, c in supplied.items())
    assert all(c < 0 for i, c in got.items() if i not in supplied)
