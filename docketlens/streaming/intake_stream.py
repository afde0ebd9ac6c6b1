"""Continuous scoring of intake records as they arrive.

The intake folder is read as a file stream. Each micro-batch is completed and scored against
the backlog as it stood when the job started (its statute lookup and its stale-hearing cut-off
are fixed then), and written to the sink under its own batch folder.

Exactly-once:

* progress (which files were read) is kept in the checkpoint folder, so a restart resumes
  after the last committed batch;
* a batch overwrites only its own ``batch_id=<n>`` folder, so re-running a batch after a
  crash replaces its partial output instead of adding to it;
* repeated deliveries are dropped by streaming state that holds the ``intake_id`` of every record
  seen; the state is part of the checkpoint. Each batch costs what its own records cost. For very
  many records, keep the state on disk with Spark's RocksDB state store provider.

Records without a case id get a provisional id, the negated intake id. Real case ids are
positive, so a provisional id never collides with a backlog id, a supplied id or another
candidate's, and it is the same after any restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators.intake import fill_intake
from docketlens.operators.scoring import score_cases
from docketlens.schemas import CASE_INTAKE

LATE_COLUMNS = ["intake_id", "case_id", "backlog_intake_id", "supersedes", "priority_score", "priority_bucket",
                "recommended_track", "flag_reason", "stale_case_flag"]
COLUMN_TYPES = {"intake_id": "bigint", "case_id": "bigint", "backlog_intake_id": "bigint", "supersedes": "boolean",
                "priority_score": "double", "stale_case_flag": "boolean"}
OUTPUT_COLUMNS = ["intake_id", "case_id", "priority_score", "priority_bucket", "recommended_track", "flag_reason"]


def provisional_case_ids(records: DataFrame) -> DataFrame:
    """Give id-less records the negated intake id as a provisional case id."""
    return records.withColumn("case_id", F.coalesce(F.col("case_id"), -F.col("intake_id")))


def _written_batches(spark: SparkSession, sink: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(sink)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id=") and name[9:].isdigit():
            out.append(int(name[9:]))
    return sorted(out)


def _stream_path(spark: SparkSession, source: str) -> str:
    """A file source streams a folder; a single file is addressed by a one-file glob pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = source.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return source


def score_batch(batch: DataFrame, lookup: DataFrame | None, threshold: DataFrame) -> DataFrame:
    """Score one batch of raw intake records; ``threshold`` is a one-row ``stale_threshold`` frame."""
    records = provisional_case_ids(fill_intake(batch))
    return score_cases(records, lookup, threshold=threshold).select(*OUTPUT_COLUMNS)


def score_late_batch(batch: DataFrame, merged: DataFrame, lookup: DataFrame | None, threshold: DataFrame) -> DataFrame:
    """Score the records of a batch whose case was already updated from an earlier record.

    ``merged`` has one row per such case: ``case_id`` and the ``submitted_at`` and ``intake_id`` of its record, as
    ``backlog_submitted_at`` and ``backlog_intake_id``. ``supersedes`` tells whether the late record is the newer one.
    """
    records = fill_intake(batch).join(merged, "case_id")
    newer = F.struct("submitted_at", "intake_id") > F.struct(
        F.col("backlog_submitted_at").alias("submitted_at"), F.col("backlog_intake_id").alias("intake_id"))
    return score_cases(records.withColumn("supersedes", newer), lookup, threshold=threshold).select(*LATE_COLUMNS)


def threshold_frame(spark: SparkSession, value: float | None) -> DataFrame:
    """A stale-hearing cut-off as the one-row frame that scoring takes; without one, every case is stale."""
    return spark.createDataFrame([(float("-inf") if value is None else float(value),)], "stale_threshold double")


def start_scoring_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, score: Callable[[DataFrame], DataFrame],
                         available_now: bool = True, files_per_trigger: int | None = None):
    """Start a stream that applies ``score`` to every distinct intake record of ``source`` and appends to ``sink``.

    Returns the ``StreamingQuery``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        score(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    reader = spark.readStream.schema(CASE_INTAKE).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    records = reader.load(_stream_path(spark, source)).dropDuplicates(["intake_id"])
    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_intake_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, lookup: DataFrame | None,
                        threshold_value: float | None, available_now: bool = True,
                        files_per_trigger: int | None = None):
    """Start the scoring stream from the ``source`` folder of intake files into ``sink``.

    ``threshold_value`` is the backlog's stale-hearing cut-off for new cases, fixed at start.
    """
    threshold = threshold_frame(spark, threshold_value)
    frozen = lookup.checkpoint(eager=True) if lookup is not None else None
    return start_scoring_stream(spark, source, sink, checkpoint, lambda batch: score_batch(batch, frozen, threshold),
                                available_now, files_per_trigger)


def read_sink(spark: SparkSession, sink: str, columns: list[str] = OUTPUT_COLUMNS) -> DataFrame:
    """All scored rows written so far."""
    batches = _written_batches(spark, sink)
    if not batches:
        return spark.createDataFrame([], ", ".join(f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in columns))
    return spark.read.parquet(*[f"{sink}/batch_id={b}" for b in batches]).select(*columns)
