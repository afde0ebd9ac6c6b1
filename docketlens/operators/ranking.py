"""Global ordering of the backlog without a single-partition window.

``global_positions`` numbers rows 1..N in a total order. It range-partitions on the whole
sort key (plus a content hash, so only identical rows tie), sorts inside each range
partition and numbers rows there, then adds the row count of all earlier partitions. The
per-partition counts form a table with one row per partition, which is what gets broadcast.

Range bounds are sampled, so two executions of the same range exchange may cut the data
differently. The locally numbered rows are therefore written once with a reliable
``checkpoint`` (to the session's checkpoint folder) before the offsets are computed, so
counts and numbers always come from the same cut, also when executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.schemas import CASE_COLUMN_NAMES
from docketlens.session import checkpoint_dir

HEARING_ORDER_KEYS = ["priority_score", "detention_ratio_calc", "days_pending", "case_id"]
FREE_TEXT = ("summary", "summary_nlp", "keywords", "medical_notes")


def hearing_sort_keys() -> list[Column]:
    """Queue order: score, ratio and days pending descending, then case id ascending."""
    return [
        F.col("priority_score").desc_nulls_last(),
        F.col("detention_ratio_calc").desc_nulls_last(),
        F.col("days_pending").desc_nulls_last(),
        F.col("case_id").asc_nulls_last(),
    ]


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_positions(df: DataFrame, order: Sequence[Column], out_col: str,
                     num_partitions: int | None = None, weight: Column | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ``order`` across the whole frame.

    With ``weight``, ``out_col`` is instead the running sum of ``weight`` up to and including
    the row, which ranks pre-aggregated rows (value, count) without expanding them.

    Unweighted numbering is narrow after the range exchange: rows are sorted inside their
    partition and numbered by ``monotonically_increasing_id``, whose low 33 bits are the
    row's index within its partition.
    """
    n = _partition_count(df, num_partitions)
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    keys = [*order, F.col("_tie").asc()]
    ranged = (
        df.withColumn("_tie", tie)
        .withColumn("_w", F.lit(1).cast("long") if weight is None else weight.cast("long"))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    if weight is None:
        ranged = ranged.withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33) + F.lit(1))
        ranged = require_checkpoint_dir(ranged).checkpoint(eager=True)
    else:
        ranged = require_checkpoint_dir(ranged).checkpoint(eager=True)
        local = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = ranged.withColumn("_local", F.sum("_w").over(local))
    sizes = ranged.groupBy("_pid").agg(F.sum("_w").alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_w", "_local", "_offset", "_tie")
    )


def require_checkpoint_dir(df: DataFrame) -> DataFrame:
    """Make sure the session has a checkpoint folder before a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df


def hearing_order(scored: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Number every scored case 1..N in recommended hearing order (``recommended_hearing_order``).

    Rows tied on the queue order (repeats of one case whose other fields disagree) are put in
    the order of their short case-record columns. Free text is never a sort key: range bounds are
    sampled to the driver and sent to every task.
    """
    return global_positions(scored, _queue_order(scored), "recommended_hearing_order", num_partitions)


def _queue_order(scored: DataFrame) -> list[Column]:
    others = [c for c in CASE_COLUMN_NAMES if c in scored.columns and c not in (*HEARING_ORDER_KEYS, *FREE_TEXT)]
    return [*hearing_sort_keys(), *(F.col(c).asc_nulls_first() for c in others)]


def top_queue(scored: DataFrame, k: int = 25) -> DataFrame:
    """The first ``k`` cases in hearing order with their positions, without numbering the rest.

    Every task keeps its own first ``k``; only those ``k`` rows are numbered in one place.
    """
    order = _queue_order(scored)
    return scored.orderBy(*order).limit(k).withColumn("recommended_hearing_order", F.row_number().over(Window.orderBy(*order)).cast("long"))


def average_ranks(df: DataFrame, value: str, num_partitions: int | None = None, rows: Column | None = None) -> DataFrame:
    """Ascending ranks of ``value`` with ties sharing their mean rank.

    One row per distinct non-NULL value: ``row_count`` and ``avg_rank`` = rows strictly below
    + (row_count + 1) / 2. Counting per value first keeps the ranking work proportional to the
    number of distinct values, and a heavily repeated value is a single row. ``rows`` is the
    number of rows that each row of ``df`` stands for, if it is counted already.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(
        F.sum(F.lit(1) if rows is None else rows).cast("long").alias("row_count"))
    ranked = global_positions(counts, [F.col(value).asc()], "_through", num_partitions, weight=F.col("row_count"))
    return ranked.select(
        value, "row_count",
        ((F.col("_through") - F.col("row_count")) + (F.col("row_count") + F.lit(1)) / F.lit(2.0)).alias("avg_rank"),
    )
