"""Model evaluation over label and prediction columns.

These take column names, so the same code scores any model's predictions. The heavy part is
a single ``groupBy(label, prediction).count()``, a confusion table with at most K x K rows;
everything after it works on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.text import strip_ws
from docketlens.operators.ranking import average_ranks, require_checkpoint_dir


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: ``test_rows`` and ``accuracy`` (share of matching labels; NULL with no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(F.col(label) == F.col(pred), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then 'accuracy', 'macro avg' and 'weighted avg'.

    Classes are those occurring as a label or a prediction. A zero divisor gives 0. The
    'accuracy' row holds accuracy in ``f1`` with NULL precision and recall; averages and
    accuracy carry all rows as support.
    """
    # The confusion table has at most K x K rows; it is checkpointed so that the report's
    # branches read it instead of re-running the (possibly expensive) predictions under it.
    confusion = require_checkpoint_dir(df.groupBy(F.col(label).alias("_l"), F.col(pred).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))).checkpoint(eager=True)
    by_label = confusion.groupBy(F.col("_l").alias("class_name")).agg(
        F.sum("_n").alias("support"), F.sum(F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(0)).alias("tp"))
    by_pred = confusion.groupBy(F.col("_p").alias("class_name")).agg(F.sum("_n").alias("predicted"))
    per_class = (
        by_label.join(by_pred, "class_name", "full")
        .select(
            "class_name",
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
        .withColumns({
            "precision": _ratio(F.col("tp"), F.col("predicted")),
            "recall": _ratio(F.col("tp"), F.col("support")),
        })
        .withColumn("f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")))
    )
    totals = per_class.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.count(F.lit(1)).alias("k"),
        F.sum("precision").alias("sp"), F.sum("recall").alias("sr"), F.sum("f1").alias("sf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _ratio(F.col("tp"), F.col("n")).alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"), _ratio(F.col("sp"), F.col("k")).alias("precision"),
                 _ratio(F.col("sr"), F.col("k")).alias("recall"), _ratio(F.col("sf"), F.col("k")).alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
                 _ratio(F.col("wr"), F.col("n")).alias("recall"), _ratio(F.col("wf"), F.col("n")).alias("f1"),
                 F.col("n").cast("long").alias("support")),
    )).alias("r")).select("r.*")
    return per_class.select("class_name", "precision", "recall", "f1", "support").unionByName(summary)


def weighted_f1(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: the support-weighted F1 (``weighted_f1``)."""
    return classification_report(df, label, pred).filter(F.col("class_name") == "weighted avg").select(
        F.col("f1").alias("weighted_f1"))


def undertrial_recall(scored: DataFrame, floor: float = 95.0) -> DataFrame:
    """Share of overstaying undertrials whose score reaches ``floor``; 0 with none."""
    positives = scored.filter(F.col("undertrial_flag") & F.col("overstay_final"))
    return positives.agg(
        F.count(F.lit(1)).alias("positives"),
        _ratio(F.count_if(F.col("priority_score") >= floor), F.count(F.lit(1))).alias("recall"),
    )


def agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: ``rows`` and the share of rows where ``a`` equals ``b`` (NULL with no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col(a) == F.col(b), 1.0).otherwise(0.0)).alias("agreement"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per case, the most recent non-NULL review score (by ``reviewed_at``, then ``review_id``)."""
    return (
        reviews.filter(F.col("review_score").isNotNull())
        .groupBy("case_id")
        .agg(F.max_by("review_score", F.struct("reviewed_at", "review_id")).alias("review_score"))
    )


def rank_agreement(scored: DataFrame, reviews: DataFrame, score: str = "priority_score",
                   review: str = "review_score") -> DataFrame:
    """Spearman correlation between case scores and review scores.

    Each case contributes its largest score and its latest review. Cases are counted by pair of
    scores and the counts stored, so the cases are scored once and a score shared by many is one
    row. Ranks are average ranks (ties share their mean rank). NULL with fewer than two pairs or a
    constant column.
    """
    per_case = scored.groupBy("case_id").agg(F.max(score).alias("_s"))
    pairs = per_case.join(latest_reviews(reviews).select("case_id", F.col(review).alias("_r")), "case_id")
    counts = require_checkpoint_dir(pairs.groupBy("_s", "_r").agg(F.count(F.lit(1)).alias("_n"))).checkpoint(eager=True)
    rs = average_ranks(counts, "_s", rows=F.col("_n")).select("_s", F.col("avg_rank").alias("_rs"))
    rr = average_ranks(counts, "_r", rows=F.col("_n")).select("_r", F.col("avg_rank").alias("_rr"))
    # The mean of average ranks is always half of the number of pairs plus one.
    middle = counts.agg(((F.sum("_n") + 1) / 2.0).alias("_m"))
    ranked = counts.join(rs, "_s").join(rr, "_r").crossJoin(F.broadcast(middle))
    x, y, n = F.col("_rs") - F.col("_m"), F.col("_rr") - F.col("_m"), F.col("_n")
    return ranked.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("pairs"),
        F.sum(n * x * y).alias("_c"), F.sum(n * x * x).alias("_a"), F.sum(n * y * y).alias("_b"),
    ).select(
        "pairs", F.when((F.col("_a") > 0) & (F.col("_b") > 0), F.col("_c") / (F.sqrt("_a") * F.sqrt("_b"))).alias("spearman"))


def label_benchmark(df: DataFrame, expert: str, sources: dict[str, str], classes: Sequence[str]) -> DataFrame:
    """How well each source's labels match the expert's, class by class: counts, precision and recall.

    ``sources`` maps a source's name to its column. Every source and class has a row, also without any
    case; a zero divisor gives 0. All counts come from one pass with partial aggregates.
    """
    def tally(source: str, name: str) -> Column:
        truth, given = F.col(expert) == name, F.col(sources[source]) == name
        return F.struct(
            F.lit(source).alias("source"), F.lit(name).alias("class_name"), F.count_if(truth).alias("expert_cases"),
            F.count_if(given).alias("labelled_cases"), F.count_if(truth & given).alias("matches"))

    counts = df.agg(F.array(*(tally(s, c) for s in sources for c in classes)).alias("t")).select(F.explode("t").alias("t")).select("t.*")
    return counts.withColumns({
        "precision": _ratio(F.col("matches"), F.col("labelled_cases")), "recall": _ratio(F.col("matches"), F.col("expert_cases"))})


def errors_by_group(df: DataFrame, dimensions: Sequence[str], label: str, pred: str, urgent: str = "High") -> DataFrame:
    """Per class of each dimension: cases, urgent ones, those missed, false alarms, right predictions and the miss rate.

    Classes are compared trimmed and lower-cased; NULL and '' are 'unknown'. ``miss_rate`` is NULL for a
    class without urgent cases.
    """
    def group(dimension: str) -> Column:
        name = F.coalesce(F.nullif(F.lower(strip_ws(F.col(dimension))), F.lit("")), F.lit("unknown"))
        return F.struct(F.lit(dimension).alias("class_dimension"), name.alias("class_name"))

    is_urgent, called = F.col(label) == urgent, F.col(pred) == urgent
    grouped = df.select(label, pred, F.explode(F.array(*map(group, dimensions))).alias("g"))
    return grouped.groupBy("g.class_dimension", "g.class_name").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(is_urgent).alias("high_cases"),
        F.count_if(is_urgent & ~called).alias("missed_high"),
        F.count_if(called & ~is_urgent).alias("wrongly_high"),
        F.count_if(F.col(label) == F.col(pred)).alias("correct_cases"),
    ).withColumn("miss_rate", F.try_divide(F.col("missed_high").cast("double"), F.col("high_cases").cast("double")))


def prediction_distribution(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Counts of each model's predicted class: ``columns`` maps model name to its column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(c).alias("urgency")) for m, c in columns.items()
    ])).alias("p")).select("p.*")
    return stacked.groupBy("model", "urgency").agg(F.count(F.lit(1)).alias("case_count"))


def metrics_table(values: dict[str, DataFrame]) -> DataFrame:
    """Stack one-value frames into (metric, value) rows; each frame's first column is the value."""
    frames = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("double").alias("value"))
              for name, df in values.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compare_metrics(a: DataFrame, b: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Side-by-side comparison of two (metric, value) tables.

    Both values to 4 places, the change ``(b - a) / |a|`` as a signed percentage (0 when a is
    0), and the winner ('IMPROVED ✓', 'SIMILAR' or 'TIE'). A metric missing on one side
    counts as 0.
    """
    j = a.select("metric", F.col("value").alias("_a")).join(
        b.select("metric", F.col("value").alias("_b")), "metric", "full")
    if names is not None:
        j = j.filter(F.col("metric").isin(*names))
    va, vb = F.coalesce("_a", F.lit(0.0)), F.coalesce("_b", F.lit(0.0))
    change = F.when(va == 0, F.lit(0.0)).otherwise((vb - va) / F.abs(va) * F.lit(100.0))
    return j.select(
        F.col("metric").alias("Metric"),
        F.format_string("%.4f", va).alias("Similar Model"),
        F.format_string("%.4f", vb).alias("Improved Model"),
        F.format_string("%+.2f%%", change).alias("Improvement"),
        F.when(vb > va, "IMPROVED ✓").when(vb < va, "SIMILAR").otherwise("TIE").alias("Winner"),
    )


def rank_within(df: DataFrame, order_desc: str, tie_asc: str, out: str) -> DataFrame:
    """0-based rank on a small frame (one row per cluster or class), by ``order_desc`` descending."""
    w = Window.orderBy(F.col(order_desc).desc(), F.col(tie_asc).asc())
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))
