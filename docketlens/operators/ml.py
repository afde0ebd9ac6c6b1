"""Classifiers and clustering on MLlib.

Models imitate the rule labels (urgency from the score, the recommended track), so their
quality says how well a model reproduces the rules from raw case attributes. Every fitted
object is a ``PipelineModel``, so it saves, loads and scores new cases the same way.

Design points:

* Splits and folds are exact and reproducible: rows are ordered inside each class by a
  seeded hash, numbered with the distributed ``global_positions`` and cut at per-class
  quotas, so no class sits in one task and the cut does not depend on partitioning.
* Missing numeric inputs (a non-finite sentence has no ceiling) are mean-imputed with a
  missing-value indicator, because MLlib rejects NaN features.
* Categories are one-hot encoded with the vocabulary sorted by code point; a value unseen in
  training encodes as all zeros.
* The clustering scaler uses the population standard deviation and is stored as a
  ``SQLTransformer`` stage with its fitted constants, so the clusterer pipeline carries it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF, Imputer, IndexToString, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.operators import evaluation
from docketlens.operators.boosting import BoostSettings, train_boosted
from docketlens.operators.hierarchy import ward_labels
from docketlens.operators.kmeans import kmeans_centres, nearest_centre
from docketlens.operators.ranking import global_positions, require_checkpoint_dir
from docketlens.schemas import CATEGORICAL_FEATURES, CLUSTER_FEATURES, NUMERIC_FEATURES

SEED = 42


# ---- splits, folds and weights -----------------------------------------------------------

def _seeded_hash(seed: int, df: DataFrame) -> Column:
    """A reproducible pseudo-random order key: hash of the seed and the whole row."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])


def class_quotas(df: DataFrame, label: str, share: float) -> DataFrame:
    """Per class: ``n_c`` rows and ``quota`` rows to take, within 1 of ``share * n_c``.

    Quotas start at ``floor(share * n_c)``; the ``ceil(share * N) - sum`` remaining rows go to
    the classes with the largest remainders (ties by class), so the total is exact too. The
    table has one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    total = Window.partitionBy()
    exact = F.col("n_c") * F.lit(share)
    with_floor = counts.withColumns({"_floor": F.floor(exact), "_rem": exact - F.floor(exact)})
    ranked = with_floor.withColumns({
        "_left": F.ceil(F.sum("n_c").over(total) * F.lit(share)) - F.sum("_floor").over(total),
        "_order": F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc())),
    })
    return ranked.select(
        label, "n_c", (F.col("_floor") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).cast("long")
        .alias("quota"))


def _class_ranks(df: DataFrame, label: str, seed: int) -> DataFrame:
    """0-based rank of each row inside its class, in seeded-hash order (``_r``)."""
    keyed = df.withColumn("_h", _seeded_hash(seed, df))
    numbered = global_positions(keyed, [F.col(label).asc(), F.col("_h").asc()], "_pos")
    starts = numbered.groupBy(label).agg(F.min("_pos").alias("_start"))
    return numbered.join(F.broadcast(starts), label).withColumn(
        "_r", F.col("_pos") - F.col("_start")).drop("_pos", "_start", "_h")


def stratified_split(df: DataFrame, label: str, test_share: float = 0.2, seed: int = SEED,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' or 'test', keeping each class's share of test rows."""
    quotas = class_quotas(df, label, test_share).select(label, "quota")
    ranked = _class_ranks(df, label, seed).join(F.broadcast(quotas), label)
    return ranked.withColumn(out, F.when(F.col("_r") < F.col("quota"), "test").otherwise("train")).drop("_r", "quota")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = SEED, out: str = "fold") -> DataFrame:
    """Add ``out`` in 1..k: rows dealt round-robin within each class, so class counts per fold differ by at most 1."""
    return _class_ranks(df, label, seed).withColumn(out, (F.col("_r") % k + 1).cast("int")).drop("_r")


def grouped_folds(df: DataFrame, label: str, group: str, k: int = 5, seed: int = SEED, out: str = "fold") -> DataFrame:
    """Add ``out`` in 1..k with all rows of a ``group`` in one fold.

    Groups are dealt out in turn by class and, within it, by their number of rows, so folds have similar
    sizes and class shares. A group whose rows differ in ``label`` counts as its first one by name.
    """
    groups = df.groupBy(group).agg(F.min(label).alias("_class"), F.count(F.lit(1)).alias("_rows"))
    turn = [F.col("_class").asc(), F.col("_rows").desc(), F.xxhash64(F.lit(seed), F.col(group)).asc()]
    dealt = global_positions(groups, turn, "_pos").select(group, (F.col("_pos") % k + 1).cast("int").alias(out))
    return df.join(dealt, group)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class present: ``rows`` and ``weight`` = N / (K * rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).cast("double").alias("weight"))


def with_balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Attach the class-balancing weight of each row's class as ``out``."""
    w = balanced_weights(df, label).select(label, F.col("weight").alias(out))
    return df.join(F.broadcast(w), label)


# ---- encoding ------------------------------------------------------------------------------

def category_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One-hot vocabulary: (column_name, value, slot, width), values sorted by code point.

    Distinct (column, value) pairs are numbered with the distributed ``global_positions``, so a
    column with a very large vocabulary is not ranked inside one task; a slot is the pair's
    position minus its column's first position.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
    numbered = global_positions(pairs, [F.col("column_name").asc(), F.col("value").asc()], "_pos")
    per_column = numbered.groupBy("column_name").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return numbered.join(F.broadcast(per_column), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("slot"),
        F.col("_n").cast("int").alias("width"))


# Section lists grow with the backlog, so they enter as their tokens, hashed into this many 0/1 columns: no
# vocabulary is collected, and lists that share sections look alike to the model.
HASHED_CATEGORICALS = ("ipc_section",)
HASHED_WIDTH = 64


def feature_stages(numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES,
                   output: str = "features", hashed: Sequence[str] = HASHED_CATEGORICALS) -> list:
    """Stages turning case columns into one feature vector.

    Numeric inputs are mean-imputed, each with a 0/1 missing indicator. Categorical inputs are
    indexed in alphabetical order and one-hot encoded (unseen values all zeros), but for those
    in ``hashed``, whose alphanumeric tokens are hashed. Category text gets a fixed '=' prefix,
    which keeps the order and gives '' a usable attribute name.
    """
    hot = [c for c in categorical if c not in hashed]
    cast_sql = ", ".join(
        [f"CAST(`{c}` AS DOUBLE) AS `_num_{c}`" for c in numeric]
        + [f"CAST(`{c}` IS NULL AS DOUBLE) AS `_miss_{c}`" for c in numeric]
        + [f"concat('=', coalesce(CAST(`{c}` AS STRING), '')) AS `_cat_{c}`" for c in hot]
        + [f"filter(split(upper(coalesce(`{c}`, '')), '[^0-9A-Z]+'), x -> x <> '') AS `_tok_{c}`" for c in hashed]
    )
    prep = SQLTransformer(statement=f"SELECT *, {cast_sql} FROM __THIS__")
    imputer = Imputer(strategy="mean", inputCols=[f"_num_{c}" for c in numeric],
                      outputCols=[f"_imp_{c}" for c in numeric])
    indexer = StringIndexer(inputCols=[f"_cat_{c}" for c in hot], outputCols=[f"_idx_{c}" for c in hot],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in hot], outputCols=[f"_oh_{c}" for c in hot],
                            dropLast=True, handleInvalid="keep")
    stages = [prep, imputer, indexer, encoder]
    stages += [HashingTF(inputCol=f"_tok_{c}", outputCol=f"_hash_{c}", numFeatures=HASHED_WIDTH, binary=True) for c in hashed]
    stages.append(VectorAssembler(
        inputCols=[f"_imp_{c}" for c in numeric] + [f"_miss_{c}" for c in numeric]
        + [f"_oh_{c}" for c in hot] + [f"_hash_{c}" for c in hashed],
        outputCol=output))
    return stages


# ---- classifiers ---------------------------------------------------------------------------

@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 250
    max_depth: int = 18
    max_bins: int = 32
    seed: int = SEED


def _fit_with_decoder(df: DataFrame, label: str, out: str, classifier) -> PipelineModel:
    """Fit features, a label index, ``classifier`` and a decoder back to label text in ``out``.

    Tree sampling follows the order of rows and partitions, so the inputs alone are first dealt out
    and sorted by their content: equal rows give an equal model, however they arrive.
    """
    inputs = [c for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label, "weight") if c in df.columns]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.select(*inputs).repartition(parts, *inputs).sortWithinPartitions(*inputs)
    stages = feature_stages()
    label_indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc")
    fitted_labels = label_indexer.fit(df)
    decoder = IndexToString(inputCol="_prediction", outputCol=out, labels=fitted_labels.labels)
    pipeline = Pipeline(stages=[*stages, fitted_labels, classifier, decoder])
    return pipeline.fit(df)


def train_forest(train: DataFrame, label: str, out: str, settings: ForestSettings = ForestSettings(),
                 weight_col: str | None = "weight") -> PipelineModel:
    """Class-balanced random forest predicting ``label`` into column ``out``.

    Weights are rounded to multiples of 1/1024: their sums are then exact in any order of addition,
    so no split hangs on the order in which tasks finish.
    """
    if weight_col is not None:
        train = train.withColumn(weight_col, F.greatest(F.round(F.col(weight_col) * 1024), F.lit(1.0)) / 1024)
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="_label", predictionCol="_prediction",
        probabilityCol="_probability", rawPredictionCol="_raw", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, maxBins=settings.max_bins, featureSubsetStrategy="sqrt", seed=settings.seed,
        weightCol=weight_col, maxMemoryInMB=1024, cacheNodeIds=True)
    return _fit_with_decoder(train, label, out, rf)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply a classifier; ``keep`` limits the output to those columns plus the prediction."""
    out = model.stages[-1].getOutputCol()
    scored = model.transform(df)
    cols = list(df.columns if keep is None else keep)
    return scored.select(*cols, out)


def predict_unseen(folded: DataFrame, label: str, out: str, settings: ForestSettings = ForestSettings(),
                   fold: str = "fold") -> DataFrame:
    """Add ``out``: each row's label by a balanced forest trained on the other folds only.

    Features are fitted on those folds too. A fitted forest is large, so each fold's predictions are
    stored before the next forest is trained. ``folded`` is read once per fold and should be stored.
    """
    parts = []
    for (held_out,) in sorted(folded.select(fold).distinct().collect()):
        seen = with_balanced_weights(folded.where(F.col(fold) != held_out), label)
        rows = predict(train_forest(seen, label, out, settings), folded.where(F.col(fold) == held_out))
        parts.append(require_checkpoint_dir(rows).checkpoint(eager=True))
    return reduce(DataFrame.unionByName, parts, folded.withColumn(out, F.lit(None).cast("string")).limit(0))


def class_probabilities(model: PipelineModel, df: DataFrame, key: str = "case_id", out: str = "urgency") -> DataFrame:
    """One row per input row and class: probability, percent (2 places) and rank (1 = most likely).

    Classes of one row are ordered inside the row (probability descending, then name), so no
    shuffle is needed.
    """
    labels = model.stages[-1].getLabels()
    scored = model.transform(df).select(key, vector_to_array(F.col("_probability")).alias("_p"))
    names = F.array(*[F.lit(x) for x in labels])
    pairs = F.arrays_zip(names.alias("c"), F.col("_p").alias("p"))
    ordered = F.array_sort(pairs, lambda a, b: F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1)
                           .when(a["c"] < b["c"], -1).when(a["c"] > b["c"], 1).otherwise(0))
    return scored.select(key, F.posexplode(ordered).alias("pos", "cp")).select(
        key, F.col("cp.c").alias(out), F.col("cp.p").alias("probability"),
        (F.rint(F.col("cp.p") * F.lit(10000.0)) / F.lit(100.0)).alias("percent"),
        (F.col("pos") + 1).cast("int").alias("class_rank"))


def holdout_metrics(model: PipelineModel, test: DataFrame, label: str) -> DataFrame:
    """(metric, value) rows on held-out rows: accuracy, weighted_f1 and test_rows."""
    out = model.stages[-1].getOutputCol()
    pred = model.transform(test).select(label, out)
    report = evaluation.classification_report(pred, label, out)
    acc = report.filter(F.col("class_name") == "accuracy").select(F.lit("accuracy").alias("metric"),
                                                                 F.col("f1").alias("value"))
    wf1 = report.filter(F.col("class_name") == "weighted avg").select(F.lit("weighted_f1").alias("metric"),
                                                                     F.col("f1").alias("value"))
    rows = report.filter(F.col("class_name") == "accuracy").select(F.lit("test_rows").alias("metric"),
                                                                  F.col("support").cast("double").alias("value"))
    return acc.unionByName(wf1).unionByName(rows)


def majority_share(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Accuracy on ``test`` of always predicting the training majority class (one value)."""
    majority = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col(label)).limit(1).select(F.col(label).alias("_m"))
    return test.crossJoin(F.broadcast(majority)).agg(
        F.avg(F.when(F.col(label) == F.col("_m"), 1.0).otherwise(0.0)).alias("majority_share"))


def cross_validate(train: DataFrame, label: str, settings: BoostSettings = BoostSettings(), k: int = 5,
                   seed: int = SEED) -> DataFrame:
    """Weighted F1 of boosted models over ``k`` stratified folds of ``train``.

    The models of all folds are trained side by side; a row is scored by the one that did not see its
    fold. Rows fold 1..k hold each fold's score; fold 0 holds their mean and population deviation. A
    failing fold raises; it is never reported as 0.
    """
    folded = stratified_folds(train, label, k, seed).checkpoint(eager=True)
    unseen = {f"_without_{n}": F.when(F.col("fold") != n, F.col(label)) for n in range(1, k + 1)}
    scored = train_boosted(folded, unseen, feature_stages(), settings).predict(folded)
    scored = scored.select(label, "fold", F.element_at(F.array(*unseen), F.col("fold")).alias("_pred")).checkpoint(eager=True)
    scores = [evaluation.weighted_f1(scored.filter(F.col("fold") == n), label, "_pred").first()[0] for n in range(1, k + 1)]
    mean = sum(scores) / k
    deviation = math.sqrt(sum((v - mean) ** 2 for v in scores) / k)
    rows = [(0, mean, deviation)] + [(n + 1, v, None) for n, v in enumerate(scores)]
    return train.sparkSession.createDataFrame(rows, "fold int, weighted_f1 double, deviation double")


# ---- clustering ----------------------------------------------------------------------------

def fit_cluster_scaler(df: DataFrame, features: Sequence[str] = CLUSTER_FEATURES,
                       impute: Sequence[str] = (), output: str = "_z") -> PipelineModel:
    """Population z-scores of ``features`` over all rows, fitted once and stored as a pipeline.

    Features in ``impute`` have NULL replaced by their mean before the deviation is taken; any
    other NULL scores 0, as does a feature with zero deviation. The fitted constants (small
    aggregate rows) are written into a ``SQLTransformer`` statement.
    """
    base = {c: f"CAST(`{c}` AS DOUBLE)" for c in features}
    if impute:
        means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in impute]).first()
        for c in impute:
            if means[c] is not None:
                base[c] = f"coalesce({base[c]}, CAST({means[c]!r} AS DOUBLE))"
    stats = df.agg(*[F.avg(F.expr(base[c])).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(F.expr(base[c])).alias(f"s_{c}") for c in features]).first()
    exprs = []
    for c in features:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0 or math.isnan(s):
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `z_{c}`")
        else:
            exprs.append(f"coalesce(({base[c]} - CAST({m!r} AS DOUBLE)) / CAST({s!r} AS DOUBLE), CAST(0.0 AS DOUBLE))"
                         f" AS `z_{c}`")
    scaler = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol=output)
    return PipelineModel(stages=[scaler, assembler])


def fit_kmeans(scaled: DataFrame, columns: Sequence[str], k: int = 4, restarts: int = 20, seed: int = SEED,
               max_iter: int = 300, out: str = "cluster_id") -> SQLTransformer:
    """K-means on ``columns`` with ``restarts`` seeded starts (seed, seed+1, ...); the lowest cost wins.

    All starts share each pass over the rows. Clusters are numbered by their centres, so the numbers do
    not depend on which of several equal starts won.
    """
    points = scaled.select(F.array(*columns).alias("x"))
    centres, _ = kmeans_centres(points, k, restarts, seed, max_iter)
    return nearest_centre(columns, centres, out)


def fit_hierarchy(scaled: DataFrame, k: int = 4, summaries: int = 256, seed: int = SEED, features: str = "_z",
                  out: str = "cluster_id") -> list:
    """Stages that put rows into ``k`` clusters of Ward's hierarchy over summaries of the rows.

    K-means first sums the rows up in at most ``summaries`` groups. Ward's method then joins the groups
    by their sizes and centres as it would join single rows; a row belongs where its group went.
    """
    groups = KMeans(k=summaries, seed=seed, maxIter=20, featuresCol=features, predictionCol="_group").fit(scaled)
    sizes = {r["_group"]: r["count"] for r in groups.transform(scaled).groupBy("_group").count().collect()}
    used = sorted(sizes)
    centres = groups.clusterCenters()
    joined = dict(zip(used, ward_labels([centres[i] for i in used], [sizes[i] for i in used], k)))
    names = ", ".join(str(joined.get(i, 0)) for i in range(len(centres)))
    return [groups, SQLTransformer(statement=f"SELECT *, element_at(array({names}), _group + 1) AS {out} FROM __THIS__")]


def cluster_cases(df: DataFrame, method: str = "kmeans", k: int = 4, restarts: int = 20,
                  seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit scaler and clusterer ('kmeans' or 'ward') on ``df``; return the combined pipeline and ``df`` with ``cluster_id``."""
    scaler = fit_cluster_scaler(df, impute=("last_hearing_gap",))
    columns = [f"z_{c}" for c in CLUSTER_FEATURES]
    scaled = scaler.transform(df).select("_z", *columns).checkpoint(eager=True)
    fitted = [fit_kmeans(scaled, columns, k, restarts, seed)] if method == "kmeans" else fit_hierarchy(scaled, k, seed=seed)
    pipeline = PipelineModel(stages=[*scaler.stages, *fitted])
    clustered = pipeline.transform(df).withColumn("cluster_id", F.col("cluster_id").cast("int")).drop("_z", "_group")
    return pipeline, clustered
