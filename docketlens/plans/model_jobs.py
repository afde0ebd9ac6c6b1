"""Model jobs: splits, weights, encodings, classifiers, clustering and model storage.

Each takes ``(spark, tables_dir)``. The scored backlog is checkpointed once before any model
work, so the many passes a trainer makes read a materialised table instead of re-running
the joins and the scoring rules.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import boosting, evaluation, ml
from docketlens.operators.boosting import BoostedClassifiers, BoostSettings
from docketlens.operators.clusters import label_clusters
from docketlens.operators.scoring import urgency_labels
from docketlens.plans.backlog import merged_cases, scored_cases
from docketlens.schemas import CATEGORICAL_FEATURES, CLUSTER_FEATURES, NUMERIC_FEATURES
from docketlens.session import checkpoint_dir
from docketlens.sources.sinks import shared_output_dir

FOREST = ml.ForestSettings()
KMEANS_RESTARTS = 20
AUDIT_DIMENSIONS = ("legal_status", "offense_type", "case_type", "gender")
MODEL_COLUMNS = list(dict.fromkeys(
    ["case_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *CLUSTER_FEATURES, "recommended_track", "urgency_label"]))


def labelled_cases(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Key, model inputs, labels and ``extra`` columns of every scored case, checkpointed for repeated model passes."""
    checkpoint_dir(spark)
    return urgency_labels(scored_cases(spark, tables_dir)).select(*MODEL_COLUMNS, *extra).checkpoint(eager=True)


def split_for(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of a stratified 80/20 split on ``label`` (seed 42)."""
    split = ml.stratified_split(df, label).checkpoint(eager=True)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def train_forests(cases: DataFrame, settings: ml.ForestSettings = FOREST) -> dict:
    """Both forests with their rows: {'urgency': (model, test, train), 'track': (model, test, train)}.

    The two forests are independent, so they train as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit(spec):
        target, label, pred = spec
        train, test = split_for(cases, label)
        return target, (ml.train_forest(ml.with_balanced_weights(train, label), label, pred, settings), test, train)

    specs = [("urgency", "urgency_label", "predicted_urgency"), ("track", "recommended_track", "predicted_case_type")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(pool.map(fit, specs))


# ---- registered jobs -------------------------------------------------------------------

def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of the six clustering features over the scored backlog."""
    cases = scored_cases(spark, tables_dir)
    scaler = ml.fit_cluster_scaler(cases)
    return scaler.stages[0].transform(cases).select("case_id", *[f"z_{c}" for c in CLUSTER_FEATURES])


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vocabulary of the six categorical classifier inputs."""
    return ml.category_vocabulary(merged_cases(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 80/20 split of scored cases keeping each urgency class's share."""
    return ml.stratified_split(labelled_cases(spark, tables_dir), "urgency_label").select(
        "case_id", "urgency_label", "split")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balancing weights of the urgency target."""
    return ml.balanced_weights(labelled_cases(spark, tables_dir), "urgency_label")


def _forest_report(spark: SparkSession, tables_dir: str, label: str, pred: str) -> DataFrame:
    cases = labelled_cases(spark, tables_dir)
    train, test = split_for(cases, label)
    model = ml.train_forest(ml.with_balanced_weights(train, label), label, pred, FOREST)
    return ml.holdout_metrics(model, test, label)


def urgency_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, weighted F1 and size for the balanced urgency forest."""
    return _forest_report(spark, tables_dir, "urgency_label", "predicted_urgency")


def track_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, weighted F1 and size for the balanced track forest."""
    return _forest_report(spark, tables_dir, "recommended_track", "predicted_case_type")


def complete_labelled_cases(cases: DataFrame) -> DataFrame:
    return cases.dropna(subset=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "priority_score", "recommended_track"])


def train_boosted(cases: DataFrame, settings: BoostSettings = BoostSettings()) -> tuple[BoostedClassifiers, DataFrame]:
    """Boosted classifiers for urgency and track, and the complete cases with each one's split.

    The columns ``urgency_split`` and ``track_split`` are 'train' or 'test'.
    """
    rows = complete_labelled_cases(cases)
    for target, label in (("urgency", "urgency_label"), ("track", "recommended_track")):
        rows = ml.stratified_split(rows, label, out=f"{target}_split").checkpoint(eager=True)
    targets = {
        "boosted_urgency": F.when(F.col("urgency_split") == "train", F.col("urgency_label")),
        "boosted_track": F.when(F.col("track_split") == "train", F.col("recommended_track")),
    }
    return boosting.train_boosted(rows, targets, ml.feature_stages(), settings), rows


def boosted_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted classifiers trained on complete cases, predicting every scored case."""
    cases = labelled_cases(spark, tables_dir)
    model, _ = train_boosted(cases)
    return model.predict(cases).select(
        "case_id", F.col("boosted_urgency").alias("predicted_urgency"), F.col("boosted_track").alias("predicted_track"))


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold stratified weighted F1 of the boosted urgency model on its training split."""
    complete = complete_labelled_cases(labelled_cases(spark, tables_dir))
    train, _ = split_for(complete, "urgency_label")
    return ml.cross_validate(train, "urgency_label")


def fairness_audit(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings = FOREST) -> DataFrame:
    """Whether the urgency forest misses urgent cases more often in some groups of cases.

    Five forests judge the backlog, each the fold of cases that it was not trained on.
    """
    cases = labelled_cases(spark, tables_dir, "case_type", "gender")
    folded = ml.grouped_folds(cases, "urgency_label", "case_id").checkpoint(eager=True)
    judged = ml.predict_unseen(folded, "urgency_label", "predicted_urgency", settings)
    return evaluation.errors_by_group(judged, AUDIT_DIMENSIONS, "urgency_label", "predicted_urgency")


def case_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both forest predictions for every scored case, training rows included."""
    cases = labelled_cases(spark, tables_dir)
    models = train_forests(cases)
    out = ml.predict(models["urgency"][0], cases)
    out = ml.predict(models["track"][0], out)
    return out.select("case_id", "predicted_urgency", "predicted_case_type")


def urgency_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's urgency class probabilities from the forest, most likely first."""
    cases = labelled_cases(spark, tables_dir)
    train, _ = split_for(cases, "urgency_label")
    model = ml.train_forest(ml.with_balanced_weights(train, "urgency_label"), "urgency_label", "predicted_urgency",
                            FOREST)
    return ml.class_probabilities(model, cases)


def kmeans_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means clusters of the scored backlog on six standardised features."""
    _, clustered = ml.cluster_cases(labelled_cases(spark, tables_dir), "kmeans", restarts=KMEANS_RESTARTS)
    return clustered.select("case_id", "cluster_id")


def hierarchical_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four clusters of Ward's hierarchy over the scored backlog, labelled by mean score."""
    _, clustered = ml.cluster_cases(labelled_cases(spark, tables_dir), "ward")
    return label_clusters(clustered).select("case_id", "cluster_id", "cluster_rank", "cluster_label")


def save_models(models: dict[str, PipelineModel], folder: str) -> None:
    """Save each named pipeline under ``folder/<name>``, overwriting."""
    for name, model in models.items():
        model.write().overwrite().save(f"{folder.rstrip('/')}/{name}")


def load_models(folder: str, names) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{folder.rstrip('/')}/{name}") for name in names}


def model_store_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save both classifiers, the clusterer and its scaler, reload them and predict again."""
    cases = labelled_cases(spark, tables_dir)
    forests = train_forests(cases)
    clusterer, _ = ml.cluster_cases(cases, "kmeans", restarts=KMEANS_RESTARTS)
    scaler = PipelineModel(stages=clusterer.stages[:-1])
    kmeans = PipelineModel(stages=[clusterer.stages[-1]])
    models = {"urgency_model": forests["urgency"][0], "track_model": forests["track"][0],
              "cluster_scaler": scaler, "cluster_model": kmeans}
    folder = folder or shared_output_dir(spark, "models")
    save_models(models, folder)
    loaded = load_models(folder, models)

    keyed = cases.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    parts = []
    for m, tag in ((models, "before"), (loaded, "after")):
        u = m["urgency_model"].transform(keyed).select("_row", F.col("predicted_urgency").alias(f"urgency_{tag}"))
        t = m["track_model"].transform(keyed).select("_row", F.col("predicted_case_type").alias(f"track_{tag}"))
        c = m["cluster_model"].transform(m["cluster_scaler"].transform(keyed)).select(
            "_row", F.col("cluster_id").cast("int").alias(f"cluster_{tag}"))
        parts += [u, t, c]
    out = keyed.select("_row", "case_id")
    for p in parts:
        out = out.join(p, "_row")
    return out.select("case_id", "urgency_before", "urgency_after", "track_before", "track_after",
                      "cluster_before", "cluster_after")
