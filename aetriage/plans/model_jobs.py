"""Modelling jobs over the loaded tables in ``data_dir``.

Training publishes a folder with the tables ``forest`` (the tuned one), ``test_scores``,
``cv_fold_scores``, ``search_ranking``, ``importances``, ``test_summary``,
``classification_report`` and ``pr_curve``.  Other jobs read the newest one published
under their ``model_dir``, in any session.  Without a ``model_dir``, they use a folder of
this application that belongs to the present state of the tables, and train on first use.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.operators import metrics
from aetriage.operators import model as M
from aetriage.operators.drift import drift_of
from aetriage.operators.forest import Forest
from aetriage.operators.ranking import ranked
from aetriage.operators.sampling import approx_split, class_weights as weights_of
from aetriage.operators.sampling import stratified_assign
from aetriage.operators.features import model_feature_matrix
from aetriage.plans.feature_jobs import FEATURE_INPUTS, model_feature_rows
from aetriage.plans.table_jobs import new_report_features
from aetriage.schemas import MODEL_INPUTS
from aetriage.session import checkpoint_dir
from aetriage.sources.tables import current_version, few_rows, publish_version, table_path
from aetriage.sources.tables import written_once

#: The forest of jobs that don't search for settings.
FIXED = M.Setting(100, 10, 2, "sqrt")


def prepared_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assembled model rows with split and folds, checkpointed for repeated fits."""
    return M.prepare(model_feature_rows(spark, data_dir), seed)


def tables_state(spark: SparkSession, data_dir: str) -> str:
    """A text that changes whenever a file behind the feature rows does."""
    files = spark.read.format("binaryFile").load(
        [table_path(data_dir, name) for name in FEATURE_INPUTS])
    # Only names, times and sizes are read.
    state = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(
        F.xxhash64("path", "modificationTime", "length")).alias("mark")).first()
    return f"{state.n}-{state.mark & (2 ** 64 - 1):016x}"


def train(spark: SparkSession, data_dir: str, model_dir: str, seed: int = 42, **search) -> str:
    """Tune a forest, evaluate it on the held-out reports, and publish both under
    ``model_dir``; returns the new folder.  ``search`` goes to ``random_search``."""
    prepared = prepared_rows(spark, data_dir, seed)
    found = M.random_search(prepared, seed=seed, **search)
    scored = written_once(_test_scores(found.model, prepared), "test_scores")
    return publish_version(spark, {
        "forest": found.model.table(spark),
        "test_scores": scored,
        "cv_fold_scores": found.fold_scores,
        "search_ranking": found.ranking,
        "importances": M.importances(spark, found.model),
        "test_summary": _summary(scored),
        "classification_report": metrics.classification_report(scored),
        "pr_curve": metrics.pr_curve(scored)}, model_dir)


def trained(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """The newest published model folder, after training if there is none."""
    root = model_dir or f"{checkpoint_dir(spark)}/aetriage/models/{tables_state(spark, data_dir)}"
    folder = current_version(spark, root)
    if folder is None:
        folder = train(spark, data_dir, root)
        if model_dir is None:
            publish_version(spark, {"saved": few_rows(spark, [(folder,)], "folder string")},
                            _saved_models(spark, data_dir))
    return folder


def _saved_models(spark: SparkSession, data_dir: str) -> str:
    name = sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/aetriage/saved-models/{name}"


def saved(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """The model folder that was published last, even if the tables changed since then.

    Only where there is none, a model is trained.
    """
    latest = None if model_dir else current_version(spark, _saved_models(spark, data_dir))
    if latest:
        return spark.read.parquet(table_path(latest, "saved")).first().folder
    return trained(spark, data_dir, model_dir)


def _trained_table(spark: SparkSession, data_dir: str, model_dir: str | None,
                   name: str) -> DataFrame:
    return spark.read.parquet(table_path(trained(spark, data_dir, model_dir), name))


def _forest(spark: SparkSession, folder: str) -> Forest:
    return Forest.load(spark.read.parquet(table_path(folder, "forest")), list(MODEL_INPUTS))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the seven inputs as numbers, per feature row."""
    return M.model_inputs(model_feature_rows(spark, data_dir))


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read twice: for the class counts and for the rows.
    inputs = written_once(M.model_inputs(model_feature_rows(spark, data_dir)), "model_inputs")
    return stratified_assign(inputs, "label", "report_id", 0.2, 3, 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split with exact per-class test quotas, by seeded hash of report_id."""
    return _assigned(spark, data_dir).select(
        "report_id", F.col("label").cast("int").alias("label"), "is_test")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by independent seeded draws per row."""
    inputs = M.model_inputs(model_feature_rows(spark, data_dir))
    return approx_split(inputs, "report_id", 0.2, 42).select(
        "report_id", F.col("label").cast("int").alias("label"), "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    train = _assigned(spark, data_dir).where(~F.col("is_test"))
    return weights_of(train).select(F.col("label").cast("int").alias("label"), "n", "weight")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class-balanced folds of the training rows."""
    return _assigned(spark, data_dir).where(~F.col("is_test")).select(
        "report_id", F.col("label").cast("int").alias("label"), "fold")


def _test_scores(model, prepared: DataFrame) -> DataFrame:
    test = prepared.where(F.col("is_test"))
    return M.score(model, test).select(
        "report_id", F.col("label").cast("int").alias("label"), "score", "prediction")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest with fixed settings (100 trees, depth 10, leaf 2, 2 inputs per
    split) trained on the training split; scores of the test split."""
    prepared = prepared_rows(spark, data_dir)
    model = M.fit(prepared.where(~F.col("is_test")), FIXED)
    return _test_scores(model, prepared)


def _summary(scored: DataFrame) -> DataFrame:
    """Quality of scored reports in one row."""
    s = metrics.curve_summary(scored).withColumn("_k", F.lit(1))
    # Both sides are single aggregate rows joined on a constant key.
    acc = scored.agg(metrics.accuracy(scored).alias("accuracy")).withColumn("_k", F.lit(1))
    return s.join(acc, "_k").select(
        F.col("rows").alias("test_rows"), "positives", "prevalence", "average_precision",
        F.col("pr_auc").alias("pr_auc_trapezoid"),
        (F.try_divide(F.col("pr_auc"), F.col("prevalence")) - 1.0).alias("lift"), "accuracy")


def random_search(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The eight drawn settings with mean and spread of fold scores and rank."""
    return _trained_table(spark, data_dir, model_dir, "search_ranking").select(
        "num_trees", "max_depth", "min_leaf", "features_per_split", "mean_ap", "std_ap", "rank")


def cv_fold_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out average precision of every (setting, fold) pair of the search."""
    return _trained_table(spark, data_dir, model_dir, "cv_fold_scores")


def train_severity_model(spark: SparkSession, data_dir: str,
                         model_dir: str | None = None) -> DataFrame:
    """Split, tune, refit, evaluate, and return the scores of the held-out reports.

    With a ``model_dir``, a new model is trained and published there every time.
    """
    folder = train(spark, data_dir, model_dir) if model_dir else trained(spark, data_dir)
    return spark.read.parquet(table_path(folder, "test_scores"))


def evaluate_severity_model(spark: SparkSession, data_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Held-out quality of the tuned forest in one row."""
    return _trained_table(spark, data_dir, model_dir, "test_summary")


def score_reports(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores of every feature row (training and test) with the tuned forest."""
    return score_model_features(spark, data_dir, model_feature_rows(spark, data_dir), model_dir)


def rank_importances(spark: SparkSession, data_dir: str,
                     model_dir: str | None = None) -> DataFrame:
    """Impurity importance of each input in the tuned forest, largest first."""
    return _trained_table(spark, data_dir, model_dir, "importances")


def score_model_features(spark: SparkSession, data_dir: str, rows: DataFrame,
                         model_dir: str | None = None) -> DataFrame:
    """Score model-feature rows (``model_feature_matrix`` columns) with the tuned forest."""
    forest = _forest(spark, trained(spark, data_dir, model_dir))
    return M.score(forest, M.model_inputs(rows)).select(
        "report_id", "score", "prediction")


def score_new_reports(spark: SparkSession, data_dir: str,
                      model_dir: str | None = None) -> DataFrame:
    """Score staged reports not yet loaded, for triage of new arrivals."""
    new = model_feature_matrix(new_report_features(spark, data_dir))
    return score_model_features(spark, data_dir, new, model_dir)


def triage_queue(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """New reports in the order of their review, most probably severe first.

    They are scored by the model saved last, which stays in use until a new one is saved.
    """
    forest = _forest(spark, saved(spark, data_dir, model_dir))
    new = model_feature_matrix(new_report_features(spark, data_dir))
    scored = M.score(forest, M.model_inputs(new)).select(
        "report_id", "score", F.col("patient_age").cast("float").alias("patient_age"),
        F.col("polypharmacy_count").cast("bigint").alias("polypharmacy_count"),
        F.col("is_high_risk_drug").cast("int").alias("is_high_risk_drug"))
    return ranked(scored, [F.desc("score"), F.col("report_id")], "queue_position").select(
        "report_id", "queue_position", "score", "patient_age", "polypharmacy_count",
        "is_high_risk_drug")


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's inputs in new reports have moved from those it was trained on."""
    new = model_feature_matrix(new_report_features(spark, data_dir))
    return drift_of(model_inputs(spark, data_dir), M.model_inputs(new))


def backtest_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a forest trained on earlier years finds the severe reports of 2016 to 2025."""
    return M.backtest(model_feature_rows(spark, data_dir), FIXED, 2016, 2025)
