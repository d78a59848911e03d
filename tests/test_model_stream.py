"""Forest training, search and scoring laws, and streaming ingestion that restarts
and still ends with the tables of one batch run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aetriage.operators import metrics
from aetriage.operators import model as M
from aetriage.plans import feature_jobs
from aetriage.schemas import MODEL_INPUTS

SMALL_GRID = {"num_trees": (10, 20), "max_depth": (4,), "min_leaf": (2,),
              "features_per_split": ("sqrt",)}


def test_too_few_rows_fails_clearly(spark):
    rows = spark.createDataFrame(
        [(f"r{i}", "1", 40.0, "1", 2020, 1, 1, 0, i % 2, 1) for i in range(50)],
        "report_id string, reporter_type string, patient_age float, patient_sex string, "
        "report_year bigint, polypharmacy_count bigint, primary_suspect_count bigint, "
        "is_high_risk_drug int, severe_outcome int, is_male tinyint")
    with pytest.raises(M.TooFewRows):
        M.prepare(rows)


def test_inputs_are_numbers(spark):
    rows = spark.createDataFrame(
        [("a", "Physician", 40.0, "1", None, 1, 1, 0, 1, 1), ("b", "3", 2.5, "2", 2020, 0, 0, 1, 0, 0)],
        "report_id string, reporter_type string, patient_age float, patient_sex string, "
        "report_year bigint, polypharmacy_count bigint, primary_suspect_count bigint, "
        "is_high_risk_drug int, severe_outcome int, is_male tinyint")
    got = {r.report_id: r for r in M.model_inputs(rows).collect()}
    assert got["a"].reporter_type == -1.0 and got["a"].report_year == -1.0
    assert got["b"].reporter_type == 3.0 and got["b"].label == 0.0
    assert M.model_inputs(rows).columns == ["report_id", "label", *MODEL_INPUTS]


def test_search_and_scores(spark, sf0001):
    prepared = M.prepare(feature_jobs.model_feature_rows(spark, sf0001)).persist()
    result = M.random_search(prepared, n_iter=2, grid=SMALL_GRID, parallelism=2)
    ranking = result.ranking.orderBy("rank").collect()
    assert len(ranking) == 2 and ranking[0].mean_ap == max(r.mean_ap for r in ranking)
    folds = result.fold_scores.collect()
    assert len(folds) == 6
    assert sum(r.n_rows for r in folds if r.num_trees == 10) == \
        prepared.where(~F.col("is_test")).count()
    test = M.score(result.model, prepared.where(F.col("is_test")))
    s = metrics.curve_summary(test).collect()[0]
    assert s.average_precision > s.prevalence
    scores = [r.score for r in test.select("score").collect()]
    assert all(0.0 <= x <= 1.0 for x in scores)
    again = [r.score for r in M.score(result.model, prepared.where(F.col("is_test")))
             .select("score").collect()]
    assert sorted(scores) == sorted(again)
    imp = M.importances(spark, result.model).collect()
    assert len(imp) == 7 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.rank for r in imp] == list(range(1, 8))


def test_draw_is_seeded_and_distinct():
    a, b = M.draw_settings(8, 42), M.draw_settings(8, 42)
    assert a == b and len(set(a)) == 8
    assert M.features_per_split("sqrt") == M.features_per_split("log2") == "2"


def test_model_inputs_of_odd_values(spark):
    from aetriage.operators.model import model_inputs
    rows = [("a", "3d", 2.5, None), ("b", " 5 ", float("nan"), 2020), ("c", "NaN", 1.0, 2021),
            ("d", None, 1.0, 2021)]
    features = spark.createDataFrame(
        [(i, 1, t, age, 1, year, 2, 1, 0) for i, t, age, year in rows],
        "report_id string, severe_outcome int, reporter_type string, patient_age float, "
        "is_male int, report_year long, polypharmacy_count long, primary_suspect_count long, "
        "is_high_risk_drug int")
    got = {r["report_id"]: (r["reporter_type"], r["patient_age"], r["report_year"])
           for r in model_inputs(features).collect()}
    assert got == {"a": (-1.0, 2.5, -1.0), "b": (5.0, -1.0, 2020.0), "c": (-1.0, 1.0, 2021.0),
                   "d": (-1.0, 1.0, 2021.0)}


def test_saved_model_scores_without_training(spark, sf0001, scratch, monkeypatch):
    from aetriage.plans import model_jobs as J
    folder = J.train(spark, sf0001, scratch, n_iter=2, grid=SMALL_GRID, parallelism=2)
    monkeypatch.setattr(M, "fit", None)  # nothing may be trained from here on
    rows = {r.report_id for r in feature_jobs.feature_rows(spark, sf0001).collect()}
    scores = J.score_reports(spark, sf0001, scratch).collect()
    assert {r.report_id for r in scores} == rows and len(scores) == len(rows)
    assert all(0 <= r.score <= 1 and r.prediction == (r.score > 0.5) for r in scores)
    every = {r.report_id: r.score for r in scores}
    test = spark.read.parquet(f"{folder}/test_scores.parquet").collect()
    assert len(test) == -(-len(rows) // 5)
    assert all(every[r.report_id] == pytest.approx(r.score) for r in test)

    summary = J.evaluate_severity_model(spark, sf0001, scratch).first()
    assert summary.test_rows == len(test) and summary.positives == sum(r.label for r in test)
    assert summary.average_precision > summary.prevalence
    report = {r.row_name: r for r in
              spark.read.parquet(f"{folder}/classification_report.parquet").collect()}
    assert report["1"].support == summary.positives
    assert report["accuracy"].f1 == pytest.approx(summary.accuracy)
    curve = spark.read.parquet(f"{folder}/pr_curve.parquet").collect()
    assert max(r.recall for r in curve) == 1 and len(curve) == len({r.score for r in test}) + 1

    folds = J.cv_fold_scores(spark, sf0001, scratch).collect()
    ranking = J.random_search(spark, sf0001, scratch).orderBy("rank").collect()
    means = [sum(f.average_precision for f in folds if f.num_trees == r.num_trees) / 3
             for r in ranking]
    assert len(folds) == 6 and [r.mean_ap for r in ranking] == pytest.approx(means)
    assert means == sorted(means, reverse=True)
    assert [r.rank for r in J.rank_importances(spark, sf0001, scratch).orderBy("rank").collect()
            ] == list(range(1, 8))
    loaded = {r.report_id for r in spark.read.parquet(f"{sf0001}/reports.parquet").collect()}
    new = J.score_new_reports(spark, sf0001, scratch).collect()
    assert new and not loaded & {r.report_id for r in new}
    queue = J.triage_queue(spark, sf0001, scratch).orderBy("queue_position").collect()
    assert [(r.report_id, r.score) for r in queue] == [
        (r.report_id, r.score) for r in sorted(new, key=lambda r: (-r.score, r.report_id))]
    assert [r.queue_position for r in queue] == list(range(1, len(new) + 1))
    rows = {r.report_id: r for r in J.new_report_features(spark, sf0001).collect()}
    assert all((r.patient_age, r.polypharmacy_count, r.is_high_risk_drug) == (
        rows[r.report_id].patient_age, rows[r.report_id].polypharmacy_count,
        rows[r.report_id].is_high_risk_drug) for r in queue)


def test_changed_tables_need_a_new_model(spark, scratch):
    from aetriage.plans import model_jobs as J
    for name in feature_jobs.FEATURE_INPUTS:
        spark.range(3).write.parquet(f"{scratch}/{name}.parquet")
    before = J.tables_state(spark, scratch)
    assert J.tables_state(spark, scratch) == before
    spark.range(1).write.mode("append").parquet(f"{scratch}/drugs.parquet")
    assert J.tables_state(spark, scratch) != before


def test_saved_model_outlives_changed_tables(spark, scratch, monkeypatch):
    from aetriage.plans import model_jobs as J
    trained = []

    def train(spark, data_dir, root, **search):
        trained.append(root)
        return J.publish_version(spark, {"test_scores": spark.range(1)}, root)
    monkeypatch.setattr(J, "train", train)
    for name in feature_jobs.FEATURE_INPUTS:
        spark.range(3).write.parquet(f"{scratch}/{name}.parquet")
    first = J.saved(spark, scratch)
    spark.range(1).write.mode("append").parquet(f"{scratch}/drugs.parquet")
    assert J.saved(spark, scratch) == first and len(trained) == 1
    second = J.trained(spark, scratch)  # a new model for the changed tables
    assert J.saved(spark, scratch) == second != first


def test_settings_with_the_same_inputs_share_their_fits(spark, monkeypatch):
    fits = []
    monkeypatch.setattr(M, "_fold_ap", lambda train, setting, fold, seed:
                        fits.append(setting) or (setting, fold, 10, 0.5))
    settings = [M.Setting(100, 20, 5, "sqrt"), M.Setting(100, 20, 5, "log2")]
    assert M.cross_validate(spark.range(1), settings).count() == 6 and len(fits) == 3


def test_more_settings_take_no_more_jobs(spark):
    tracker = spark.sparkContext.statusTracker()
    train = spark.range(900).select(
        F.col("id").cast("string").alias("report_id"), (F.col("id") % 7 % 2).cast("double").alias("label"),
        (F.col("id") % 3).cast("int").alias("fold"),
        *[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(40)).cast("double").alias(c) for c in MODEL_INPUTS])

    def jobs(settings):
        before = set(tracker.getJobIdsForGroup(None))
        scores = M.cross_validate(train, settings, parallelism=1).collect()
        assert len(scores) == 3 * len(settings) and all(r.n_rows == 300 for r in scores)
        return len(set(tracker.getJobIdsForGroup(None)) - before)

    few = jobs([M.Setting(4, 3, 2, "sqrt")])
    many = jobs([M.Setting(n, d, leaf, "sqrt") for n in (2, 4) for d in (2, 3) for leaf in (2, 5)])
    assert 0 < many <= few + 5  # plans may differ a little


def test_training_reads_its_rows_a_few_times(spark):
    tracker, group = spark.sparkContext.statusTracker(), "deep-forest"
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("report_id"), (F.col("id") % 3 % 2).cast("double").alias("label"),
        *[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(40)).cast("double").alias(c) for c in MODEL_INPUTS])
    spark.sparkContext.setJobGroup(group, group)
    try:
        M.fit(rows, M.Setting(20, 20, 2, "sqrt"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(tracker.getJobIdsForGroup(group)) <= 12


def test_forest_scores_the_test_split(spark, sf0001):
    from aetriage.plans import model_jobs as J
    split = {r.report_id: r.label for r in J.stratified_split(spark, sf0001).where("is_test").collect()}
    scored = J.train_forest(spark, sf0001).persist()
    rows = scored.collect()
    assert {r.report_id: r.label for r in rows} == split and len(rows) == len(split)
    assert all(0 <= r.score <= 1 and r.prediction == (r.score > 0.5) for r in rows)
    quality = metrics.curve_summary(scored).first()
    assert quality.average_precision > quality.prevalence
