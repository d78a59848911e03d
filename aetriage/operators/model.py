"""Severity model: inputs, class-balanced random forest, search, scoring.

Training grows a distributed random forest (each tree on a bootstrap
sample of 20% of the rows, Gini impurity, balanced class weights).  The search
draws settings from the grid with a fixed seed and scores each by average
precision over stratified folds; the forests of a fold grow in one Spark job, and
folds run a few at a time from a thread pool.  Only the fitted model, a handful of per-fit
metrics and the per-class counts reach the driver.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from aetriage.functions.columns import DECIMAL
from aetriage.operators import metrics
from aetriage.operators.forest import Forest, Growth, grow_forests, with_part_scores
from aetriage.operators.sampling import class_counts, class_weights, stratified_assign
from aetriage.schemas import MODEL_INPUTS
from aetriage.sources.tables import few_rows, written_once

MIN_ROWS = 500

# Search grid: trees x depth x minimum rows per leaf x features tried per split.
GRID = {
    "num_trees": (100, 200),
    "max_depth": (10, 15, 20),
    "min_leaf": (2, 5, 10),
    "features_per_split": ("sqrt", "log2"),
}


class TooFewRows(ValueError):
    """Raised when there are too few feature rows to train and evaluate."""


@dataclass(frozen=True, order=True)
class Setting:
    num_trees: int
    max_depth: int
    min_leaf: int
    features_per_split: str


def model_inputs(model_features: DataFrame) -> DataFrame:
    """``report_id``, ``label`` and the seven inputs as doubles, in model order.

    ``reporter_type`` is read as a number; null or non-numeric text gives -1, as
    does a missing year (the forest needs every input present).
    """
    def num(c):
        value = (F.when(F.col(c).rlike(DECIMAL), F.trim(c).try_cast("double"))
                 if c == "reporter_type" else F.col(c).cast("double"))
        return F.coalesce(F.when(~F.isnan(value), value), F.lit(-1.0))
    return model_features.select(
        "report_id", F.col("severe_outcome").cast("double").alias("label"),
        *[num(c).alias(c) for c in MODEL_INPUTS])


def features_per_split(strategy: str, n_inputs: int = len(MODEL_INPUTS)) -> str:
    """Number of inputs tried per split, as text (``sqrt`` and ``log2`` round down, so
    both mean 2 of 7 inputs)."""
    if strategy == "sqrt":
        return str(max(1, int(math.sqrt(n_inputs))))
    if strategy == "log2":
        return str(max(1, int(math.log2(n_inputs))))
    return strategy


def prepare(model_features: DataFrame, seed: int = 42, k: int = 3,
            min_rows: int = MIN_ROWS) -> DataFrame:
    """Model inputs with ``is_test`` and ``fold`` assigned, checkpointed for the
    repeated passes of training.

    Fails with ``TooFewRows`` unless there are more than ``min_rows`` rows.  The inputs
    are written before the split is assigned, so the feature pipeline runs once.
    """
    inputs = written_once(model_inputs(model_features), "model_inputs")
    counts = class_counts(inputs, "label")
    n = sum(counts.values())
    if n <= min_rows:
        raise TooFewRows(f"{n} feature rows; more than {min_rows} are needed to train")
    assigned = stratified_assign(inputs, "label", "report_id", 0.2, k, seed, counts)
    return _checkpointed(assigned.select("report_id", "label", "is_test", "fold", *MODEL_INPUTS))


def _checkpointed(rows: DataFrame) -> DataFrame:
    """Model rows for the many passes of training, spread over every core first (an
    explicit count, which adaptive execution does not coalesce away)."""
    spark = rows.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(parts, "report_id").checkpoint(eager=True)


def score(model: Forest, df: DataFrame) -> DataFrame:
    """Adds ``score`` (probability of label 1) and ``prediction`` (score > 0.5)."""
    return model.with_score(df).withColumn(
        "prediction", (F.col("score") > F.lit(0.5)).cast("int"))


def fit(train: DataFrame, setting: Setting, seed: int = 42) -> Forest:
    """Fit one class-balanced forest on the training rows."""
    return fit_all(train, [setting], seed)[0]


def fit_all(train: DataFrame, settings: list[Setting], seed: int = 42) -> list[Forest]:
    """Fit a class-balanced forest for each setting, all on the same training rows."""
    classes = class_weights(train).collect()  # one row per class
    weights = {int(r.label): r.weight for r in classes}
    return grow_forests(train, sum(r.n for r in classes), "report_id", "label", list(MODEL_INPUTS), [Growth(
        s.num_trees, s.max_depth, s.min_leaf, int(features_per_split(s.features_per_split)),
        share=0.2, weights=(weights.get(0, 1.0), weights.get(1, 1.0)), seed=seed) for s in settings])


def draw_settings(n_iter: int = 8, seed: int = 42, grid: dict = GRID) -> list[Setting]:
    """``n_iter`` distinct settings drawn from the grid with a fixed seed."""
    space = [Setting(*v) for v in itertools.product(*grid.values())]
    return random.Random(seed).sample(space, min(n_iter, len(space)))


def _fold_scores(train: DataFrame, settings: list[Setting], fold: int, seed: int) -> DataFrame:
    """Scores of a fold's rows by the forest of each setting, grown on the other folds: one row
    for each row and place in ``settings``.

    Of forests that differ only in their number of trees and their depth, the smaller ones are
    parts of the largest, so their trees are grown once.
    """
    alike = defaultdict(list)
    for s in settings:
        alike[s.min_leaf, features_per_split(s.features_per_split)].append(s)
    forests = fit_all(train.where(F.col("fold") != fold), [
        Setting(max(s.num_trees for s in group), max(s.max_depth for s in group), *kind)
        for kind, group in alike.items()], seed)
    scored = with_part_scores(train.where(F.col("fold") == fold), forests, [
        [(s.num_trees, s.max_depth) for s in group] for group in alike.values()])
    places = [settings.index(s) for group in alike.values() for s in group]
    return scored.select(F.lit(fold).alias("fold"), "label", F.explode(F.arrays_zip(
        F.array(*map(F.lit, places)).alias("setting"), F.col("scores").alias("score"))).alias("s")
        ).select("fold", "label", "s.*")


def _fold_ap(judged: Callable[[int], dict], setting: Setting, fold: int, seed: int) -> tuple:
    s = judged(seed)[setting, fold]
    return setting, fold, s["rows"], s["average_precision"]


def cross_validate(train: DataFrame, settings: list[Setting], k: int = 3, seed: int = 42,
                   parallelism: int = 4) -> DataFrame:
    """Held-out average precision of every (setting, fold) fit: one row each."""
    spark = train.sparkSession
    # Settings that name the same number of inputs differently share their fits.
    forests = {s: (s.num_trees, s.max_depth, s.min_leaf, features_per_split(s.features_per_split))
               for s in settings}
    different = list({forests[s]: s for s in settings}.values())

    @cache
    def judged(seed: int) -> dict[tuple[Setting, int], Row]:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scored = pool.map(lambda fold: _fold_scores(train, different, fold, seed), range(k))
            return {(different[r.setting], r.fold): r for r in metrics.curve_summaries(
                reduce(DataFrame.unionAll, scored), ("setting", "fold"))}

    results = {(forests[s], f): (int(n), None if ap is None else float(ap)) for s, f, n, ap in (
        _fold_ap(judged, s, f, seed) for s in different for f in range(k))}
    rows = [(s.num_trees, s.max_depth, s.min_leaf, s.features_per_split, f,
             *results[forests[s], f]) for s in settings for f in range(k)]
    return few_rows(spark, rows, "num_trees int, max_depth int, min_leaf int, "
                                 "features_per_split string, fold int, n_rows bigint, "
                                 "average_precision double")


def rank_settings(fold_scores: DataFrame) -> DataFrame:
    """Mean and standard deviation of fold scores per setting, ranked (1 = best;
    ties by fewer trees, then smaller depth and leaf)."""
    per = fold_scores.groupBy("num_trees", "max_depth", "min_leaf", "features_per_split").agg(
        F.avg("average_precision").alias("mean_ap"),
        F.stddev_pop("average_precision").alias("std_ap"))
    # One row per drawn setting (a handful), so one ordered window is fine here.
    w = F.row_number().over(Window.orderBy(
        F.desc("mean_ap"), "num_trees", "max_depth", "min_leaf", "features_per_split"))
    return per.withColumn("rank", w.cast("int"))


@dataclass
class SearchResult:
    prepared: DataFrame
    fold_scores: DataFrame
    ranking: DataFrame
    best: Setting
    model: Forest


def random_search(prepared: DataFrame, n_iter: int = 8, k: int = 3, seed: int = 42,
                  grid: dict = GRID, parallelism: int = 4) -> SearchResult:
    """Draw settings, cross-validate each, refit the best on all training rows."""
    train = prepared.where(~F.col("is_test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fold_scores = cross_validate(train, draw_settings(n_iter, seed, grid), k, seed, parallelism)
        ranking = rank_settings(fold_scores)
        top = ranking.where(F.col("rank") == 1).collect()[0]
        best = Setting(top["num_trees"], top["max_depth"], top["min_leaf"],
                       top["features_per_split"])
        model = fit(train, best, seed)
    finally:
        train.unpersist()
    return SearchResult(prepared, fold_scores, ranking, best, model)


def backtest(model_features: DataFrame, setting: Setting, first_year: int, last_year: int,
             seed: int = 42, min_rows: int = MIN_ROWS, parallelism: int = 4) -> DataFrame:
    """Quality of a forest on each year's reports when it only knows those of earlier years.

    One row per year from ``first_year`` to ``last_year`` that has rows and more than
    ``min_rows`` before it.  Rows without a year are left out.  ``average_precision`` is
    null for a year without severe reports.
    """
    rows = _checkpointed(model_inputs(model_features.where("report_year is not null")))
    # One row per calendar year.
    counts = {int(r.report_year): r["count"] for r in rows.groupBy("report_year").count().collect()}
    earlier = {y: sum(n for x, n in counts.items() if x < y) for y in counts}
    years = [y for y in sorted(counts) if first_year <= y <= last_year and earlier[y] > min_rows]

    def judge(year: int) -> tuple:
        model = fit(rows.where(F.col("report_year") < year), setting, seed)
        found, = metrics.curve_summaries(score(model, rows.where(F.col("report_year") == year)))
        return (year, earlier[year], counts[year], float(found.prevalence), found.average_precision)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return few_rows(
            rows.sparkSession, list(pool.map(judge, years)), "report_year bigint, train_rows bigint, "
            "test_rows bigint, severe_share double, average_precision double")


def importances(spark: SparkSession, model: Forest) -> DataFrame:
    """Impurity importance per input, normalized, ranked largest first (ties by name)."""
    vals = model.importances().tolist()
    ranked = sorted(zip(MODEL_INPUTS, vals), key=lambda t: (-t[1], t[0]))
    return few_rows(spark, [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                    "feature string, importance double, rank int")
