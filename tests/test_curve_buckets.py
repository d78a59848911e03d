"""Precision-recall points of clustered scores."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aetriage.operators import metrics


def test_clustered_scores_equal_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.random() < 0.3, 0.5 + rng.randrange(3000) * 1e-9) for _ in range(5000)]
    rows += [(True, 1.0), (False, 0.0), (True, 0.0)]
    scored = spark.createDataFrame([(int(y), s) for y, s in rows], "label int, score double")
    want, tp, fp = {}, 0, 0
    for score in sorted({s for _, s in rows}, reverse=True):
        tp += sum(y for y, s in rows if s == score)
        fp += sum(not y for y, s in rows if s == score)
        want[score] = tp, fp
    points = metrics.pr_points(scored)
    assert {r.threshold: (r.tp, r.fp) for r in points.collect()} == want
    assert metrics.pr_points(scored.limit(0)).count() == 0


def test_buckets_hold_equally_many_scores(spark):
    counts = spark.range(4000).select((0.5 + F.col("id") * 1e-9).alias("threshold"))
    found = metrics.with_buckets(counts, 10).groupBy("_bucket").agg(
        F.count("*").alias("n"), F.max("threshold").alias("top")).orderBy("_bucket").collect()
    assert len(found) == 10 and all(350 < r.n < 450 for r in found)
    assert [r.top for r in found] == sorted((r.top for r in found), reverse=True)


def test_curves_of_groups_equal_those_of_each_alone(spark):
    scored = spark.range(3000).select(
        (F.col("id") % 3).alias("part"), (F.xxhash64("id") % 2 == 0).cast("int").alias("label"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(500)) / 500 / (1 + F.col("id") % 3)).alias("score"))
    together = {r.part: r for r in metrics.curve_summary(scored, by=("part",)).collect()}
    assert len(together) == 3
    for part, r in together.items():
        alone = metrics.curve_summary(scored.where(F.col("part") == part)).first()
        assert tuple(r)[1:] == pytest.approx(tuple(alone))


def test_summaries_compute_each_score_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        computed.add(1)
        return i % 37 / 37

    rows = spark.range(500).select((F.col("id") % 2).alias("part"), (F.col("id") % 3 % 2).alias("label"), "id")
    found = metrics.curve_summaries(rows.withColumn("score", score("id")), ("part",))
    assert computed.value == 500
    plain = rows.withColumn("score", F.col("id") % 37 / 37)
    assert sorted(found) == sorted(metrics.curve_summary(plain, by=("part",)).collect())
