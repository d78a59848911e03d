"""Splits, folds, weights and precision-recall metrics: exact quotas, laws that
hold for any partitioning, and hand-computed values."""

from __future__ import annotations

import math
import random

import pytest

from aetriage.operators import metrics


def _labelled(spark, n, share, parts):
    rows = [(f"id{i:05d}", 1.0 if random.Random(i).random() < share else 0.0)
            for i in range(n)]
    return spark.createDataFrame(rows, "report_id string, label double").repartition(parts)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int, prediction int")


def test_metric_fixture(spark):
    s = _scored(spark, [(0.9, 1, 1), (0.9, 0, 1), (0.5, 1, 0), (0.1, 0, 0)])
    assert metrics.average_precision(s).collect()[0][0] == pytest.approx(7 / 12)
    assert metrics.pr_auc_trapezoid(s).collect()[0][0] == pytest.approx(2 / 3)
    curve = {r.threshold: (r.tp, r.fp, r.precision, r.recall)
             for r in metrics.pr_curve(s).collect()}
    assert curve[None] == (0, 0, 1.0, 0.0)
    assert curve[0.9] == (1, 1, 0.5, 0.5)
    assert curve[0.5] == (2, 1, pytest.approx(2 / 3), 1.0)
    lift = metrics.baseline_lift(s).collect()[0]
    assert lift.prevalence == 0.5 and lift.lift == pytest.approx(2 / 3 / 0.5 - 1)
    rep = {r.row_name: r for r in metrics.classification_report(s).collect()}
    assert all(rep[k].f1 == pytest.approx(0.5) for k in rep)
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 4
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(s).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}


def test_metrics_without_positives(spark):
    s = _scored(spark, [(0.3, 0, 0), (0.2, 0, 0)])
    assert metrics.average_precision(s).collect()[0][0] is None
    assert metrics.pr_auc_trapezoid(s).collect()[0][0] is None
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(s).collect()}
    assert cells[(1, 1)] == 0 and cells[(0, 0)] == 2


def _brute_ap(pairs):
    pos = sum(y for _, y in pairs)
    ap, prev_r = 0.0, 0.0
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(y for s, y in pairs if s >= t)
        fp = sum(1 - y for s, y in pairs if s >= t)
        r = tp / pos
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    return ap


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_average_precision_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = [(round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(400)]
    s = _scored(spark, [(a, b, int(a > 0.5)) for a, b in pairs]).repartition(5)
    assert metrics.average_precision(s).collect()[0][0] == pytest.approx(_brute_ap(pairs))
    binned = metrics.approx_pr_curve(s, n_bins=100).collect()
    assert all(0.0 <= r.pr_auc <= 1.0 for r in binned)
