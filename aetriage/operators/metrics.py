"""Precision-recall evaluation of scored rows (``label`` 0/1, ``score``, ``prediction``).

Scores are first reduced to one row per distinct score (a partial aggregate), so
the curve is as long as the number of distinct scores, not rows.  Cumulative
counts over scores from high to low use ordered score buckets: per-bucket totals
form a small table whose running offsets are broadcast, and the window runs only within
a bucket, never over all scores in one task.  Quantiles of the distinct scores part the
buckets, so clustered scores spread over the tasks as well.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from aetriage.sources.tables import few_rows


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score",
                 by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct score: positives and negatives at exactly that score."""
    y = F.col(label).cast("long")
    return scored.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.sum(y).alias("_tp"), F.sum(1 - y).alias("_fp"))


def with_buckets(counts: DataFrame, buckets: int) -> DataFrame:
    """Adds ``_bucket``: 0 for the highest thresholds, with about equally many in each."""
    step = max(1, math.isqrt(buckets))
    borders = counts.agg(F.percentile_approx(
        "threshold", [k / buckets for k in range(1, buckets)], 100 * buckets).alias("all")).select(
        F.struct("all", F.filter("all", lambda _, i: i % step == step - 1).alias("some"))).scalar()

    def above(borders):
        return F.size(F.filter(borders, lambda border: border > F.col("threshold")))

    # Only every so many borders and those that follow the last one passed are compared.
    passed = (F.size("_borders.some") - above("_borders.some")) * step
    return counts.withColumn("_borders", borders).withColumn("_passed", passed).withColumn(
        "_near", F.slice("_borders.all", F.col("_passed") + 1, F.lit(step))).withColumn(
        "_bucket", F.size("_borders.all") - F.col("_passed") - F.size("_near") + above("_near")).drop(
        "_borders", "_passed", "_near")


def pr_points(scored: DataFrame, label: str = "label", score: str = "score",
              buckets: int = 200, by: tuple[str, ...] = ()) -> DataFrame:
    """Cumulative counts per distinct score, high to low: ``threshold, tp, fp,
    d_tp, d_fp, positives, rows`` (``d_*`` are the counts at that score alone).
    Rows that differ in the columns ``by`` belong to different curves."""
    return _points(with_buckets(score_counts(scored, label, score, by), buckets), by)


def _points(b: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The points of ``pr_points`` from counts per distinct score with their buckets."""
    totals = b.groupBy(*by, "_bucket").agg(F.sum("_tp").alias("_btp"), F.sum("_fp").alias("_bfp"))
    everything = Window.partitionBy(*by)
    before = everything.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_btp").over(before), F.lit(0)).alias("_otp"),
        F.coalesce(F.sum("_bfp").over(before), F.lit(0)).alias("_ofp"),
        F.sum("_btp").over(everything).alias("positives"),
        (F.sum("_btp").over(everything) + F.sum("_bfp").over(everything)).alias("rows"))
    running = Window.partitionBy(*by, "_bucket").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, 0)
    return b.join(F.broadcast(offsets), [*by, "_bucket"]).select(
        *by, "threshold",
        (F.col("_otp") + F.sum("_tp").over(running)).alias("tp"),
        (F.col("_ofp") + F.sum("_fp").over(running)).alias("fp"),
        F.col("_tp").alias("d_tp"), F.col("_fp").alias("d_fp"),
        "positives", "rows")


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct score (``threshold, tp, fp, precision, recall``) plus
    the anchor with no threshold, precision 1 and recall 0."""
    pts = pr_points(scored, label, score)
    curve = pts.select(
        "threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div(F.col("tp"), F.col("positives")).alias("recall"))
    anchor = few_rows(
        scored.sparkSession, [(None, 0, 0, 1.0, 0.0)],
        "threshold double, tp bigint, fp bigint, precision double, recall double")
    return curve.unionByName(anchor)


def _areas(pts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Average precision, trapezoid area and prevalence from ``pr_points``."""
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    ptp, pfp = F.col("tp") - F.col("d_tp"), F.col("fp") - F.col("d_fp")
    prev_precision = F.when((ptp + pfp) == 0, F.lit(1.0)).otherwise(_div(ptp, ptp + pfp))
    gain = F.col("d_tp").cast("double")
    return pts.groupBy(*by).agg(
        F.sum(gain * precision).alias("_ap"),
        F.sum(gain * (precision + prev_precision) / 2.0).alias("_trap"),
        F.max("positives").alias("_pos"), F.max("rows").alias("_rows"))


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Step-sum area: sum over thresholds of recall gain times precision; null
    without positives."""
    a = _areas(pr_points(scored, label, score))
    return a.select(F.when(F.col("_pos") > 0, _div(F.col("_ap"), F.col("_pos")))
                    .alias("average_precision"))


def pr_auc_trapezoid(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the curve, anchor (recall 0, precision 1) included."""
    a = _areas(pr_points(scored, label, score))
    return a.select(F.when(F.col("_pos") > 0, _div(F.col("_trap"), F.col("_pos")))
                    .alias("pr_auc"))


def curve_summary(scored: DataFrame, label: str = "label", score: str = "score",
                  by: tuple[str, ...] = ()) -> DataFrame:
    """One row: rows, positives, prevalence, average precision and trapezoid area.
    With ``by``, one row for each group of rows alike in these columns, which may not be null."""
    return _summary(pr_points(scored, label, score, by=by), by)


def curve_summaries(scored: DataFrame, by: tuple[str, ...] = (), buckets: int = 200) -> list[Row]:
    """The rows of ``curve_summary``.  The scores are computed once and, like their buckets, kept
    until the summaries are there."""
    counts = score_counts(scored, by=by).persist(StorageLevel.MEMORY_AND_DISK)
    placed = with_buckets(counts, buckets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _summary(_points(placed, by), by).collect()
    finally:
        placed.unpersist()
        counts.unpersist()


def _summary(points: DataFrame, by: tuple[str, ...]) -> DataFrame:
    a = _areas(points, by)
    has_pos = F.col("_pos") > 0
    return a.select(
        *by, F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("positives"),
        _div(F.col("_pos"), F.col("_rows")).alias("prevalence"),
        F.when(has_pos, _div(F.col("_ap"), F.col("_pos"))).alias("average_precision"),
        F.when(has_pos, _div(F.col("_trap"), F.col("_pos"))).alias("pr_auc"))


def baseline_lift(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Prevalence, trapezoid area and relative lift ``area / prevalence - 1``."""
    s = curve_summary(scored, label, score)
    return s.select("prevalence", "pr_auc",
                    (_div(F.col("pr_auc"), F.col("prevalence")) - 1.0).alias("lift"))


def _cells(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return scored.agg(*[
        F.sum(((y == a) & (p == b)).cast("long")).alias(f"c{a}{b}")
        for a in (0, 1) for b in (0, 1)])


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair; all four pairs are present."""
    cells = _cells(scored, label, prediction)
    rows = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                     F.coalesce(F.col(f"c{a}{b}"), F.lit(0)).cast("bigint").alias("n"))
            for a in (0, 1) for b in (0, 1)]
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted
    averages; a zero denominator gives 0."""
    c = {k: F.coalesce(F.col(f"c{k}"), F.lit(0)).cast("double") for k in ("00", "01", "10", "11")}

    def z(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    prec = {1: z(c["11"], c["11"] + c["01"]), 0: z(c["00"], c["00"] + c["10"])}
    rec = {1: z(c["11"], c["11"] + c["10"]), 0: z(c["00"], c["00"] + c["01"])}
    f1 = {k: z(2 * prec[k] * rec[k], prec[k] + rec[k]) for k in (0, 1)}
    sup = {1: c["10"] + c["11"], 0: c["00"] + c["01"]}
    total = sup[0] + sup[1]

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = [
        row("0", prec[0], rec[0], f1[0], sup[0]),
        row("1", prec[1], rec[1], f1[1], sup[1]),
        row("accuracy", null, null, z(c["00"] + c["11"], total), total),
        row("macro avg", (prec[0] + prec[1]) / 2, (rec[0] + rec[1]) / 2, (f1[0] + f1[1]) / 2,
            total),
        row("weighted avg", z(prec[0] * sup[0] + prec[1] * sup[1], total),
            z(rec[0] * sup[0] + rec[1] * sup[1], total),
            z(f1[0] * sup[0] + f1[1] * sup[1], total), total),
    ]
    return _cells(scored, label, prediction).select(
        F.explode(F.array(*rows)).alias("r")).select("r.*")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction"):
    """Share of rows whose prediction equals the label (a Column aggregate)."""
    return F.avg((F.col(label).cast("int") == F.col(prediction).cast("int")).cast("double"))


def approx_pr_curve(scored: DataFrame, label: str = "label", score: str = "score",
                    n_bins: int = 1000) -> DataFrame:
    """Binned curve for very large scored sets: scores in [0, 1] fall into at most
    ``n_bins`` equal-width bins, so the cumulative pass runs over a table of at
    most ``n_bins`` rows whatever the data size.

    Columns: ``threshold`` (lower edge of the bin), cumulative ``tp`` and ``fp``,
    ``precision``, ``recall`` and the trapezoid ``pr_auc`` of the binned curve
    (anchor included), repeated on each row.
    """
    y = F.col(label).cast("long")
    s = F.least(F.greatest(F.col(score).cast("double"), F.lit(0.0)), F.lit(1.0))
    b = F.least(F.floor(s * n_bins), F.lit(n_bins - 1)).cast("int")
    bins = scored.groupBy(b.alias("bin")).agg(F.sum(y).alias("_tp"), F.sum(1 - y).alias("_fp"))
    down = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    cum = bins.select(
        (F.col("bin") / float(n_bins)).alias("threshold"), "_tp", "_fp",
        F.sum("_tp").over(down).alias("tp"), F.sum("_fp").over(down).alias("fp"),
        F.sum("_tp").over(everything).alias("_pos"))
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    ptp, pfp = F.col("tp") - F.col("_tp"), F.col("fp") - F.col("_fp")
    prev_p = F.when((ptp + pfp) == 0, F.lit(1.0)).otherwise(_div(ptp, ptp + pfp))
    area = F.sum(F.col("_tp") * (precision + prev_p) / 2.0).over(everything)
    return cum.select(
        "threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        precision.alias("precision"), _div(F.col("tp"), F.col("_pos")).alias("recall"),
        F.when(F.col("_pos") > 0, _div(area, F.col("_pos"))).alias("pr_auc"))
