"""How far the inputs of a model have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aetriage.schemas import MODEL_INPUTS


def drift_of(loaded: DataFrame, new: DataFrame,
             features: tuple[str, ...] = tuple(MODEL_INPUTS)) -> DataFrame:
    """``feature, loaded_mean, new_mean, drift``, one row per feature.

    ``drift`` is the largest distance between the two cumulative distributions, from 0 for
    equal shares to 1 for ranges that don't overlap.  A side without rows has no mean, and
    there is no drift.  Rows are counted per distinct value before they are sorted.
    """
    def values(rows, is_new):
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                             F.col(f).cast("double").alias("value"))
                                    for f in features]))
        return rows.select(cells.alias("c")).select("c.*", F.lit(1 - is_new).alias("loaded"),
                                                    F.lit(is_new).alias("new"))
    counts = values(loaded, 0).union(values(new, 1)).groupBy("feature", "value").agg(
        F.sum("loaded").alias("loaded"), F.sum("new").alias("new"))
    whole = Window.partitionBy("feature")
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(side):
        return F.try_divide(F.sum(side).over(up_to), F.sum(side).over(whole))
    compared = counts.withColumn("gap", F.abs(share("loaded") - share("new")))

    def mean(side):
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side))
    found = compared.groupBy("feature").agg(
        mean("loaded").alias("loaded_mean"), mean("new").alias("new_mean"),
        F.max("gap").alias("drift"))
    names = loaded.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left")
