"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.session import work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; ``links`` holds ``a, b``.

    The component is named by its smallest node.  Every pass rewires each node's
    neighbours to the smallest node among them, first the larger neighbours,
    then the smaller ones, until nothing changes.  Minima are combined before
    the shuffle, and every pass is written to the shared folder, so a node with
    very many links neither gathers in one task nor has to be computed again.
    """
    root = work_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b"))
    before, step = None, 0
    while True:
        path = f"{root}/pass-{step}"
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before, step = now, step + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = large.join(lowest, "a").where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
