"""Sudden rises of a reaction under a suspect drug, quarter by quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aetriage.operators.pair_signals import distinct_names
from aetriage.sources.tables import written_once


def reaction_spikes(reports: DataFrame, drugs: DataFrame, reactions: DataFrame) -> DataFrame:
    """``drug_name, pt, quarter_start, reports, previous_reports, rise``.

    One row per suspect drug, reaction and quarter with a report of both.  ``rise`` is
    their share of the quarter's dated reports over their share in the four quarters
    before, null if those have no report of both.
    """
    dated = written_once(reports.where("receive_date is not null").select(
        "report_id", F.trunc("receive_date", "quarter").alias("quarter_start"),
        (F.year("receive_date") * 4 + F.quarter("receive_date")).alias("quarter")),
        "dated_reports")

    def in_year_before(count: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(count).over(window.orderBy("quarter").rangeBetween(-4, -1)),
                          F.lit(0))
    # One row per quarter of the calendar, so few enough for one task and a broadcast.
    quarters = dated.groupBy("quarter").agg(F.count(F.lit(1)).alias("all_reports"))
    quarters = quarters.withColumn("all_previous",
                                   in_year_before("all_reports", Window.partitionBy()))
    suspects = distinct_names(drugs.where("role_cod = 'PS'"), "drug_name")
    pairs = suspects.withColumnRenamed("name", "drug_name").join(dated, "report_id").join(
        distinct_names(reactions, "pt").withColumnRenamed("name", "pt"), "report_id").groupBy(
        "drug_name", "pt", "quarter", "quarter_start").agg(F.count(F.lit(1)).alias("reports"))
    pairs = pairs.withColumn("previous_reports", in_year_before(
        "reports", Window.partitionBy("drug_name", "pt")))
    now = F.col("reports") / F.col("all_reports")
    before = F.try_divide("previous_reports", "all_previous")
    return pairs.join(F.broadcast(quarters), "quarter").select(
        "drug_name", "pt", "quarter_start", "reports", "previous_reports",
        F.try_divide(now, before).alias("rise"))
