"""Drug names ranked by association with severe outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.functions import bare_upper
from aetriage.operators.features import severe_reports
from aetriage.operators.ranking import ranked


def rank_drug_signals(reports: DataFrame, drugs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``drug_name, reports, severe_reports, severe_share, signal_rank``, one row per name.

    Names are upper-cased and freed of white space at both ends; null and empty ones are
    skipped.  Reports are counted by (name, report) first, so a name in a tenth of all
    rows is combined before the shuffle.
    """
    names = drugs.select("report_id", bare_upper("drug_name").alias("drug_name"))
    pairs = names.where("drug_name <> ''").groupBy("drug_name", "report_id").agg(
        F.count(F.lit(1)).alias("rows"))
    labelled = pairs.join(reports.select("report_id"), "report_id", "left_semi").join(
        severe_reports(outcomes), "report_id", "left")
    counted = labelled.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.coalesce("severe_outcome", F.lit(0))).cast("bigint").alias("severe_reports"))
    share = counted.withColumn("severe_share", F.col("severe_reports") / F.col("reports"))
    return ranked(share, [F.desc("severe_share"), F.desc("reports"), F.col("drug_name")],
                  "signal_rank")
