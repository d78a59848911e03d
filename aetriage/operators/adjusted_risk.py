"""Severe reports of each drug against the number expected for its patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.operators.pair_signals import distinct_names
from aetriage.sources.tables import written_once

GROUP = ["is_male", "decade", "polypharmacy_count"]


def adjusted_drug_risk(features: DataFrame, drugs: DataFrame) -> DataFrame:
    """``drug_name, reports, severe_reports, expected_severe, risk_ratio``, one row per name.

    ``features`` are the model's feature rows.  Reports are grouped by sex, decade of age
    and number of drugs.  Each report adds the severe share of its group to what is
    expected of its drugs.  Reports are counted by drug and group before the shares are
    attached, so a drug or group with a third of all reports is a few rows by then.
    """
    rows = written_once(features.select(
        "report_id", "is_male", F.floor(F.col("patient_age").cast("double") / 10).alias("decade"),
        "polypharmacy_count", F.col("severe_outcome").cast("bigint").alias("severe")),
        "patient_groups")
    shares = rows.groupBy(*GROUP).agg(F.avg("severe").alias("share"))
    counts = distinct_names(drugs, "drug_name").join(rows, "report_id").groupBy(
        "name", *GROUP).agg(F.count(F.lit(1)).alias("reports"), F.sum("severe").alias("severe"))
    totals = counts.join(shares, GROUP).groupBy(F.col("name").alias("drug_name")).agg(
        F.sum("reports").alias("reports"), F.sum("severe").alias("severe_reports"),
        F.sum(F.col("reports") * F.col("share")).alias("expected_severe"))
    return totals.withColumn("risk_ratio", F.try_divide("severe_reports", "expected_severe"))
