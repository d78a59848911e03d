"""Reaction-term profile: how often each reported reaction term co-occurs with a
severe outcome.

Terms are compared as exact text.  The distinct-report count is two partial
aggregates, (term, report) then term, so a term carried by a third of all rows
is combined map-side rather than gathered in one task.

A task sorts its reactions for the joins and then holds their (term, report) pairs, so
the number of tasks follows the number of reactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.operators.features import label_severe
from aetriage.schemas import SEVERE_CODES


def reaction_summary(reports: DataFrame, reactions: DataFrame, outcomes: DataFrame,
                     codes: Sequence[str] = SEVERE_CODES,
                     rows_per_task: int = 1_000_000) -> DataFrame:
    """Per non-null term among loaded reports: ``pt, n_reports, n_severe,
    severe_share`` (severe as in the feature label)."""
    parts = max(int(reactions.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-reactions.count() // rows_per_task))
    # All three are dealt alike: a join takes the task count of a side that is already grouped.
    reports, reactions, outcomes = (
        table.select("report_id", *more).repartition(parts, "report_id") for table, more in (
            (reports, []), (reactions.where(F.col("pt").isNotNull()), ["pt"]),
            (outcomes, ["outcome_code"])))
    labelled = reactions.join(label_severe(reports, outcomes, codes), "report_id")
    per_report = labelled.groupBy("pt", "report_id").agg(F.max("severe_outcome").alias("_severe"))
    return per_report.groupBy("pt").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reports"),
        F.sum("_severe").cast("bigint").alias("n_severe"),
    ).withColumn("severe_share", F.col("n_severe") / F.col("n_reports"))


REACTION_SUMMARY_SQL = """
WITH severe AS (
  SELECT DISTINCT report_id FROM outcomes WHERE outcome_code IN ('DE', 'LT', 'HO')
),
per_report AS (
  SELECT x.pt, x.report_id, max(CASE WHEN s.report_id IS NULL THEN 0 ELSE 1 END) AS sev
  FROM reactions x LEFT JOIN severe s ON x.report_id = s.report_id
  WHERE x.pt IS NOT NULL AND x.report_id IN (SELECT report_id FROM reports)
  GROUP BY x.pt, x.report_id
)
SELECT pt, CAST(count(*) AS BIGINT) AS n_reports, CAST(sum(sev) AS BIGINT) AS n_severe,
       sum(sev) / count(*) AS severe_share
FROM per_report GROUP BY pt
"""
