"""Signals from names that occur together in a report: drug with drug, drug with reaction.

Each report counts once per name and once per pair.  A pair's figures are set against what
its two names have without each other, which follows from each name's own totals: nothing
is counted over reports that lack a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.functions import bare_upper
from aetriage.operators.features import severe_reports
from aetriage.sources.tables import written_once

#: Names whose totals every task gets.  All others are in under a thousandth of the rows.
FREQUENT = 1000


def distinct_names(rows: DataFrame, column: str) -> DataFrame:
    """``report_id, name`` once per report and name.

    Names are upper-cased and freed of white space at both ends; null and empty ones are
    skipped.
    """
    return rows.select("report_id", bare_upper(column).alias("name")).where(
        "name <> ''").distinct()


def reported_names(reports: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``distinct_names`` of loaded reports."""
    return distinct_names(rows, column).join(reports.select("report_id"), "report_id", "left_semi")


def with_totals(pairs: DataFrame, totals: DataFrame, name: str, partner: str) -> DataFrame:
    """``pairs`` with the columns of ``totals`` for the name in column ``name``.

    A frequent name has a pair with almost every other one.  So totals of the ``FREQUENT``
    most frequent names are broadcast, and their pairs are dealt by the partner's name,
    not by their own.  ``totals`` has one row per ``name``, ordered by ``reports``.
    """
    values = [c for c in totals.columns if c != "name"]
    frequent = totals.orderBy(F.desc("reports"), "name").limit(FREQUENT).select(
        F.col("name").alias(name), F.struct(*values).alias("_frequent"))
    rest = totals.select(F.col("name").alias("_key"), F.struct(*values).alias("_rest"))
    known = pairs.join(F.broadcast(frequent), name, "left").withColumn("_key", F.when(
        F.col("_frequent").isNull(), F.col(name)).otherwise(F.concat(F.lit("\n"), partner)))
    found = F.coalesce("_frequent", "_rest")
    return known.join(rest, "_key", "left").select(
        *pairs.columns, *[found[c].alias(f"{name}_{c}") for c in values])


def drug_interactions(reports: DataFrame, drugs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For every two drugs of one report, how often they end severely together and apart.

    ``drug_a`` comes before ``drug_b`` in code-point order.  ``share_a_without_b`` is the
    severe share of reports that name ``drug_a`` but not ``drug_b``, null if there are none.
    """
    named = written_once(reported_names(reports, drugs, "drug_name").join(
        severe_reports(outcomes), "report_id", "left").select(
        "report_id", "name", F.coalesce("severe_outcome", F.lit(0)).cast("bigint").alias("severe")),
        "reported_drugs")
    totals = written_once(named.groupBy("name").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("severe").alias("severe")), "drug_totals")
    first = named.withColumnRenamed("name", "drug_a")
    second = named.select("report_id", F.col("name").alias("drug_b"))
    pairs = first.join(second, "report_id").where("drug_a < drug_b").groupBy(
        "drug_a", "drug_b").agg(F.count(F.lit(1)).alias("reports"),
                                F.sum("severe").alias("severe_reports"))
    both = with_totals(with_totals(pairs, totals, "drug_a", "drug_b"), totals, "drug_b", "drug_a")

    def alone(drug):
        return F.try_divide(F.col(f"{drug}_severe") - F.col("severe_reports"),
                            F.col(f"{drug}_reports") - F.col("reports"))
    return both.select("drug_a", "drug_b", "reports", "severe_reports",
                       (F.col("severe_reports") / F.col("reports")).alias("severe_share"),
                       alone("drug_a").alias("share_a_without_b"),
                       alone("drug_b").alias("share_b_without_a"))


def drug_reactions(reports: DataFrame, drugs: DataFrame, reactions: DataFrame) -> DataFrame:
    """For every suspect drug and reaction of one report, the proportional reporting ratio.

    ``prr`` is the term's share of the drug's reports over its share of all others, null
    where no other report has the term.
    """
    suspects = written_once(reported_names(
        reports, drugs.where("role_cod = 'PS'"), "drug_name"), "suspect_drugs")
    terms = written_once(reported_names(reports, reactions, "pt"), "reported_terms")

    def totals(names, of):
        return written_once(names.groupBy("name").agg(F.count(F.lit(1)).alias("reports")), of)
    pairs = suspects.withColumnRenamed("name", "drug_name").join(
        terms.withColumnRenamed("name", "pt"), "report_id").groupBy("drug_name", "pt").agg(
        F.count(F.lit(1)).alias("reports"))
    pairs = with_totals(pairs, totals(suspects, "drug_totals"), "drug_name", "pt")
    pairs = with_totals(pairs, totals(terms, "term_totals"), "pt", "drug_name")
    others = F.lit(reports.count()) - F.col("drug_reports")
    elsewhere = F.try_divide(F.col("reaction_reports") - F.col("reports"), others)
    return pairs.withColumnsRenamed(
        {"drug_name_reports": "drug_reports", "pt_reports": "reaction_reports"}).select(
        "drug_name", "pt", "reports", "drug_reports", "reaction_reports",
        F.try_divide(F.col("reports") / F.col("drug_reports"), elsewhere).alias("prr"))

