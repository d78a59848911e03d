"""Free-text drug names put under the shortest form in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.functions import single_spaced_upper
from aetriage.operators.pair_signals import with_totals
from aetriage.sources.tables import written_once


def base_names(names: DataFrame) -> DataFrame:
    """``name, base_name`` for every distinct ``name``: the shortest one whose words begin it.

    Every name is looked up by each of its beginnings, itself included, so nothing is
    compared in pairs.
    """
    words = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)),
                             lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    tried = names.select("name", F.explode(beginnings).alias("base_name"))
    known = names.select(F.col("name").alias("base_name"))
    return tried.join(known, "base_name").groupBy("name").agg(
        F.min(F.struct(F.length("base_name"), "base_name")).alias("_shortest")).select(
        "name", F.col("_shortest.base_name").alias("base_name"))


def normalize_names(drugs: DataFrame) -> DataFrame:
    """``drug_name, base_name, reports, base_reports``, one row per name.

    Names are upper-cased, and white space is dropped at both ends and turned into one
    blank inside; null and empty names are skipped.  ``base_reports`` counts the reports
    with any name of that base.
    """
    named = written_once(drugs.select(
        "report_id", single_spaced_upper("drug_name").alias("name")).where("name <> ''").distinct(),
        "drug_names")
    counts = written_once(named.groupBy("name").agg(F.count(F.lit(1)).alias("reports")),
                          "drug_name_counts")
    bases = written_once(counts.join(base_names(counts.select("name")), "name"), "base_names")
    of_base = with_totals(named, bases, "name", "report_id").groupBy(
        F.col("name_base_name").alias("base_name"), "report_id").agg(F.lit(1)).groupBy(
        "base_name").agg(F.count(F.lit(1)).alias("base_reports"))
    return bases.join(of_base, "base_name").select(
        F.col("name").alias("drug_name"), "base_name", "reports", "base_reports")
