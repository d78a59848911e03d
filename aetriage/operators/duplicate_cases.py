"""Reports under different IDs that describe the same case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aetriage.functions import bare_upper
from aetriage.operators.features import clean_patients
from aetriage.operators.pair_signals import reported_names, with_totals
from aetriage.sources.tables import written_once


def _set_digest(name: str) -> Column:
    """180 bits that stand for a set of distinct texts, whatever their order.

    Digests of the texts are combined by exclusive or, so a report with very many names
    is never gathered in one place.
    """
    digest = F.sha2(name, 256)
    return F.struct(*[F.bit_xor(F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint"))
                      .alias(f"part_{at}") for at in (1, 16, 31)])


def same_cases(reports: DataFrame, patients: DataFrame, drugs: DataFrame,
               reactions: DataFrame) -> DataFrame:
    """``report_id, case_id, reports`` for every report that shares its case with another.

    Reports of one case agree in age, sex, country, the set of drug names and the set of
    reaction terms.  A report that lacks one of them matches nothing.  ``case_id`` is the
    first ``report_id`` of the case.
    """
    drug_sets = reported_names(reports, drugs, "drug_name").groupBy("report_id").agg(
        _set_digest("name").alias("drugs"))
    term_sets = reported_names(reports, reactions, "pt").groupBy("report_id").agg(
        _set_digest("name").alias("terms"))
    # Adding zero makes one age of 0.0 and -0.0.
    age = (F.col("patient_age") + F.lit(0.0)).alias("age")
    described = reports.select("report_id", bare_upper("reporter_country").alias("country")).where(
        "country <> ''").join(clean_patients(patients), "report_id").join(
        drug_sets, "report_id").join(term_sets, "report_id")
    keyed = written_once(described.select("report_id", F.sha2(F.to_json(F.struct(
        age, "patient_sex", "country", "drugs", "terms")), 256).alias("case")), "described_cases")
    shared = written_once(keyed.groupBy(F.col("case").alias("name")).agg(
        F.min("report_id").alias("case_id"), F.count(F.lit(1)).alias("reports")).where(
        "reports > 1"), "shared_cases")
    return with_totals(keyed, shared, "case", "report_id").where("case_reports is not null").select(
        "report_id", F.col("case_case_id").alias("case_id"), F.col("case_reports").alias("reports"))
