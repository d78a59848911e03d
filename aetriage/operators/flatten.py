"""Flattening raw report elements into the five staging datasets.

Each function takes raw elements (see ``aetriage.sources.documents.raw_reports``)
and is a narrow projection or explode: no shuffle.  ``typed`` variants parse the
receive date and age the way the loaded tables store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aetriage.functions import parse_age, parse_yyyymmdd, role_code
from aetriage.schemas import OUTCOME_FLAGS


def flatten_reports(kept: DataFrame) -> DataFrame:
    """Report header rows, all text: id, receive date, seriousness, reporter type
    and country (null when the primary source is null)."""
    return kept.select(
        F.col("safetyreportid").alias("report_id"),
        F.col("receivedate").alias("receive_date"),
        "serious",
        F.col("qualification").alias("reporter_type"),
        F.col("reportercountry").alias("reporter_country"))


def flatten_patients(kept: DataFrame) -> DataFrame:
    """Exactly one patient row per element, null fields when there is no patient."""
    return kept.select(
        F.col("safetyreportid").alias("report_id"),
        F.col("patientsex").alias("patient_sex"),
        F.col("patientonsetage").alias("patient_age"))


def flatten_drugs(kept: DataFrame) -> DataFrame:
    """One row per drug element, with role ``PS`` (primary suspect) or ``C``."""
    d = kept.select(F.col("safetyreportid").alias("report_id"),
                    F.explode("drugs").alias("d"))
    return d.select("report_id", F.col("d.medicinalproduct").alias("drug_name"),
                    role_code("d.drugcharacterization").alias("role_cod"))


def flatten_reactions(kept: DataFrame) -> DataFrame:
    """One row per reaction element; an element without a term gives a null term."""
    r = kept.select(F.col("safetyreportid").alias("report_id"),
                    F.explode("reactions").alias("r"))
    return r.select("report_id", F.col("r.reactionmeddrapt").alias("pt"))


def unpivot_outcomes(kept: DataFrame, flags: dict[str, str] = OUTCOME_FLAGS) -> DataFrame:
    """One outcome row per seriousness flag equal to ``1`` (text or number)."""
    codes = F.array_compact(F.array(*[
        F.when(F.col(flag) == F.lit("1"), F.lit(code)) for flag, code in flags.items()]))
    return kept.select(F.col("safetyreportid").alias("report_id"),
                       F.explode(codes).alias("outcome_code"))


def normalized_counts(kept: DataFrame) -> DataFrame:
    """Per element: how many drug and reaction elements it holds once normalized."""
    return kept.select(F.col("safetyreportid").alias("report_id"),
                       F.size("drugs").cast("int").alias("drug_count"),
                       F.size("reactions").cast("int").alias("reaction_count"))


def parsed_receive_dates(kept: DataFrame) -> DataFrame:
    """Report id and receive date parsed from ``yyyyMMdd`` (invalid text gives null)."""
    return kept.select(F.col("safetyreportid").alias("report_id"),
                       parse_yyyymmdd("receivedate").alias("receive_date"))


def parsed_patient_ages(kept: DataFrame) -> DataFrame:
    """Report id and onset age as a 32-bit float (non-numeric text gives null)."""
    return kept.select(F.col("safetyreportid").alias("report_id"),
                       parse_age("patientonsetage").alias("patient_age"))


def flatten_all(kept: DataFrame) -> dict[str, DataFrame]:
    """The five staging datasets, every value as text."""
    return {
        "reports": flatten_reports(kept),
        "patients": flatten_patients(kept),
        "drugs": flatten_drugs(kept),
        "reactions": flatten_reactions(kept),
        "outcomes": unpivot_outcomes(kept),
    }


def type_tables(text_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast staging text into the normalized table types: dates from ``yyyyMMdd``,
    ages to 32-bit floats."""
    out = dict(text_tables)
    if "reports" in out:
        out["reports"] = out["reports"].withColumn(
            "receive_date", parse_yyyymmdd("receive_date"))
    if "patients" in out:
        out["patients"] = out["patients"].withColumn("patient_age", parse_age("patient_age"))
    return out


def typed_tables(kept: DataFrame) -> dict[str, DataFrame]:
    """The five normalized tables straight from kept raw elements."""
    return type_tables(flatten_all(kept))
