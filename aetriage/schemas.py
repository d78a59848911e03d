"""Schemas and fixed vocabularies of adverse drug event reports.

Raw documents are nested JSON objects ``{"meta": {...}, "results": [report, ...]}``.
Every leaf is read as text so that codes written as JSON numbers (``1``) and as
strings (``"1"``) compare alike.  ``patient.drug`` and ``patient.reaction`` may be
a list or a lone object, so they are read as raw JSON text and normalized later.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Seriousness flags of a raw report and the outcome code each one sets.
OUTCOME_FLAGS: dict[str, str] = {
    "seriousnessdeath": "DE",
    "seriousnesslifethreatening": "LT",
    "seriousnesshospitalization": "HO",
    "seriousnessdisabling": "DS",
    "seriousnesscongenitalanomali": "CA",
    "seriousnessother": "OT",
}

# Outcome codes that make a report "severe": death, life-threatening, hospitalization.
SEVERE_CODES: tuple[str, ...] = ("DE", "LT", "HO")

# Watchlisted drug words; a drug name containing any of them flags the report.
WATCHLIST: tuple[str, ...] = (
    "ACETAMINOPHEN", "ASPIRIN", "DICLOFENAC", "DIGOXIN", "FENTANYL", "FUROSEMIDE",
    "HYDROCODONE", "IBUPROFEN", "LENALIDOMIDE", "METOCLOPRAMIDE", "MORPHINE",
    "OXYCODONE", "TRAMADOL", "WARFARIN",
)

# Manifest years selected by default for the bulk load.
DEFAULT_YEARS: tuple[str, ...] = tuple(str(y) for y in range(2016, 2026))

# Model inputs, in the order the forest sees them.
MODEL_INPUTS: tuple[str, ...] = (
    "patient_age", "is_male", "polypharmacy_count", "primary_suspect_count",
    "is_high_risk_drug", "report_year", "reporter_type",
)

TABLE_NAMES: tuple[str, ...] = ("reports", "patients", "drugs", "reactions", "outcomes")
CHILD_TABLES: tuple[str, ...] = ("patients", "drugs", "reactions", "outcomes")


def _struct(*names: str, **typed: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


# One report element.  Only the fields the pipeline uses are declared, which keeps
# the parse narrow (dosage texts and indications are never materialized).
REPORT_ELEMENT = T.StructType(
    [T.StructField(n, S) for n in (
        "safetyreportid", "safetyreportversion", "receivedate", "receiptdate", "serious",
        *OUTCOME_FLAGS, "occurcountry")]
    + [
        T.StructField("primarysource", _struct("qualification", "reportercountry")),
        T.StructField("patient", _struct(
            "patientonsetage", "patientonsetageunit", "patientsex", "drug", "reaction")),
    ]
)

# Elements of ``patient.drug`` and ``patient.reaction`` once normalized to lists.
DRUG_ELEMENT = _struct("medicinalproduct", "drugcharacterization")
REACTION_ELEMENT = _struct("reactionmeddrapt")

# A whole document: each results element is kept as raw JSON text so that one bad
# element cannot discard the rest of its file.
DOCUMENT = T.StructType([
    T.StructField("results", T.ArrayType(S)),
])

# Listing of a staging folder as the binary-file reader returns it.
STAGED_FILES = T.StructType([
    T.StructField("path", S, False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

MANIFEST = _struct("file", "display_name", "size_mb")

# The five normalized tables.
TABLES: dict[str, T.StructType] = {
    "reports": T.StructType([
        T.StructField("report_id", S), T.StructField("receive_date", T.DateType()),
        T.StructField("serious", S), T.StructField("reporter_type", S),
        T.StructField("reporter_country", S)]),
    "patients": T.StructType([
        T.StructField("report_id", S), T.StructField("patient_sex", S),
        T.StructField("patient_age", T.FloatType())]),
    "drugs": _struct("report_id", "drug_name", "role_cod"),
    "reactions": _struct("report_id", "pt"),
    "outcomes": _struct("report_id", "outcome_code"),
}

# The same tables as flattened staging text (every value a string).
STAGING_TEXT: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(f.name, S) for f in schema.fields])
    for name, schema in TABLES.items()
}
