"""Parsing staged JSON documents into raw report elements.

Parsing happens in two steps, both with built-in JSON expressions:

1. each document is parsed with ``results`` declared as an array of raw JSON
   text, which tells apart corrupt, empty and readable documents;
2. each element is exploded with its position and parsed on its own against the
   narrow report schema, so one malformed element never loses its neighbours.

A document is one row, so its elements are produced by a single task; documents
are spread over tasks by Spark's scan.  Everything after the explode is per
element and fully parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aetriage.functions import normalize_repeated
from aetriage.schemas import DOCUMENT, DRUG_ELEMENT, OUTCOME_FLAGS, REACTION_ELEMENT, REPORT_ELEMENT
from aetriage.sources.staging import json_documents

def parse_documents(docs: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Parse documents given as ``keys`` plus ``text``.

    Returns ``keys, status, results`` where status is ``corrupt`` (not one JSON
    object), ``empty`` (no, null or empty ``results``) or ``ok``; ``results`` holds
    the raw text of each element and is null unless the document is ``ok`` and
    ``results`` is a list.
    """
    # As the only element of a list, a document with anything after it doesn't parse.
    listed = F.from_json(F.concat(F.lit("["), "text", F.lit("]")), T.ArrayType(DOCUMENT))
    parsed = docs.select(*keys, "text", listed.alias("d"))
    results = F.col("d")[0]["results"]
    status = (F.when(F.coalesce(F.size("d"), F.lit(0)) != 1, "corrupt")
              .when(F.col("d")[0].isNull(), "corrupt")
              .when(F.size(results) > 0, "ok")
              .when(results.isNull() & F.get_json_object("text", "$.results").isNotNull(), "ok")
              .otherwise("empty"))
    return parsed.select(*keys, status.alias("status"),
                         F.when(status == "ok", results).alias("results"))


def ingest_status(staged: DataFrame) -> DataFrame:
    """Per staged ``.json`` file: ``path, status, n_reports``.

    ``n_reports`` counts every results element of a readable document, whether or
    not it carries an ID, and is 0 for empty and corrupt documents.
    """
    return status_of(parse_documents(json_documents(staged)))


def status_of(parsed_docs: DataFrame) -> DataFrame:
    """``path, status, n_reports`` of documents parsed by ``parse_documents``."""
    return parsed_docs.select(
        "path", "status",
        F.coalesce(F.size("results"), F.lit(0)).cast("bigint").alias("n_reports"))


def _id_state(element_text: Column, report_id: Column) -> Column:
    """``present``, ``null`` (explicit JSON null) or ``absent`` for the ID key.

    The key scan runs only for elements whose ID came back null.
    """
    has_key = F.array_contains(F.json_object_keys(element_text), F.lit("safetyreportid"))
    return (F.when(report_id.isNotNull(), "present")
            .when(F.coalesce(has_key, F.lit(False)), "null")
            .otherwise("absent"))


def raw_reports(staged: DataFrame) -> DataFrame:
    """One row per results element of every readable staged JSON document.

    Columns: ``path``, ``pos`` (position in results), ``id_state``, the report
    header fields as text, the six seriousness flags, patient sex and age text,
    and ``drugs`` / ``reactions`` normalized to lists of structs.  Repeated
    elements stay repeated.
    """
    return raw_elements(json_documents(staged))


def raw_elements(docs: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Report elements of ``keys`` + ``text`` documents (see ``raw_reports``)."""
    return explode_elements(parse_documents(docs, keys), keys)


def explode_elements(parsed_docs: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Report elements of documents already parsed by ``parse_documents``."""
    parsed_docs = parsed_docs.where(F.col("status") == "ok")
    elements = parsed_docs.select(*keys, F.posexplode("results").alias("pos", "element_text"))
    return _element_columns(elements, keys)


def document_elements(parsed_docs: DataFrame, keys: tuple[str, ...] = ("path",),
                      spread: int | None = None) -> DataFrame:
    """Every parsed document with its status: one row per element of a readable
    document, and one row with null ``pos`` for an empty or corrupt document.

    Status per file and the report elements both come from this one table, so a
    job can parse and write it once and derive the rest from the written copy.
    With ``spread``, element texts are hash-partitioned on (path, position) into
    that many partitions before the per-element parse, so one dominant
    document's elements are parsed by all tasks instead of one.
    """
    rows = parsed_docs.select(*keys, "status",
                              F.posexplode_outer("results").alias("pos", "element_text"))
    if spread:
        rows = rows.repartition(spread, "path", "pos")
    return _element_columns(rows, (*keys, "status"))


def elements_of(doc_elements: DataFrame) -> DataFrame:
    """The report elements of a ``document_elements`` table."""
    return doc_elements.where(F.col("pos").isNotNull()).drop("status")


def status_from_elements(doc_elements: DataFrame) -> DataFrame:
    """``path, status, n_reports`` of a ``document_elements`` table."""
    return doc_elements.groupBy("path", "status").agg(
        F.count("pos").cast("bigint").alias("n_reports"))


def _element_columns(elements: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    e = F.from_json("element_text", REPORT_ELEMENT).alias("e")
    parsed = elements.select(*keys, "pos", "element_text", e)
    rid = F.col("e.safetyreportid")
    return parsed.select(
        *keys,
        F.col("pos").cast(T.IntegerType()).alias("pos"),
        _id_state(F.col("element_text"), rid).alias("id_state"),
        rid.alias("safetyreportid"),
        F.col("e.safetyreportversion").alias("safetyreportversion"),
        F.col("e.receivedate").alias("receivedate"),
        F.col("e.serious").alias("serious"),
        *[F.col(f"e.{flag}").alias(flag) for flag in OUTCOME_FLAGS],
        F.col("e.primarysource.qualification").alias("qualification"),
        F.col("e.primarysource.reportercountry").alias("reportercountry"),
        F.col("e.patient.patientsex").alias("patientsex"),
        F.col("e.patient.patientonsetage").alias("patientonsetage"),
        normalize_repeated("e.patient.drug", DRUG_ELEMENT).alias("drugs"),
        normalize_repeated("e.patient.reaction", REACTION_ELEMENT).alias("reactions"),
    )


def kept_reports(raw: DataFrame) -> DataFrame:
    """Elements that can be loaded: ID present, not null and not ``UNKNOWN``.

    An empty ID is a valid ID.
    """
    return raw.where(F.col("safetyreportid").isNotNull()
                     & (F.col("safetyreportid") != F.lit("UNKNOWN")))


def raw_report_summary(raw: DataFrame) -> DataFrame:
    """Element view with drug and reaction counts instead of the lists."""
    return raw.select(
        "path", "safetyreportid", "safetyreportversion", "receivedate", "serious",
        F.size("drugs").cast("int").alias("n_drugs"),
        F.size("reactions").cast("int").alias("n_reactions"))
