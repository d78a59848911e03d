"""Ingestion jobs: staged JSON documents (and archives) to normalized tables.

Inputs are read from ``data_dir``: ``staged_files.parquet`` (a listing of the
staging folder with file bytes) and, for merges, the loaded tables.  A live
staging folder can be used instead through ``aetriage.sources.staging``.

Flow of the full ingestion::

    documents --parse once--> status, elements --max(version, path, pos)--> current
    elements --write--> five tables

The parsed elements and the current elements are written as tables before
anything reads them again, which cuts the lineage back to the JSON parse: a lost
executor re-reads a Parquet file instead of re-parsing documents, and nothing
the size of the input is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aetriage.operators import flatten, quality, versions
from aetriage.session import work_dir
from aetriage.sources import documents as docs_src
from aetriage.sources.archives import (
    archive_elements,
    archive_errors,
    archive_report_ids,
    archived_reports,
)
from aetriage.sources.staging import json_documents, read_staged_table
from aetriage.sources.tables import (
    read_ndjson,
    read_tables,
    row_counts,
    table_path,
    write_ndjson,
    write_tables,
)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged_table(spark, table_path(data_dir, "staged_files"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_src.raw_reports(staged(spark, data_dir))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_src.kept_reports(_raw(spark, data_dir))


# ---- element-level views -------------------------------------------------------------

def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw report element with its file and drug/reaction counts."""
    return docs_src.raw_report_summary(_raw(spark, data_dir))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged JSON file: ok, empty or corrupt, with its element count."""
    return docs_src.ingest_status(staged(spark, data_dir))


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_reports(_kept(spark, data_dir))


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_patients(_kept(spark, data_dir))


def flatten_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_drugs(_kept(spark, data_dir))


def flatten_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_reactions(_kept(spark, data_dir))


def unpivot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.unpivot_outcomes(_kept(spark, data_dir))


def normalize_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.normalized_counts(_kept(spark, data_dir))


def parse_receive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.parsed_receive_dates(_kept(spark, data_dir))


def parse_patient_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.parsed_patient_ages(_kept(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Load the staged documents and return the written quarantine table: elements and
    files that cannot be loaded, with the reason."""
    out_dir = out_dir or work_dir(spark, "ingest")
    ingest(staged(spark, data_dir), out_dir)
    return spark.read.parquet(table_path(out_dir, "quarantine"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated report IDs among the staged report elements."""
    return quality.check_primary_key(quality.staged_key_candidates(_raw(spark, data_dir)))


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_report_versions(_kept(spark, data_dir))


def current_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current element of every kept staged report ID (raw columns)."""
    return versions.latest_elements(_kept(spark, data_dir))


def current_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``current_elements`` without their drug and reaction lists."""
    return versions.latest_elements(_kept(spark, data_dir).drop("drugs", "reactions"))


# ---- whole ingestion -------------------------------------------------------------------

def _parsed_once(staged_files: DataFrame, folder: str, spread: int | None = None) -> DataFrame:
    """Parse the staged documents once into ``<folder>/staged_elements`` (one row
    per element, one per empty or corrupt file) and return its report elements
    as read back.  ``spread`` deals elements over so many tasks before they are
    parsed, for listings in which few documents hold most of the bytes."""
    spark = staged_files.sparkSession
    path = table_path(folder, "staged_elements")
    docs_src.document_elements(docs_src.parse_documents(json_documents(staged_files)),
                               spread=spread).write.mode("overwrite").parquet(path)
    return docs_src.elements_of(spark.read.parquet(path))


def ingest(staged_files: DataFrame, out_dir: str, spread: int | None = None
           ) -> dict[str, DataFrame]:
    """Ingest a staging listing into ``out_dir``.

    Documents are parsed once into ``staged_elements`` (one row per element, one
    per empty or corrupt file), written as Parquet (``spread``: see ``_parsed_once``);
    ``ingest_status``, ``quarantine``, ``current_elements`` and the five tables are derived from
    that written copy.  Every output replaces earlier output, so a rerun writes
    identical tables.  Returns the five tables as read back.
    """
    spark = staged_files.sparkSession
    _parsed_once(staged_files, out_dir, spread)
    doc_elements = spark.read.parquet(table_path(out_dir, "staged_elements"))
    raw = docs_src.elements_of(doc_elements)
    status = docs_src.status_from_elements(doc_elements)
    current = versions.latest_elements(docs_src.kept_reports(raw)).drop(
        "version", "n_elements")
    write_tables({"ingest_status": status, "quarantine": quality.quarantine(raw, status),
                  "current_elements": current}, out_dir)
    current = spark.read.parquet(table_path(out_dir, "current_elements"))
    write_tables(flatten.typed_tables(current), out_dir)
    return read_tables(spark, out_dir)


def ingest_staged_reports(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Whole ingestion of the staged documents; row count per written table."""
    out_dir = out_dir or work_dir(spark, "ingest")
    return row_counts(spark, ingest(staged(spark, data_dir), out_dir))


def export_staging_ndjson(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the five flattened staging datasets (all kept elements, repeats
    included, every value text) as NDJSON and count the lines written."""
    out_dir = out_dir or work_dir(spark, "ndjson")
    parsed = _parsed_once(staged(spark, data_dir), work_dir(spark, "parsed"))
    write_ndjson(flatten.flatten_all(docs_src.kept_reports(parsed)), out_dir)
    return row_counts(spark, read_ndjson(spark, out_dir))


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the five tables from the flattened staging rows, refusing
    (``KeyViolation``, nothing written) when report IDs repeat or children lack
    a parent."""
    out_dir = out_dir or work_dir(spark, "load")
    # The parsed copy goes to a scratch folder, so a refused load writes nothing
    # to ``out_dir``.
    parsed = _parsed_once(staged(spark, data_dir), work_dir(spark, "parsed"))
    tables = flatten.typed_tables(docs_src.kept_reports(parsed))
    quality.assert_keys(tables, work_dir(spark, "refused"))
    write_tables(tables, out_dir)
    return row_counts(spark, read_tables(spark, out_dir))


# ---- archives --------------------------------------------------------------------------

def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report element of every staged ZIP member, plus one error row per
    damaged archive or unparsable member."""
    return archive_report_ids(staged(spark, data_dir))


def ingest_archived_reports(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Report header rows straight from staged ZIP archives (repeats kept).

    Archives are unpacked and parsed once into ``archive_elements``; ``reports`` and
    ``archive_errors`` (damaged archives and members that don't parse) are written
    from that copy beside it.
    """
    out_dir = out_dir or work_dir(spark, "archived")
    write_tables({"archive_elements": archive_elements(staged(spark, data_dir)).drop(
        "drugs", "reactions")}, out_dir)
    elements = spark.read.parquet(table_path(out_dir, "archive_elements"))
    write_tables({"archive_errors": archive_errors(elements),
                  "reports": archived_reports(elements)}, out_dir)
    return spark.read.parquet(table_path(out_dir, "reports"))
