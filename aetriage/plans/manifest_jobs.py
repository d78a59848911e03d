"""Bulk-load planning jobs over the manifest and the staging folder listing in
``data_dir`` (``manifest_partitions.parquet``, ``staged_files.parquet``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aetriage.sources import manifest as mf
from aetriage.sources.staging import read_staged_table, staged_size as size_of
from aetriage.sources.tables import table_path

log = logging.getLogger(__name__)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.read_manifest_table(spark, table_path(data_dir, "manifest_partitions"))


def _staged_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only names and sizes are needed; the content column is pruned from the scan.
    return read_staged_table(spark, table_path(data_dir, "staged_files")).select("path", "length")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest partition with its size as a number."""
    return mf.typed_manifest(_manifest(spark, data_dir))


def select_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose display name holds a year from 2016 to 2025."""
    return mf.select_partitions(_manifest(spark, data_dir))


def select_manifest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected partitions with size in GB and the staging path of their file.

    Their number and total size are logged.
    """
    manifest = _manifest(spark, data_dir)
    totals = mf.manifest_totals(mf.select_partitions(manifest)).first()
    log.info("%d partitions selected, %.2f GB compressed", totals.partitions, totals.total_gb)
    return mf.selected_with_paths(manifest)


def manifest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and compressed GB of the selected partitions."""
    return mf.manifest_totals(mf.select_partitions(_manifest(spark, data_dir)))


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected partition: extracted, archived or pending."""
    return mf.pending_partitions(_manifest(spark, data_dir), _staged_listing(spark, data_dir)) \
        .select("file", "relative_path", "state")


def plan_pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected partitions still to download after a stop."""
    return mf.plan_pending_downloads(_manifest(spark, data_dir),
                                     _staged_listing(spark, data_dir))


def staged_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and GB in the staging folder."""
    return size_of(_staged_listing(spark, data_dir))


_YEARS = "['2016', '2017', '2018', '2019', '2020', '2021', '2022', '2023', '2024', '2025']"
_SELECTED = f"""
SELECT * FROM manifest_partitions
WHERE display_name IS NOT NULL
  AND len(list_filter({_YEARS}, lambda y: contains(display_name, y))) > 0
"""
_REL = ("regexp_extract(file, '([^/]*)/[^/]*$', 1) || '/' || "
        "regexp_replace(regexp_extract(file, '[^/]*$'), '[.]zip$', '')")
_STAGED_NAMES = """
SELECT DISTINCT regexp_extract(path, '([^/]*/[^/]*)$', 1) AS staged_name
FROM staged_files WHERE len(string_split(path, '/')) >= 3
"""

READ_MANIFEST_SQL = """
SELECT file, display_name, TRY_CAST(trim(size_mb) AS DOUBLE) AS size_mb FROM manifest_partitions
"""

SELECT_PARTITIONS_SQL = f"SELECT file, display_name, size_mb FROM ({_SELECTED})"

SELECT_MANIFEST_PARTITIONS_SQL = f"""
SELECT file, display_name, TRY_CAST(trim(size_mb) AS DOUBLE) / 1024.0 AS size_gb,
       {_REL} AS relative_path
FROM ({_SELECTED})
"""

MANIFEST_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS partitions,
       coalesce(sum(coalesce(TRY_CAST(trim(size_mb) AS DOUBLE), 0.0)), 0.0) / 1024.0 AS total_gb
FROM ({_SELECTED})
"""

PENDING_PARTITIONS_SQL = f"""
WITH sel AS (SELECT file, {_REL} AS relative_path FROM ({_SELECTED})),
names AS ({_STAGED_NAMES})
SELECT file, relative_path,
  CASE WHEN relative_path IN (SELECT staged_name FROM names) THEN 'extracted'
       WHEN relative_path || '.zip' IN (SELECT staged_name FROM names) THEN 'archived'
       ELSE 'pending' END AS state
FROM sel
"""

PLAN_PENDING_DOWNLOADS_SQL = f"""
WITH sel AS (SELECT file, display_name, {_REL} AS relative_path FROM ({_SELECTED})),
names AS ({_STAGED_NAMES})
SELECT file, display_name, relative_path FROM sel
WHERE relative_path NOT IN (SELECT staged_name FROM names)
"""

STAGED_SIZE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_files, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       coalesce(sum(length), 0) / (1024.0 * 1024.0 * 1024.0) AS total_gb
FROM staged_files
"""
