"""Jobs over the loaded tables: export, reload, key checks and merges of staged
reports into them."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.operators import features as feat
from aetriage.operators import flatten, quality, versions
from aetriage.plans.ingest_jobs import current_elements, current_headers, staged
from aetriage.session import work_dir
from aetriage.sources import documents as docs_src
from aetriage.sources.staging import json_documents, read_staged_paths, read_staging_folder
from aetriage.sources.tables import (
    as_staging_text,
    current_version,
    publish_version,
    read_ndjson,
    read_tables,
    row_counts,
    table_path,
    write_ndjson,
    write_tables as write_table_set,
    written_once,
)


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the five tables as Parquet (replacing earlier exports) and count
    the rows read back."""
    out_dir = out_dir or work_dir(spark, "export")
    write_table_set(read_tables(spark, data_dir), out_dir)
    return row_counts(spark, read_tables(spark, out_dir))


def read_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables for SQL (failing early on a missing one) and report
    each table's row and column counts."""
    tables = read_tables(spark, data_dir, register=True)
    counts = row_counts(spark, tables)
    widths = spark.createDataFrame([(n, len(df.columns)) for n, df in tables.items()],
                                   "table_name string, column_count int")
    return counts.join(widths, "table_name").select("table_name", "row_count", "column_count")


def ndjson_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loaded tables as all-text NDJSON and read them back with declared
    schemas; row count per table as read back."""
    out_dir = out_dir or work_dir(spark, "ndjson")
    write_ndjson(as_staging_text(read_tables(spark, data_dir)), out_dir)
    return row_counts(spark, read_ndjson(spark, out_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose report is missing from ``reports``."""
    return quality.check_foreign_keys(read_tables(spark, data_dir))


def staged_reports_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current staged version of each report as a typed ``reports`` row."""
    return flatten.type_tables({"reports": flatten.flatten_reports(
        current_headers(spark, data_dir))})["reports"]


def upsert_staged_reports(spark: SparkSession, data_dir: str,
                          out_root: str | None = None) -> DataFrame:
    """Merge the current staged reports into the loaded ``reports`` table and
    publish the merged table as a new version; returns the merged rows."""
    out_root = out_root or work_dir(spark, "upsert")
    loaded = read_tables(spark, data_dir, ("reports",))["reports"]
    merged = versions.upsert_reports(loaded, staged_reports_typed(spark, data_dir))
    folder = publish_version(spark, {"reports": merged}, out_root)
    return spark.read.parquet(table_path(folder, "reports"))


def refresh_after_merge(spark: SparkSession, data_dir: str,
                        out_root: str | None = None) -> DataFrame:
    """Replace every row of each staged report in all five tables, publish the
    merged set as a new version and count its tables."""
    out_root = out_root or work_dir(spark, "refresh")
    # Ten plans read the current elements: parse them once into a written table.
    latest = written_once(current_elements(spark, data_dir), "current_elements")
    merged = versions.merge_tables(read_tables(spark, data_dir), latest)
    folder = publish_version(spark, merged, out_root)
    return row_counts(spark, read_tables(spark, folder))


def staged_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the current staged reports, straight from the documents."""
    return _element_features(current_elements(spark, data_dir))


def new_report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the staged reports whose IDs are not loaded yet."""
    loaded = read_tables(spark, data_dir, ("reports",))["reports"].select(
        F.col("report_id").alias("safetyreportid"))
    return _element_features(current_elements(spark, data_dir).join(
        loaded, "safetyreportid", "left_anti"))


def _element_features(current: DataFrame) -> DataFrame:
    return feat.feature_matrix(flatten.typed_tables(written_once(current, "current_elements")))


# ---- resumable ingestion ---------------------------------------------------------------

_FILE = ("path", "modification_time", "length")


def committed_files(spark: SparkSession, state_root: str) -> DataFrame:
    """Ingested files: path, time, size, whether they were corrupt, and their run."""
    folder = current_version(spark, state_root)
    if folder is None:
        return spark.createDataFrame([], "path string, modification_time timestamp, "
                                         "length long, corrupt boolean, run long")
    return spark.read.parquet(table_path(folder, "committed"))


def _run_folder(state_root: str, run: int) -> str:
    return f"{state_root.rstrip('/')}/runs/{run}"


def _of_runs(files: DataFrame, state_root: str, name: str,
             none: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` of the runs that read ``files``; ``none()`` if there are no runs."""
    paths = [table_path(_run_folder(state_root, r.run), name)
             for r in files.select("run").distinct().collect()]
    return files.sparkSession.read.parquet(*paths) if paths else none()


def elements_of_state(spark: SparkSession, state_root: str) -> DataFrame:
    """``document_elements`` of all committed runs."""
    return _of_runs(committed_files(spark, state_root), state_root, "elements",
                    lambda: _no_elements(spark))


def _no_elements(spark: SparkSession) -> DataFrame:
    return docs_src.document_elements(docs_src.parse_documents(
        spark.createDataFrame([], "path string, text string")))


def _current(doc_elements: DataFrame) -> DataFrame:
    return versions.latest_elements(docs_src.kept_reports(docs_src.elements_of(doc_elements))
                                    ).drop("version", "n_elements")


def ingest_increment(staged_files: DataFrame, state_root: str, derived: tuple[str, ...] = (),
                     read: Callable[[list[str]], DataFrame] | None = None) -> int:
    """One resumable ingestion run over the files not yet committed; returns its number.

    A run reads only those files and writes their elements to a folder of its own.  Then it
    publishes the list of committed files, which is all that it rewrites.  Readers take
    the folders that this list names, so a stop at any point leaves the last complete
    state.  They pick the current element of each report by (version, path, position).

    ``read`` loads the files with the given paths; without it, they are picked from
    ``staged_files``, whose contents are then read between the first and the last of them.

    With ``features`` in ``derived``, a run also writes the feature rows of its own reports.
    All runs of a state must agree on ``derived``.
    """
    spark = staged_files.sparkSession
    committed = committed_files(spark, state_root)
    # A file that was corrupt is read again once its time or size has changed.
    listing = written_once(staged_files.select(*_FILE).where(F.col("path").endswith(".json")).join(
        committed.where("not corrupt").select("path"), "path", "left_anti").join(
        committed.select(*_FILE), list(_FILE), "left_anti"), "pending_files")
    if read:
        paths = [r.path for r in listing.select("path").toLocalIterator()]
        todo = read(paths) if paths else staged_files.limit(0)
    else:
        first, last = listing.agg(F.min("path"), F.max("path")).first()
        todo = staged_files.where(F.col("path").between(first, last)).join(
            listing.select("path"), "path", "left_semi")
    run = time.time_ns()
    folder = _run_folder(state_root, run)
    docs_src.document_elements(docs_src.parse_documents(json_documents(todo))).write.parquet(
        table_path(folder, "elements"))
    own = spark.read.parquet(table_path(folder, "elements"))
    if "features" in derived:
        _own_features(own).write.parquet(table_path(folder, "features"))
    done = listing.join(docs_src.status_from_elements(own).select(
        "path", (F.col("status") == "corrupt").alias("corrupt")), "path").withColumn(
        "run", F.lit(run))
    publish_version(spark, {"committed": committed.join(
        done.select("path"), "path", "left_anti").unionByName(done)}, state_root)
    return run


def ingest_folder(spark: SparkSession, folder: str, state_root: str,
                  derived: tuple[str, ...] = ()) -> int:
    """One resumable run over a live staging folder; committed files are listed, not read."""
    return ingest_increment(read_staging_folder(spark, folder, "*.json"), state_root, derived,
                            lambda paths: read_staged_paths(spark, paths))


def compact_runs(spark: SparkSession, state_root: str, derived: tuple[str, ...] = ()) -> int:
    """Replace the folders of all runs by one that holds each report's current element.

    Elements and files that were set aside stay too, and so does each element's place in
    the order of versions: files ingested later lead to the same tables as without
    compaction.  The new folder counts once it is complete, so an interrupted compaction
    changes nothing.  Folders under ``runs`` that ``committed_files`` no longer names are
    not read any more; whoever owns the state may delete them.  Compact while no ingestion
    runs, or its files are read again.
    """
    committed = committed_files(spark, state_root)
    every = elements_of_state(spark, state_root)
    current = written_once(versions.latest_elements(docs_src.kept_reports(
        every.where("pos is not null"))).select(*every.columns), "current_elements")
    aside = every.where(F.col("pos").isNull() | quality.reason_set_aside().isNotNull()).join(
        current.select("path", "pos"), ["path", "pos"], "left_anti")
    run = time.time_ns()
    folder = _run_folder(state_root, run)
    current.unionByName(aside).write.parquet(table_path(folder, "elements"))
    if "features" in derived:
        touched_features(spark, state_root).write.parquet(table_path(folder, "features"))
    publish_version(spark, {"committed": committed.withColumn("run", F.lit(run))}, state_root)
    return run


def _own_features(own: DataFrame) -> DataFrame:
    """``report_id, place, features`` of every report among a run's own elements.

    ``place`` orders the versions of a report over all runs.  ``features`` is null where
    a version has no feature row, which hides the row of an earlier version.
    """
    current = written_once(versions.latest_elements(docs_src.kept_reports(
        docs_src.elements_of(own))), "current_elements")
    rows = feat.feature_matrix(flatten.typed_tables(current.drop("version", "n_elements")))
    return current.select(F.col("safetyreportid").alias("report_id"),
                          F.struct("version", "path", "pos").alias("place")).join(
        rows.select("report_id", F.struct(*rows.columns).alias("features")), "report_id", "left")


def touched_features(spark: SparkSession, state_root: str,
                     files: DataFrame | None = None) -> DataFrame:
    """``report_id, place, features``: the latest version of every report in the runs that
    read ``files`` (given by ``path``; default: all)."""
    committed = committed_files(spark, state_root)
    if files is not None:
        committed = committed.join(files.select("path"), "path", "left_semi")
    rows = _of_runs(committed, state_root, "features", lambda: _own_features(_no_elements(spark)))
    return rows.groupBy("report_id").agg(F.max("place").alias("place"),
                                         F.max_by("features", "place").alias("features"))


def features_of_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Feature rows of the current version of every ingested report."""
    return touched_features(spark, state_root).where("features is not null").select("features.*")


def quarantine_of_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Elements and files set aside by all runs, with the reason."""
    elements = elements_of_state(spark, state_root)
    # A file that has been completed since it was found corrupt has two states.
    latest = committed_files(spark, state_root).select("path", "corrupt").distinct()
    status = docs_src.status_from_elements(elements).join(latest, "path").where(
        (F.col("status") == "corrupt") == F.col("corrupt")).drop("corrupt")
    return quality.quarantine(docs_src.elements_of(elements), status)


def tables_of_state(spark: SparkSession, state_root: str) -> dict[str, DataFrame]:
    """The five tables of the last published ingestion state."""
    return flatten.typed_tables(written_once(
        _current(elements_of_state(spark, state_root)), "current_elements"))


def incremental_ingest_restart(spark: SparkSession, data_dir: str,
                               state_root: str | None = None, runs: int = 3) -> DataFrame:
    """Ingest the staged files over ``runs`` runs, each committing a slice of the
    files (as after a stop midway), and count the final tables.

    Files are sliced by a hash of their path; every run skips files committed by
    earlier runs, and the final tables equal a single full ingestion.
    """
    state_root = state_root or work_dir(spark, "incremental")
    files = staged(spark, data_dir)
    for i in range(runs):
        # Files available by run i: hash slices 0..i (the last run sees all files).
        visible = files.where(F.pmod(F.xxhash64("path"), F.lit(runs)) <= F.lit(i))
        ingest_increment(visible, state_root)
    return row_counts(spark, tables_of_state(spark, state_root))


def compact_ingest_runs(spark: SparkSession, data_dir: str,
                        state_root: str | None = None) -> DataFrame:
    """Ingest every staging subfolder in a run of its own, then compact all runs.

    Tells for each table how many rows the runs had stored and how many are current.
    """
    state_root = state_root or work_dir(spark, "compacted")
    files = staged(spark, data_dir)
    folder = F.regexp_extract("path", "^(.*/)[^/]*$", 1)
    for part, in files.where(F.col("path").endswith(".json")).select(folder).distinct().collect():
        ingest_increment(files.where(F.col("path").startswith(part) & (folder == part)), state_root)
    stored = row_counts(spark, flatten.typed_tables(docs_src.kept_reports(
        docs_src.elements_of(elements_of_state(spark, state_root)))))
    stored = written_once(stored.withColumnRenamed("row_count", "stored_rows"), "stored_rows")
    compact_runs(spark, state_root)
    return stored.join(row_counts(spark, tables_of_state(spark, state_root)), "table_name")



# Reference SQL (DuckDB, tables registered under their names).
TABLE_COUNTS_SQL = """
SELECT 'reports' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM reports
UNION ALL SELECT 'patients', CAST(count(*) AS BIGINT) FROM patients
UNION ALL SELECT 'drugs', CAST(count(*) AS BIGINT) FROM drugs
UNION ALL SELECT 'reactions', CAST(count(*) AS BIGINT) FROM reactions
UNION ALL SELECT 'outcomes', CAST(count(*) AS BIGINT) FROM outcomes
"""

READ_TABLES_SQL = f"""
SELECT c.table_name, c.row_count, w.column_count
FROM ({TABLE_COUNTS_SQL}) c
JOIN (VALUES ('reports', 5), ('patients', 3), ('drugs', 3), ('reactions', 2), ('outcomes', 2))
     AS w(table_name, column_count) ON c.table_name = w.table_name
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'patients' AS child_table, report_id FROM patients c
WHERE report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = c.report_id)
UNION ALL
SELECT 'drugs', report_id FROM drugs c
WHERE report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = c.report_id)
UNION ALL
SELECT 'reactions', report_id FROM reactions c
WHERE report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = c.report_id)
UNION ALL
SELECT 'outcomes', report_id FROM outcomes c
WHERE report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = c.report_id)
"""
