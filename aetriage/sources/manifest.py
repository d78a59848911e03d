"""The bulk-download manifest: which archive partitions to fetch and how large.

The manifest lists one row per downloadable archive: its URL (``file``), a
display name such as ``2019 Q3 (part 12)`` and its compressed size in MB as text.
A partition is selected when its display name contains a requested year.  An
archive's extracted file lands in the staging folder as
``<quarter folder>/<basename without .zip>``; folder plus basename identify it,
because basenames repeat across quarters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.schemas import DEFAULT_YEARS, MANIFEST


def read_manifest_table(spark: SparkSession, path: str) -> DataFrame:
    """A manifest stored as a table of ``file, display_name, size_mb`` text."""
    return spark.read.schema(MANIFEST).parquet(path)


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """A manifest as served by the download index: a JSON document whose
    ``results.drug.event.partitions`` array lists the partitions."""
    schema = "results struct<drug: struct<event: struct<partitions: array<struct<" \
             "display_name: string, file: string, size_mb: string>>>>>"
    doc = spark.read.schema(schema).json(path, multiLine=True)
    return doc.selectExpr("inline(results.drug.event.partitions)").select(*MANIFEST.fieldNames())


def typed_manifest(manifest: DataFrame) -> DataFrame:
    """Every manifest row with ``size_mb`` as a number (null when missing or not numeric)."""
    return manifest.select("file", "display_name",
                           F.trim("size_mb").try_cast("double").alias("size_mb"))


def relative_path(file: Column | str) -> Column:
    """``<last URL folder>/<basename without trailing .zip>`` of an archive URL."""
    f = F.col(file) if isinstance(file, str) else file
    base = F.substring_index(f, "/", -1)
    folder = F.substring_index(F.substring_index(f, "/", -2), "/", 1)
    stem = F.when(base.endswith(".zip"), F.substring(base, F.lit(1), F.length(base) - 4)) \
        .otherwise(base)
    return F.concat(folder, F.lit("/"), stem)


def year_match(display_name: Column | str, years: Sequence[str]) -> Column:
    """True when the name contains any year as a case-sensitive substring.

    A null name never matches and an empty year list matches nothing.
    """
    name = F.col(display_name) if isinstance(display_name, str) else display_name
    if not years:
        return F.lit(False)
    test = F.lit(False)
    for y in years:
        test = test | F.coalesce(name.contains(F.lit(str(y))), F.lit(False))
    return test


def select_partitions(manifest: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Manifest rows whose display name holds a requested year; repeats kept."""
    return manifest.where(year_match("display_name", list(years)))


def manifest_totals(selected: DataFrame) -> DataFrame:
    """One row: number of selected partitions and their compressed size in GB.

    A missing size counts as 0.
    """
    size = F.coalesce(F.trim("size_mb").try_cast("double"), F.lit(0.0))
    return selected.agg(F.count(F.lit(1)).alias("partitions"),
                        (F.coalesce(F.sum(size), F.lit(0.0)) / 1024.0).alias("total_gb"))


def selected_with_paths(manifest: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Selected partitions with size in GB and the staging path of their file."""
    return select_partitions(manifest, years).select(
        "file", "display_name",
        (F.trim("size_mb").try_cast("double") / 1024.0).alias("size_gb"),
        relative_path("file").alias("relative_path"))


def _staged_names(staged: DataFrame) -> DataFrame:
    """Every staged path's last two segments (folder/basename), distinct.

    This is the set a partition's relative path is compared with; its size is
    the number of staged files, never the number of manifest rows.
    """
    tail = F.concat(F.substring_index(F.substring_index("path", "/", -2), "/", 1),
                    F.lit("/"), F.substring_index("path", "/", -1))
    # A path with no folder cannot end with '/<folder>/<name>'.
    has_folder = F.size(F.split("path", "/")) >= 3
    return staged.where(has_folder).select(tail.alias("staged_name")).distinct()


def pending_partitions(manifest: DataFrame, staged: DataFrame,
                       years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Per selected partition: ``extracted``, ``archived`` (only the .zip is staged)
    or ``pending``.  One row per selected manifest row."""
    sel = selected_with_paths(manifest, years)
    names = _staged_names(staged)
    ex = names.select(F.col("staged_name").alias("relative_path"), F.lit(True).alias("_x"))
    ar = names.where(F.col("staged_name").endswith(".zip")).select(
        F.expr("substring(staged_name, 1, length(staged_name) - 4)").alias("relative_path"),
        F.lit(True).alias("_a"))
    joined = sel.join(ex, "relative_path", "left").join(ar, "relative_path", "left")
    state = (F.when(F.col("_x"), "extracted").when(F.col("_a"), "archived")
             .otherwise("pending"))
    return joined.select("file", "display_name", "relative_path", state.alias("state"))


def plan_pending_downloads(manifest: DataFrame, staged: DataFrame,
                           years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Selected partitions whose extracted file is not yet staged, so a restarted
    bulk load fetches only what is missing."""
    sel = selected_with_paths(manifest, years)
    names = _staged_names(staged).withColumnRenamed("staged_name", "relative_path")
    return sel.join(names, "relative_path", "left_anti").select(
        "file", "display_name", "relative_path")
