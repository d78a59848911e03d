"""The staging folder: downloaded archives and extracted JSON documents.

A staging folder is represented the way Spark's binary-file reader lists it:
``path, modification_time, length, content``.  The same shape can come from a
live folder (``read_staging_folder``) or from a stored listing table
(``read_staged_table``), so every downstream job works on either.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.schemas import STAGED_FILES


def read_staging_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """List every file under ``folder`` (recursively) with its bytes.

    ``content`` is only read by jobs that select it; size-only jobs prune it away.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return listing_columns(reader.load(folder))


def read_staged_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files at exactly these paths with their bytes."""
    plain = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    return listing_columns(spark.read.format("binaryFile").load(plain))


def listing_columns(binary_files: DataFrame) -> DataFrame:
    """The binary-file reader's columns under the listing's names
    (``modificationTime`` becomes ``modification_time``)."""
    return binary_files.select("path", F.col("modificationTime").alias("modification_time"),
                               "length", "content")


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored listing of a staging folder (Parquet with the binary-file columns)."""
    return spark.read.parquet(path).select(*STAGED_FILES.fieldNames())


def staged_size(staged: DataFrame) -> DataFrame:
    """One row: file count, total bytes and total gibibytes of a staging folder.

    Only ``length`` is read, so file contents never leave storage.
    """
    return staged.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).withColumn("total_gb", F.col("total_bytes") / F.lit(1024.0 ** 3))


def json_documents(staged: DataFrame) -> DataFrame:
    """Staged files whose name ends in ``.json``, with their text."""
    return (staged.where(F.col("path").endswith(".json"))
            .select("path", F.col("content").cast("string").alias("text")))


def zip_archives(staged: DataFrame) -> DataFrame:
    """Staged files whose name ends in ``.zip``."""
    return staged.where(F.col("path").endswith(".zip")).select("path", "content")
