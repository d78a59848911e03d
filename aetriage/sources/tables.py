"""Reading and writing the five normalized tables and the feature matrix.

Tables live as ``<folder>/<name>.parquet``.  Writes replace earlier output
(``overwrite``); a job that must swap a whole table set at once uses
``publish_version``, which writes a new version folder and marks it published
only when complete, so readers never see a half-written set.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aetriage.schemas import STAGING_TEXT, TABLE_NAMES, TABLES
from aetriage.session import work_dir

log = logging.getLogger(__name__)


class MissingTable(RuntimeError):
    """Raised when a table a job needs has not been produced yet."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system (any scheme)."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a Hadoop path pattern."""
    fs, p = _hadoop_fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or ()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, as Spark writes tables, rather than one file."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def read_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES,
                register: bool = False) -> dict[str, DataFrame]:
    """Load the named tables, checking first that every one exists.

    Fails before any computation, naming the missing tables.  With ``register``
    each table is also available to ``spark.sql`` under its name.
    """
    missing = [n for n in names if not path_exists(spark, table_path(folder, n))]
    if missing:
        raise MissingTable(f"missing tables under {folder}: {', '.join(missing)}")
    out = {}
    for n in names:
        df = spark.read.parquet(table_path(folder, n))
        if n in TABLES:
            df = df.select(*TABLES[n].fieldNames())
        if register:
            df.createOrReplaceTempView(n)
        out[n] = df
    return out


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 5) -> None:
    """Write each table as Parquet under ``folder``, replacing earlier output.

    The writes are independent Spark jobs submitted from a few threads, so
    small tables do not leave the cluster idle while one is written; the first
    failure is raised.
    """
    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(table_path(folder, name))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        for done in [pool.submit(write, item) for item in tables.items()]:
            done.result()


def write_ndjson(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each dataset as newline-delimited JSON with every key on every line
    (nulls written as ``null``), replacing earlier output."""
    for name, df in tables.items():
        (df.write.mode("overwrite").option("ignoreNullFields", "false")
         .json(f"{folder.rstrip('/')}/{name}.json"))


def read_ndjson(spark: SparkSession, folder: str,
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read staging NDJSON datasets with declared all-text schemas (no inference)."""
    return {n: spark.read.schema(STAGING_TEXT[n]).json(f"{folder.rstrip('/')}/{n}.json")
            for n in names}


def as_staging_text(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed tables as staging text: dates as ``yyyyMMdd``, ages as decimal text."""
    out = dict(tables)
    out["reports"] = tables["reports"].withColumn(
        "receive_date", F.date_format("receive_date", "yyyyMMdd"))
    out["patients"] = tables["patients"].withColumn(
        "patient_age", F.col("patient_age").cast("string"))
    return {n: df.select(*[F.col(c).cast("string") for c in df.columns])
            for n, df in out.items()}


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new folder in the shared working folder, so that the
    plans built on it don't compute it again, even after an executor is lost."""
    path = table_path(work_dir(df.sparkSession, name), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_features(features: DataFrame, folder: str, name: str = "model_features") -> int:
    """Write the feature matrix as ``<folder>/<name>.parquet`` and return its row count.

    The matrix is written once, to a new folder beside the target, which then gets the
    target's name.  Where an earlier matrix is replaced, the rows are copied over it.  An
    empty matrix leaves the target as it was and logs a warning.
    """
    spark, target = features.sparkSession, table_path(folder, name)
    own = table_path(folder, f"{name}-{uuid.uuid4().hex}")
    features.write.parquet(own)
    written = spark.read.parquet(own)
    n = written.count()
    fs, made = _hadoop_fs(spark, own)
    if n and not path_exists(spark, target):
        if not fs.rename(made, _hadoop_fs(spark, target)[1]):
            raise OSError(f"{own} could not be renamed to {target}")
        return n
    if n:
        written.write.mode("overwrite").parquet(target)
    else:
        log.warning("feature matrix is empty; nothing written to %s", target)
    fs.delete(made, True)
    return n


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    models: dict[str, MLWritable] | None = None) -> str:
    """Write a complete table set, and ``models`` beside it, into a new version folder
    under ``root`` and mark it published once everything is written.

    Version folders are named by creation time, and readers of
    ``current_version`` take the newest published one, so they see either the
    old or the new set, never a half-written one.  Nothing is renamed or deleted.
    """
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/{version}"
    write_tables(tables, folder)
    for name, model in (models or {}).items():
        model.save(f"{folder}/{name}")
    fs, _ = _hadoop_fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_PUBLISHED")
    fs.create(marker, False).close()
    return folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest table set published under ``root`` (None if none)."""
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)
                    if st.isDirectory() and st.getPath().getName().startswith("v-")),
                   reverse=True)
    for name in names:
        if path_exists(spark, f"{root.rstrip('/')}/{name}/_PUBLISHED"):
            return f"{root.rstrip('/')}/{name}"
    return None


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that the driver holds, made without starting Python workers."""
    names = StructType.fromDDL(schema).names
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=names), schema)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count``, all counted in one job."""
    parts = [df.select(F.lit(n).alias("table_name")) for n, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")).join(
        spark.createDataFrame([(n,) for n in tables], "table_name string"),
        "table_name", "right").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
