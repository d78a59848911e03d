"""Spark session settings and the shared working folder.

Jobs that persist intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors and survives
the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "aetriage",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    partition holds roughly 128-256 MB of shuffled data.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Where ``spark.checkpoint.dir`` is unset, a new folder under ``/tmp`` of the
    session's default Hadoop file system is set.  On a cluster whose default file system
    is each machine's own disk, that folder would not be shared, so the job stops.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        path = context._jvm.org.apache.hadoop.fs.Path(f"/tmp/aetriage-{uuid.uuid4().hex}")
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file" and not context._jsc.isLocal():
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(files.makeQualified(path).toString())
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/aetriage/{name}/{uuid.uuid4().hex}"
