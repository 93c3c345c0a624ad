"""Spark session settings used by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, AQE for runtime re-planning
# (partition coalescing, skew-join splitting) and Arrow for pandas transfers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams that never forget an id keep them on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fleetscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """Folder for everything that jobs store, visible to all executors.

    It lies under the session's checkpoint folder, else under the warehouse
    folder. On a cluster, a warehouse on the machine's own disk is refused:
    each executor would write to a disk that the others cannot read.
    """
    root = checkpoint_root(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/fleetscope"


def job_folder(spark: SparkSession, job: str, key: str) -> str:
    """Folder for a job's written tables and checkpoints, keyed by the job's
    input so that runs over different inputs never share state."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/{job}/{digest}"


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True if `path` names a single file (on any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, or [] if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]
