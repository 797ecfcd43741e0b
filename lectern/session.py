"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# handling, and no web UI. Broadcast joins are chosen only by adaptive
# execution from measured shuffle sizes (never from static estimates, which
# can undercount after explodes and joins); anything larger stays a
# sort-merge join.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove reliable-checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "lectern",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). Only a local-mode session without one gets a fresh private
    folder; a cluster session without one is an error, because a folder on one
    machine is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lectern-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/lectern/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialise(df):
    """Reliably checkpoint ``df`` (eagerly) into the shared checkpoint folder.

    Cuts long lineages and lets a lost executor's work be re-read instead of
    recomputed; the folder is the cluster's ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _bytes_set(spark: SparkSession, name: str) -> int:
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)))


def limit_batches(spark: SparkSession, rows: int = 1000, size: int = 16 << 20) -> None:
    """Hand texts to Python in batches of at most ``rows``, and of about ``size`` bytes or one row,
    from now on in this session.

    Spark's default of 10,000 rows makes a batch of long documents or pages, with its results, take
    hundreds of megabytes in every worker. Listing pages may be megabytes long each.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if _bytes_set(spark, name) > size:
        spark.conf.set(name, str(size))


def limit_scans(spark: SparkSession, size: int = 16 << 20) -> None:
    """Cut files into scan tasks of at most ``size`` bytes from now on in this session.

    Daily listings repeat so much that Parquet packs them to about 20 bytes a row. Spark's default
    of 128 MB gives a task 6 million of them, which take gigabytes once they are sorted or grouped.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if _bytes_set(spark, name) > size:
        spark.conf.set(name, str(size))
