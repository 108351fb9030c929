"""Session settings and the shared folder that jobs write their working tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC times, adaptive execution with skew
# splitting, Parquet as the table format, and dedup state kept in RocksDB
# (off-heap, so millions of ids do not sit on the executor heap) with
# changelog checkpointing, which uploads only each batch's changes.  Spark
# deletes a job's checkpointed frames once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.default": "parquet",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillflow", **conf: str) -> SparkSession:
    """A session with RECOMMENDED_CONF plus ``conf`` (keys with dots given as a dict)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and working tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a fresh private folder, set as
    its checkpoint folder; a cluster session without one is an error, since a
    machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillflow-runs/{name}-{uuid.uuid4().hex}"
