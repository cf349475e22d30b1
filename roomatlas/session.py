"""Session settings and the shared working folder used for lineage cuts and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Sizing for a large cluster reading tens of terabytes: many initial shuffle partitions that
# adaptive execution coalesces to about 256 MB each, 256 MB input splits, skew handling that
# only reacts to partitions of half a gigabyte or more, and runtime broadcasts of sides that
# measure under 64 MB.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "roomatlas", cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions, split skewed
    join partitions and switch joins to broadcast once it has measured a side.  Streaming
    state lives in RocksDB, off the JVM heap, so large state does not pressure the executors'
    memory.  ``cluster=True`` adds ``CLUSTER_SETTINGS``; explicit ``conf`` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if cluster:
        defaults.update(CLUSTER_SETTINGS)
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  Only a local session with neither gets a fresh private folder; on a
    cluster the setting is required, because a machine-local folder would vanish with the
    executor that wrote it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roomatlas-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared working folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
