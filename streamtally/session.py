"""Session construction and the shared work folder.

Streaming checkpoints, sink tables and lineage cuts live under the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be shared by
all executors (HDFS, S3, ABFS, ...).  The library never falls back to a
machine-local temporary folder: callers that run without the setting (for
example unit tests) set it themselves before calling in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; AQE re-plans shuffles at run time
# and coalesces the small partitions that per-key counts produce.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed state (running totals, windows, de-duplication) in RocksDB
    # instead of executor heap, so large vocabularies spill to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch uploads only the changed keys, not a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "streamtally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running streamtally jobs")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (checkpoint plus sink tables)."""
    return f"{shared_folder(spark)}/streamtally/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared folder and continue from there.

    Uses reliable checkpointing (files under ``spark.checkpoint.dir``), so
    the result survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_folder(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
