"""Rolling committed counter batches into snapshots.

A streaming run writes one small delta folder per micro-batch; a day of
5-second batches is 17,280 folders per run.  A snapshot folds the deltas of
batches up to a committed batch id into one row per key and records that
batch id, so readers scan one snapshot plus the few batches after it.
Batches at or below a committed id are never rewritten, so a snapshot stays
valid; writing the same snapshot again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import counters
from streamtally.session import cut_lineage
from streamtally.sinks.tables import overwrite_partitions, read_written
from streamtally.streaming.clickstream import DELTAS_SCHEMA

SNAPSHOT_SCHEMA = "counter STRING, row_key STRING, click_count BIGINT, stream_id STRING, upto BIGINT"


def _deltas(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_written(spark, f"{out_folder}/counter_deltas", DELTAS_SCHEMA)


def _snapshots(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_written(spark, f"{out_folder}/counter_snapshots", SNAPSHOT_SCHEMA)


def _latest_snapshots(spark: SparkSession, out_folder: str) -> DataFrame:
    snaps = _snapshots(spark, out_folder)
    last = snaps.groupBy("stream_id").agg(F.max("upto").alias("upto"))
    return snaps.join(last, ["stream_id", "upto"], "left_semi")


def write_snapshot(spark: SparkSession, out_folder: str, stream_id: str, upto: int) -> None:
    """Fold run ``stream_id``'s batches up to ``upto`` (committed) into a snapshot."""
    previous = _latest_snapshots(spark, out_folder).where(
        (F.col("stream_id") == stream_id) & (F.col("upto") <= upto))
    since = previous.agg(F.max("upto")).first()[0]
    start = -1 if since is None else since
    deltas = _deltas(spark, out_folder).where(
        (F.col("stream_id") == stream_id) & (F.col("batch_id") > start) & (F.col("batch_id") <= upto))
    folded = counters.counter_totals(deltas).union(
        previous.select("counter", "row_key", "click_count"))
    totals = folded.groupBy("counter", "row_key").agg(F.sum("click_count").alias("click_count"))
    snapshot = totals.withColumn("stream_id", F.lit(stream_id)).withColumn(
        "upto", F.lit(upto).cast("bigint"))
    # the snapshot being replaced may be the one read above: materialise first
    snapshot = cut_lineage(snapshot) if since == upto else snapshot
    overwrite_partitions(snapshot, f"{out_folder}/counter_snapshots", ["stream_id", "upto"])


def write_run_snapshots(snapshot_rows: DataFrame, out_folder: str) -> None:
    """Write snapshot rows (stream_id, upto, counter, row_key, click_count) at once."""
    rows = snapshot_rows.select("counter", "row_key", "click_count", "stream_id", "upto")
    overwrite_partitions(rows, f"{out_folder}/counter_snapshots", ["stream_id", "upto"])


def read_totals(spark: SparkSession, out_folder: str) -> DataFrame:
    """Totals from the latest snapshot of each run plus the batches after it."""
    return totals_from(spark, out_folder, _deltas(spark, out_folder))


def totals_from(spark: SparkSession, out_folder: str, deltas: DataFrame) -> DataFrame:
    """Latest snapshot of each run in ``out_folder`` plus ``deltas`` after it."""
    snaps = _latest_snapshots(spark, out_folder)
    marks = snaps.select("stream_id", "upto").distinct()
    deltas = deltas.join(marks, "stream_id", "left")
    newer = deltas.where(F.col("upto").isNull() | (F.col("batch_id") > F.col("upto"))).drop("upto")
    parts = counters.counter_totals(newer).union(snaps.select("counter", "row_key", "click_count"))
    return parts.groupBy("counter", "row_key").agg(F.sum("click_count").alias("click_count"))
