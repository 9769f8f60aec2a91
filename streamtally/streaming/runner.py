"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Batch interval of the live jobs: pass trigger=BATCH_INTERVAL to start().
BATCH_INTERVAL = "5 seconds"


def stream_id_for(checkpoint: str) -> str:
    """Stable id of the run that owns ``checkpoint``.

    Restarting on the same checkpoint keeps the id, so rewritten batches
    replace their earlier output; a new checkpoint gets a new id and cannot
    overwrite the batches of an older run.
    """
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = "available_now",
          query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint``.

    ``trigger`` is 'available_now' (process what is there, then stop),
    'once', or a processing-time interval such as ``BATCH_INTERVAL``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start queries inside this block with ``partitions`` state partitions.

    A streaming query copies the session's ``spark.sql.shuffle.partitions``
    when it starts and keeps that number of keyed-state partitions for the
    life of its checkpoint.  Size it to the state, not to one batch.
    """
    if not partitions:
        yield
        return
    with _setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield


@contextmanager
def _setting(spark, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def keyed_state_in_rocksdb(spark):
    """Start queries inside this block with RocksDB state, which timers and several state variables need."""
    return _setting(spark, "spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow/once query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start_per_batch(stream, transform, table_path: str, checkpoint: str,
                    trigger: str | None = "available_now"):
    """Apply ``transform`` (DataFrame -> DataFrame) to each micro-batch alone.

    The result of batch ``n`` is written under ``batch_id=n`` with dynamic
    partition overwrite, so a re-run batch replaces its own output.  Use this
    when the function must see one batch at a time (for example per-batch
    counts); functions that can see the whole stream apply directly to it.
    """
    from streamtally.sinks.tables import write_batch

    def write(batch, batch_id: int) -> None:
        write_batch(transform(batch), table_path, batch_id)

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def start_partition_writer(stream, write_partition, checkpoint: str,
                           trigger: str | None = "available_now"):
    """Hand every partition of every micro-batch to ``write_partition(rows)``.

    ``write_partition`` runs on the executors with an iterator of rows and
    should open one connection per call, write the rows in bulk and close
    it.  Delivery is at least once: a failed batch is run again.
    """
    def write(batch, batch_id: int) -> None:
        batch.foreachPartition(write_partition)

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger)
