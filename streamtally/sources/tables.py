"""Stored input tables, read in batch or replayed as a stream.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Streams are
read with an explicit schema (a streaming file source never infers one), so
a replay sees exactly the types of the batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the raw inputs, as the jobs receive them.
SCHEMAS = {
    "access_records": (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
        "broker_ts TIMESTAMP, key BINARY, value BINARY"),
    "agent_events": (
        "event_id BIGINT, agent STRING, headers STRUCT<host: STRING, file: STRING, "
        "timestamp_ms: BIGINT, topic: STRING>, body BINARY, received_ts TIMESTAMP"),
    "text_lines": (
        "line_id BIGINT, channel STRING, source_name STRING, arrival_ts TIMESTAMP, "
        "batch_no BIGINT, value STRING"),
    "name_lines": "line_id BIGINT, arrival_ts TIMESTAMP, batch_no BIGINT, value STRING",
    "blocked_names": "name STRING, reason STRING, added_ts TIMESTAMP",
    "cell_puts": (
        "put_id BIGINT, table_name STRING, row_key STRING, family STRING, "
        "qualifier STRING, value STRING, version BIGINT"),
    "counter_deltas": (
        "stream_id STRING, batch_id BIGINT, counter STRING, row_key STRING, "
        "delta BIGINT, written_ts TIMESTAMP"),
    "counter_keys": "lookup_id BIGINT, counter STRING, row_key STRING, requested_ts TIMESTAMP",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay one stored table as a stream of new files.

    The table is one file or a folder of part files.  Files already read are recorded in the checkpoint of the
    query that consumes the stream and are not read again after a restart.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A streaming source takes a single file only by way of a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_landed(spark: SparkSession, directory: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landed in ``directory`` holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)
