"""Records that a streaming job has handled, remembered as ranges of offsets.

A topic may deliver a record again in a later micro-batch, however much later.
Each batch writes the ranges handled up to its end into one of two slots and
reads those of the batch before from the other, so a batch that is run again
starts from the same ranges and replaces what it wrote.  No more than two
states are ever stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.offsets import RANGE_COLUMNS, merge_ranges, offset_ranges, outside_ranges
from streamtally.sinks.tables import overwrite_partitions, read_written

HANDLED_SCHEMA = ("topic STRING, kafka_partition INT, first_offset BIGINT, last_offset BIGINT, deliveries BIGINT, "
                  "batch_id BIGINT, slot INT")


def handled_ranges(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Ranges handled up to the end of batch ``batch_id``."""
    stored = read_written(spark, path, HANDLED_SCHEMA)
    return stored.where((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).select(*RANGE_COLUMNS)


def latest_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Ranges handled up to the end of the last batch."""
    last = read_written(spark, path, HANDLED_SCHEMA).agg(F.max("batch_id")).first()[0]
    return handled_ranges(spark, path, -1 if last is None else last)


def not_handled_before(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows whose record no earlier batch has handled; a batch run again gets the same rows."""
    return outside_ranges(rows, handled_ranges(rows.sparkSession, path, batch_id - 1))


def remember_handled(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's records to the ranges of the batches before."""
    before = handled_ranges(rows.sparkSession, path, batch_id - 1)
    ranges = merge_ranges(before.unionByName(offset_ranges(rows)))
    overwrite_partitions(ranges.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                         .withColumn("slot", F.lit(batch_id % 2)), path, ["slot"])
