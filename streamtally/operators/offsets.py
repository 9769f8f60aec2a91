"""Received records as unbroken ranges of offsets.

A range is a longest run of successive offsets of one topic partition, with the
number of deliveries in it.  Ranges of different batches merge into those of
all batches, so what is kept grows with the gaps, not with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.sources.topics import RECORD_COORDINATES

PARTITION = ["topic", "kafka_partition"]
RANGE_COLUMNS = [*PARTITION, "first_offset", "last_offset", "deliveries"]
# Offsets are put in order in blocks of this many, whatever a partition holds.
OFFSETS_PER_BLOCK = 100_000


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of a topic partition that overlap or touch."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", (reached.isNull() | (F.col("first_offset") > reached + 1)).cast("int"))
    numbered = opens.withColumn("number", F.sum("opens").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*PARTITION, "number").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries")).select(*RANGE_COLUMNS)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges that a table of records covers; copies count as deliveries."""
    block = F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK)
    once = records.groupBy(*RECORD_COORDINATES).agg(F.count("*").alias("deliveries")).withColumn("block", block)
    in_order = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    runs = once.withColumn("run", F.col("kafka_offset") - F.row_number().over(in_order))
    return merge_ranges(runs.groupBy(*PARTITION, "block", "run").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries")))


def outside_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose record lies in none of the (merged) ranges.

    Only the part of a range that the rows' offsets span is compared.  It is cut
    into blocks, so a row meets its own block's ranges, of which there is mostly
    one, by an ordinary join on the block.
    """
    block = lambda offset: F.floor(F.col(offset) / OFFSETS_PER_BLOCK)
    spans = rows.groupBy(*PARTITION).agg(F.min(block("kafka_offset")).alias("low"), F.max(block("kafka_offset")).alias("high"))
    low, high = F.greatest("low", block("first_offset")), F.least("high", block("last_offset"))
    known = ranges.join(spans, PARTITION).where(low <= high).select(
        *PARTITION, F.explode(F.sequence(low, high)).alias("offset_block"), "first_offset", "last_offset")
    by_block = known.groupBy(*PARTITION, "offset_block").agg(
        F.collect_list(F.struct("first_offset", "last_offset")).alias("known_ranges"))
    joined = rows.withColumn("offset_block", block("kafka_offset")).join(
        by_block, [*PARTITION, "offset_block"], "left")
    inside = F.exists("known_ranges", lambda r: F.col("kafka_offset").between(r.first_offset, r.last_offset))
    return joined.where(~F.coalesce(inside, F.lit(False))).select(*rows.columns)


def audited_ranges(ranges: DataFrame) -> DataFrame:
    """Each range with its redeliveries and the offsets missing before it (NULL for a partition's first)."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset")
    return ranges.select(
        *RANGE_COLUMNS[:-1], (F.col("deliveries") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("redeliveries"),
        (F.col("first_offset") - F.lag("last_offset").over(in_order) - 1).alias("missing_before"))
