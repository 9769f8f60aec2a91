"""The click-stream statistics job.

Reads access-log records from the subscribed topics, parses each line,
quarantines lines that fail parsing, and adds every micro-batch's course
clicks to two counter tables: per (day, course) and per (day, referring
host, course).  Counters are stored as per-batch deltas under
``stream_id=<run>/batch_id=<n>`` and totalled on read, so replaying a batch
or restarting from the checkpoint never changes a total.  Late records are
credited to their own log day with no cut-off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timeparts import counter_key
from streamtally.operators import access, counters
from streamtally.sinks.handled import not_handled_before, remember_handled
from streamtally.sinks.tables import read_written, write_batch
from streamtally.sources.topics import RECORD_COORDINATES
from streamtally.streaming.runner import start, stream_id_for

DELTAS_SCHEMA = ("counter STRING, row_key STRING, delta BIGINT, written_ts TIMESTAMP, "
                 "stream_id STRING, batch_id BIGINT")
REJECTS_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, line STRING, "
                  "reason STRING, stream_id STRING, batch_id BIGINT")


def click_keys(parsed: DataFrame) -> DataFrame:
    """Narrow per-record rows: coordinates, reject info and counter keys."""
    clicks = access.settled(parsed.select(*RECORD_COORDINATES, "broker_ts", "reason", "line",
                                          "day", "host", "course_id"))
    is_click = F.col("reason").isNull() & (F.col("course_id") != 0)
    course_key = counter_key(F.col("day"), F.col("course_id"))
    search_key = counter_key(F.col("day"), F.col("host"), F.col("course_id"))
    return clicks.select(
        *RECORD_COORDINATES, "broker_ts", "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.when(is_click, course_key).alias("course_key"),
        F.when(is_click & (F.col("host") != ""), search_key).alias("search_key"))


def batch_deltas(keys: DataFrame) -> DataFrame:
    """One batch's counter increments: (counter, row_key, delta)."""
    pairs = F.array(
        F.struct(F.lit("course").alias("counter"), F.col("course_key").alias("row_key")),
        F.struct(F.lit("search_course").alias("counter"), F.col("search_key").alias("row_key")))
    exploded = keys.select(F.explode(pairs).alias("k")).where(F.col("k.row_key").isNotNull())
    return exploded.groupBy(F.col("k.counter").alias("counter"), F.col("k.row_key").alias("row_key")) \
        .agg(F.count("*").alias("delta"))


def start_clickstream_stats(records: DataFrame, out_folder: str, checkpoint: str,
                            trigger: str | None = "available_now"):
    """Start the job on a stream of topic records; returns the StreamingQuery.

    ``out_folder`` receives ``counter_deltas/``, ``rejects/`` and the
    coordinates of ``handled/`` records: each record counts once, in whichever
    batches it is delivered.
    """
    stream_id = stream_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        # copies inside the batch are removed by a distinct that aggregates map-side
        rows = click_keys(access.parse_records(batch)).distinct()
        rows = not_handled_before(rows, f"{out_folder}/handled", batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = rows.where(F.col("reason").isNotNull()).select(
                *RECORD_COORDINATES, "line", "reason")
            write_batch(rejects, f"{out_folder}/rejects", batch_id, stream_id)
            deltas = batch_deltas(rows).withColumn("written_ts", F.current_timestamp())
            write_batch(deltas, f"{out_folder}/counter_deltas", batch_id, stream_id)
            remember_handled(rows, f"{out_folder}/handled", batch_id)
        finally:
            rows.unpersist()

    return start(records.writeStream.foreachBatch(write), checkpoint, trigger)


def read_totals(spark: SparkSession, out_folder: str) -> DataFrame:
    """Current counter totals: (counter, row_key, click_count)."""
    deltas = read_written(spark, f"{out_folder}/counter_deltas", DELTAS_SCHEMA)
    return counters.counter_totals(deltas)


def read_rejects(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_written(spark, f"{out_folder}/rejects", REJECTS_SCHEMA)
