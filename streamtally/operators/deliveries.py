"""Checks that what agents shipped has arrived at the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.sources.topics import RECORD_COORDINATES


def lost_lines(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Lines tailed from files that were shipped more often than received.

    Lines are compared as bytes.  An event delivered twice and a record read
    twice count once.  Both sides are counted per line before they meet, so a
    line that makes up much of the log is one row a task by then.
    """
    shipped = (envelopes.where(F.col("headers.file").isNotNull())
               .groupBy(F.col("body").alias("line"), "event_id").agg(F.min("received_ts").alias("received_ts"))
               .groupBy("line").agg(F.count("*").alias("shipped"), F.min("received_ts").alias("first_shipped")))
    received = (records.select(*RECORD_COORDINATES, F.col("value").alias("line")).distinct()
                .groupBy("line").agg(F.count("*").alias("received")))
    counted = shipped.join(received, "line", "left").withColumn(
        "received", F.coalesce("received", F.lit(0).cast("bigint")))
    return counted.where("shipped > received").select(
        "line", "shipped", "received", (F.col("shipped") - F.col("received")).alias("missing"), "first_shipped")
