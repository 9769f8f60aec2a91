"""Blocklist filtering of comma-separated name records.

A record ``yyyyMMdd,name[,...]`` is keyed by its second field and dropped
when that name is on a static blocklist, matched exactly.  The blocklist is
deduplicated first, so a name listed twice never multiplies a record, and
Spark broadcasts it where its size in bytes allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import second_field


def key_lines(lines: DataFrame) -> DataFrame:
    """Add ``name``: the second comma field, NULL for a malformed record."""
    return lines.withColumn("name", second_field(F.col("value"), ","))


def blocked_set(blocked_names: DataFrame) -> DataFrame:
    """Distinct blocked names with the marker ``blocked = true``."""
    return blocked_names.select("name").where(F.col("name").isNotNull()).distinct() \
        .withColumn("blocked", F.lit(True))


def mark_blocked(keyed: DataFrame, blocked_names: DataFrame) -> DataFrame:
    """Left join well-formed keyed records to the blocklist.

    ``blocked`` is true for a listed name and NULL otherwise.
    """
    names = blocked_set(blocked_names)
    return keyed.where(F.col("name").isNotNull()).join(names, "name", "left")


def kept_lines(keyed: DataFrame, blocked_names: DataFrame) -> DataFrame:
    """Well-formed records whose name is not blocked (an anti join)."""
    names = blocked_set(blocked_names).select("name")
    return keyed.where(F.col("name").isNotNull()).join(names, "name", "left_anti")


def kept_at_their_time(keyed: DataFrame, listings: DataFrame, time_col: str) -> DataFrame:
    """Well-formed records whose name was not listed by the time of the record.

    ``listings`` has ``name`` and ``listed_at``; a name listed again counts from
    its first listing.
    """
    since = listings.groupBy(F.col("name").alias("listed_name")).agg(F.min("listed_at").alias("listed_at"))
    blocked = (F.col("name") == F.col("listed_name")) & (F.col("listed_at") <= F.col(time_col))
    return keyed.where(F.col("name").isNotNull()).join(since, blocked, "left_anti")


def malformed_lines(keyed: DataFrame) -> DataFrame:
    """Records without a name field, for the rejects output."""
    return keyed.where(F.col("name").isNull())


def blocked_hits(marked: DataFrame) -> DataFrame:
    """Dropped records per (batch, blocked name)."""
    return (marked.where(F.col("blocked"))
            .groupBy("batch_no", "name").agg(F.count("*").alias("dropped")))
