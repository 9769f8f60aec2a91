"""The blocklist stream job: drop records whose name is blocked.

The blocklist is a static table joined to every micro-batch (Spark
broadcasts it where its size allows).  Kept lines and malformed lines (no name field) are
written per micro-batch to their own tables; a preview of the kept lines
is printed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import blacklist
from streamtally.sinks.console import print_batch
from streamtally.sinks.tables import read_written, write_batch
from streamtally.streaming.runner import start

LINE_SCHEMA = "line_id BIGINT, batch_no BIGINT, value STRING, batch_id BIGINT"


def start_blacklist_filter(lines: DataFrame, blocked_names: DataFrame, out_folder: str,
                           checkpoint: str, trigger: str | None = "available_now",
                           print_preview: bool = True, num_rows: int = 10):
    names = blacklist.blocked_set(blocked_names).select("name")
    names = names.persist(StorageLevel.MEMORY_AND_DISK)
    keyed = blacklist.key_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            malformed = blacklist.malformed_lines(rows).select("line_id", "batch_no", "value")
            write_batch(malformed, f"{out_folder}/rejects", batch_id)
            kept = rows.where(rows.name.isNotNull()).join(names, "name", "left_anti") \
                .select("line_id", "batch_no", "value")
            write_batch(kept, f"{out_folder}/kept", batch_id)
            if print_preview:
                print_batch(kept, batch_id, num_rows)
        finally:
            rows.unpersist()

    return start(keyed.writeStream.foreachBatch(write), checkpoint, trigger)


def read_kept(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_written(spark, f"{out_folder}/kept", LINE_SCHEMA).drop("batch_id")


def read_malformed(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_written(spark, f"{out_folder}/rejects", LINE_SCHEMA).drop("batch_id")


# A blocklist that grows while the job runs ------------------------------------

LISTING_SCHEMA = "name STRING, listed_at TIMESTAMP"


def list_names(names: DataFrame, blocklist: str) -> None:
    """Add names to a blocklist; running filters use them from their next batch on."""
    names.select("name", F.current_timestamp().alias("listed_at")).write.mode("append").parquet(blocklist)


def start_live_filter(lines: DataFrame, blocklist: str, out_folder: str, checkpoint: str,
                      trigger: str | None = "available_now", time_col: str | None = None,
                      print_preview: bool = True, num_rows: int = 10):
    """Drop records whose name is listed in the table ``blocklist`` when their batch starts.

    Every batch reads the list anew.  ``time_col`` tells when a recorded batch
    started; by default it is the time of the micro-batch, which the checkpoint
    keeps, so a batch that is run again drops the same records.  Records without a
    name field go to ``rejects/``.
    """
    started = F.col(time_col) if time_col else F.current_timestamp()
    keyed = blacklist.key_lines(lines).withColumn("batch_started", started)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(blacklist.malformed_lines(rows).select(*lines.columns), f"{out_folder}/rejects", batch_id)
            listings = read_written(batch.sparkSession, blocklist, LISTING_SCHEMA)
            kept = blacklist.kept_at_their_time(rows, listings, "batch_started").select(*lines.columns)
            write_batch(kept, f"{out_folder}/kept", batch_id)
            if print_preview:
                print_batch(kept, batch_id, num_rows)
        finally:
            rows.unpersist()

    return start(keyed.writeStream.foreachBatch(write), checkpoint, trigger)
