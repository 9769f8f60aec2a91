"""Replay-safe counters built from per-batch increments.

A streaming run stores each batch's increments under (stream_id, batch_id).
A batch written again after a restart replaces its earlier write, so the
durable total of a counter is the sum of deltas over the latest write of
every batch, exact repeats counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BATCH_KEY = ["stream_id", "batch_id"]
WRITE_KEY = ["stream_id", "batch_id", "counter", "row_key", "written_ts"]
# Wide-column tables and the counters they hold.
COUNTER_OF_TABLE = {"course_clickcount": "course", "course_search_clickcount": "search_course"}


def latest_writes(deltas: DataFrame) -> DataFrame:
    """Rows of each batch's latest write, exact repeats removed.

    The latest write time per batch is a partial aggregation (one row per
    batch, however big a batch is); it joins back on the batch key and write
    time (a semi join that adaptive execution turns into a broadcast once the
    measured size of the one-row-per-batch side is small), then a distinct
    removes repeated rows.
    """
    latest = deltas.groupBy(*BATCH_KEY).agg(F.max("written_ts").alias("written_ts"))
    counted = deltas.join(latest, [*BATCH_KEY, "written_ts"], "left_semi")
    return counted.select(*WRITE_KEY, "delta").distinct()


def counter_totals(deltas: DataFrame) -> DataFrame:
    """Durable total per (counter, row_key)."""
    return (latest_writes(deltas).groupBy("counter", "row_key")
            .agg(F.sum("delta").alias("click_count")))


def corrections(totals: DataFrame, recount: DataFrame) -> DataFrame:
    """Where stored ``totals`` differ from a ``recount`` of the log, on the days that the log covers.

    Both have ``counter``, ``row_key`` and ``click_count``; a key missing on one
    side counts 0 there.  Days without a click in the log can't be recounted and
    are left alone.
    """
    day = F.left("row_key", F.lit(8))
    covered = recount.select(day.alias("day")).distinct()
    sides = totals.select("counter", "row_key", F.col("click_count").alias("stored_count")).join(
        recount.select("counter", "row_key", F.col("click_count").alias("log_count")), ["counter", "row_key"], "full_outer")
    counted = sides.select("counter", "row_key", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                                   for c in ("stored_count", "log_count")], day.alias("day"))
    return (counted.where("stored_count <> log_count").join(covered, "day", "left_semi").drop("day")
            .withColumn("correction", F.col("log_count") - F.col("stored_count")))


def as_increments(corrections: DataFrame, stream_id: str, batch_id: int = 0) -> DataFrame:
    """Corrections as one batch of counter increments; writing it again replaces it."""
    return corrections.select(F.lit(stream_id).alias("stream_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                              "counter", "row_key", F.col("correction").alias("delta"),
                              F.current_timestamp().alias("written_ts"))


def run_snapshots(deltas: DataFrame) -> DataFrame:
    """Each run's totals folded up to its last batch: (stream_id, upto, counter, row_key, click_count).

    The per-run last batch is one row per run, joined back to the per-run
    totals (a broadcast once adaptive execution sees its size).
    """
    last = deltas.groupBy("stream_id").agg(F.max("batch_id").alias("upto"))
    totals = latest_writes(deltas).groupBy("stream_id", "counter", "row_key").agg(
        F.sum("delta").alias("click_count"))
    return totals.join(last, "stream_id").select("stream_id", "upto", "counter", "row_key",
                                                 "click_count")


def counter_lookup(keys: DataFrame, totals: DataFrame) -> DataFrame:
    """Answer each lookup with its key's total, or 0 for an unknown key."""
    joined = keys.join(totals, ["counter", "row_key"], "left")
    return joined.select("lookup_id", "counter", "row_key",
                         F.coalesce(F.col("click_count"), F.lit(0).cast("bigint")).alias("click_count"))


def batches_committed(deltas: DataFrame) -> DataFrame:
    """Per streaming run: batches, last batch, rewritten batches, counted rows.

    One scan: distinct rows are counted per write, writes per batch (the
    latest write's row count picked with ``max_by``), then batches per run.
    """
    per_write = (deltas.select(*WRITE_KEY, "delta").distinct()
                 .groupBy(*BATCH_KEY, "written_ts").agg(F.count("*").alias("rows")))
    per_batch = per_write.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("writes"), F.max_by("rows", "written_ts").alias("rows"))
    return per_batch.groupBy("stream_id").agg(
        F.count("*").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.when(F.col("writes") > 1, True)).alias("rewritten_batches"),
        F.sum("rows").cast("bigint").alias("counted_rows"),
    )


def merge_into_cells(cell_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored cell count plus streamed increments per (counter, row_key).

    ``cell_counts`` has ``table_name, row_key, click_count, valid``; a cell
    that is missing or not valid contributes 0.
    """
    mapping = F.create_map(*[F.lit(x) for kv in COUNTER_OF_TABLE.items() for x in kv])
    stored = cell_counts.select(
        mapping[F.col("table_name")].alias("counter"), "row_key",
        F.when(F.col("valid"), F.col("click_count")).alias("base")).where(F.col("counter").isNotNull())
    added = totals.select("counter", "row_key", F.col("click_count").alias("added"))
    merged = stored.join(added, ["counter", "row_key"], "full_outer")
    base = F.coalesce(F.col("base"), F.lit(0).cast("bigint"))
    plus = F.coalesce(F.col("added"), F.lit(0).cast("bigint"))
    return merged.select("counter", "row_key", base.alias("base"), plus.alias("added"),
                         (base + plus).alias("click_count"))


def invalid_cells(cell_counts: DataFrame) -> DataFrame:
    """Counter cells whose text is not a count (the merge's rejects)."""
    return cell_counts.where(~F.col("valid"))
