"""Running word totals reported after each recorded batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.words import running_word_totals, word_count_per_batch
from streamtally.sinks.folding import read_latest, write_updates
from streamtally.streaming.runner import start


COUNTS_SCHEMA = "batch_no BIGINT, word STRING, word_count BIGINT, batch_id BIGINT"


def start_running_totals_by_batch(lines: DataFrame, out_folder: str, checkpoint: str,
                                  trigger: str | None = "available_now"):
    """Keep the count of each word in each recorded batch in checkpointed state.

    A streaming aggregation in update mode: a recorded batch may arrive in
    several micro-batches and in any order.  Changed counts are written per
    micro-batch; :func:`read_totals_by_batch` adds them up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, f"{out_folder}/counts", batch_id, COUNTS_SCHEMA, ["batch_no", "word"])

    counts = word_count_per_batch(lines)
    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def read_totals_by_batch(spark: SparkSession, out_folder: str) -> DataFrame:
    """After each recorded batch, the running total of every word that occurred in it."""
    return running_word_totals(read_latest(spark, f"{out_folder}/counts", COUNTS_SCHEMA, ["batch_no", "word"]))
