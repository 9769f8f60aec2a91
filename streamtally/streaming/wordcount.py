"""Word-count streaming jobs: per micro-batch, by SQL, to a database, running.

Per-batch jobs count inside ``foreachBatch``, so counts start afresh in
each batch (a streaming ``groupBy`` would be cumulative).  A batch is the
recorded ``batch_no`` of stored lines, or the micro-batch id for a live
source.  Results go to a table partitioned by micro-batch id with dynamic
overwrite; a batch number split over two micro-batches is summed on read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.words import count_words, words_of
from streamtally.sinks import jdbc
from streamtally.sinks.console import (
    DEFAULT_PREVIEW_ROWS,
    preview_rows,
    print_batch,
    print_per_batch,
)
from streamtally.sinks.folding import read_latest, write_updates
from streamtally.sinks.tables import read_written, write_batch
from streamtally.streaming.runner import start

# The statement each batch's view ``words(batch_no, word)`` is counted with.
WORDS_SQL = "SELECT batch_no, word, count(*) AS total FROM words GROUP BY batch_no, word"


def batch_numbered(lines: DataFrame, batch_col: str | None) -> DataFrame:
    """Lines with ``batch_no``; NULL ``batch_col`` means "the micro-batch id"."""
    if batch_col is None:
        return lines.withColumn("batch_no", F.lit(None).cast("bigint"))
    return lines.withColumn("batch_no", F.col(batch_col).cast("bigint"))


def start_batch_word_counts(lines: DataFrame, out_folder: str, checkpoint: str, *,
                            batch_col: str | None = "batch_no", count_col: str = "word_count",
                            use_sql: bool = False, num_rows: int = DEFAULT_PREVIEW_ROWS,
                            print_preview: bool = True, trigger: str | None = "available_now"):
    """Count words per batch; write counts and a preview of each batch.

    ``out_folder`` receives ``counts/`` and ``preview/`` (at most
    ``num_rows`` rows per batch number, also printed to the console).
    """
    tokens = words_of(batch_numbered(lines, batch_col), ["batch_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        words = batch.withColumn("batch_no", F.coalesce("batch_no", F.lit(batch_id).cast("bigint")))
        if use_sql:
            words.createOrReplaceTempView("words")
            counts = words.sparkSession.sql(WORDS_SQL).withColumnRenamed("total", count_col)
        else:
            counts = count_words(words, ["batch_no"], count_col)
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(counts, f"{out_folder}/counts", batch_id)
            preview = preview_rows(counts, num_rows)
            write_batch(preview, f"{out_folder}/preview", batch_id)
            if print_preview:
                print_per_batch(preview)
        finally:
            counts.unpersist()

    return start(tokens.writeStream.foreachBatch(write), checkpoint, trigger)


def read_batch_counts(spark: SparkSession, out_folder: str,
                      count_col: str = "word_count") -> DataFrame:
    schema = f"batch_no BIGINT, word STRING, {count_col} BIGINT, batch_id BIGINT"
    counts = read_written(spark, f"{out_folder}/counts", schema)
    return counts.groupBy("batch_no", "word").agg(F.sum(count_col).alias(count_col))


def read_word_totals(spark: SparkSession, out_folder: str) -> DataFrame:
    """Each word's count over all batches."""
    return read_batch_counts(spark, out_folder).groupBy("word").agg(F.sum("word_count").alias("word_count"))


def read_preview(spark: SparkSession, out_folder: str, num_rows: int = DEFAULT_PREVIEW_ROWS,
                 count_col: str = "word_count") -> DataFrame:
    schema = f"batch_no BIGINT, word STRING, {count_col} BIGINT, batch_id BIGINT"
    shown = read_written(spark, f"{out_folder}/preview", schema).drop("batch_id")
    return preview_rows(shown, num_rows)


# Appending each batch's counts to a database table ---------------------------

def start_word_counts_to_table(lines: DataFrame, checkpoint: str, *,
                               jdbc_url: str | None = None, jdbc_table: str = "wordcount",
                               jdbc_properties: dict[str, str] | None = None,
                               table_path: str | None = None,
                               batch_col: str | None = "batch_no",
                               trigger: str | None = "available_now"):
    """Append ``(batch_no, word, wordcount, batch_id)`` rows per batch.

    With ``jdbc_url`` the rows go to a relational table over JDBC; with
    ``table_path`` they are appended to a Parquet table with the same
    columns.  Either way rows are only ever appended.
    """
    if not jdbc_url and not table_path:
        raise ValueError("give jdbc_url or table_path")
    tokens = words_of(batch_numbered(lines, batch_col), ["batch_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        words = batch.withColumn("batch_no", F.coalesce("batch_no", F.lit(batch_id).cast("bigint")))
        rows = count_words(words, ["batch_no"], "wordcount").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        if jdbc_url:
            jdbc.append_rows(rows, jdbc_url, jdbc_table, jdbc_properties)
        else:
            rows.write.mode("append").parquet(table_path)

    return start(tokens.writeStream.foreachBatch(write), checkpoint, trigger)


APPENDED_SCHEMA = "batch_no BIGINT, word STRING, wordcount BIGINT, batch_id BIGINT"


def read_appended_counts(table: DataFrame) -> DataFrame:
    """Table rows read once per (batch_no, word), however often a batch was appended."""
    once = table.select("batch_id", "batch_no", "word", "wordcount").distinct()
    return once.groupBy("batch_no", "word").agg(F.sum("wordcount").alias("wordcount"))


# Running totals since the start --------------------------------------------------

TOTALS_SCHEMA = "word STRING, total BIGINT, batch_id BIGINT"


def start_running_word_totals(lines: DataFrame, out_folder: str, checkpoint: str, *,
                              print_preview: bool = True, num_rows: int = DEFAULT_PREVIEW_ROWS,
                              trigger: str | None = "available_now"):
    """Keep each word's total since the start in checkpointed state.

    A streaming aggregation in update mode: after every micro-batch the
    words it changed are written with their new totals.  State lives in the
    checkpoint's state store (configure the RocksDB provider for large
    vocabularies); no word ever expires.
    """
    totals = words_of(lines).groupBy("word").agg(F.count("*").alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, f"{out_folder}/updates", batch_id, TOTALS_SCHEMA, ["word"])
        if print_preview:
            print_batch(batch, batch_id, num_rows)

    return start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def read_running_totals(spark: SparkSession, out_folder: str) -> DataFrame:
    """Latest total of every word seen so far."""
    return read_latest(spark, f"{out_folder}/updates", TOTALS_SCHEMA, ["word"])
