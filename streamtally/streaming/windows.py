"""Event-time windowed counts kept in checkpointed state.

Records are credited to their own window however late they arrive, so the
aggregations carry no watermark; their state lives in the checkpoint and
each micro-batch writes the windows it changed (update mode).  The final
result is the latest value written for every window key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timeparts import utc_floor
from streamtally.operators import access
from streamtally.operators.words import words_of
from streamtally.sinks.folding import read_latest, write_updates
from streamtally.sources.topics import RECORD_COORDINATES
from streamtally.streaming.runner import start


WORD_SCHEMA = "window_start TIMESTAMP, word STRING, word_count BIGINT, batch_id BIGINT"
WORD_KEYS = ["window_start", "word"]
CLICK_SCHEMA = "hour_start TIMESTAMP, course_id INT, click_count BIGINT, batch_id BIGINT"
CLICK_KEYS = ["hour_start", "course_id"]


def _start_updates(counts: DataFrame, out_folder: str, checkpoint: str, trigger, schema: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, f"{out_folder}/updates", batch_id, schema, keys)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def start_windowed_word_counts(lines: DataFrame, out_folder: str, checkpoint: str,
                               window_seconds: int = 60, trigger: str | None = "available_now"):
    """Word counts per tumbling arrival-time window."""
    start_col = utc_floor(F.col("arrival_ts"), window_seconds).alias("window_start")
    words = words_of(lines.select(start_col, "value"), ["window_start"])
    counts = words.groupBy("window_start", "word").agg(F.count("*").alias("word_count"))
    return _start_updates(counts, out_folder, checkpoint, trigger, WORD_SCHEMA, WORD_KEYS)


def read_windowed_word_counts(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_latest(spark, f"{out_folder}/updates", WORD_SCHEMA, WORD_KEYS)


def start_hourly_course_clicks(records: DataFrame, out_folder: str, checkpoint: str,
                               trigger: str | None = "available_now"):
    """Course clicks per UTC hour of log time, each record counted once.

    Coordinates of counted records stay in the state store without a limit, so
    neither a late record nor a late copy gives a wrong count.
    """
    keep = [*RECORD_COORDINATES, "log_ts", "course_id"]
    clicks = access.course_click_rows(access.parse_records(records), keep).select(
        *RECORD_COORDINATES, utc_floor(F.col("log_ts"), 3600).alias("hour_start"),
        "course_id")
    clicks = clicks.dropDuplicates(RECORD_COORDINATES)
    counts = clicks.groupBy("hour_start", "course_id").agg(F.count("*").alias("click_count"))
    return _start_updates(counts, out_folder, checkpoint, trigger, CLICK_SCHEMA, CLICK_KEYS)


def read_hourly_course_clicks(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_latest(spark, f"{out_folder}/updates", CLICK_SCHEMA, CLICK_KEYS)
