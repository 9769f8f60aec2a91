"""Streaming jobs run over stored records.

Each function replays a stored table as a stream (its Parquet file is the
"new file" of a file source), runs the job to the end of the available
input with a fresh checkpoint under the shared folder, and returns what the
job's sink holds.  The same ``start_*`` functions run unchanged on a live
Kafka subscription or a landing directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timeparts import arrival_batch_no
from streamtally.operators import access, clicks, events, words
from streamtally.session import new_run_folder
from streamtally.sinks.tables import overwrite_partitions, read_written
from streamtally.sources.tables import read_table, stream_table
from streamtally.sources.topics import recorded_topic
from streamtally.streaming import blacklist as blacklist_stream
from streamtally.streaming import clickstream, runner, running, shipping, windows, wordcount
from streamtally.streaming import visits as visit_stream

ACCESS_TOPICS = "weblog,weblog_backfill"
WORD_TOPICS = "wordtopic,wordtopic_eu"
# Agent envelopes are numbered into 5-second batches by landing time.
EVENT_BATCH_ORIGIN = clicks.DEFAULT_BATCH_ORIGIN


def _run(spark: SparkSession, job: str):
    folder = new_run_folder(spark, job)
    return folder, f"{folder}/checkpoint"


def run_replay(spark: SparkSession, start):
    """Start a replay and run it out; ``start`` returns a started query."""
    return runner.run_to_end(start())


def _text_stream(spark, folder, channel=None):
    lines = stream_table(spark, folder, "text_lines")
    return lines.where(F.col("channel") == channel) if channel else lines


def _event_lines(spark, folder, agent):
    envelopes = stream_table(spark, folder, "agent_events").where(F.col("agent") == agent)
    return envelopes.select(
        arrival_batch_no(F.col("received_ts"), EVENT_BATCH_ORIGIN).alias("batch_no"),
        events.body_text().alias("value"))


def _batch_word_counts(spark, lines, job, count_col="word_count", use_sql=False,
                       print_preview=True):
    out, checkpoint = _run(spark, job)
    run_replay(spark, lambda: wordcount.start_batch_word_counts(
        lines, out, checkpoint, count_col=count_col, use_sql=use_sql,
        print_preview=print_preview))
    return out


# Click-stream --------------------------------------------------------------------

def clickstream_stats_app(spark, folder):
    """Running click totals per day and course, and per day, host and course."""
    out, checkpoint = _run(spark, "clickstream_stats")
    records = recorded_topic(stream_table(spark, folder, "access_records"), ACCESS_TOPICS)
    run_replay(spark, lambda: clickstream.start_clickstream_stats(records, out, checkpoint))
    return clickstream.read_totals(spark, out)


def hourly_course_clicks(spark, folder):
    """Course clicks per hour of log time, kept as event-time window state."""
    out, checkpoint = _run(spark, "hourly_course_clicks")
    records = stream_table(spark, folder, "access_records")
    run_replay(spark, lambda: windows.start_hourly_course_clicks(records, out, checkpoint))
    return windows.read_hourly_course_clicks(spark, out)


def subscribe_access_topics(spark, folder):
    """The subscribed access-log records, each once, with the payload as text."""
    out, checkpoint = _run(spark, "subscribe_access_topics")
    records = stream_table(spark, folder, "access_records")
    run_replay(spark, lambda: shipping.start_subscription_table(
        records, ACCESS_TOPICS, f"{out}/records", checkpoint))
    table = spark.read.schema(shipping.SUBSCRIBED_SCHEMA).parquet(f"{out}/records")
    return table.drop("batch_id")


def live_visits(spark, folder):
    """Every visit: when, entry and exit page, requests and course clicks."""
    out, checkpoint = _run(spark, "live_visits")
    records = stream_table(spark, folder, "access_records")
    run_replay(spark, lambda: visit_stream.start_live_visits(records, out, checkpoint))
    return visit_stream.read_visits(spark, out).drop("open")


def received_offset_ranges(spark, folder):
    """Unbroken offset ranges received of each topic partition, with gaps and redeliveries."""
    out, checkpoint = _run(spark, "received_offset_ranges")
    records = stream_table(spark, folder, "access_records")
    run_replay(spark, lambda: shipping.start_offset_audit(records, out, checkpoint))
    return shipping.read_offset_audit(spark, out)


def clean_click_table_write(spark, folder):
    """Write clean course clicks partitioned by day (rewriting only those days)."""
    out, _ = _run(spark, "clean_click_table")
    records = read_table(spark, folder, "access_records")
    write_clean_click_table(records, f"{out}/clean_clicks", f"{out}/rejects")
    return read_clean_click_table(spark, f"{out}/clean_clicks")


CLEAN_CLICK_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, ip STRING, "
                      "log_time STRING, course_id INT, status_code INT, referer STRING, day STRING")


def write_clean_click_table(records: DataFrame, table_path: str, rejects_path: str) -> None:
    """Batch job: clean clicks by day, rejects apart; reruns replace only their days.

    Most rejected lines have no readable log day.  They are therefore added
    once per record: a rerun adds those that the rejects table lacks.

    Rows are rebalanced by day before the write: adaptive execution packs
    each day into as few files as the target partition size allows and
    splits a day that holds a large share of the rows over several tasks,
    instead of every task writing a small file for every day.
    """
    table = clicks.clean_click_table(records).hint("rebalance", "day")
    overwrite_partitions(table, table_path, ["day"])
    rejects = access.access_log_rejects(records)
    known = read_written(records.sparkSession, rejects_path, rejects.schema).select(*access.RECORD_COORDINATES)
    rejects.join(known, access.RECORD_COORDINATES, "left_anti").write.mode("append").parquet(rejects_path)


def read_clean_click_table(spark: SparkSession, table_path: str) -> DataFrame:
    table = spark.read.schema(CLEAN_CLICK_SCHEMA).parquet(table_path)
    return table.select("day", *access.CLEAN_COLUMNS)


# Word counts ---------------------------------------------------------------------

def network_word_count(spark, folder):
    """Per-batch word counts of socket lines."""
    out = _batch_word_counts(spark, _text_stream(spark, folder, "socket"), "network_word_count")
    return wordcount.read_batch_counts(spark, out)


def file_word_count(spark, folder):
    """Per-batch word counts of the lines of landed files."""
    out = _batch_word_counts(spark, _text_stream(spark, folder, "file"), "file_word_count")
    return wordcount.read_batch_counts(spark, out)


def sql_word_count(spark, folder):
    """Per-batch word counts computed by SQL over each batch's ``words`` view."""
    out = _batch_word_counts(spark, _text_stream(spark, folder, "socket"), "sql_word_count",
                             count_col="total", use_sql=True)
    return wordcount.read_batch_counts(spark, out, "total")


def topic_word_count(spark, folder):
    """Per-batch word counts of messages from the subscribed word topics."""
    lines = recorded_topic(_text_stream(spark, folder, "kafka").withColumnRenamed(
        "source_name", "topic"), WORD_TOPICS)
    out = _batch_word_counts(spark, lines, "topic_word_count")
    return wordcount.read_batch_counts(spark, out)


def push_event_word_count(spark, folder):
    """Per-batch word counts of bodies that agents pushed."""
    out = _batch_word_counts(spark, _event_lines(spark, folder, "push"), "push_event_word_count")
    return wordcount.read_batch_counts(spark, out)


def pull_event_word_count(spark, folder):
    """Per-batch word counts of bodies polled from an agent's buffer."""
    out = _batch_word_counts(spark, _event_lines(spark, folder, "pull"), "pull_event_word_count")
    return wordcount.read_batch_counts(spark, out)


def console_batch_preview(spark, folder):
    """The rows each socket batch's preview shows (at most 10 per batch)."""
    out = _batch_word_counts(spark, _text_stream(spark, folder, "socket"), "console_batch_preview",
                             print_preview=True)
    return wordcount.read_preview(spark, out)


def word_count_to_database(spark, folder):
    """Per-batch word counts appended to a table, read once per batch and word."""
    out, checkpoint = _run(spark, "word_count_to_database")
    table = f"{out}/wordcount"
    run_replay(spark, lambda: wordcount.start_word_counts_to_table(
        _text_stream(spark, folder, "socket"), checkpoint, table_path=table))
    return wordcount.read_appended_counts(
        spark.read.schema(wordcount.APPENDED_SCHEMA).parquet(table))


def stateful_word_count(spark, folder):
    """Running word totals of the socket stream, kept in checkpointed state."""
    out, checkpoint = _run(spark, "stateful_word_count")
    run_replay(spark, lambda: wordcount.start_running_word_totals(
        _text_stream(spark, folder, "socket"), out, checkpoint))
    return wordcount.read_running_totals(spark, out)


def running_word_totals_by_batch(spark, folder):
    """After each socket batch, the running total of each word in it."""
    out, checkpoint = _run(spark, "running_word_totals_by_batch")
    run_replay(spark, lambda: running.start_running_totals_by_batch(
        _text_stream(spark, folder, "socket"), out, checkpoint))
    return running.read_totals_by_batch(spark, out)


def windowed_word_counts(spark, folder):
    """Word counts per one-minute arrival window, kept as window state."""
    out, checkpoint = _run(spark, "windowed_word_counts")
    run_replay(spark, lambda: windows.start_windowed_word_counts(
        _text_stream(spark, folder), out, checkpoint))
    return windows.read_windowed_word_counts(spark, out)


def trending_words(spark, folder):
    """Each hour's ten words that rose most above their average over the day before."""
    out, checkpoint = _run(spark, "trending_words")
    run_replay(spark, lambda: windows.start_windowed_word_counts(
        _text_stream(spark, folder), out, checkpoint, window_seconds=3600))
    return words.trending_words(windows.read_windowed_word_counts(spark, out))


def landed_file_lines(spark, folder):
    """Lines of landed files, each file read once."""
    out, checkpoint = _run(spark, "landed_file_lines")
    rows = _text_stream(spark, folder, "file").select("line_id", "source_name", "batch_no", "value")
    run_replay(spark, lambda: shipping.start_append(rows, f"{out}/lines", checkpoint))
    return spark.read.schema(rows.schema).parquet(f"{out}/lines")


# Blocklist -----------------------------------------------------------------------

def blacklist_transform_app(spark, folder):
    """Name records not on the blocklist, passed on unchanged."""
    out, checkpoint = _run(spark, "blacklist_transform")
    run_replay(spark, lambda: blacklist_stream.start_blacklist_filter(
        stream_table(spark, folder, "name_lines"), read_table(spark, folder, "blocked_names"),
        out, checkpoint))
    return blacklist_stream.read_kept(spark, out)


# Agent envelopes -------------------------------------------------------------------

def agent_envelope_read(spark, folder):
    """Landed envelopes with headers as columns and the raw body."""
    out, checkpoint = _run(spark, "agent_envelope_read")
    rows = events.flatten_envelopes(stream_table(spark, folder, "agent_events"))
    run_replay(spark, lambda: shipping.start_append(rows, f"{out}/envelopes", checkpoint))
    return spark.read.schema(rows.schema).parquet(f"{out}/envelopes")


def _ship(spark, folder, job, topic, which):
    out, checkpoint = _run(spark, job)
    messages = shipping.shipped_messages(stream_table(spark, folder, "agent_events"), topic, which)
    run_replay(spark, lambda: shipping.start_publish(
        messages, checkpoint, table_path=f"{out}/{topic}"))
    return spark.read.schema(shipping.MESSAGE_SCHEMA).parquet(f"{out}/{topic}")


def ship_access_log_to_topic(spark, folder):
    """Access-log lines tailed by agents, forwarded unchanged to topic weblog."""
    return _ship(spark, folder, "ship_access_log", "weblog", "file")


def ship_app_log_to_topic(spark, folder):
    """Application log events, forwarded unchanged to topic applog."""
    return _ship(spark, folder, "ship_app_log", "applog", "applog")
