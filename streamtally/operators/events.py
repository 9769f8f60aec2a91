"""Agent envelopes: flatten headers, decode bodies, read the lines they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, strip_control
from streamtally.functions.timeparts import utc_day
from streamtally.operators import access

# An application log line: LEVEL, spaces, 'ticker - value:' and digits.
APP_LOG_LINE = r"^([A-Z]+) +ticker - value:([0-9]+)\z"


def flatten_envelopes(events: DataFrame) -> DataFrame:
    """Headers as columns (NULL when the header struct is NULL), body unchanged."""
    h = F.col("headers")
    return events.select(
        "event_id", "agent",
        h.getField("host").alias("host"),
        h.getField("file").alias("file"),
        h.getField("timestamp_ms").alias("header_ts_ms"),
        h.getField("topic").alias("header_topic"),
        "body", "received_ts")


def body_text(body: str = "body"):
    """Body bytes decoded as UTF-8 and stripped of control characters at both ends."""
    return strip_control(decode_utf8(F.col(body)))


def decode_event_bodies(events: DataFrame) -> DataFrame:
    return events.select("event_id", body_text().alias("text"))


def tailed_from_file(events: DataFrame) -> DataFrame:
    """Events an agent tailed from a log file (headers.file present)."""
    return events.where(F.col("headers.file").isNotNull())


def app_log_events(events: DataFrame, topic: str = "applog") -> DataFrame:
    return events.where(F.col("headers.topic") == topic)


def agent_access_course_clicks(events: DataFrame) -> DataFrame:
    """Daily course clicks from access-log lines carried by agent envelopes.

    Envelopes delivered twice share an event_id and count once.
    """
    lines = tailed_from_file(events).select("event_id", body_text().alias("line"))
    clicks = access.course_click_rows(access.parse_lines(lines), ["event_id", "day", "course_id"])
    once = clicks.distinct()
    return once.groupBy("day", "course_id").agg(F.count("*").alias("click_count"))


def app_log_level_counts(events: DataFrame, topic: str = "applog") -> DataFrame:
    """Events and largest value per (received day, level); unparsed under NULL."""
    rows = app_log_events(events, topic).select(
        "event_id", utc_day(F.col("received_ts")).alias("day"), body_text().alias("text"))
    rows = rows.distinct()
    parsed = rows.select(
        "day",
        F.when(F.col("text").rlike(APP_LOG_LINE),
               F.regexp_extract("text", APP_LOG_LINE, 1)).alias("level"),
        F.when(F.col("text").rlike(APP_LOG_LINE),
               F.regexp_extract("text", APP_LOG_LINE, 2).try_cast("bigint")).alias("value"))
    # a value beyond the BIGINT range still counts the event but not in max_value
    return parsed.groupBy("day", "level").agg(
        F.count("*").alias("events"), F.max("value").alias("max_value"))
