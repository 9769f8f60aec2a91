"""Cleaning the access log: parse, quarantine, course clicks, referrals.

``parse_records`` is narrow (no shuffle) and works on batch and streaming
frames.  ``once_per_record`` removes copies of a record delivered twice; it
is the one shuffle of the cleaning step.  It hashes on the record
coordinates together with the projected payload, so rows spread evenly
however skewed courses, IPs or hosts are, and it first removes copies
inside each task, so even a record delivered very many times moves once
per task.  Callers project to the columns they need before it so the
shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions import access_log as al
from streamtally.functions.text import decode_utf8
from streamtally.functions.timeparts import day_of_log_time
from streamtally.sources.topics import RECORD_COORDINATES

CLEAN_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "ip", "log_time",
                 "course_id", "status_code", "referer"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "line", "reason"]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of an access-log text column.

    Adds ``ip, url, log_time, log_ts, course_id, status_code, referer, day,
    host`` and ``reason`` (NULL for a clean line, else the first failed
    check).  Each step reads the columns of the step before, so the split of
    a line is computed once per row.
    """
    fields = lines.withColumn("_fields", al.access_fields(F.col(line_col)))
    raw = fields.select(
        "*",
        F.get("_fields", 0).alias("ip"),
        F.get("_fields", 1).alias("_time"),
        al.request_url(F.get("_fields", 2)).alias("url"),
        F.get("_fields", 3).alias("_status"),
        F.get("_fields", 4).alias("referer"),
    )
    parsed = raw.select(
        "*",
        al.course_id_of(F.col("url")).alias("course_id"),
        al.log_timestamp(F.col("_time")).alias("log_ts"),
        al.compact_log_time(F.col("_time")).alias("log_time"),
        al.status_code_of(F.col("_status")).alias("status_code"),
        al.referer_host(F.col("referer")).alias("host"),
    )
    return parsed.select(
        "*",
        day_of_log_time(F.col("log_time")).alias("day"),
        al.reject_reason(F.col("_fields"), F.col("url"), F.col("course_id"),
                         F.col("log_ts"), F.col("status_code")).alias("reason"),
    ).drop("_fields", "_time", "_status")


def parse_records(records: DataFrame) -> DataFrame:
    """Decode topic records (value bytes as UTF-8) and parse their lines.

    Keeps the record coordinates and ``broker_ts``; the key is dropped.
    """
    lines = records.select(*RECORD_COORDINATES, "broker_ts",
                           decode_utf8(F.col("value")).alias("line"))
    return parse_lines(lines)


def settled(df: DataFrame) -> DataFrame:
    """Fix each column's value for the rows that follow.

    Filters on parsed columns would otherwise be rewritten by the optimizer
    in terms of the raw line, evaluating the split and the regular
    expressions once per reference (about ten times per row).  Passing the
    row through a one-element ``inline`` (a generator, which filters are not
    pushed below) keeps one evaluation per row; measured about four times
    faster on the parse-and-filter stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _rows_where(parsed: DataFrame, keep: list[str], needed: list[str], condition) -> DataFrame:
    columns = list(dict.fromkeys([*keep, *needed]))
    return settled(parsed.select(*columns)).where(condition).select(*keep)


def once_per_record(df: DataFrame) -> DataFrame:
    """One row per record: copies delivered twice are identical rows.

    Applied to narrow projections, as a distinct over all their columns (a
    hash aggregation keyed by the record coordinates and its payload).
    """
    return df.distinct()


def clean_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows whose line passed every check (``keep`` columns, default all)."""
    keep = keep or [c for c in parsed.columns if c != "reason"]
    return _rows_where(parsed, keep, ["reason"], F.col("reason").isNull())


def rejected_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows whose line failed a check, with the decoded line and the reason."""
    keep = keep or REJECT_COLUMNS
    return _rows_where(parsed, keep, ["reason"], F.col("reason").isNotNull())


def course_click_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean rows that are course-page clicks (course id not 0, any status)."""
    keep = keep or [c for c in parsed.columns if c != "reason"]
    cond = F.col("reason").isNull() & (F.col("course_id") != 0)
    return _rows_where(parsed, keep, ["reason", "course_id"], cond)


def search_referral_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Course clicks whose referer names another site (any non-empty host)."""
    keep = keep or [c for c in parsed.columns if c != "reason"]
    cond = F.col("reason").isNull() & (F.col("course_id") != 0) & (F.col("host") != "")
    return _rows_where(parsed, keep, ["reason", "course_id", "host"], cond)


# Batch views over a whole record table -------------------------------------

def parsed_access_log(records: DataFrame) -> DataFrame:
    """Clean rows, one per distinct record, in the clean-click layout."""
    return once_per_record(clean_rows(parse_records(records), CLEAN_COLUMNS))


def access_log_rejects(records: DataFrame) -> DataFrame:
    """Rejected records, one per distinct record, with line and reason."""
    return once_per_record(rejected_rows(parse_records(records), REJECT_COLUMNS))


def course_clicks(records: DataFrame) -> DataFrame:
    return once_per_record(course_click_rows(parse_records(records), CLEAN_COLUMNS))


def search_referral_clicks(records: DataFrame) -> DataFrame:
    keep = [*RECORD_COORDINATES, "host", "course_id", "log_time"]
    return once_per_record(search_referral_rows(parse_records(records), keep))


def access_time_millis(records: DataFrame) -> DataFrame:
    rows = clean_rows(parse_records(records), [*RECORD_COORDINATES, "log_ts"])
    return once_per_record(rows.select(*RECORD_COORDINATES,
                                       F.unix_millis("log_ts").alias("log_millis")))
