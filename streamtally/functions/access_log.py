"""Column expressions that read one web access-log line.

A line holds five tab-separated fields: ip, time, request, status and
referer (``ip \t yyyy-MM-dd HH:mm:ss \t "GET /class/130.html HTTP/1.1" \t
200 \t referer``).  Extra fields are ignored.  Every function here returns
NULL instead of failing on a malformed value, so a bad line can be sent to a
rejects table instead of failing its batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import split_keep_inner

FIELD_SEPARATOR = "\t"
MIN_FIELDS = 5
# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("fields", "request", "course_id", "time", "status")
# Course pages are URLs starting with this prefix (no closing slash, so
# '/classic/7.html' is course 7 too).
COURSE_PREFIX = "/class"
# Log times are 'yyyy-MM-dd HH:mm:ss', zero-padded, read as UTC.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def access_fields(line: Column) -> Column:
    """The tab-separated fields of a line, trailing empty fields dropped."""
    return split_keep_inner(line, FIELD_SEPARATOR)


def request_url(request: Column) -> Column:
    """Second space-separated token of the request field, NULL if none.

    Trailing spaces are dropped first, so '"GET ' has no URL.
    """
    return F.get(F.split(F.rtrim(request), " ", -1), 1)


def course_id_of(url: Column) -> Column:
    """Course id of a URL: 0 for non-course pages, NULL when malformed.

    For a URL starting with '/class', the third '/'-separated part up to its
    last '.' must be an optionally signed decimal INT: '/class/130.html' is
    130, '/class/007.html' is 7, '/class/130' and '/class/abc.html' are
    malformed.
    """
    part = F.get(F.split(url, "/", -1), 2)
    number = F.regexp_extract(part, r"^([+-]?[0-9]+)\.[^.]*\z", 1)
    return (F.when(url.startswith(COURSE_PREFIX), number.try_cast("int"))
             .otherwise(F.lit(0)))


def log_timestamp(text: Column) -> Column:
    """An existing 'yyyy-MM-dd HH:mm:ss' UTC time as TIMESTAMP, else NULL.

    Unpadded, 'T'-separated or impossible times (30 February) give NULL.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(LOG_TIME_SHAPE), parsed)


def compact_log_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' -> 'yyyyMMddHHmmss' (seconds kept)."""
    return F.regexp_replace(text, "[-: ]", "")


def log_millis(text: Column) -> Column:
    """Milliseconds since the epoch of a log time read as UTC."""
    return F.unix_millis(log_timestamp(text))


def status_code_of(text: Column) -> Column:
    """Status field as INT: optional sign and ASCII digits, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def referer_host(referer: Column) -> Column:
    """Referring host: '' unless the referer has a host and a path after it.

    Each '//' becomes '/', the result is split on '/' with trailing empty
    parts dropped, and the second part is the host when more than two parts
    remain.  Case and port are kept: 'http://A.com:8080/x' gives
    'A.com:8080', while 'http://a.com' and 'http://a.com/' give ''.
    """
    collapsed = F.replace(referer, F.lit("//"), F.lit("/"))
    return F.regexp_extract(collapsed, r"^[^/]*/([^/]*)/+[^/]", 1)


def reject_reason(fields: Column, url: Column, course_id: Column,
                  log_ts: Column, status: Column) -> Column:
    """First failed check of a line, or NULL when the line is clean."""
    return (F.when(F.size(fields) < MIN_FIELDS, F.lit("fields"))
             .when(url.isNull(), F.lit("request"))
             .when(course_id.isNull(), F.lit("course_id"))
             .when(log_ts.isNull(), F.lit("time"))
             .when(status.isNull(), F.lit("status")))
