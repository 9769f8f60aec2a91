"""Time keys that do not depend on the session time zone.

Counters are keyed by UTC log day; batches of stored records are numbered
by 5-second arrival intervals counted from a fixed origin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP as 'yyyyMMdd'."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND))
    return F.date_format(F.date_from_unix_date(days.cast("int")), "yyyyMMdd")


def arrival_batch_no(ts: Column, origin_utc: str, seconds: int = 5) -> Column:
    """Number of the ``seconds``-long arrival interval holding ``ts``.

    Interval 0 starts at ``origin_utc`` ('yyyy-MM-dd HH:mm:ss', UTC); earlier
    times give negative numbers.
    """
    origin = F.unix_micros(F.to_timestamp(F.lit(origin_utc + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    offset = F.unix_micros(ts) - origin
    step = F.lit(seconds * MICROS_PER_SECOND)
    return ((offset - F.pmod(offset, step)) / step).cast("bigint")


def day_of_log_time(log_time: Column) -> Column:
    """'yyyyMMdd' day of a compact 'yyyyMMddHHmmss' log time."""
    return F.substring(log_time, 1, 8)


def counter_key(*parts: Column) -> Column:
    """Row key of a counter: the parts joined by '_' (e.g. day_course)."""
    return F.concat_ws("_", *[p.cast("string") for p in parts])
