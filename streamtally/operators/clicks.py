"""Click statistics over cleaned access records.

Every function takes a frame of raw topic records (stored or streamed),
cleans it with :mod:`streamtally.operators.access`, removes redelivered
copies on the record coordinates (after projecting to narrow rows), and
aggregates with partial (map-side) aggregation, so a course, IP or host that
holds a large share of the rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import (
    arrival_batch_no,
    counter_key,
    utc_day,
    utc_floor,
)
from streamtally.operators import access
from streamtally.operators.sketches import approx_distinct
from streamtally.sources.topics import RECORD_COORDINATES

# Arrival batches of stored records are numbered from this UTC origin in
# 5-second steps, matching the batch interval of the streaming jobs.
DEFAULT_BATCH_ORIGIN = "2026-03-02 00:00:00"
BATCH_SECONDS = 5


def _clicks(records: DataFrame, *extra: str) -> DataFrame:
    keep = [*RECORD_COORDINATES, "day", "course_id", *extra]
    return access.once_per_record(access.course_click_rows(access.parse_records(records), keep))


def _referrals(records: DataFrame, *extra: str) -> DataFrame:
    keep = [*RECORD_COORDINATES, "day", "host", "course_id", *extra]
    return access.once_per_record(access.search_referral_rows(access.parse_records(records), keep))


def _clean(records: DataFrame, *extra: str) -> DataFrame:
    keep = [*RECORD_COORDINATES, "day", *extra]
    return access.once_per_record(access.clean_rows(access.parse_records(records), keep))


def valid_requests(records: DataFrame, *columns: str) -> DataFrame:
    """Clean requests (any page), one per record: coordinates, day and ``columns``."""
    return _clean(records, *columns)


def daily_course_clicks(records: DataFrame) -> DataFrame:
    """Clicks per (log day, course), with the counter row key day_course."""
    counts = _clicks(records).groupBy("day", "course_id").agg(F.count("*").alias("click_count"))
    return counts.select("day", "course_id",
                         counter_key(F.col("day"), F.col("course_id")).alias("day_course"),
                         "click_count")


def daily_search_course_clicks(records: DataFrame) -> DataFrame:
    """Referral clicks per (log day, referring host, course)."""
    counts = (_referrals(records).groupBy("day", "host", "course_id")
              .agg(F.count("*").alias("click_count")))
    key = counter_key(F.col("day"), F.col("host"), F.col("course_id"))
    return counts.select("day", "host", "course_id", key.alias("day_search_course"),
                         "click_count")


def counter_clicks(records: DataFrame) -> DataFrame:
    """Clicks per counter and row key, as the streaming counters hold them, from one pass."""
    keys = F.array(
        F.struct(F.lit("course").alias("counter"), counter_key(F.col("day"), F.col("course_id")).alias("row_key")),
        F.struct(F.lit("search_course").alias("counter"),
                 F.when(F.col("host") != "", counter_key(F.col("day"), F.col("host"), F.col("course_id"))).alias("row_key")))
    counts = _clicks(records, "host").groupBy("day", "host", "course_id").agg(F.count("*").alias("n"))
    return (counts.select("n", F.inline(keys)).where("row_key IS NOT NULL")
            .groupBy("counter", "row_key").agg(F.sum("n").alias("click_count")))


def course_click_deltas_per_batch(records: DataFrame,
                                  origin: str = DEFAULT_BATCH_ORIGIN) -> DataFrame:
    """Per arrival batch (by broker time), the clicks each (day, course) gained."""
    clicks = _clicks(records, "broker_ts")
    batch = arrival_batch_no(F.col("broker_ts"), origin, BATCH_SECONDS)
    return (clicks.groupBy(batch.alias("batch_no"), "day", "course_id")
            .agg(F.count("*").alias("click_count")))


def _running_total(deltas: DataFrame, keys: list[str]) -> DataFrame:
    # One row per (batch, key) already: the window runs over small per-batch
    # deltas, not raw clicks.
    frame = (Window.partitionBy(*keys).orderBy("batch_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return deltas.select("batch_no", *keys,
                         F.sum("click_count").over(frame).alias("total_so_far"))


def course_totals_as_of_batch(records: DataFrame,
                              origin: str = DEFAULT_BATCH_ORIGIN) -> DataFrame:
    """Each (day, course) counter value after every batch that changed it."""
    return _running_total(course_click_deltas_per_batch(records, origin), ["day", "course_id"])


def search_course_deltas_per_batch(records: DataFrame,
                                   origin: str = DEFAULT_BATCH_ORIGIN) -> DataFrame:
    referrals = _referrals(records, "broker_ts")
    batch = arrival_batch_no(F.col("broker_ts"), origin, BATCH_SECONDS)
    return (referrals.groupBy(batch.alias("batch_no"), "day", "host", "course_id")
            .agg(F.count("*").alias("click_count")))


def search_course_totals_as_of_batch(records: DataFrame,
                                     origin: str = DEFAULT_BATCH_ORIGIN) -> DataFrame:
    return _running_total(search_course_deltas_per_batch(records, origin),
                          ["day", "host", "course_id"])


def late_click_accumulation(records: DataFrame) -> DataFrame:
    """Daily course clicks, with how many arrived after their day had ended."""
    clicks = _clicks(records, "broker_ts", "log_ts")
    late = (utc_day(F.col("broker_ts")) > F.col("day")).cast("int")
    delay = F.floor((F.unix_micros("broker_ts") - F.unix_micros("log_ts")) / F.lit(1_000_000))
    return clicks.groupBy("day", "course_id").agg(
        F.count("*").alias("click_count"),
        F.sum(late).cast("bigint").alias("late_count"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def daily_unique_visitors(records: DataFrame) -> DataFrame:
    """Exact distinct visitor IPs and clicks per (day, course).

    Two shuffles of narrow rows: (day, course, ip) partial counts, then the
    per-course merge, so a hot course or crawler IP is pre-aggregated.
    """
    per_ip = (_clicks(records, "ip").groupBy("day", "course_id", "ip")
              .agg(F.count("*").alias("clicks")))
    return per_ip.groupBy("day", "course_id").agg(
        F.count("*").alias("visitors"), F.sum("clicks").alias("clicks"))


def approx_unique_visitors(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitor IPs per (day, course), without shuffling IPs.

    See :func:`streamtally.operators.sketches.approx_distinct`: exact below
    1,000 visitors, HyperLogLog++ (rsd 0.02, 3 KB per group) above.
    """
    return _clicks(records, "ip").groupBy("day", "course_id").agg(
        approx_distinct("ip", rsd).alias("visitors_est"))


def top_n_per_day(counts: DataFrame, value_col: str, tie_col: str, n: int = 10) -> DataFrame:
    """First ``n`` rows per day by ``value_col`` desc, ``tie_col`` asc.

    ``row_number() <= n`` lets Spark limit each partition before the shuffle
    (window group limit), so only n rows per day and partition move.
    """
    order = Window.partitionBy("day").orderBy(F.col(value_col).desc(), F.col(tie_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def top_courses_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    daily = daily_course_clicks(records).select("day", "course_id", "click_count")
    return top_n_per_day(daily, "click_count", "course_id", n).select(
        "day", "rank", "course_id", "click_count")


def top_ips_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    requests = _clean(records, "ip").groupBy("day", "ip").agg(F.count("*").alias("requests"))
    return top_n_per_day(requests, "requests", "ip", n).select("day", "rank", "ip", "requests")


def status_code_counts_per_day(records: DataFrame) -> DataFrame:
    rows = _clean(records, "status_code", "course_id")
    return rows.groupBy("day", "status_code").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("course_id") != 0, True)).alias("course_requests"),
    )


def referral_host_share_per_day(records: DataFrame) -> DataFrame:
    """Referral clicks per (day, host) and their share of the day's clicks.

    One pass over the course clicks counts per (day, host), the empty host
    standing for clicks without a referring site; the day's total is their sum,
    joined back as one row per day.
    """
    per_host = _clicks(records, "host").groupBy("day", "host").agg(F.count("*").alias("clicks"))
    shares = per_host.join(per_host.groupBy("day").agg(F.sum("clicks").alias("day_clicks")), "day")
    return shares.where(F.col("host") != "").select(
        "day", "host", F.col("clicks").alias("referral_clicks"),
        (F.col("clicks") / F.col("day_clicks")).alias("share"))


def course_click_trend(records: DataFrame) -> DataFrame:
    """Each course's daily clicks next to its clicks on the previous calendar day.

    One pass: the course's previous row (by day) counts only when it is the
    calendar day before, else the previous day had no clicks (0).  The
    window holds one row per day a course was clicked, not its clicks.
    """
    daily = daily_course_clicks(records).select("day", "course_id", "click_count")
    by_day = Window.partitionBy("course_id").orderBy("day")
    day_before = F.date_format(F.date_sub(F.to_date("day", "yyyyMMdd"), 1), "yyyyMMdd")
    previous = F.when(F.lag("day").over(by_day) == day_before,
                      F.lag("click_count").over(by_day)).otherwise(F.lit(0).cast("bigint"))
    trend = daily.withColumn("previous_day_clicks", previous)
    return trend.select("day", "course_id", "click_count", "previous_day_clicks",
                        (F.col("click_count") - F.col("previous_day_clicks")).alias("change"))


def top_referral_hosts_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` referring hosts with most course clicks each day (ties by host)."""
    per_host = _referrals(records).groupBy("day", "host").agg(
        F.count("*").alias("referral_clicks"))
    return top_n_per_day(per_host, "referral_clicks", "host", n).select(
        "day", "rank", "host", "referral_clicks")


def search_term(referer):
    """Value of the referer's first query parameter, percent-decoded.

    'https://a.b/s?q=spark%20sql&x=1' gives 'spark sql'; '+' reads as a
    space; a value whose escapes do not decode is kept as written; no query
    string, or a first parameter without '=', gives ''.
    """
    raw = F.regexp_extract(referer, r"\?[^=&#]*=([^&#]*)", 1)
    return F.coalesce(F.try_url_decode(raw), raw)


def referral_search_terms(records: DataFrame) -> DataFrame:
    """Referral clicks per (day, course, search term) for referers carrying a term."""
    rows = _referrals(records, "referer").select(
        "day", "course_id", search_term(F.col("referer")).alias("term"))
    return (rows.where(F.col("term") != "").groupBy("day", "course_id", "term")
            .agg(F.count("*").alias("clicks")))


# An IP is treated as a crawler on a day when it sends at least this share
# of the day's valid requests.
CRAWLER_SHARE = 0.01


def crawler_share_per_day(records: DataFrame, share: float = CRAWLER_SHARE) -> DataFrame:
    """Per day: requests, crawler IPs and their share, course clicks without them.

    One aggregation per (day, IP) with partial combine; the day's total is the
    sum of those rows, joined back as one row per day.
    """
    per_ip = _clean(records, "ip", "course_id").groupBy("day", "ip").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("course_id") != 0, True)).alias("clicks"))
    per_ip = per_ip.join(per_ip.groupBy("day").agg(F.sum("requests").alias("day_requests")), "day")
    # exact decimal arithmetic: an IP at exactly the share is a crawler
    limit = F.col("day_requests").cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(20,10)")
    flagged = per_ip.withColumn("crawler", F.col("requests").cast("decimal(38,0)") >= limit)
    crawler = F.col("crawler")
    return flagged.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        F.count(F.when(crawler, True)).alias("crawler_ips"),
        F.sum(F.when(crawler, F.col("requests")).otherwise(0)).alias("crawler_requests"),
        F.sum("clicks").alias("course_clicks"),
        F.sum(F.when(~crawler, F.col("clicks")).otherwise(0)).alias("course_clicks_without_crawlers"),
    ).withColumn("crawler_share", F.col("crawler_requests") / F.col("requests")).select(
        "day", "requests", "crawler_ips", "crawler_requests", "crawler_share", "course_clicks",
        "course_clicks_without_crawlers")


def page_requests_per_day(records: DataFrame) -> DataFrame:
    return _clean(records, "url").groupBy("day", "url").agg(F.count("*").alias("requests"))


def hourly_course_clicks(records: DataFrame) -> DataFrame:
    """Course clicks per UTC hour of log time."""
    clicks = _clicks(records, "log_ts")
    return clicks.groupBy(utc_floor(F.col("log_ts"), 3600).alias("hour_start"), "course_id").agg(
        F.count("*").alias("click_count"))


def malformed_rate_per_hour(records: DataFrame) -> DataFrame:
    """Records, rejects and clean records per broker hour (UTC)."""
    parsed = access.parse_records(records).select(
        *RECORD_COORDINATES, "broker_ts", F.col("reason").isNotNull().alias("rejected"))
    rows = access.once_per_record(access.settled(parsed))
    rejected = F.col("rejected").cast("bigint")
    return rows.groupBy(utc_floor(F.col("broker_ts"), 3600).alias("hour")).agg(
        F.count("*").alias("records"),
        F.sum(rejected).alias("rejected"),
        F.sum(1 - rejected).alias("clean"),
    )


def arrival_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of broker delay (seconds) per log day.

    ``percentile_approx`` keeps a bounded summary per group; rank error is
    about 1/accuracy.
    """
    rows = _clean(records, "broker_ts", "log_ts")
    delay = (F.unix_micros("broker_ts") - F.unix_micros("log_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("day").agg(q.alias("q"), F.count("*").alias("records")).select(
        "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "records")


def clean_click_table(records: DataFrame) -> DataFrame:
    """Course clicks with their day, in the layout of the clean click table."""
    rows = access.course_click_rows(access.parse_records(records), ["day", *access.CLEAN_COLUMNS])
    return access.once_per_record(rows)


