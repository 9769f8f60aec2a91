"""Visits to the site, from summaries that merge.

A visit is an IP's requests with no gap over 30 minutes.  Requests are first
summed up per IP and interval of 30 minutes: requests of one interval always
belong to one visit, so a summary needs no order and is built before the
shuffle, however many requests a crawler sends.  Summaries of successive
intervals then merge into visits.  Two summaries of one interval merge too, so
late requests can be added to stored ones.

Steps from one click to the next follow the same cut: each interval gets the
last click of the one before, and no IP's history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import utc_day
from streamtally.operators import access
from streamtally.operators.clicks import valid_requests
from streamtally.sources.topics import RECORD_COORDINATES

GAP_SECONDS = 30 * 60
PEAK_SECONDS = 60
PEAK_INTERVAL = 3600
# Order of an IP's requests: by log time, then by their place in the topics.
REQUEST_ORDER = ["log_ts", *RECORD_COORDINATES]


def _interval(seconds: Column, length: int) -> Column:
    return F.floor(seconds / length)


def summarise_requests(requests: DataFrame, told: list[str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per IP and interval: its times, counts, and its first and last request.

    ``requests`` has ``ip``, ``course_id`` and the columns of ``REQUEST_ORDER``; the
    ``told`` columns of the first and last request are kept.
    """
    request = F.struct(*REQUEST_ORDER, *told)
    return requests.groupBy("ip", _interval(F.unix_seconds("log_ts"), gap_seconds).alias("interval")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("course_id") != 0).alias("course_clicks"),
        F.min(request).alias("first"), F.max(request).alias("last"))


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries that share ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.sum("course_clicks").alias("course_clicks"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def visits_of(summaries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge one summary per IP and interval into one row per visit."""
    by_time = Window.partitionBy("ip").orderBy("interval")
    pause = F.unix_seconds("first.log_ts") - F.unix_seconds(F.lag("last.log_ts").over(by_time))
    starts = summaries.withColumn("starts", (pause.isNull() | (pause > gap_seconds)).cast("int"))
    numbered = starts.withColumn("visit", F.sum("starts").over(by_time))
    return merge_summaries(numbered, "ip", "visit")


def visits(requests: DataFrame, told: list[str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    return visits_of(summarise_requests(requests, told, gap_seconds), gap_seconds)


def sessions_per_day(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits started per UTC day, the visitors starting them and their requests."""
    started = visits(requests, [], gap_seconds).groupBy(utc_day(F.col("first.log_ts")).alias("day"), "ip").agg(
        F.count("*").alias("n"), F.sum("requests").alias("requests"))
    return started.groupBy("day").agg(
        F.sum("n").alias("sessions"), F.count("*").alias("visitors"), F.sum("requests").alias("session_requests"))


def visit_sources_per_day(records: DataFrame) -> DataFrame:
    """Visits per day and site that the first request came from, with all their course clicks."""
    requests = valid_requests(records, "ip", "log_ts", "course_id", "host")
    return visits(requests, ["host"]).groupBy(
        utc_day(F.col("first.log_ts")).alias("day"), F.col("first.host").alias("host")).agg(
        F.count("*").alias("visits"), F.sum("course_clicks").alias("course_clicks"))


def course_moves(clicks: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How often visitors went on from one course to another within ``gap_seconds``.

    ``clicks`` has ``ip``, ``course_id`` and the columns of ``REQUEST_ORDER``.  Two
    clicks that close lie in one interval or in successive ones, so handing the
    last click of each interval to the next one loses none.
    """
    placed = clicks.select("ip", *REQUEST_ORDER, "course_id",
                           _interval(F.unix_seconds("log_ts"), gap_seconds).alias("interval"))
    last = placed.groupBy("ip", "interval").agg(F.max(F.struct(*REQUEST_ORDER, "course_id")).alias("last"))
    handed = last.select("ip", "last.*", (F.col("interval") + 1).alias("interval"), F.lit(True).alias("handed"))
    order = Window.partitionBy("ip", "interval").orderBy(*REQUEST_ORDER)
    steps = placed.withColumn("handed", F.lit(False)).unionByName(handed).select(
        "handed", F.lag("course_id").over(order).alias("course_id"), F.col("course_id").alias("next_course_id"),
        (F.unix_seconds("log_ts") - F.unix_seconds(F.lag("log_ts").over(order))).alias("pause"))
    moved = ~F.col("handed") & (F.col("pause") <= gap_seconds) & (F.col("course_id") != F.col("next_course_id"))
    return steps.where(moved).groupBy("course_id", "next_course_id").agg(F.count("*").alias("moves"))


def next_courses_clicked(records: DataFrame, n: int = 10) -> DataFrame:
    """For each course the ``n`` courses most often clicked next, and their share of all moves from it."""
    clicks = valid_requests(records, "ip", "log_ts", "course_id").where("course_id <> 0")
    moves = course_moves(clicks)
    course = Window.partitionBy("course_id")
    ranked = moves.select(
        "course_id", F.row_number().over(course.orderBy(F.desc("moves"), "next_course_id")).cast("int").alias("rank"),
        "next_course_id", "moves", (F.col("moves") / F.sum("moves").over(course)).alias("share"))
    return ranked.where(F.col("rank") <= n)


def visitor_retention(records: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many were there again some days later.

    One pass: each IP keeps the set of its days.  A record delivered twice
    changes no set, so copies need not be removed.
    """
    requests = access.clean_rows(access.parse_records(records), ["ip", "log_ts"])
    day_no = _interval(F.unix_seconds("log_ts"), 86_400).cast("int")
    days = requests.groupBy("ip").agg(F.collect_set(day_no).alias("days"))
    seen = days.select(F.array_min("days").alias("first_no"), F.explode("days").alias("day_no"))
    later = seen.groupBy("first_no", (F.col("day_no") - F.col("first_no")).alias("days_later")).agg(
        F.count("*").alias("visitors"))
    newcomers = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_no"))
    return later.select(F.date_format(F.date_from_unix_date("first_no"), "yyyyMMdd").alias("first_day"),
                        "days_later", "visitors", (F.col("visitors") / newcomers).alias("share"))


def peak_request_rate_per_ip(records: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """The most requests of each IP within any ``seconds`` in a row, and when they began.

    Requests are counted per second first.  An hour is searched on its own, with
    the beginning of the next one lent to it.
    """
    times = valid_requests(records, "ip", "log_ts").select("ip", F.unix_seconds("log_ts").alias("second"))
    counts = times.groupBy("ip", "second").agg(F.count("*").alias("n"))
    hour = _interval(F.col("second"), PEAK_INTERVAL)
    lent = F.when(F.pmod("second", F.lit(PEAK_INTERVAL)) < seconds - 1, F.array(hour, hour - 1)).otherwise(F.array(hour))
    spread = counts.select("ip", "second", "n", F.posexplode(lent).alias("lent", "hour"))
    ahead = Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(0, seconds - 1)
    spans = spread.withColumn("held", F.sum("n").over(ahead)).where("lent = 0")
    best = F.max(F.struct("held", (-F.col("second")).alias("earlier")))
    return spans.groupBy("ip").agg(F.sum("n").alias("requests"), best.alias("best")).select(
        "ip", "requests", F.col("best.held").alias("peak_requests"),
        F.timestamp_seconds(-F.col("best.earlier")).alias("peak_start"))
