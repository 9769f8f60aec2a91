"""Which courses share visitors, from stored summaries of the visitors of each day.

A day's visitors of a course are kept as a theta sketch: a set of hashes of
bounded size that allows unions and intersections.  Any range of days is then
answered from the sketches, without the log.  Up to the sketch's size (16,384
visitors) counts are exact; beyond it, a shared audience is off by about 0.8% of
the geometric mean of the shared and the joint audience.

Beside the sketch stand the smallest hashes of the day's visitors.  Courses that
share visitors also share some of these, so a join on them finds the pairs whose
sketches are worth comparing; courses without common visitors never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators import access
from streamtally.session import cut_lineage

LOG_SKETCH_SIZE = 14
# Pairs are reported from this share of shared among all visitors; estimates near it may fall on either side.
SHARED = 0.0375
# Smallest hashes kept of an audience.  Of a pair to report, about SHARED of them are common.
SAMPLE = 1024
SKETCH_SCHEMA = "day STRING, course_id INT, visitors BINARY, sample ARRAY<BIGINT>"


def _smallest(hashes: DataFrame, keys: list[str]) -> DataFrame:
    """The ``SAMPLE`` smallest distinct values of ``hash`` for each key."""
    ranked = hashes.withColumn("place", F.dense_rank().over(Window.partitionBy(*keys).orderBy("hash")))
    return ranked.where(F.col("place") <= SAMPLE).select(*keys, "hash").distinct()


def visitor_sketches(records: DataFrame) -> DataFrame:
    """The visitors of each course on each day; copies of a record change nothing."""
    return sketches_of(cut_lineage(access.course_click_rows(access.parse_records(records), ["day", "course_id", "ip"])))


def sketches_of(clicks: DataFrame) -> DataFrame:
    """Sketch and smallest hashes of the visitors in rows of ``day``, ``course_id`` and ``ip``."""
    days = ["day", "course_id"]
    sketches = clicks.groupBy(*days).agg(F.theta_sketch_agg("ip", LOG_SKETCH_SIZE).alias("visitors"))
    samples = _smallest(clicks.select(*days, F.xxhash64("ip").alias("hash")), days)
    return sketches.join(samples.groupBy(*days).agg(F.collect_list("hash").alias("sample")), days)


def sharing_courses(chosen: DataFrame, shared: float) -> DataFrame:
    """Pairs of courses with enough common hashes among the smallest of their audiences.

    Samples of small audiences are whole and decide exactly.  Of larger ones a
    quarter of the expected number is asked for, which a pair to report
    practically never misses.
    """
    hashes = _smallest(chosen.select("course_id", F.explode("sample").alias("hash")), ["course_id"])
    sized = hashes.withColumn("held", F.count("*").over(Window.partitionBy("course_id")))
    other = sized.select(F.col("course_id").alias("other_course_id"), "hash", F.col("held").alias("other_held"))
    common = sized.join(other, "hash").where("course_id < other_course_id").groupBy(
        "course_id", "other_course_id", "held", "other_held").agg(F.count("*").alias("common"))
    whole = F.greatest("held", "other_held") < SAMPLE
    least = F.when(whole, shared * (F.col("held") + F.col("other_held") - F.col("common"))).otherwise(SAMPLE * shared / 4)
    return common.where(F.col("common") >= least).select("course_id", "other_course_id")


def audience_overlap(sketches: DataFrame, first_day: str | None = None, last_day: str | None = None,
                     shared: float = SHARED) -> DataFrame:
    """Pairs of courses whose shared visitors are at least ``shared`` of all their visitors."""
    chosen = sketches
    if first_day:
        chosen = chosen.where(F.col("day") >= first_day)
    if last_day:
        chosen = chosen.where(F.col("day") <= last_day)
    whole = chosen.groupBy("course_id").agg(F.theta_union_agg("visitors", LOG_SKETCH_SIZE).alias("visitors"))
    other = whole.select(F.col("course_id").alias("other_course_id"), F.col("visitors").alias("others"))
    pairs = sharing_courses(chosen, shared).join(whole, "course_id").join(other, "other_course_id")
    counted = pairs.select(
        "course_id", "other_course_id",
        F.theta_sketch_estimate(F.theta_intersection("visitors", "others")).cast("double").alias("both_est"),
        F.theta_sketch_estimate(F.theta_union("visitors", "others", LOG_SKETCH_SIZE)).cast("double").alias("either_est"))
    return counted.where(F.col("both_est") >= shared * F.col("either_est"))
