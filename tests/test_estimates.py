"""Sketch-based jobs against exact answers computed the long way."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from streamtally.functions.timeparts import utc_day
from streamtally.operators import access, audiences, clicks, words
from streamtally.plans import batch
from streamtally.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_heavy_hitters_bounds(spark, folder):
    reported = {r.word: r.count_est for r in batch.approx_heavy_hitter_words(spark, folder).collect()}
    exact = {r.word: r.total for r in batch.word_totals(spark, folder).collect()}
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(reported)
    assert all(exact[w] >= 0.0005 * n for w in reported)
    assert all(abs(c - exact[w]) <= 0.0005 * n for w, c in reported.items())


def test_distinct_words_per_day_within_five_percent(spark, folder):
    got = {r.day: (r.words_est, r.tokens) for r in
           batch.approx_distinct_words_per_day(spark, folder).collect()}
    lines = read_table(spark, folder, "text_lines")
    toks = words.words_of(lines.select(utc_day(F.col("arrival_ts")).alias("day"), "value"), ["day"])
    exact = {r.day: (r.n, r.t) for r in toks.groupBy("day").agg(
        F.count_distinct("word").alias("n"), F.count("*").alias("t")).collect()}
    assert set(got) == set(exact)
    for day, (n, t) in exact.items():
        assert abs(got[day][0] - n) <= 0.05 * n
        assert got[day][1] == t


def test_unique_visitors_within_eight_percent_and_stable(spark, folder):
    records = batch._records(spark, folder)
    exact = {(r.day, r.course_id): r.visitors for r in clicks.daily_unique_visitors(records).collect()}
    runs = []
    for shuffled in (records, records.repartition(7), records.orderBy(F.rand(5)).repartition(3)):
        runs.append({(r.day, r.course_id): r.visitors_est
                     for r in clicks.approx_unique_visitors(shuffled).collect()})
    assert runs[0] == runs[1] == runs[2]
    assert set(runs[0]) == set(exact)
    assert all(abs(runs[0][k] - v) <= 0.08 * v for k, v in exact.items())


def test_unique_visitors_of_a_large_group(spark):
    from tests.builders import access_line, record
    # made-up clicks on one course from 5,000 distinct visitors, above the
    # point where the exact coupon count gives way to registers
    rows = [record(i, "2026-03-02 10:00:01",
                   access_line(f"10.{i // 65536}.{(i // 256) % 256}.{i % 256}",
                               "2026-03-02 10:00:00", "/class/7.html"))
            for i in range(5000)]
    records = spark.createDataFrame(rows, "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                          "broker_ts TIMESTAMP, key BINARY, value BINARY")
    est = clicks.approx_unique_visitors(records).first().visitors_est
    assert abs(est - 5000) <= 0.08 * 5000
    assert est == clicks.approx_unique_visitors(records.repartition(4)).first().visitors_est


def test_delay_quantiles_rank_error(spark, folder):
    got = {r.day: r for r in batch.approx_arrival_delay_quantiles(spark, folder).collect()}
    records = batch._records(spark, folder)
    rows = clicks._clean(records, "broker_ts", "log_ts")
    delay = (F.unix_micros("broker_ts") - F.unix_micros("log_ts")) / F.lit(1_000_000.0)
    per_day = {}
    for r in rows.select("day", delay.alias("d")).collect():
        per_day.setdefault(r.day, []).append(r.d)
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        assert got[day].records == len(values)
        for level, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(1 for v in values if v <= got[day][field]) / len(values)
            assert abs(share - level) <= 0.01


def test_heavy_hitters_when_vocabulary_exceeds_the_sketch(spark):
    from collections import Counter
    from tests.builders import text_line
    # made-up lines: 30,000 distinct rare words and a few frequent ones
    heavy = {"alpha": 900, "beta": 300, "gamma": 100, "delta": 20}
    stream = [f"w{i}" for i in range(30_000)]
    for w, n in heavy.items():
        stream += [w] * n
    lines = [text_line(i, 0, " ".join(stream[j:j + 50])) for i, j in enumerate(range(0, len(stream), 50))]
    df = spark.createDataFrame(lines, "line_id long, channel string, source_name string, "
                                      "arrival_ts timestamp, batch_no long, value string")
    exact = Counter(stream)
    n = len(stream)
    for groups in (1, 2):
        reported = {r.word: r.count_est for r in
                    words.approx_heavy_hitters(df, max_items_tracked=8192, groups=groups).collect()}
        assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(reported)
        assert all(exact[w] >= 0.0005 * n for w in reported)
        assert all(abs(c - exact[w]) <= 0.0005 * n for w, c in reported.items())


def test_course_pairs_that_share_visitors(spark, folder):
    records = batch._records(spark, folder)
    visitors = {}
    for r in access.course_clicks(records).select("course_id", "ip", F.left("log_time", F.lit(8)).alias("day")).distinct().collect():
        visitors.setdefault(r.day, {}).setdefault(r.course_id, set()).add(r.ip)
    for days in (None, None), ("20260304", "20260306"):
        audience = {}
        for day in visitors:
            if days == (None, None) or days[0] <= day <= days[1]:
                for course, ips in visitors[day].items():
                    audience.setdefault(course, set()).update(ips)
        got = {(r.course_id, r.other_course_id): (r.both_est, r.either_est)
               for r in batch.course_audience_overlap(spark, folder, *days).collect()}
        for a, b in itertools.combinations(sorted(audience), 2):
            both, either = len(audience[a] & audience[b]), len(audience[a] | audience[b])
            if (a, b) in got:
                assert both >= 0.025 * either
                assert abs(got[a, b][0] - both) <= 0.05 * (both * either) ** 0.5
                assert abs(got[a, b][1] - either) <= 0.05 * either
            else:
                assert both < 0.05 * either


def test_only_courses_with_common_visitors_are_compared(spark):
    # Made-up visitors: 60 courses with 40 visitors of their own each, two of which also share 5,000.
    own = [("20260302", course, f"{course}.{i}") for course in range(60) for i in range(40)]
    both = [("20260302", course, f"both.{i}") for course in (3, 4) for i in range(5000)]
    clicks = spark.createDataFrame(own + both, "day string, course_id int, ip string")
    sketches = audiences.sketches_of(clicks)
    assert [tuple(r) for r in audiences.sharing_courses(sketches, audiences.SHARED).collect()] == [(3, 4)]
    found = audiences.audience_overlap(sketches).collect()
    assert [tuple(r) for r in found] == [(3, 4, 5000.0, 5080.0)]
