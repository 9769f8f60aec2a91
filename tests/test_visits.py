"""Visits, moves between courses and request peaks against a straight pass over each IP's requests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from streamtally.operators import counters, visits
from streamtally.plans import batch
from streamtally.sources.tables import SCHEMAS
from tests.builders import access_line, record, ts

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 23, 0, 0, tzinfo=UTC)
SCHEMA = "ip string, log_ts timestamp, topic string, kafka_partition int, kafka_offset long, course_id int, url string"


def requests(spark, seed=3):
    # made-up requests: gaps around the limits, equal times, a busy IP, visits across midnight
    draw = random.Random(seed)
    rows = []
    for ip in ("1.1.1.1", "2.2.2.2", "3.3.3.3"):
        t = 0
        for _ in range(400 if ip == "1.1.1.1" else 40):
            t += draw.choice([0, 0, 5, 59, 60, 300, 1799, 1800, 1801, 4000])
            rows.append((ip, BASE + dt.timedelta(seconds=t), draw.choice("ab"), draw.randrange(2), len(rows),
                         draw.randrange(4), f"/{draw.randrange(9)}"))
    draw.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4), rows


def by_ip(rows):
    held = defaultdict(list)
    for row in sorted(rows):
        held[row[0]].append(row)
    return held


def expected_visits(rows, gap):
    for ip, own in by_ip(rows).items():
        visit = []
        for row in own:
            if visit and (row[1] - visit[-1][1]).total_seconds() > gap:
                yield visit
                visit = []
            visit.append(row)
        yield visit


def test_visits_equal_a_straight_pass_for_any_gap(spark):
    df, rows = requests(spark)
    for gap in (60, 1800, 86_400):
        got = {(r.ip, r.first.log_ts.replace(tzinfo=UTC), r.last.log_ts.replace(tzinfo=UTC), r.requests,
                r.course_clicks, r.first.url, r.last.url) for r in visits.visits(df, ["url"], gap).collect()}
        assert got == {(v[0][0], v[0][1], v[-1][1], len(v), sum(r[5] != 0 for r in v), v[0][6], v[-1][6])
                       for v in expected_visits(rows, gap)}


def test_summaries_of_parts_merge_to_those_of_the_whole(spark):
    df, _ = requests(spark)
    early = F.col("kafka_offset") < 200
    parts = [visits.summarise_requests(df.where(part), ["url"]) for part in (early, ~early)]
    merged = visits.merge_summaries(parts[0].unionByName(parts[1]), "ip", "interval")
    whole = visits.visits(df, ["url"])
    assert sorted(visits.visits_of(merged).drop("visit").collect()) == sorted(whole.drop("visit").collect())


def test_sessions_count_on_the_day_they_start(spark):
    df, rows = requests(spark)
    want = defaultdict(lambda: [0, set(), 0])
    for visit in expected_visits(rows, 1800):
        day = want[visit[0][1].strftime("%Y%m%d")]
        day[0] += 1
        day[1].add(visit[0][0])
        day[2] += len(visit)
    got = {r.day: [r.sessions, r.visitors, r.session_requests] for r in visits.sessions_per_day(df).collect()}
    assert got == {day: [n, len(ips), held] for day, (n, ips, held) in want.items()}


def test_moves_cross_intervals(spark):
    df, rows = requests(spark)
    want = Counter()
    for own in by_ip(rows).values():
        for one, other in zip(own, own[1:]):
            if one[5] != other[5] and (other[1] - one[1]).total_seconds() <= 1800:
                want[one[5], other[5]] += 1
    assert {(r.course_id, r.next_course_id): r.moves for r in visits.course_moves(df).collect()} == want


def test_corrected_counters_need_no_second_repair(spark):
    schema = "counter string, row_key string, click_count long"
    recount = spark.createDataFrame([("course", "20260302_1", 5), ("course", "20260302_2", 7), ("course", "20260303_1", 1)], schema)
    totals = spark.createDataFrame([("course", "20260302_1", 9), ("course", "20260302_2", 7), ("course", "20260302_3", 2),
                                    ("course", "20260401_1", 8)], schema)
    found = counters.corrections(totals, recount)
    assert {(r.row_key, r.correction) for r in found.collect()} == {("20260302_1", -4), ("20260302_3", -2), ("20260303_1", 1)}
    stored = totals.select(F.lit("run").alias("stream_id"), F.lit(0).cast("long").alias("batch_id"), "counter", "row_key",
                           F.col("click_count").alias("delta"), F.current_timestamp().alias("written_ts"))
    repaired = counters.counter_totals(stored.unionByName(counters.as_increments(found, "repair")))
    assert counters.corrections(repaired, recount).count() == 0


def test_counter_repair_returns_the_stored_corrections(spark, scratch):
    # Made-up clicks and counters.
    clicked = [record(i, "2026-03-02 10:00:01", access_line(f"10.0.0.{i}", "2026-03-02 10:00:00", f"/class/{course}.html"))
               for i, course in enumerate([7, 7, 8])]
    stored = [("run", 0, "course", "20260302_7", 5, ts("2026-03-02 10:00:05")),
              ("run", 0, "course", "20260302_8", 1, ts("2026-03-02 10:00:05")),
              ("run", 0, "course", "20260301_7", 9, ts("2026-03-02 10:00:05"))]
    for name, rows in (("access_records", clicked), ("counter_deltas", stored)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = batch.counter_repair_from_log(spark, scratch)
    assert found.columns == ["counter", "row_key", "stored_count", "log_count", "correction"]
    assert [tuple(r) for r in found.collect()] == [("course", "20260302_7", 5, 2, -3)]
