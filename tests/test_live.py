"""Live jobs: files landing while a job runs, stop and resume, growing blocklists, offset ranges."""

import os
import random
import time

from streamtally import live
from streamtally.operators.offsets import audited_ranges, merge_ranges, offset_ranges, outside_ranges
from streamtally.sinks import handled
from streamtally.sources.tables import stream_landed
from streamtally.streaming import blacklist, visits, wordcount
from tests.builders import access_line, land, record


def land_text(folder, name, text):
    """Finish a file elsewhere, then move it in, as a producer should."""
    os.makedirs(f"{folder}/below", exist_ok=True)
    with open(f"{folder}.{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    os.replace(f"{folder}.{name}", f"{folder}/below/{name}")


def test_files_are_counted_while_the_job_runs_and_after_it_resumes(spark, scratch, capfd):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land_text(landing, "one.txt", "b a\r\na\r\rc")
    counts = lambda: {r.word: r.word_count for r in wordcount.read_word_totals(spark, out).collect()}
    job, source = live.JOBS["landing_folder_word_count"], live.Source(folder=landing)
    query = job(spark, source, out, "1 second")
    try:
        query.processAllAvailable()
        assert counts() == {"a": 2, "b": 1, "c": 1, "": 1}
        land_text(landing, "two.txt", "a d\n")
        query.processAllAvailable()
        assert counts() == {"a": 3, "b": 1, "c": 1, "d": 1, "": 1}
    finally:
        query.stop()
    printed = capfd.readouterr().out
    assert "Batch: 0" in printed and "Batch: 1" in printed and "a\t2" in printed
    land_text(landing, "three.txt", "d")
    assert live.main(["landing_folder_word_count", "--folder", landing, "--out", out, "--until-done"]) == 0
    assert counts() == {"a": 3, "b": 1, "c": 1, "d": 2, "": 1}


def test_names_listed_while_the_filter_runs_are_dropped_from_then_on(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land_text(landing, "one.txt", "20260302,ann\n20260302,bob\nno name\n")  # made-up names
    kept = lambda: sorted(r.value for r in spark.read.parquet(f"{out}/kept").collect())
    query = live.JOBS["live_blocklist_filter"](spark, live.Source(folder=landing), out, "1 second")
    try:
        query.processAllAvailable()
        assert kept() == ["20260302,ann", "20260302,bob"]
        blacklist.list_names(spark.createDataFrame([("bob",)], "name string"), f"{out}/blocklist")
        land_text(landing, "two.txt", "20260303,ann\n20260303,bob\n")
        query.processAllAvailable()
        assert kept() == ["20260302,ann", "20260302,bob", "20260303,ann"]
    finally:
        query.stop()
    assert [r.value for r in spark.read.parquet(f"{out}/rejects").collect()] == ["no name"]


COORDINATES = "topic string, kafka_partition int, kafka_offset long"


def test_ranges_merge_whatever_the_batches(spark, monkeypatch):
    monkeypatch.setattr("streamtally.operators.offsets.OFFSETS_PER_BLOCK", 10)
    draw = random.Random(6)
    rows = [("t", draw.randrange(2), draw.choice([draw.randrange(60), draw.randrange(100, 140)])) for _ in range(150)]
    records = spark.createDataFrame(rows, COORDINATES)
    want = []
    for partition in (0, 1):
        held = sorted({o for _, p, o in rows if p == partition})
        starts = [o for o in held if o - 1 not in held]
        ends = [o for o in held if o + 1 not in held]
        for i, (first, last) in enumerate(zip(starts, ends)):
            copies = sum(p == partition and first <= o <= last for _, p, o in rows) - (last - first + 1)
            want.append(("t", partition, first, last, copies, first - ends[i - 1] - 1 if i else None))
    parts = [offset_ranges(part) for part in records.randomSplit([1.0, 1.0, 1.0], 1)]
    merged = merge_ranges(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert sorted(map(tuple, audited_ranges(merged).collect())) == sorted(want)
    some = records.where("kafka_offset % 7 < 4")
    rest = {(r.kafka_partition, r.kafka_offset) for r in outside_ranges(records, offset_ranges(some)).collect()}
    assert rest == {(p, o) for _, p, o in rows} - {(p, o) for _, p, o in rows if o % 7 < 4}


def test_many_batches_without_gaps_leave_few_files(spark, scratch):
    path = f"{scratch}/handled"
    for batch in range(5):
        rows = spark.range(batch * 5, batch * 5 + 5).selectExpr("'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset")
        assert handled.not_handled_before(rows, path, batch).count() == 5
        for _ in range(2):  # a batch that is run again starts from the same ranges
            handled.remember_handled(rows, path, batch)
    assert [tuple(r) for r in handled.latest_ranges(spark, path).collect()] == [("t", 0, 0, 24, 25)]
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 4


def test_visits_close_by_timer_and_late_requests_correct_them(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    line = lambda time, url: access_line("1.1.1.1", f"2026-03-02 {time}", url)
    table = lambda: sorted((r.visit_start.strftime("%H:%M"), r.requests, r.course_clicks, r.entry_url, r.exit_url, r.open)
                           for r in visits.read_visits(spark, out).collect())
    go = lambda: visits.start_live_visits(stream_landed(spark, landing, "access_records"), out, f"{out}/checkpoint",
                                          quiet_seconds=1, trigger="1 second")
    first = [record(0, "2026-03-02 10:00:00", line("10:00:00", "/class/1.html")),
             record(1, "2026-03-02 10:50:00", line("10:50:00", "/b"))]
    land(spark, first, "access_records", landing, "one")
    query = go()
    try:
        query.processAllAvailable()
        assert table() == [("10:00", 1, 1, "/class/1.html", "/class/1.html", True), ("10:50", 1, 0, "/b", "/b", True)]
        time.sleep(1.5)
        other = access_line("1.1.1.2", "2026-03-02 12:00:00", "/e")
        land(spark, [record(9, "2026-03-02 12:00:00", other)], "access_records", landing, "meanwhile")
        query.processAllAvailable()
        assert [(v[0], v[-1]) for v in table()] == [("10:00", False), ("10:50", False), ("12:00", True)]
    finally:
        query.stop()
    # A late request joins both visits, another comes before them; the first record comes again.
    late = [record(2, "2026-03-04 00:00:00", line("10:25:00", "/c")), record(3, "2026-03-04 00:00:00", line("09:59:00", "/d")), first[0]]
    land(spark, late, "access_records", landing, "two")
    query = go()
    try:
        query.processAllAvailable()
        assert [v[:5] for v in table()] == [("09:59", 4, 1, "/d", "/b"), ("12:00", 1, 0, "/e", "/e")]
    finally:
        query.stop()
