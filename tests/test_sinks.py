"""Sinks and table writes: round trips, replays and option building."""

import os

from pyspark.sql import functions as F

from streamtally.operators import cells, counters
from streamtally.plans import streams
from streamtally.sinks import cells as cell_sink
from streamtally.sinks import kafka
from streamtally.sinks.console import preview_rows
from streamtally.sources import topics
from tests.builders import access_line, record
from tests.conftest import data_root

RECORD_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
                 "key BINARY, value BINARY")


def test_counter_totals_round_trip_through_cells(spark, scratch):
    totals = spark.createDataFrame([("course", "20171111_88", 2), ("search_course", "20171111_a.b_8", 8)],
                                   "counter string, row_key string, click_count long")
    path = f"{scratch}/cells"
    cell_sink.append_puts(cell_sink.counter_puts(totals, {"course": "course_clickcount",
                                                          "search_course": "course_search_clickcount"},
                                                 version=1), path)
    newer = totals.withColumn("click_count", F.col("click_count") + 1)
    puts = cell_sink.counter_puts(newer, {"course": "course_clickcount",
                                          "search_course": "course_search_clickcount"}, version=2)
    cell_sink.append_puts(puts, path)
    cell_sink.append_puts(puts, path)  # the same puts again change nothing
    stored = cells.counter_cells(spark.read.parquet(path))
    assert sorted(tuple(r) for r in stored.collect()) == [
        ("course_clickcount", "20171111_88", 3, True),
        ("course_search_clickcount", "20171111_a.b_8", 9, True)]
    merged = counters.merge_into_cells(stored, totals)
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("course", "20171111_88", 3, 2, 5), ("search_course", "20171111_a.b_8", 9, 8, 17)]


def test_latest_cell_value_breaks_version_ties_by_put_id(spark):
    puts = spark.createDataFrame([
        (1, "t", "r", "info", "click_count", "5", 10),
        (2, "t", "r", "info", "click_count", "n/a", 10),
        (3, "t", "r", "info", "click_count", "7", 9),
        (4, "t", "s", "info", "click_count", " 12", 1),
        (5, "t", "s", "info", "note", "x", 1),
    ], "put_id long, table_name string, row_key string, family string, qualifier string, "
       "value string, version long")
    latest = {(r.row_key, r.qualifier): (r.value, r.version) for r in cells.latest_cells(puts).collect()}
    assert latest == {("r", "click_count"): ("n/a", 10), ("s", "click_count"): (" 12", 1),
                      ("s", "note"): ("x", 1)}
    counts = {r.row_key: (r.click_count, r.valid) for r in cells.counter_cells(puts).collect()}
    assert counts == {"r": (None, False), "s": (None, False)}


def test_kafka_options_and_record_shape(spark):
    opts = topics.kafka_options("b:9092", " weblog, weblog_backfill ,", group_id_prefix="g",
                                min_partitions=4)
    assert opts["subscribe"] == "weblog,weblog_backfill"
    assert opts["groupIdPrefix"] == "g" and opts["minPartitions"] == "4"
    assert kafka.publish_options("b:9092")["kafka.acks"] == "1"
    # rows shaped like the Kafka source's output
    raw = spark.createDataFrame(
        [(None, bytearray(b"x"), "weblog", 3, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    shaped = topics.from_kafka_columns(raw)
    assert shaped.columns == ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key", "value"]
    msgs = kafka.as_messages(shaped, "applog")
    row = msgs.first()
    assert (row.topic, row.key, bytes(row.value)) == ("applog", None, b"x")


def test_clean_click_table_rewrites_only_days_it_holds(spark, scratch):
    a = access_line
    rows = [record(0, "2026-03-02 10:00:01", a("1.1.1.1", "2026-03-02 10:00:00", "/class/1.html")),
            record(1, "2026-03-03 10:00:01", a("1.1.1.2", "2026-03-03 10:00:00", "/class/2.html")),
            record(2, "2026-03-03 10:00:02", b"bad line")]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    table, rejects = f"{scratch}/clean", f"{scratch}/rejects"
    streams.write_clean_click_table(records, table, rejects)
    first = sorted(tuple(r) for r in streams.read_clean_click_table(spark, table).collect())
    streams.write_clean_click_table(records, table, rejects)  # rerun: unchanged
    assert sorted(tuple(r) for r in streams.read_clean_click_table(spark, table).collect()) == first
    # rerun on the 3rd only, where the record now holds another course
    redo = spark.createDataFrame(
        [record(1, "2026-03-03 10:00:01", a("1.1.1.2", "2026-03-03 10:00:00", "/class/9.html")),
         record(3, "2026-03-03 10:00:03", b"another bad line")],
        RECORD_SCHEMA)
    streams.write_clean_click_table(redo, table, rejects)
    got = {(r.day, r.course_id) for r in streams.read_clean_click_table(spark, table).collect()}
    assert got == {("20260302", 1), ("20260303", 9)}
    assert sorted(r.kafka_offset for r in spark.read.parquet(rejects).collect()) == [2, 3]


def test_console_preview_is_bounded_and_true(spark):
    folder = os.path.join(data_root(), "sf0.01")
    shown = [tuple(r) for r in streams.console_batch_preview(spark, folder).collect()]
    counts = {tuple(r) for r in streams.network_word_count(spark, folder).collect()}
    per_batch = {}
    for batch_no, _, _ in shown:
        per_batch[batch_no] = per_batch.get(batch_no, 0) + 1
    assert set(shown) <= counts
    batches = {b for b, _, _ in counts}
    assert set(per_batch) == batches
    sizes = {}
    for b, _, _ in counts:
        sizes[b] = sizes.get(b, 0) + 1
    assert all(per_batch[b] == min(10, sizes[b]) for b in batches)


def test_preview_rows_per_batch(spark):
    df = spark.createDataFrame([(b, f"w{i}", i) for b in range(3) for i in range(b * 6)],
                               "batch_no long, word string, word_count long")
    got = preview_rows(df, 4).groupBy("batch_no").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 4), (2, 4)]


def test_merge_upserts_totals_as_newer_cells(spark, scratch):
    from streamtally.plans.batch import merge_counters_into_cells
    puts = spark.createDataFrame([
        (1, "course_clickcount", "20171111_8", "info", "click_count", "8", 5),
        (2, "course_clickcount", "20171111_9", "info", "click_count", "n/a", 7),
        (3, "course_search_clickcount", "20171111_a.b_8", "info", "last_ip", "1.2.3.4", 9),
    ], "put_id long, table_name string, row_key string, family string, qualifier string, "
       "value string, version long")
    deltas = spark.createDataFrame([("s", 0, "course", "20171111_8", 2), ("s", 0, "course", "new_1", 4)],
                                   "stream_id string, batch_id long, counter string, row_key string, "
                                   "delta long").withColumn("written_ts", F.current_timestamp())
    store, rejects = f"{scratch}/cells", f"{scratch}/rejects"
    merged = merge_counters_into_cells(puts, deltas, store, rejects)
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [("course", "20171111_8", 8, 2, 10), ("course", "20171111_9", 0, 0, 0),
                    ("course", "new_1", 0, 4, 4)]
    upserted = cells.counter_cells(puts.unionByName(spark.read.parquet(store)))
    assert {r.row_key: r.click_count for r in upserted.collect()} == {
        "20171111_8": 10, "20171111_9": 0, "new_1": 4}
    assert [r.row_key for r in spark.read.parquet(rejects).collect()] == ["20171111_9"]


def test_command_line_lists_every_job():
    from streamtally.__main__ import jobs
    names = set(jobs())
    assert {"clickstream_stats_app", "daily_course_clicks", "word_totals"} <= names
    assert {"lost_shipped_lines", "file_keywords", "counts_as_served", "trending_words"} <= names
    assert len(names) == 76
