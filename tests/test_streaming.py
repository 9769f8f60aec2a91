"""Streaming jobs: per-batch results, restarts from the checkpoint, replays."""

import os

from pyspark.sql import functions as F

from streamtally.operators import access, clicks, counters
from streamtally.sources.tables import SCHEMAS, stream_landed
from streamtally.streaming import blacklist as blacklist_stream
from streamtally.streaming import clickstream, running, shipping, wordcount
from streamtally.streaming.runner import run_to_end
from streamtally.streaming.state import update_state_by_key
from tests.builders import access_line, land, record, text_line


def _access_batches():
    # made-up access records, including a copy, a broken line and late arrivals
    a = access_line
    first = [
        record(0, "2026-03-02 10:00:01", a("1.1.1.1", "2026-03-02 10:00:00", "/class/130.html")),
        record(1, "2026-03-02 10:00:02", a("1.1.1.2", "2026-03-02 10:00:01", "/class/130.html", "404",
                                           "https://www.sogou.com/web?query=Spark SQL")),
        record(2, "2026-03-02 10:00:03", a("1.1.1.3", "2026-03-02 10:00:02", "/learn/821")),
        record(3, "2026-03-02 10:00:04", b"not an access line"),
    ]
    second = [
        first[1],  # the same record delivered again
        record(4, "2026-03-02 10:00:09", a("1.1.1.4", "2026-03-02 10:00:08", "/class/131.html", "500",
                                           "http://A.com:8080/x")),
        record(5, "2026-03-02 10:00:10", a("1.1.1.5", "2026-02-30 10:00:08", "/class/131.html")),
        record(0, "2026-03-02 10:00:11", a("1.1.1.6", "2026-03-02 10:00:10", "/class/131.html"),
               topic="weblog_backfill"),
    ]
    third = [
        # late: logged on the 2nd, reaching the broker on the 3rd
        record(6, "2026-03-03 00:10:00", a("1.1.1.7", "2026-03-02 23:59:59", "/class/130.html",
                                           "200", "https://www.sogou.com/s?q=x")),
        record(7, "2026-03-03 00:10:01", a("1.1.1.8", "2026-03-03 00:10:00", "/class/-5.html")),
        # broker time far behind the stream's latest: still counted, not dropped
        record(1, "2026-03-02 10:00:30", a("1.1.1.9", "2026-03-02 10:00:29", "/class/130.html"),
               partition=1),
    ]
    return [first, second, third]


def _expected_totals(spark, batches):
    rows = [r for b in batches for r in b]
    records = spark.createDataFrame(rows, "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                          "broker_ts TIMESTAMP, key BINARY, value BINARY")
    course = clicks.daily_course_clicks(records).select(
        F.lit("course").alias("counter"), F.col("day_course").alias("row_key"), "click_count")
    search = clicks.daily_search_course_clicks(records).select(
        F.lit("search_course").alias("counter"), F.col("day_search_course").alias("row_key"),
        "click_count")
    return sorted(tuple(r) for r in course.union(search).collect())


def lose_commit(checkpoint, batch_id):
    """Make a batch look unfinished: remove its commit and the checksum beside it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def _totals(spark, out):
    return sorted(tuple(r) for r in clickstream.read_totals(spark, out).collect())


def test_clickstream_totals_survive_restart_and_replay(spark, scratch):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = _access_batches()
    for i, rows in enumerate(batches[:2]):
        land(spark, rows, "access_records", landing, f"part{i}")

    def run():
        stream = stream_landed(spark, landing, "access_records", max_files_per_trigger=1)
        run_to_end(clickstream.start_clickstream_stats(stream, out, checkpoint))

    run()
    land(spark, batches[2], "access_records", landing, "part2")
    run()
    expected = _expected_totals(spark, batches)
    assert _totals(spark, out) == expected
    assert ("course", "20260302_130", 4) in expected
    assert ("search_course", "20260302_www.sogou.com_130", 2) in expected
    assert ("search_course", "20260302_A.com:8080_131", 1) in expected

    # A crash after the sink wrote batch 2 but before it was committed
    # re-runs batch 2 on restart; totals must not change.
    lose_commit(checkpoint, 2)
    run()
    assert _totals(spark, out) == expected
    rejects = clickstream.read_rejects(spark, out)
    assert sorted(r.reason for r in rejects.collect()) == ["fields", "time"]


def _word_batches():
    return [[text_line(1, 0, "a b a")], [text_line(2, 1, "b c")], [text_line(3, 2, "a")]]


def _land_words(spark, landing, batches):
    for i, rows in enumerate(batches):
        land(spark, rows, "text_lines", landing, f"words{i}")


def test_word_counts_start_afresh_each_batch(spark, scratch):
    landing = f"{scratch}/landing"
    _land_words(spark, landing, _word_batches())
    expected = {(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)}
    for use_sql, col in [(False, "word_count"), (True, "total")]:
        out = f"{scratch}/out_{col}"
        stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
        run_to_end(wordcount.start_batch_word_counts(stream, out, f"{out}/ckpt", count_col=col,
                                                     use_sql=use_sql, print_preview=False))
        got = {tuple(r) for r in wordcount.read_batch_counts(spark, out, col).collect()}
        assert got == expected
    # Live sources have no recorded batch number: the micro-batch id is used.
    out = f"{scratch}/out_live"
    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    run_to_end(wordcount.start_batch_word_counts(stream, out, f"{out}/ckpt", batch_col=None,
                                                 print_preview=False))
    assert {tuple(r) for r in wordcount.read_batch_counts(spark, out).collect()} == expected


def test_word_counts_appended_to_a_table_once_per_batch(spark, scratch):
    landing = f"{scratch}/landing"
    _land_words(spark, landing, _word_batches())
    table = f"{scratch}/wordcount"
    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    run_to_end(wordcount.start_word_counts_to_table(stream, f"{scratch}/ckpt", table_path=table))
    appended = spark.read.parquet(table)
    assert appended.count() == 5
    # the same rows appended again (a batch re-run after a failure) are read once
    appended.write.mode("append").parquet(table)
    got = {tuple(r) for r in wordcount.read_appended_counts(spark.read.parquet(table)).collect()}
    assert got == {(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)}


def test_running_totals_resume_from_checkpoint(spark, scratch):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = _word_batches()
    _land_words(spark, landing, batches[:2])

    def run():
        stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
        run_to_end(wordcount.start_running_word_totals(stream, out, checkpoint, print_preview=False))

    run()
    assert {tuple(r) for r in wordcount.read_running_totals(spark, out).collect()} == {
        ("a", 2), ("b", 2), ("c", 1)}
    land(spark, batches[2], "text_lines", landing, "words2")
    run()
    assert {tuple(r) for r in wordcount.read_running_totals(spark, out).collect()} == {
        ("a", 3), ("b", 2), ("c", 1)}
    # a new checkpoint starts from zero
    out2 = f"{scratch}/out2"
    stream = stream_landed(spark, landing, "text_lines")
    run_to_end(wordcount.start_running_word_totals(stream, out2, f"{scratch}/ckpt2",
                                                   print_preview=False))
    assert {tuple(r) for r in wordcount.read_running_totals(spark, out2).collect()} == {
        ("a", 3), ("b", 2), ("c", 1)}


def test_running_totals_by_batch_in_one_micro_batch_and_after_restart(spark, scratch):
    landing = f"{scratch}/landing"
    batches = _word_batches()
    _land_words(spark, landing, batches[:2])
    out, checkpoint = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = stream_landed(spark, landing, "text_lines")
        run_to_end(running.start_running_totals_by_batch(stream, out, checkpoint))

    run()
    land(spark, batches[2], "text_lines", landing, "words2")
    run()
    got = {tuple(r) for r in running.read_totals_by_batch(spark, out).collect()}
    assert got == {(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "a", 3)}


def test_running_totals_of_split_and_late_batches(spark, scratch):
    batches = _word_batches()
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for number, rows in enumerate([batches[2], batches[0], batches[1], batches[0]]):
        land(spark, rows, "text_lines", landing, f"words{number}")
        run_to_end(running.start_running_totals_by_batch(
            stream_landed(spark, landing, "text_lines"), out, checkpoint))
    got = sorted(tuple(r) for r in running.read_totals_by_batch(spark, out).collect())
    assert got == [(0, "a", 4), (0, "b", 2), (1, "b", 3), (1, "c", 1), (2, "a", 5)]


def test_state_function_gets_each_value(spark, scratch):
    def count_and_greatest(values, previous):
        return max(values) * 10 + len(values) + (previous or 0)

    landing = f"{scratch}/landing"
    spark.createDataFrame([("k", 3), ("k", 5), ("k", 4), ("m", 1)], "k string, v long").coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema("k string, v long").parquet(landing)
    state = update_state_by_key(stream, "k", "v", count_and_greatest)
    run_to_end(shipping.start_append(state, f"{scratch}/out", f"{scratch}/ckpt"))
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()} == {("k", 53), ("m", 11)}


def test_update_state_by_key_can_remove_keys(spark, scratch):
    landing = f"{scratch}/landing"
    lines = [[text_line(1, 0, "a a")], [text_line(2, 1, "a b")], [text_line(3, 2, "a")]]
    _land_words(spark, landing, lines)

    def capped(values, previous):
        total = (previous or 0) + sum(values)
        return None if total >= 3 else total  # a key reaching 3 is dropped and starts over

    from streamtally.operators.words import words_of
    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    tokens = words_of(stream).withColumn("n", F.lit(1).cast("bigint"))
    state = update_state_by_key(tokens, "word", "n", capped)
    query = state.writeStream.format("memory").queryName("capped_state") \
        .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
    run_to_end(query)
    rows = sorted(tuple(r) for r in spark.table("capped_state").collect())
    # batch 0: a=2; batch 1: a reaches 3 (removed, nothing emitted), b=1; batch 2: a=1
    assert rows == [("a", 1), ("a", 2), ("b", 1)]


def test_blacklist_stream_drops_exact_names(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # made-up records: one name is listed in two spellings, one record comes twice
    values = ["20260306,Noor", "20260306,noor", "20260307,Émile,vip", "20260307,E\u0301mile,vip", "20260307,Ada",
              "20260307,Ada", "20260308,,late", "20260308", ""]
    rows = [(i, text_line(0, 0, "")[3], 0, v) for i, v in enumerate(values)]
    land(spark, rows, "name_lines", landing, "names")
    blocked = spark.createDataFrame([("Noor", "spam", None), ("Émile", None, None), ("Noor", None, None), ("Ada ", None, None)],
                                    "name STRING, reason STRING, added_ts TIMESTAMP")
    stream = stream_landed(spark, landing, "name_lines")
    run_to_end(blacklist_stream.start_blacklist_filter(stream, blocked, out, f"{scratch}/ckpt",
                                                       print_preview=False))
    kept = sorted(r.value for r in blacklist_stream.read_kept(spark, out).collect())
    assert kept == sorted([values[1], values[3], values[4], values[5], values[6]])
    malformed = sorted(r.value for r in blacklist_stream.read_malformed(spark, out).collect())
    assert malformed == ["", "20260308"]


def test_landed_text_files_are_read_once(spark, scratch):
    landing, table, checkpoint = f"{scratch}/files", f"{scratch}/lines", f"{scratch}/ckpt"
    os.makedirs(landing)
    with open(f"{landing}/a.txt", "w") as f:
        f.write("a b\nc\n")

    def run():
        rows = shipping.landed_text_files(spark, landing)
        run_to_end(shipping.start_append(rows, table, checkpoint))

    run()
    with open(f"{landing}/b.txt", "w") as f:
        f.write("d\n")
    run()
    got = sorted((os.path.basename(r.source_name), r.value) for r in spark.read.parquet(table).collect())
    assert got == [("a.txt", "a b"), ("a.txt", "c"), ("b.txt", "d")]


def test_shipping_resumes_without_loss_or_repeats(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/weblog", f"{scratch}/ckpt"
    header = {"host": "h1", "file": "/var/log/access.log", "timestamp_ms": 1, "topic": None}
    events = [(i, "push", header if i % 2 == 0 else None, bytearray(f"line {i}\r\n".encode()),
               text_line(0, 0, "")[3]) for i in range(6)]

    def run():
        stream = stream_landed(spark, landing, "agent_events", max_files_per_trigger=1)
        messages = shipping.shipped_messages(stream, "weblog", "file")
        run_to_end(shipping.start_publish(messages, checkpoint, table_path=table))

    land(spark, events[:3], "agent_events", landing, "e0")
    run()
    land(spark, events[3:], "agent_events", landing, "e1")
    run()
    got = sorted((r.event_id, r.topic, bytes(r.value)) for r in spark.read.parquet(table).collect())
    assert got == [(i, "weblog", f"line {i}\r\n".encode()) for i in (0, 2, 4)]


def test_counter_deltas_are_replay_safe(spark, scratch):
    from streamtally.sinks.tables import write_batch
    from streamtally.streaming.clickstream import DELTAS_SCHEMA
    from streamtally.sinks.tables import read_written
    path = f"{scratch}/deltas"
    first = spark.createDataFrame([("course", "20171111_8", 8), ("course", "20171111_9", 9),
                                   ("course", "20171111_1", 100)], "counter string, row_key string, delta long")
    first = first.withColumn("written_ts", F.current_timestamp())
    write_batch(first, path, 0, "run1")

    def totals():
        return {r.row_key: r.click_count for r in
                counters.counter_totals(read_written(spark, path, DELTAS_SCHEMA)).collect()}

    assert totals() == {"20171111_8": 8, "20171111_9": 9, "20171111_1": 100}
    write_batch(first, path, 1, "run1")
    assert totals() == {"20171111_8": 16, "20171111_9": 18, "20171111_1": 200}
    write_batch(first, path, 1, "run1")  # the same batch written again
    assert totals() == {"20171111_8": 16, "20171111_9": 18, "20171111_1": 200}
    keys = spark.createDataFrame([(1, "course", "20171111_8"), (2, "course", "nope"),
                                  (3, "course", "20171111_8 ")], "lookup_id long, counter string, row_key string")
    looked = {r.lookup_id: r.click_count for r in counters.counter_lookup(
        keys, counters.counter_totals(read_written(spark, path, DELTAS_SCHEMA))).collect()}
    assert looked == {1: 16, 2: 0, 3: 0}


def test_parse_once_per_record_keeps_backfill_topic_apart(spark):
    rows = [r for b in _access_batches() for r in b]
    records = spark.createDataFrame(rows, "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                          "broker_ts TIMESTAMP, key BINARY, value BINARY")
    clean = access.parsed_access_log(records)
    assert clean.count() == 8
    assert access.access_log_rejects(records).count() == 2


def test_snapshots_fold_committed_batches(spark, scratch):
    from streamtally.streaming import snapshots
    from streamtally.streaming.runner import stream_id_for
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = _access_batches()
    for i, rows in enumerate(batches):
        land(spark, rows, "access_records", landing, f"part{i}")
    stream = stream_landed(spark, landing, "access_records", max_files_per_trigger=1)
    run_to_end(clickstream.start_clickstream_stats(stream, out, checkpoint))
    expected = _expected_totals(spark, batches)
    run = stream_id_for(checkpoint)
    snapshots.write_snapshot(spark, out, run, 1)
    assert sorted(tuple(r) for r in snapshots.read_totals(spark, out).collect()) == expected
    snapshots.write_snapshot(spark, out, run, 2)
    snapshots.write_snapshot(spark, out, run, 2)  # written again: unchanged
    assert sorted(tuple(r) for r in snapshots.read_totals(spark, out).collect()) == expected


def test_per_batch_transform_and_partition_writer(spark, scratch):
    from streamtally.streaming.runner import start_partition_writer, start_per_batch
    landing = f"{scratch}/landing"
    _land_words(spark, landing, _word_batches())
    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    table = f"{scratch}/lengths"
    run_to_end(start_per_batch(stream, lambda df: df.groupBy("batch_no").agg(
        F.sum(F.length("value")).alias("chars")), table, f"{scratch}/ckpt1"))
    got = sorted((r.batch_no, r.chars) for r in spark.read.parquet(table).collect())
    assert got == [(0, 5), (1, 3), (2, 1)]
    seen = spark.sparkContext.accumulator(0)

    def count_rows(rows):
        seen.add(sum(1 for _ in rows))

    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    run_to_end(start_partition_writer(stream, count_rows, f"{scratch}/ckpt2"))
    assert seen.value == 3


def test_clickstream_counts_copies_inside_a_batch_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    batches = _access_batches()
    land(spark, [r for b in batches for r in b], "access_records", landing, "all")
    stream = stream_landed(spark, landing, "access_records")
    run_to_end(clickstream.start_clickstream_stats(stream, out, f"{scratch}/ckpt"))
    assert _totals(spark, out) == _expected_totals(spark, batches)


def test_window_counts_resume_and_take_late_lines(spark, scratch):
    import datetime as dt
    from streamtally.operators.words import windowed_word_counts
    from streamtally.streaming import windows
    from tests.builders import ts
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = [text_line(1, 0, "a b", arrival=ts("2026-03-02 10:00:10")),
             text_line(2, 0, "a", arrival=ts("2026-03-02 10:01:10"))]
    # a line for the first minute arriving after later minutes were counted
    late = [text_line(3, 0, "a c", arrival=ts("2026-03-02 10:00:50")),
            text_line(4, 0, "b", arrival=ts("2026-03-02 10:05:00"))]
    land(spark, first, "text_lines", landing, "w0")

    def run():
        stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
        run_to_end(windows.start_windowed_word_counts(stream, out, checkpoint))

    run()
    land(spark, late, "text_lines", landing, "w1")
    run()
    got = sorted((r.window_start.replace(tzinfo=dt.timezone.utc), r.word, r.word_count)
                 for r in windows.read_windowed_word_counts(spark, out).collect())
    batch_df = spark.createDataFrame(first + late, "line_id long, channel string, source_name string, "
                                                   "arrival_ts timestamp, batch_no long, value string")
    want = sorted((r.window_start.replace(tzinfo=dt.timezone.utc), r.word, r.word_count)
                  for r in windowed_word_counts(batch_df).collect())
    assert got == want
    assert (ts("2026-03-02 10:00:00"), "a", 2) in got


def test_trending_words_resume_after_a_stop_and_take_late_lines(spark, scratch):
    from streamtally.operators.words import trending_words
    from streamtally.streaming import windows
    from tests.builders import ts
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
        run_to_end(windows.start_windowed_word_counts(stream, out, checkpoint, window_seconds=3600))

    land(spark, [text_line(1, 0, "a a b", arrival=ts("2026-03-02 10:05:00")),
                 text_line(2, 0, "a b b", arrival=ts("2026-03-02 11:59:59"))], "text_lines", landing, "t0")
    run()
    land(spark, [text_line(3, 1, "c c", arrival=ts("2026-03-02 10:30:00")),  # late
                 text_line(4, 1, "a c", arrival=ts("2026-03-03 10:00:00")),
                 text_line(5, 1, "c", arrival=ts("2026-03-03 11:00:00"))], "text_lines", landing, "t1")
    run()
    found = trending_words(windows.read_windowed_word_counts(spark, out))
    got = found.select(F.date_format("hour_start", "dd HH"), "rank", "word", "word_count", "previous_count").collect()
    assert sorted(map(tuple, got)) == [
        ("02 10", 1, "a", 2, 0), ("02 10", 2, "c", 2, 0), ("02 10", 3, "b", 1, 0),
        ("02 11", 1, "b", 2, 1), ("02 11", 2, "a", 1, 2),
        ("03 10", 1, "c", 1, 2), ("03 10", 2, "a", 1, 3),
        ("03 11", 1, "c", 1, 1)]


def test_hourly_clicks_resume_and_count_copies_once(spark, scratch):
    import datetime as dt
    from streamtally.streaming import windows
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = _access_batches()
    for i, rows in enumerate(batches[:2]):
        land(spark, rows, "access_records", landing, f"part{i}")

    def run():
        stream = stream_landed(spark, landing, "access_records", max_files_per_trigger=1)
        run_to_end(windows.start_hourly_course_clicks(stream, out, checkpoint))

    run()
    land(spark, batches[2], "access_records", landing, "part2")
    run()
    got = sorted((r.hour_start.replace(tzinfo=dt.timezone.utc), r.course_id, r.click_count)
                 for r in windows.read_hourly_course_clicks(spark, out).collect())
    records = spark.createDataFrame([r for b in batches for r in b],
                                    "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                    "broker_ts TIMESTAMP, key BINARY, value BINARY")
    want = sorted((r.hour_start.replace(tzinfo=dt.timezone.utc), r.course_id, r.click_count)
                  for r in clicks.hourly_course_clicks(records).collect())
    assert got == want


def test_subscription_lands_each_record_once_across_restarts(spark, scratch):
    from streamtally.streaming.shipping import SUBSCRIBED_SCHEMA, start_subscription_table
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/records", f"{scratch}/ckpt"
    batches = _access_batches()
    for i, rows in enumerate(batches[:2]):
        land(spark, rows, "access_records", landing, f"part{i}")

    def run():
        stream = stream_landed(spark, landing, "access_records", max_files_per_trigger=1)
        run_to_end(start_subscription_table(stream, "weblog,weblog_backfill", table, checkpoint))

    run()
    land(spark, batches[2], "access_records", landing, "part2")
    run()
    lose_commit(checkpoint, 2)  # the last batch runs again after a lost commit
    run()
    rows = [(r.topic, r.kafka_partition, r.kafka_offset)
            for r in spark.read.schema(SUBSCRIBED_SCHEMA).parquet(table).collect()]
    distinct = {(r[0], r[1], r[2]) for b in batches for r in b}
    assert len(rows) == len(set(rows)) == len(distinct)


def test_live_trigger_counts_each_micro_batch(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land_words(spark, landing, _word_batches())
    stream = stream_landed(spark, landing, "text_lines", max_files_per_trigger=1)
    query = wordcount.start_batch_word_counts(stream, out, f"{scratch}/ckpt", batch_col=None,
                                              print_preview=False, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {tuple(r) for r in wordcount.read_batch_counts(spark, out).collect()}
    assert got == {(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)}


def test_stored_table_of_part_files_streams_whole(spark, scratch):
    from streamtally.plans import streams
    lines = [text_line(i, i % 3, f"a b{i}") for i in range(9)]
    for folder, parts in (("one", 1), ("many", 3)):
        spark.createDataFrame(lines, SCHEMAS["text_lines"]).repartition(parts).write.parquet(
            f"{scratch}/{folder}/text_lines.parquet")
    whole, split = (set(streams.network_word_count(spark, f"{scratch}/{f}").collect()) for f in ("one", "many"))
    assert whole == split and len(whole) == 12
