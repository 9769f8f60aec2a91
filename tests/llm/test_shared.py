"""Tables that are stored on the way to others, and columns with clashing names; all rows are made up."""

import os
import time

from pyspark.sql import functions as F

from streamtally.llm.jaccard import may_hold, node_filter
from streamtally.llm.lines import dedupe_lines
from streamtally.llm.sharding import shard_rows
from streamtally.llm.shared import SHUFFLE_CLEANUP, dealt_by, in_buckets, stored, stored_alone


def folder_of(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_tables_on_the_way_are_removed(spark):
    before, passed = stored(spark.range(3), "before"), []

    def inner():
        first = stored(before, "first")
        passed.append(folder_of(first))
        return first

    def outer():
        second = stored_alone(spark, "second", inner)
        assert not os.path.exists(passed[0])
        third = in_buckets(dealt_by(second, "id"), "third", "id")
        passed.extend([folder_of(second), folder_of(third)])
        return third.where("id > 0")

    kept = stored_alone(spark, "kept", outer)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert len(passed) == 3 and not any(map(os.path.exists, passed))
    assert before.count() == 3


def test_filter_lets_its_own_nodes_through(spark):
    nodes = spark.range(5000).select(F.xxhash64("id").alias("node"))
    words = node_filter(nodes)
    assert all(may_hold(words, r.node) for r in nodes.collect())
    others = spark.range(5000, 10_000).select(F.xxhash64("id").alias("node")).collect()
    assert sum(may_hold(words, r.node) for r in others) < 10
    assert not node_filter(nodes.limit(0)).any()


def test_columns_with_any_name_pass_through(spark):
    names = ["gone", "lines", "row_key", "rows", "place", "range_no"]
    table = spark.createDataFrame([(i, f"text {i}", *range(6)) for i in range(5)],
                                  "doc_id long, text string, " + ", ".join(f"{name} int" for name in names))
    for made in (dedupe_lines(table), shard_rows(table, "doc_id", ["text"], 2)):
        assert [tuple(r) for r in made.select(names).collect()] == [tuple(range(6))] * 5


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    limit = time.monotonic() + 20
    while (left := files() - before) and time.monotonic() < limit:
        time.sleep(0.2)
    assert not left and table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
