"""Stores that are written again: folded updates, and counters whose batches are rewritten."""

from pyspark.sql import functions as F

from streamtally.operators import counters
from streamtally.plans import batch
from streamtally.sinks import folding

SCHEMA = "word string, total long, batch_id long"


def test_readers_see_the_values_before_or_after_a_fold(spark, scratch):
    path = f"{scratch}/updates"
    read = lambda: folding.read_latest(spark, path, SCHEMA, ["word"])
    rows = lambda df: {r.word: r.total for r in df.collect()}
    write = lambda batch, values: folding.write_updates(
        spark.createDataFrame(values, "word string, total long"), path, batch, SCHEMA, ["word"], fold_every=3)
    assert rows(read()) == {}
    write(0, [("a", 1), ("b", 1)])
    write(1, [("a", 2)])
    earlier = read()
    write(2, [("c", 1)])
    write(3, [("a", 5)])  # folds batches 0 to 2 first
    manifest = spark.read.schema(folding.MANIFEST_SCHEMA).parquet(f"{path}-manifest")
    assert [r.upto for r in manifest.collect()] == [2]
    assert rows(earlier) == {"a": 2, "b": 1}
    assert rows(read()) == {"a": 5, "b": 1, "c": 1}
    # Folded batches are not read again: a changed copy of one has no effect.
    folding.write_batch(spark.createDataFrame([("b", 99)], "word string, total long"), path, 1)
    assert rows(read()) == {"a": 5, "b": 1, "c": 1}
    folding.fold_updates(spark, path, SCHEMA, ["word"], 3)
    assert rows(read()) == {"a": 5, "b": 1, "c": 1}
    write(4, [("b", 7)])
    assert rows(read()) == {"a": 5, "b": 7, "c": 1}


def test_a_rewritten_batch_replaces_its_earlier_write(spark, scratch):
    rows = lambda delta: spark.createDataFrame(
        [("run", 0, "course", "20260302_1", delta), ("run", 0, "course", "20260302_2", 1)],
        "stream_id string, batch_id long, counter string, row_key string, delta long").withColumn("written_ts", F.current_timestamp())
    other = rows(10).withColumn("batch_id", F.lit(1).cast("long"))
    for deltas in (rows(5), other, rows(3)):
        batch.store_increments(deltas, f"{scratch}/store")
    totals = counters.counter_totals(spark.read.schema(batch.DELTAS_SCHEMA).parquet(f"{scratch}/store"))
    assert {(r.row_key, r.click_count) for r in totals.collect()} == {("20260302_1", 13), ("20260302_2", 2)}
