"""Updates of keyed values, folded into snapshots that readers switch to at once.

A running job writes the values that each micro-batch changed.  Without folding
a reader goes through every update ever written.  A snapshot holds the latest
value of every key up to a batch.  It is written to a folder of its own and
takes effect when one record in a manifest names it, so a reader sees the values
from before or from after, never a mix: one that started earlier goes on with
the snapshot it found, which stays where it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sinks.tables import latest_per_key, read_written, write_batch

MANIFEST_SCHEMA = "upto BIGINT, folder STRING"
# At 5-second batches, once in 83 minutes.
FOLD_EVERY = 1000


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str], upto: int | None = None) -> DataFrame:
    updates = read_written(spark, path, schema)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    mark = read_written(spark, f"{path}-manifest", MANIFEST_SCHEMA).agg(F.max(F.struct("upto", "folder")).alias("m")).first().m
    if mark:
        # A literal batch number lets Spark skip the folders of folded batches.
        updates = updates.where(F.col("batch_id") > mark.upto).unionByName(spark.read.schema(schema).parquet(mark.folder))
    return latest_per_key(updates, keys, "batch_id", [c for c in updates.columns if c not in keys])


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The latest values of every key; ``schema`` includes ``batch_id``."""
    return _latest(spark, path, schema, keys).drop("batch_id")


def fold_updates(spark: SparkSession, path: str, schema: str, keys: list[str], upto: int) -> None:
    """Fold the updates of batches up to ``upto``, which must be committed, into a new snapshot."""
    folder = f"{path}-snapshots/{uuid.uuid4().hex}"
    _latest(spark, path, schema, keys, upto).write.parquet(folder)
    spark.createDataFrame([(upto, folder)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}-manifest")


def write_updates(batch: DataFrame, path: str, batch_id: int, schema: str, keys: list[str],
                  fold_every: int = FOLD_EVERY) -> None:
    """Write one micro-batch's changed values; every ``fold_every`` batches fold those before it."""
    write_batch(batch, path, batch_id)
    if batch_id and batch_id % fold_every == 0:
        fold_updates(batch.sparkSession, path, schema, keys, batch_id - 1)
