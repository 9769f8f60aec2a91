"""Replay-safe table writes for micro-batches.

A micro-batch is written under its own partition (for example
``stream_id=<s>/batch_id=<n>``) with dynamic partition overwrite: writing
the same batch again after a failure replaces exactly its earlier files and
touches nothing else, so totals summed on read never count a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (df.write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .save(path))


def write_batch(df: DataFrame, path: str, batch_id: int,
                stream_id: str | None = None, extra_partitions: list[str] | None = None) -> None:
    """Write one micro-batch's rows under its (stream_id, batch_id) partition."""
    parts = list(extra_partitions or [])
    if stream_id is not None:
        df = df.withColumn("stream_id", F.lit(stream_id))
        parts.append("stream_id")
    df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    parts.append("batch_id")
    overwrite_partitions(df, path, parts)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_batch` with an explicit schema.

    An explicit schema keeps partition columns as written (inference would
    turn a 'yyyyMMdd' day into an INT).  A table with no batch yet reads as
    empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the sink folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   value_cols: list[str]) -> DataFrame:
    """Values of the row with the greatest ``order_col`` per key (partial aggregation)."""
    pick = F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_latest")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_latest.{c}").alias(c)
                                                       for c in value_cols])
