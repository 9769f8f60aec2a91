"""Helpers that several corpus operators use: shared tables, text columns, ordered buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import new_run_folder

# Sorts before every document id that a table holds, so rows without an id come first.
NO_ID = -(2 ** 63)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


# Folders of the tables stored on the way to one that is being built by ``stored_alone``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("folders_on_the_way", default=None)


def _note(folder: str) -> None:
    made = _on_the_way.get()
    if made is not None:
        made.append(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables written inside this block free their shuffle files as soon as they are complete."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the folder all executors share and read it back.

    Later steps then start from files that outlive the executors which made
    them, and an expensive step runs once however often its result is used.
    """
    folder = new_run_folder(df.sparkSession, name)
    _note(folder)
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def stored_in_turns(parts: Iterable[DataFrame], spark: SparkSession, name: str) -> DataFrame:
    """Like :func:`stored` for the rows of all ``parts`` (one at least), which are written one after the other.

    Each part frees its shuffle files before the next begins, so a shuffle of a
    whole table never takes more disk than that of its largest part.
    """
    folder = new_run_folder(spark, name)
    _note(folder)
    with dropped_shuffles(spark):
        for part in parts:
            part.write.mode("append").option("compression", "zstd").parquet(f"{folder}/table")
    return spark.read.schema(part.schema).parquet(f"{folder}/table")


def stored_alone(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``build()`` returns, then remove all tables stored on the way to it.

    Blocks can be nested: the table of an inner one goes with those of the outer one.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    folder = new_run_folder(spark, name)
    try:
        df = build()
        with dropped_shuffles(spark):
            df.write.parquet(f"{folder}/table")
    finally:
        _on_the_way.reset(outer)
        for passed in made:
            _remove(spark, passed)
    _note(folder)
    return spark.read.schema(df.schema).parquet(f"{folder}/table")


def dealt_by(df: DataFrame, column: str) -> DataFrame:
    """``df`` in one shuffle partition per bucket of :func:`in_buckets`."""
    return df.repartition(partitions_of(df.sparkSession), column)


def in_buckets(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like :func:`stored`, in one bucket per shuffle partition by ``column``.

    Joins and groups on that column then read the table in place instead of
    shuffling it.  ``df`` comes from :func:`dealt_by`, so each bucket is one file.
    The catalogue entry that a bucketed write needs goes again at once; the files stay.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    _note(folder)
    table = f"{name}_{folder.rsplit('/', 1)[-1]}"
    with dropped_shuffles(spark):
        (df.write.bucketBy(partitions_of(spark), column).sortBy(column)
         .option("path", f"{folder}/table").saveAsTable(table))
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offsets of its rows, null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices_of(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer row is a range of its own."""
    out, start = [], 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = max(start + 1, min(end, len(offsets) - 1))
        out.append((start, end))
        start = end
    return out


def order_bounds(df: DataFrame, key: Column, parts: int) -> list[int]:
    """Ascending keys, each present in ``df``, that cut it into about ``parts`` even ranges.

    The first is the smallest key, so every row lies in a range.  At most
    ``parts`` numbers reach the driver.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = df.select(key.alias("k")).agg(
        F.min("k").alias("least"), F.percentile_approx("k", shares, 20 * parts).alias("cuts")).first()
    if found.least is None:
        return []
    return sorted({found.least, *found.cuts})


def range_of(key: Column, bounds: list[int]) -> Column:
    """The number of the range (from :func:`order_bounds`) that a key lies in."""
    cuts = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def locate(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.int64), side="right") - 1).astype("int32")

    return locate(key)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def partitions_of(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
