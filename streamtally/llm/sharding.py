"""Reproducible shuffle into shards by a permutation of global row numbers.

Rows are numbered 0 to N-1 by document id.  A Feistel network over the next
even power of two, applied again while its result lies outside 0 to N-1
(cycle walking), permutes those numbers.  Place ``p`` of the permuted order is
slot ``p // shards`` of shard ``p % shards``: shard sizes differ by one row at
most, and anyone who knows N, the number of shards and the seed can compute
where a row went (:func:`place_of`) or which row lies at a place
(:func:`row_at`) without reading the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.shared import NO_ID, documents, order_bounds, partitions_of, range_of, stored, unused

ROUNDS = 6
ROW_OVERHEAD_BYTES = 16


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [(seed * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % 2 ** 64 for i in range(1, ROUNDS + 1)]


def _walk(numbers: np.ndarray, rows: int, seed: int, back: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)[::-1] if back else _keys(seed)
    out = np.asarray(numbers, np.uint64).copy()
    left = np.arange(len(out))
    while len(left):
        high, low = out[left] >> half, out[left] & mask
        for key in keys:
            if back:
                high, low = low ^ (_mixed(high, key) & mask), high
            else:
                high, low = low, high ^ (_mixed(low, key) & mask)
        out[left] = (high << half) | low
        left = left[out[left] >= np.uint64(rows)]
    return out.astype(np.int64)


def place_of(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Places in the shuffled order of the given row numbers, out of ``rows`` rows."""
    return _walk(numbers, rows, seed, back=False)


def row_at(places: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Row numbers found at the given places: the inverse of :func:`place_of`."""
    return _walk(places, rows, seed, back=True)


def number_rows(df: DataFrame, order: str, ties: list[str]) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` (0 to N-1 by ``order``, null first), and N.

    The table is cut into even ranges of the ordering column.  A range is
    numbered on its own and starts after the rows of the ranges before it, so
    no task sorts more than one range.
    """
    spark = df.sparkSession
    key = F.coalesce(F.col(order), F.lit(NO_ID))
    bounds = order_bounds(df, key, 4 * partitions_of(spark))
    range_no = unused(df, "range_no")
    ranged = df.withColumn(range_no, range_of(key, bounds))
    sizes = {r[0]: r[1] for r in ranged.groupBy(range_no).agg(F.count("*")).collect()}
    before, total = [], 0
    for part in range(len(bounds)):
        before.append(total)
        total += sizes.get(part, 0)
    inside = Window.partitionBy(range_no).orderBy(F.col(order).asc_nulls_first(), *ties)
    starts = F.array(*[F.lit(n).cast("long") for n in before or [0]])
    numbers = F.row_number().over(inside) - 1 + F.get(starts, F.col(range_no))
    return ranged.withColumn("row_number", numbers).drop(range_no), total


def shard_rows(df: DataFrame, order: str, ties: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to a narrow table.

    Rows with a null or repeated id are numbered like any other (``ties``
    orders them), an empty table gives an empty result, and further columns
    pass through.
    """
    numbered, rows = number_rows(df, order, ties)
    place = unused(numbered, "place")

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(place_of(number.to_numpy(), rows, seed), dtype="int64")

    placed = numbered.withColumn(place, shuffled("row_number"))
    return (placed.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col(place) / shards)).drop(place))


def document_shards(spark: SparkSession, folder: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    narrow = stored(documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "sharding")
    placed = shard_rows(narrow, "doc_id", ["text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
