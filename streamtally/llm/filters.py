"""Bloom filters of fixed size that tell rows which can have a partner from those which have none."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a filter (8 MB).
FILTER_BITS = 26
SHIFTS = (0, FILTER_BITS)


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``node``: two bits each, in words of 64.

    Its size is fixed.  With very many nodes it lets more others through, which costs time but changes no result.
    """
    places = F.explode(F.array(*[F.shiftrightunsigned("node", shift).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
                                 for shift in SHIFTS])).alias("place")
    found = (nodes.select(places).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toArrow())
    words = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, node: int) -> bool:
    """Whether the filter lets a node through; it does so for all that it was made of."""
    for shift in SHIFTS:
        place = (node % (1 << 64) >> shift) % (1 << FILTER_BITS)
        if not int(words[place >> 6]) >> (place & 63) & 1:
            return False
    return True


def may_hold_each(words: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """:func:`may_hold` of many nodes (unsigned) at once."""
    held = np.ones(len(nodes), bool)
    for shift in SHIFTS:
        place = nodes >> np.uint64(shift) & np.uint64((1 << FILTER_BITS) - 1)
        held &= (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def split_by_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``column`` may be in that of ``keys``, and those where it surely is not.

    A join with ``keys`` then needs to move the first part only, which is small
    where few rows of a wide table have a partner.  ``df`` is read twice.
    """
    words = df.sparkSession.sparkContext.broadcast(node_filter(keys.select(F.xxhash64(column).alias("node"))))

    @F.pandas_udf("boolean")
    def listed(nodes: pd.Series) -> pd.Series:
        return pd.Series(may_hold_each(words.value, nodes.to_numpy(np.int64).view(np.uint64)))

    found = listed(F.xxhash64(column))
    return df.where(found), df.where(~found)
