"""Bulk upserts into a wide-column cell table kept as versioned puts.

Upserting appends puts; readers take the latest version of each cell (see
:func:`streamtally.operators.cells.latest_cells`).  Appending the same puts
twice leaves every current value unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUT_COLUMNS = ["put_id", "table_name", "row_key", "family", "qualifier", "value", "version"]


def counter_puts(totals: DataFrame, table_of_counter: dict[str, str], version: int,
                 family: str = "info", qualifier: str = "click_count") -> DataFrame:
    """Puts that store each (counter, row_key) click_count as cell text."""
    mapping = F.create_map(*[F.lit(x) for kv in table_of_counter.items() for x in kv])
    return totals.select(
        F.xxhash64("counter", "row_key", F.lit(version)).alias("put_id"),
        mapping[F.col("counter")].alias("table_name"),
        "row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        F.col("click_count").cast("string").alias("value"),
        F.lit(version).cast("bigint").alias("version"))


def append_puts(puts: DataFrame, path: str) -> None:
    puts.select(*PUT_COLUMNS).write.mode("append").parquet(path)
