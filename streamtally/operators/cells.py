"""A wide-column cell store kept as versioned puts.

Each put is a row (table_name, row_key, family, qualifier, value, version,
put_id); upserting is appending.  The current value of a cell is the put
with the greatest version, ties broken by the greatest put_id, found with
one partial aggregation (``max_by``), so a hot cell never gathers its puts
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
# A stored count is one or more ASCII digits, nothing else.
COUNT_TEXT = r"^[0-9]+\z"
# Puts and lookups of a cell are put in order hour by hour.
CHUNK_MS = 3_600_000


def count_value(value: Column) -> Column:
    """A cell's text as a BIGINT; NULL if it is not a count."""
    return F.when(value.rlike(COUNT_TEXT), value.try_cast("bigint"))


def latest_cells(puts: DataFrame) -> DataFrame:
    """Current value and version of every cell ever put."""
    winner = F.max_by(F.struct("value", "version"), F.struct("version", "put_id"))
    return puts.groupBy(*CELL_KEY).agg(winner.alias("w")).select(
        *CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version"))


def counter_cells(puts: DataFrame, family: str = "info",
                  qualifier: str = "click_count") -> DataFrame:
    """Click-count cells read as BIGINT; ``valid`` is false for other text.

    The family/qualifier filter is applied to the puts, so it reaches the scan.
    """
    wanted = puts.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    cells = latest_cells(wanted)
    return cells.select("table_name", "row_key", count_value(F.col("value")).alias("click_count")).withColumn(
        "valid", F.col("click_count").isNotNull())


def counts_as_served(lookups: DataFrame, puts: DataFrame, table_of_counter: dict[str, str],
                     family: str = "info", qualifier: str = "click_count") -> DataFrame:
    """The count that each lookup was shown at its time, next to the cell's latest one.

    A put is visible from its version (epoch milliseconds) on; a cell without a
    visible put shows 0.  Within an hour, puts and lookups of a cell are ordered
    together; each hour is handed the last put of the hours before, so the history
    of a busy cell is never sorted in one task.
    """
    names = F.create_map(*[F.lit(x) for pair in table_of_counter.items() for x in pair])
    cell = ["table_name", "row_key"]
    asked = lookups.select(names[F.col("counter")].alias("table_name"), "row_key",
                           F.unix_millis("requested_ts").alias("at"),
                           F.struct("lookup_id", "counter", "requested_ts").alias("lookup"))
    stored = puts.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        *cell, F.col("version").alias("at"), F.struct("version", "put_id", "value").alias("put"))
    moments = asked.unionByName(stored, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / CHUNK_MS))

    by_hour = Window.partitionBy(*cell).orderBy("hour")
    hours = (moments.groupBy(*cell, "hour").agg(F.max("put").alias("put"))
             .select(*cell, "hour", F.max("put").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                     F.max("put").over(Window.partitionBy(*cell)).alias("latest")))
    within = Window.partitionBy(*cell, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    served = (moments.withColumn("put", F.max("put").over(within)).where("lookup IS NOT NULL")
              .join(hours, [*cell, "hour"], "left").withColumn("put", F.coalesce("put", "before")))

    def shown(put: str) -> Column:
        return F.when(F.col(put).isNull(), F.lit(0).cast("bigint")).otherwise(count_value(F.col(f"{put}.value")))

    return served.select("lookup.lookup_id", "lookup.counter", "row_key", "lookup.requested_ts",
                         F.col("put.version").alias("served_version"), shown("put").alias("served_count"),
                         shown("latest").alias("latest_count")).withColumn(
        "outdated", ~F.col("served_count").eqNullSafe(F.col("latest_count")))
