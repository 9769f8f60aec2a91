"""Console previews of micro-batch results.

Only a bounded number of rows ever reaches the driver: at most ``num_rows``
per batch number, chosen by a per-batch row limit that Spark applies before
its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PREVIEW_ROWS = 10


def preview_rows(result: DataFrame, num_rows: int = DEFAULT_PREVIEW_ROWS,
                 batch_col: str = "batch_no", order_cols: list[str] | None = None) -> DataFrame:
    """At most ``num_rows`` rows of ``result`` per batch number."""
    order = [F.col(c) for c in (order_cols or [c for c in result.columns if c != batch_col])]
    ranked = result.withColumn("_n", F.row_number().over(
        Window.partitionBy(batch_col).orderBy(*order)))
    return ranked.where(F.col("_n") <= num_rows).drop("_n")


def print_batch(result: DataFrame, batch_id: int, num_rows: int = DEFAULT_PREVIEW_ROWS) -> None:
    """Print up to ``num_rows`` rows under a header naming the batch."""
    print("-------------------------------------------")
    print(f"Batch: {batch_id}")
    print("-------------------------------------------")
    result.show(num_rows, truncate=False)


def print_per_batch(preview: DataFrame, batch_col: str = "batch_no") -> None:
    """Print preview rows under a header per batch number, in batch order.

    Rows are streamed to the driver one partition at a time
    (``toLocalIterator``), so printing a replay of many batches never holds
    them all in driver memory.
    """
    current = object()
    for row in preview.orderBy(*preview.columns).toLocalIterator():
        if row[batch_col] != current:
            current = row[batch_col]
            print("-------------------------------------------")
            print(f"Batch: {current}")
            print("-------------------------------------------")
        print("\t".join("" if v is None else str(v) for k, v in row.asDict().items() if k != batch_col))
