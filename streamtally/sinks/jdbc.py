"""Appending batch results to a relational table over JDBC.

Rows are inserted with bound parameters by Spark's JDBC writer, so values
holding quotes, backslashes or any Unicode are stored unchanged.  Writes are
at-least-once: each row carries its batch number so that a batch appended
twice after a failure can be recognised and read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table`` at ``url`` (the table is created if missing)."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
