"""Text lines from a TCP endpoint (development only).

Spark's socket source keeps no offsets, so a restart cannot replay what was
received; use it for trying jobs out, and a topic or a landing folder in
production.  The lines come as ``value STRING`` like every other line source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
