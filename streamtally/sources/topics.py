"""Message topics: Kafka subscriptions and recorded topic tables.

Both give the same columns, so a job cannot tell a live subscription from a
replay of stored records:
``topic, kafka_partition, kafka_offset, broker_ts, key, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A record is identified by its coordinates; copies delivered twice share them.
RECORD_COORDINATES = ["topic", "kafka_partition", "kafka_offset"]


def topic_list(topics: str | list[str]) -> list[str]:
    """'a,b' or ['a', 'b'] -> ['a', 'b'] (blank entries dropped)."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t.strip()]


def kafka_options(bootstrap_servers: str, topics: str | list[str],
                  group_id_prefix: str | None = None,
                  min_partitions: int | None = None,
                  starting_offsets: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for a Kafka subscription to a comma-separated topic list.

    A consumer group maps to ``groupIdPrefix``; receiver threads map to
    ``minPartitions`` (one task per Kafka partition or more).
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topic_list(topics)),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra or {})
    return options


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record layout used here."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key"),
        F.col("value"),
    )


def read_topics(spark: SparkSession, bootstrap_servers: str,
                topics: str | list[str], **options) -> DataFrame:
    """Streaming Kafka subscription (needs the Kafka connector on the classpath)."""
    opts = kafka_options(bootstrap_servers, topics, **options)
    return from_kafka_columns(spark.readStream.format("kafka").options(**opts).load())


def recorded_topic(records: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of a stored topic table restricted to a subscription.

    The topic filter is pushed down to the Parquet scan.
    """
    return records.where(F.col("topic").isin(topic_list(topics)))
