"""Publishing messages to Kafka topics (needs the Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_options(bootstrap_servers: str, acks: str = "1",
                    extra: dict[str, str] | None = None) -> dict[str, str]:
    """Writer options; ``acks=1`` waits for the partition leader only."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": acks}
    options.update(extra or {})
    return options


def as_messages(df: DataFrame, topic: str, value_col: str = "value",
                key_col: str | None = None) -> DataFrame:
    """Rows shaped for the Kafka sink: topic, key (NULL unless given), value."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), key.alias("key"),
                     F.col(value_col).cast("binary").alias("value"))
