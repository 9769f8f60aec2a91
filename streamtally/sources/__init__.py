"""Where records come from: stored tables, topics, landed files, envelopes."""

from streamtally.sources.tables import SCHEMAS, read_table, stream_table
from streamtally.sources.topics import (
    RECORD_COORDINATES,
    kafka_options,
    read_topics,
    recorded_topic,
)

__all__ = ["SCHEMAS", "read_table", "stream_table", "RECORD_COORDINATES",
           "kafka_options", "read_topics", "recorded_topic"]
