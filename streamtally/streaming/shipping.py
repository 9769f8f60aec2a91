"""Pass-through ingestion: forward records unchanged, or land them as tables.

Shipping jobs replace log-shipping agents: they follow landed envelopes or
files and publish each record once to a topic (Kafka sink, leader
acknowledgement) or append it to a table (file sink).  Both sinks are
driven from a checkpoint, so a restart resumes where the last committed
batch ended and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators import events
from streamtally.operators.offsets import audited_ranges
from streamtally.sinks import kafka
from streamtally.sinks.handled import latest_ranges, not_handled_before, remember_handled
from streamtally.sinks.tables import write_batch
from streamtally.sources.topics import RECORD_COORDINATES, recorded_topic
from streamtally.streaming.runner import start

MESSAGE_SCHEMA = "event_id BIGINT, topic STRING, value BINARY"


def shipped_messages(envelopes: DataFrame, topic: str, which: str) -> DataFrame:
    """Messages for ``topic`` from envelopes: ``which`` is 'file' or 'applog'."""
    if which == "file":
        chosen = events.tailed_from_file(envelopes)
    else:
        chosen = events.app_log_events(envelopes, which)
    return chosen.select("event_id", F.lit(topic).alias("topic"), F.col("body").alias("value"))


def start_publish(messages: DataFrame, checkpoint: str, *, bootstrap_servers: str | None = None,
                  table_path: str | None = None, acks: str = "1",
                  trigger: str | None = "available_now"):
    """Publish messages to Kafka, or append them to a Parquet topic table.

    On Kafka the message carries a NULL key, the value bytes unchanged and
    the source event id as a header.
    """
    if bootstrap_servers:
        event_header = F.struct(F.lit("event_id").alias("key"),
                                F.col("event_id").cast("string").cast("binary").alias("value"))
        shaped = messages.select("topic", F.lit(None).cast("binary").alias("key"), "value",
                                 F.array(event_header).alias("headers"))
        writer = shaped.writeStream.format("kafka").options(**kafka.publish_options(bootstrap_servers, acks))
    elif table_path:
        writer = messages.writeStream.format("parquet").option("path", table_path)
    else:
        raise ValueError("give bootstrap_servers or table_path")
    return start(writer, checkpoint, trigger)


def start_append(rows: DataFrame, table_path: str, checkpoint: str,
                 trigger: str | None = "available_now"):
    """Append a stream to a Parquet table, exactly once per row."""
    return start(rows.writeStream.format("parquet").option("path", table_path), checkpoint, trigger)


def subscribed_lines(records: DataFrame, topics: str) -> DataFrame:
    """Records of the subscription with the payload as text."""
    return recorded_topic(records, topics).select(
        *RECORD_COORDINATES, "broker_ts", decode_utf8(F.col("value")).alias("line"))


def start_subscription_table(records: DataFrame, topics: str, table_path: str, checkpoint: str,
                             trigger: str | None = "available_now"):
    """Land the subscribed records as a table, each record once.

    Consumed offsets live in the checkpoint, so a restart resumes after the
    last committed batch.  Each batch is written under its own partition, so a
    re-run batch replaces its output instead of adding to it.  A record that
    comes again in a later batch is recognised by its stored coordinates, which
    lie beside the table.
    """
    handled = f"{table_path.rstrip('/')}-handled"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(not_handled_before(batch.distinct(), handled, batch_id), table_path, batch_id)
        remember_handled(batch, handled, batch_id)

    return start(subscribed_lines(records, topics).writeStream.foreachBatch(write), checkpoint, trigger)


SUBSCRIBED_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
                     "line STRING, batch_id BIGINT")


def start_offset_audit(records: DataFrame, out_folder: str, checkpoint: str,
                       trigger: str | None = "available_now"):
    """Keep the received offset ranges of every topic partition, however records arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        remember_handled(batch, f"{out_folder}/ranges", batch_id)

    return start(records.select(*RECORD_COORDINATES).writeStream.foreachBatch(write), checkpoint, trigger)


def read_offset_audit(spark: SparkSession, out_folder: str) -> DataFrame:
    return audited_ranges(latest_ranges(spark, f"{out_folder}/ranges"))


def landed_text_files(spark: SparkSession, directory: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every new text file in or below ``directory``, with the file they came from.

    Files present at start are read too; a file already read (recorded in
    the checkpoint) is not read again.  Producers should move finished files
    into the directory, as appends to a file already read are not seen.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(directory)
    return lines.select(F.col("_metadata.file_path").alias("source_name"),
                        F.col("_metadata.file_modification_time").alias("arrival_ts"),
                        F.col("value"))
