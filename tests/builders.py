"""Small input rows built by the tests (made-up values in the layout of the stored tables)."""

from __future__ import annotations

import datetime as dt
import os

from streamtally.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def access_line(ip, time, url, status="200", referer="-"):
    return f'{ip}\t{time}\t"GET {url} HTTP/1.1"\t{status}\t{referer}'.encode("utf-8")


def record(offset, broker, line, topic="weblog", partition=0):
    return (topic, partition, offset, ts(broker), None, bytearray(line))


def land(spark, rows, name, directory, file_tag):
    """Write ``rows`` of table ``name`` as one Parquet file in ``directory``."""
    df = spark.createDataFrame(rows, SCHEMAS[name])
    staging = os.path.join(directory + "_staging", file_tag)
    df.coalesce(1).write.parquet(staging)
    os.makedirs(directory, exist_ok=True)
    for part in sorted(os.listdir(staging)):
        if part.endswith(".parquet"):
            os.replace(os.path.join(staging, part), os.path.join(directory, f"{file_tag}.parquet"))
    return df


def text_line(line_id, batch_no, value, channel="socket", source="host:9999", arrival=None):
    arrival = arrival or ts("2026-03-02 00:00:00") + dt.timedelta(seconds=5 * batch_no)
    return (line_id, channel, source, arrival, batch_no, value)
