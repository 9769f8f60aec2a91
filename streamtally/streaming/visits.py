"""A live table of visits, kept in state per visitor and closed by timers.

Requests are summed up per IP and half hour inside each task first, so a
crawler's requests reach its state as a few rows.  The state of an IP holds its
visits; a late request extends the visit it falls into or joins two, however
late it is.  Each change is written under its micro-batch, and a visit whose
start moved is withdrawn.

When nothing has arrived from an IP for half an hour, a timer marks its open
visits as closed.  Timers follow the time at which records arrive, as a watermark
that no record can be behind: none is ever dropped as late, and a replay of
stored records ends instead of waiting for timers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from streamtally.operators import access
from streamtally.operators.visits import GAP_SECONDS
from streamtally.sinks.tables import latest_per_key, read_written, write_batch
from streamtally.sources.topics import RECORD_COORDINATES
from streamtally.streaming.runner import keyed_state_in_rocksdb, start

ORDER = ["micros", *RECORD_COORDINATES]
SUMMARY_SCHEMA = "ip STRING, first STRING, last STRING, requests BIGINT, course_clicks BIGINT"
VISIT_SCHEMA = ("ip STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, requests BIGINT, course_clicks BIGINT, "
                "entry_url STRING, exit_url STRING, open BOOLEAN, withdrawn BOOLEAN")
VISIT = ["visit_end", "requests", "course_clicks", "entry_url", "exit_url", "open", "withdrawn"]


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per IP and half hour; first and last request as JSON of their order and URL."""
    for frame in frames:
        frame = frame.sort_values(ORDER)
        frame["request"] = [json.dumps(row) for row in frame[[*ORDER, "url"]].to_numpy(object).tolist()]
        interval = frame["micros"] // (GAP_SECONDS * 1_000_000)
        yield frame.groupby(["ip", interval], sort=False).agg(
            first=("request", "first"), last=("request", "last"), requests=("request", "size"),
            course_clicks=("is_click", "sum")).reset_index()[["ip", "first", "last", "requests", "course_clicks"]]


def merge_visits(visits: list[dict], gap_seconds: int = GAP_SECONDS) -> list[dict]:
    """Join visits that overlap or lie within the gap; a joined one is open if any part is."""
    merged: list[dict] = []
    for visit in sorted(visits, key=lambda v: v["first"]):
        if merged and visit["first"][0] - merged[-1]["last"][0] <= gap_seconds * 1_000_000:
            held = merged[-1]
            merged[-1] = {"first": held["first"], "last": max(held["last"], visit["last"]),
                          "requests": held["requests"] + visit["requests"],
                          "course_clicks": held["course_clicks"] + visit["course_clicks"],
                          "open": held["open"] or visit["open"]}
        else:
            merged.append(visit)
    return merged


class VisitKeeper(StatefulProcessor):
    """Keeps one IP's visits; reports those that change, and closes them after ``quiet_seconds``."""

    def __init__(self, quiet_seconds: int = GAP_SECONDS):
        self.quiet_ms = quiet_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("visits", "visits STRING, timer BIGINT")

    def _rows(self, ip: str, changed: list[dict], gone: list[dict]) -> pd.DataFrame:
        time = lambda request: pd.Timestamp(request[0], unit="us", tz="UTC")
        return pd.DataFrame([
            (ip, time(v["first"]), time(v["last"]), v["requests"], v["course_clicks"], v["first"][-1], v["last"][-1],
             v["open"], withdrawn) for held, withdrawn in ((changed, False), (gone, True)) for v in held],
            columns=["ip", "visit_start", *VISIT])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [{"first": json.loads(r.first), "last": json.loads(r.last), "requests": int(r.requests),
                "course_clicks": int(r.course_clicks), "open": True, "arrived": r.arrived.timestamp()}
               for frame in rows for r in frame.itertuples()]
        arrived = max(v.pop("arrived") for v in new)
        kept, timer = self.state.get() if self.state.exists() else ("[]", None)
        before = json.loads(kept)
        after = merge_visits(before + new)
        if timer is not None:
            self.handle.deleteTimer(timer)
        timer = int(arrived * 1000) + self.quiet_ms
        self.handle.registerTimer(timer)
        self.state.update((json.dumps(after), timer))
        starts = {v["first"][0] for v in after}
        yield self._rows(key[0], [v for v in after if v not in before], [v for v in before if v["first"][0] not in starts])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        visits = json.loads(self.state.get()[0])
        closed = [{**v, "open": False} for v in visits if v["open"]]
        self.state.update((json.dumps([{**v, "open": False} for v in visits]), None))
        yield self._rows(key[0], closed, [])

    def close(self) -> None:
        pass


def start_live_visits(records: DataFrame, out_folder: str, checkpoint: str, quiet_seconds: int = GAP_SECONDS,
                      trigger: str | None = "available_now"):
    """Start the job on a stream of access-log records; each record counts once, however often it comes."""
    keep = [*RECORD_COORDINATES, "ip", "log_ts", "course_id", "url"]
    requests = access.clean_rows(access.parse_records(records), keep).dropDuplicates(RECORD_COORDINATES)
    narrow = requests.select("ip", F.unix_micros("log_ts").alias("micros"), *RECORD_COORDINATES, "url",
                             (F.col("course_id") != 0).alias("is_click"))
    summed = narrow.mapInPandas(_summaries, SUMMARY_SCHEMA).withColumn("arrived", F.current_timestamp())
    changes = summed.withWatermark("arrived", "0 seconds").groupBy("ip").transformWithStateInPandas(
        VisitKeeper(quiet_seconds), VISIT_SCHEMA, "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_folder}/changes", batch_id)

    with keyed_state_in_rocksdb(records.sparkSession):
        return start(changes.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def read_visits(spark: SparkSession, out_folder: str) -> DataFrame:
    """Every visit as it stands now, with whether it is still ``open``."""
    changes = read_written(spark, f"{out_folder}/changes", f"{VISIT_SCHEMA}, batch_id BIGINT")
    return latest_per_key(changes, ["ip", "visit_start"], "batch_id", VISIT).where("NOT withdrawn").drop("withdrawn")
