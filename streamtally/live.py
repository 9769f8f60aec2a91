"""Start one live job and keep it running.

    python -m streamtally.live landing_folder_word_count --folder /landing --every "5 seconds" --out /data/words
    python -m streamtally.live clickstream_stats --topics weblog,weblog_backfill --servers broker:9092 --out /data/stats

A job reads a folder in which files land, or topics.  Results and the
checkpoint lie under ``--out``: the same command resumes a stopped job where it
ended.  ``--until-done`` works off what is there and stops.
"""

from __future__ import annotations

import argparse
import signal
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import decode_utf8
from streamtally.sources.tables import stream_landed
from streamtally.sources.topics import read_topics
from streamtally.streaming import blacklist, clickstream, shipping, visits, wordcount
from streamtally.streaming.runner import BATCH_INTERVAL


@dataclass(frozen=True)
class Source:
    """Where a job's records come from: a landing folder, or topics and their servers."""

    folder: str | None = None
    topics: str | None = None
    servers: str | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """Topic records, live or from Parquet files that land."""
        if self.folder:
            return stream_landed(spark, self.folder, "access_records")
        return read_topics(spark, self.servers, self.topics)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Text lines, of messages or of text files that land."""
        if self.folder:
            return shipping.landed_text_files(spark, self.folder)
        return self.records(spark).select(decode_utf8(F.col("value")).alias("value"))


def count_landed_words(spark, source, out, trigger):
    """Counts of the words of each batch's lines."""
    return wordcount.start_batch_word_counts(source.lines(spark), out, f"{out}/checkpoint", batch_col=None, trigger=trigger)


def count_words_so_far(spark, source, out, trigger):
    """Totals of all words since the job first started."""
    return wordcount.start_running_word_totals(source.lines(spark), out, f"{out}/checkpoint", trigger=trigger)


def click_statistics(spark, source, out, trigger):
    """Click totals per day and course, and per day, referring host and course."""
    return clickstream.start_clickstream_stats(source.records(spark), out, f"{out}/checkpoint", trigger=trigger)


def audit_offsets(spark, source, out, trigger):
    """Offset ranges received of each topic partition."""
    return shipping.start_offset_audit(source.records(spark), out, f"{out}/checkpoint", trigger=trigger)


def follow_visits(spark, source, out, trigger):
    """Visits as they go on, closed once their visitor is quiet."""
    return visits.start_live_visits(source.records(spark), out, f"{out}/checkpoint", trigger=trigger)


def filter_names(spark, source, out, trigger):
    """Name records without those on the blocklist beside the results, which may grow meanwhile."""
    return blacklist.start_live_filter(source.lines(spark), f"{out}/blocklist", out, f"{out}/checkpoint", trigger=trigger)


JOBS: dict[str, Callable[[SparkSession, Source, str, str], StreamingQuery]] = {
    "landing_folder_word_count": count_landed_words,
    "running_word_totals": count_words_so_far,
    "clickstream_stats": click_statistics,
    "received_offset_ranges": audit_offsets,
    "live_visits": follow_visits,
    "live_blocklist_filter": filter_names,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamtally.live", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--folder", help="folder in which files land")
    where.add_argument("--topics", help="comma-separated topics; needs --servers")
    parser.add_argument("--servers", help="host:port list of the topics' brokers")
    parser.add_argument("--out", required=True, help="folder of results and checkpoint")
    parser.add_argument("--every", default=BATCH_INTERVAL, help="trigger interval")
    parser.add_argument("--until-done", action="store_true", help="stop once all that is there is handled")
    args = parser.parse_args(argv)
    if args.topics and not args.servers:
        parser.error("--topics needs --servers")
    from streamtally.session import build_session
    spark = build_session(f"streamtally-{args.job}")
    query = JOBS[args.job](spark, Source(args.folder, args.topics, args.servers), args.out.rstrip("/"),
                           "available_now" if args.until_done else args.every)
    asked: list[int] = []
    before = {s: signal.signal(s, lambda number, _: asked.append(number)) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        while not query.awaitTermination(1):
            if asked and not query.status["isTriggerActive"]:  # let a running batch finish
                query.stop()
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)
    return 0


if __name__ == "__main__":
    sys.exit(main())
