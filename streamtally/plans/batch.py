"""Batch jobs over the stored tables: one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from streamtally.operators import (
    access,
    audiences,
    blacklist,
    cells,
    clicks,
    counters,
    deliveries,
    events,
    visits,
    words,
)
from streamtally.session import cut_lineage, new_run_folder
from streamtally.sinks import cells as cell_sink
from streamtally.sinks.tables import overwrite_partitions
from streamtally.sources.tables import SCHEMAS, read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_records")


def _lines(spark: SparkSession, folder: str, channel: str | None = None) -> DataFrame:
    lines = read_table(spark, folder, "text_lines")
    return lines.where(lines.channel == channel) if channel else lines


# Access log ------------------------------------------------------------------

def parse_access_log(spark, folder):
    """Clean click rows (ip, compact log time, course, status, referer) per record."""
    return access.parsed_access_log(_records(spark, folder))


REJECTS_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT, line STRING, reason STRING"


def access_log_rejects(spark, folder):
    """Write records that fail parsing to a rejects table, with the decoded
    line and the first failed check; returns the table."""
    path = f"{new_run_folder(spark, 'access_log_rejects')}/rejects"
    access.access_log_rejects(_records(spark, folder)).write.parquet(path)
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def lost_shipped_lines(spark, folder):
    """Log lines that agents tailed but that never reached a topic."""
    return deliveries.lost_lines(read_table(spark, folder, "agent_events"), _records(spark, folder))


def course_clicks(spark, folder):
    """Clean rows that are course-page clicks, whatever their status."""
    return access.course_clicks(_records(spark, folder))


def search_referral_clicks(spark, folder):
    """Course clicks that came from another site, with the referring host."""
    return access.search_referral_clicks(_records(spark, folder))


def access_time_millis(spark, folder):
    """Log time of every clean record as epoch milliseconds (UTC)."""
    return access.access_time_millis(_records(spark, folder))


def daily_course_clicks(spark, folder):
    """Clicks per log day and course over the whole access log."""
    return clicks.daily_course_clicks(_records(spark, folder))


def daily_search_course_clicks(spark, folder):
    """Clicks per log day, referring host and course."""
    return clicks.daily_search_course_clicks(_records(spark, folder))


def course_click_deltas_per_batch(spark, folder):
    """Per 5-second broker-time batch, the clicks each day and course gained."""
    return clicks.course_click_deltas_per_batch(_records(spark, folder))


def course_totals_as_of_batch(spark, folder):
    """Each day-and-course counter after every batch that changed it."""
    return clicks.course_totals_as_of_batch(_records(spark, folder))


def search_course_totals_as_of_batch(spark, folder):
    """Each day, host and course referral counter after every batch that changed it."""
    return clicks.search_course_totals_as_of_batch(_records(spark, folder))


def late_click_accumulation(spark, folder):
    """Daily course clicks with the late arrivals and the largest delay."""
    return clicks.late_click_accumulation(_records(spark, folder))


def daily_unique_visitors_per_course(spark, folder):
    """Exact distinct visitor IPs and clicks per day and course."""
    return clicks.daily_unique_visitors(_records(spark, folder))


def approx_unique_visitors_per_course(spark, folder):
    """HyperLogLog estimate of distinct visitor IPs per day and course."""
    return clicks.approx_unique_visitors(_records(spark, folder))


def top_courses_per_day(spark, folder):
    """The ten most clicked courses of each day."""
    return clicks.top_courses_per_day(_records(spark, folder))


def top_ips_per_day(spark, folder):
    """The ten IPs with most valid requests each day."""
    return clicks.top_ips_per_day(_records(spark, folder))


def status_code_counts_per_day(spark, folder):
    """Requests per day and status, with the course-page share."""
    return clicks.status_code_counts_per_day(_records(spark, folder))


def referral_host_share_per_day(spark, folder):
    """Referral clicks per day and host and their share of the day's clicks."""
    return clicks.referral_host_share_per_day(_records(spark, folder))


def course_click_trend(spark, folder):
    """Each course's daily clicks against the previous calendar day."""
    return clicks.course_click_trend(_records(spark, folder))


def top_referral_hosts_per_day(spark, folder):
    """The ten referring hosts with most course clicks each day."""
    return clicks.top_referral_hosts_per_day(_records(spark, folder))


def referral_search_terms(spark, folder):
    """Referral clicks per day, course and search phrase of the referer."""
    return clicks.referral_search_terms(_records(spark, folder))


def visitor_sessions_per_day(spark, folder):
    """Visitor sessions (30-minute inactivity gap) started per day, their
    valid requests and the distinct visitors starting them."""
    requests = clicks.valid_requests(_records(spark, folder), "ip", "log_ts", "course_id")
    return visits.sessions_per_day(requests)


def visit_sources_per_day(spark, folder):
    """Visits per day and referring site, with all course clicks they led to."""
    return visits.visit_sources_per_day(_records(spark, folder))


def next_courses_clicked(spark, folder):
    """The ten courses that visitors of each course most often click next."""
    return visits.next_courses_clicked(_records(spark, folder))


def visitor_retention(spark, folder):
    """Visitors of each first day that came back some days later."""
    return visits.visitor_retention(_records(spark, folder))


def course_audience_overlap(spark, folder, first_day=None, last_day=None):
    """Store each day's visitors per course as sketches; pairs of courses that share visitors."""
    store = f"{new_run_folder(spark, 'visitor_sketches')}/sketches"
    overwrite_partitions(audiences.visitor_sketches(_records(spark, folder)), store, ["day"])
    sketches = spark.read.schema(audiences.SKETCH_SCHEMA).parquet(store)
    return audiences.audience_overlap(sketches, first_day, last_day)


def peak_request_rate_per_ip(spark, folder):
    """The most requests each IP sent within any 60 seconds, and when."""
    return visits.peak_request_rate_per_ip(_records(spark, folder))


def crawler_share_per_day(spark, folder):
    """Per day, the share of valid requests from IPs sending at least 1% of
    them, and course clicks recounted without those IPs."""
    return clicks.crawler_share_per_day(_records(spark, folder))


def page_requests_per_day(spark, folder):
    """Valid requests per day and URL."""
    return clicks.page_requests_per_day(_records(spark, folder))


def malformed_rate_per_hour(spark, folder):
    """Records, rejects and clean records per broker hour."""
    return clicks.malformed_rate_per_hour(_records(spark, folder))


def approx_arrival_delay_quantiles(spark, folder):
    """Approximate delay quantiles from log time to broker time per log day."""
    return clicks.arrival_delay_quantiles(_records(spark, folder))


# Text lines ------------------------------------------------------------------

def tokenize_lines(spark, folder):
    """Every token of every text line with its position."""
    return words.tokenize_lines(_lines(spark, folder), ["line_id"])


def word_count_per_batch(spark, folder):
    """Word counts per arrival batch over all channels."""
    return words.word_count_per_batch(_lines(spark, folder))


def word_totals(spark, folder):
    """Total occurrences of every word over all lines."""
    return words.word_totals(_lines(spark, folder))


def word_count_per_file(spark, folder):
    """Word counts of each landed file."""
    return words.word_count_per_file(_lines(spark, folder, "file"))


def file_keywords(spark, folder):
    """The ten words that best tell each landed file from the others."""
    return words.file_keywords(_lines(spark, folder, "file"))


def approx_heavy_hitter_words(spark, folder):
    """Most frequent words with approximate counts, from a bounded sketch."""
    return words.approx_heavy_hitters(_lines(spark, folder))


def approx_distinct_words_per_day(spark, folder):
    """Estimated vocabulary and exact token count per arrival day."""
    return words.approx_distinct_words_per_day(_lines(spark, folder))


# Blocklist -------------------------------------------------------------------

def blacklist_key_lines(spark, folder):
    """Name records keyed by their second field (NULL when malformed)."""
    keyed = blacklist.key_lines(read_table(spark, folder, "name_lines"))
    return keyed.select("line_id", "name", "value")


def blacklist_left_join(spark, folder):
    """Well-formed name records marked blocked (true) or not (NULL)."""
    keyed = blacklist.key_lines(read_table(spark, folder, "name_lines"))
    marked = blacklist.mark_blocked(keyed, read_table(spark, folder, "blocked_names"))
    return marked.select("line_id", "name", "value", "blocked")


def blocked_name_hits(spark, folder):
    """Records each blocked name had dropped, per micro-batch."""
    keyed = blacklist.key_lines(read_table(spark, folder, "name_lines"))
    marked = blacklist.mark_blocked(keyed, read_table(spark, folder, "blocked_names"))
    return blacklist.blocked_hits(marked)


# Counters and cells ------------------------------------------------------------

DELTAS_SCHEMA = SCHEMAS["counter_deltas"]


def counter_totals(spark, folder):
    """Store per-batch increments by stream and batch id, each batch once; totals of the store."""
    store = f"{new_run_folder(spark, 'counter_store')}/counter_deltas"
    store_increments(read_table(spark, folder, "counter_deltas"), store)
    return counters.counter_totals(spark.read.schema(DELTAS_SCHEMA).parquet(store))


def store_increments(deltas: DataFrame, store: str) -> None:
    """Add increments to the store under their stream, batch id and time of writing.

    Of a batch that is written again only the latest write counts on reading, so
    it replaces the earlier one without a folder of its own for every batch.
    """
    deltas.hint("rebalance", "stream_id").write.mode("append").partitionBy("stream_id").parquet(store)


CORRECTIONS_SCHEMA = "counter STRING, row_key STRING, stored_count BIGINT, log_count BIGINT, correction BIGINT"


def counter_repair_from_log(spark, folder):
    """Write how far stored counters are off a recount of the log; returns that table."""
    path = f"{new_run_folder(spark, 'counter_repair')}/corrections"
    recount = clicks.counter_clicks(_records(spark, folder))
    totals = counters.counter_totals(read_table(spark, folder, "counter_deltas"))
    counters.corrections(totals, recount).write.parquet(path)
    return spark.read.schema(CORRECTIONS_SCHEMA).parquet(path)


def counter_snapshot_compaction(spark, folder):
    """Fold each run's committed batches into a snapshot table; totals read from it.

    The snapshot (partitioned by run and the last batch it includes) is what
    readers scan instead of one small folder per batch; batches after a
    run's snapshot are added on read.
    """
    from streamtally.streaming import snapshots
    deltas = read_table(spark, folder, "counter_deltas")
    out = new_run_folder(spark, "counter_snapshots")
    snapshots.write_run_snapshots(counters.run_snapshots(deltas), out)
    return snapshots.totals_from(spark, out, deltas)


def counter_lookup(spark, folder):
    """Totals for a table of requested counter keys, 0 when unknown."""
    totals = counters.counter_totals(read_table(spark, folder, "counter_deltas"))
    return counters.counter_lookup(read_table(spark, folder, "counter_keys"), totals)


def counter_batches_committed(spark, folder):
    """Per streaming run: batches covered, last batch, rewrites, counted rows."""
    return counters.batches_committed(read_table(spark, folder, "counter_deltas"))


def cell_latest_values(spark, folder):
    """Upsert the puts in bulk into a cell table; current value of every cell."""
    store = f"{new_run_folder(spark, 'cell_store')}/cells"
    cell_sink.append_puts(read_table(spark, folder, "cell_puts"), store)
    return cells.latest_cells(spark.read.schema(SCHEMAS["cell_puts"]).parquet(store))


def cell_counter_values(spark, folder):
    """Click-count cells read as numbers, flagged when the text is not a count."""
    return cells.counter_cells(read_table(spark, folder, "cell_puts"))


def counts_as_served(spark, folder):
    """The count each lookup was shown at its time, next to the latest, to find outdated answers."""
    tables = {counter: table for table, counter in counters.COUNTER_OF_TABLE.items()}
    return cells.counts_as_served(read_table(spark, folder, "counter_keys"),
                                  read_table(spark, folder, "cell_puts"), tables)


def counter_merge_into_cells(spark, folder):
    """Stored counts plus streamed increments per counter key, upserted as cells.

    The merged totals are written as puts one version above the newest
    stored one, into a cell table under a new run folder; cells whose text
    is not a count go to a rejects table beside it.
    """
    puts = read_table(spark, folder, "cell_puts")
    out = new_run_folder(spark, "counter_merge")
    return merge_counters_into_cells(puts, read_table(spark, folder, "counter_deltas"),
                                     f"{out}/cells", f"{out}/rejects")


def merge_counters_into_cells(puts, deltas, store_path: str, rejects_path: str):
    """Merge counter totals onto stored counts; upsert them and list bad cells.

    Returns the merged rows (counter, row_key, base, added, click_count),
    checkpointed so the upsert and the caller read the same result without
    recomputing it.
    """
    stored = cells.counter_cells(puts)
    merged = cut_lineage(counters.merge_into_cells(stored, counters.counter_totals(deltas)))
    newest = puts.agg(F.max("version")).first()[0]
    version = (newest or 0) + 1
    table_of_counter = {c: t for t, c in counters.COUNTER_OF_TABLE.items()}
    cell_sink.append_puts(cell_sink.counter_puts(merged, table_of_counter, version), store_path)
    counters.invalid_cells(stored).write.mode("overwrite").parquet(rejects_path)
    return merged


# Agent envelopes -------------------------------------------------------------

def decode_event_bodies(spark, folder):
    """Event bodies as text, control characters stripped at both ends."""
    return events.decode_event_bodies(read_table(spark, folder, "agent_events"))


def agent_access_course_clicks(spark, folder):
    """Daily course clicks from access lines carried by agent envelopes."""
    return events.agent_access_course_clicks(read_table(spark, folder, "agent_events"))


def app_log_level_counts(spark, folder):
    """Application log events and largest value per day and level."""
    return events.app_log_level_counts(read_table(spark, folder, "agent_events"))
