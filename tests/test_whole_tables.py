"""Jobs without a SQL statement, checked row by row against the Python rule models.

The stored tables are read with pyarrow and run through :mod:`tests.models`
one record at a time, then compared with the Spark jobs' full results.
"""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from streamtally.plans import batch, streams
from tests import models
from tests.conftest import data_root

ORIGIN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TOPICS = {"weblog", "weblog_backfill"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _records(folder):
    seen = {}
    for r in _rows(folder, "access_records"):
        if r["topic"] in TOPICS:
            seen[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = r
    return seen


def test_parse_and_rejects_cover_every_record(spark, folder):
    clean, rejects = set(), set()
    for key, r in _records(folder).items():
        line = r["value"].decode("utf-8", "replace")
        parsed = models.parse_line(line)
        if parsed[0] == "clean":
            clean.add((*key, *parsed[1:]))
        else:
            rejects.add((*key, line, parsed[1]))
    got_clean = [tuple(x) for x in batch.parse_access_log(spark, folder).collect()]
    got_rejects = [tuple(x) for x in batch.access_log_rejects(spark, folder).collect()]
    assert len(got_clean) == len(set(got_clean)) and set(got_clean) == clean
    assert len(got_rejects) == len(set(got_rejects)) and set(got_rejects) == rejects


def test_subscribed_records_read_once_as_text(spark, folder):
    want = {(*k, r["broker_ts"], r["value"].decode("utf-8", "replace"))
            for k, r in _records(folder).items()}
    got = [tuple(x) for x in streams.subscribe_access_topics(spark, folder).collect()]
    got = [(t, p, o, b.replace(tzinfo=dt.timezone.utc) if b.tzinfo is None else b, line)
           for t, p, o, b, line in got]
    assert len(got) == len(want)
    assert {(t, p, o, b.astimezone(dt.timezone.utc), line) for t, p, o, b, line in got} == \
        {(t, p, o, b.astimezone(dt.timezone.utc), line) for t, p, o, b, line in want}


def _body_text(body):
    return models.control_stripped(body.decode("utf-8", "replace"))


def test_decoded_bodies(spark, folder):
    want = Counter((e["event_id"], _body_text(e["body"])) for e in _rows(folder, "agent_events"))
    got = Counter(tuple(x) for x in batch.decode_event_bodies(spark, folder).collect())
    assert got == want


def _batch_no(ts):
    return int((ts - ORIGIN).total_seconds() // 5)


@pytest.mark.parametrize("agent, job", [("push", streams.push_event_word_count),
                                        ("pull", streams.pull_event_word_count)])
def test_event_word_counts(spark, folder, agent, job):
    want = Counter()
    for e in _rows(folder, "agent_events"):
        if e["agent"] == agent:
            for tok in models.tokens(_body_text(e["body"])):
                want[(_batch_no(e["received_ts"]), tok)] += 1
    got = {(r.batch_no, r.word): r.word_count for r in job(spark, folder).collect()}
    assert got == dict(want)


def test_agent_access_course_clicks(spark, folder):
    once = {}
    for e in _rows(folder, "agent_events"):
        if e["headers"] is not None and e["headers"]["file"] is not None:
            once[e["event_id"]] = e
    want = Counter()
    for e in once.values():
        parsed = models.parse_line(_body_text(e["body"]))
        if parsed[0] == "clean" and parsed[3] != 0:
            want[(parsed[2][:8], parsed[3])] += 1
    got = {(r.day, r.course_id): r.click_count
           for r in batch.agent_access_course_clicks(spark, folder).collect()}
    assert got == dict(want)


def test_referral_search_terms(spark, folder):
    want = Counter()
    for r in _records(folder).values():
        parsed = models.parse_line(r["value"].decode("utf-8", "replace"))
        if parsed[0] != "clean" or parsed[3] == 0:
            continue
        if models.referer_host(parsed[5]) == "":
            continue
        term = models.search_term(parsed[5])
        if term:
            want[(parsed[2][:8], parsed[3], term)] += 1
    got = {(r.day, r.course_id, r.term): r.clicks
           for r in batch.referral_search_terms(spark, folder).collect()}
    assert got == dict(want)
    assert len(got) > 0


def test_search_term_cases(spark):
    from pyspark.sql import functions as F
    from streamtally.operators.clicks import search_term
    cases = ["https://a.b/s?q=spark%20sql&x=1", "https://a.b/s?p=a+b", "http://a.b/?q=100%",
             "http://a.b/s", "http://a.b/s?flag&q=1", "https://a.b/s?wd=%E4%B8%AD", "https://a.b/s?q="]
    df = spark.createDataFrame([(c,) for c in cases], "r string")
    got = [row[0] for row in df.select(search_term(F.col("r"))).collect()]
    assert got == [models.search_term(c) for c in cases]
    assert got[:3] == ["spark sql", "a b", "100%"]
