"""Column functions against fixed cases and exhaustive or generated inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from streamtally.functions import (
    course_id_of,
    decode_utf8,
    referer_host,
    second_field,
    strip_control,
    tokens,
)
from streamtally.functions.timeparts import arrival_batch_no, utc_day, utc_floor
from streamtally.operators.access import parse_lines
from tests import models


def strings(alphabet, max_len):
    for n in range(max_len + 1):
        for chars in itertools.product(alphabet, repeat=n):
            yield "".join(chars)


def apply(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


@pytest.mark.parametrize("line, expected", [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("A\ta it's", ["A\ta", "it's"]),
    ("x y 　z", ["x y", "　z"]),
    (None, None),
])
def test_tokens_cases(spark, line, expected):
    assert apply(spark, [line], tokens) == [expected]


def test_tokens_match_model_on_all_short_strings(spark):
    values = list(strings(["a", " ", "\n"], 5))
    got = apply(spark, values, tokens)
    assert got == [models.tokens(v) for v in values]


@pytest.mark.parametrize("referer, host", [
    ("https://www.sogou.com/web?query=Spark SQL实战", "www.sogou.com"),
    ("-", ""),
    ("http://a.com", ""),
    ("http://a.com/", ""),
    ("http://a.com?q=1", ""),
    ("http://a.com/?q=1", "a.com"),
    ("http://A.com:8080/x", "A.com:8080"),
    ("a/b/c", "b"),
    ("https://a.b/s?q=x y", "a.b"),
])
def test_referer_host_cases(spark, referer, host):
    assert apply(spark, [referer], referer_host) == [host]


def test_referer_host_matches_model_on_all_short_strings(spark):
    values = list(strings(["a", "/"], 9))
    assert apply(spark, values, referer_host) == [models.referer_host(v) for v in values]


@pytest.mark.parametrize("url, course", [
    ("/class/130.html", 130), ("/class/130.html?x=1", 130), ("/class/12.html/x", 12),
    ("/class/007.html", 7), ("/classic/7.html", 7), ("/class/-5.html", -5),
    ("/class/0.html", 0), ("/learn/821", 0), ("/course/list", 0),
    ("/class/130", None), ("/class/", None), ("/class/abc.html", None),
    ("/class/130.html?v=1.2", None), ("/class/2147483648.html", None),
    ("/class/-2147483648.html", -2147483648), ("/class/+3.html", 3), ("/class/ 3.html", None),
])
def test_course_id_cases(spark, url, course):
    assert apply(spark, [url], course_id_of) == [course]


def test_course_id_matches_model_on_generated_urls(spark):
    pieces = ["/class", "/classic", "/", "1", "0", "-", ".", "html", "x", "+", "?v=1.2"]
    rng = random.Random(7)
    values = sorted({"".join(rng.choice(pieces) for _ in range(rng.randint(0, 7)))
                     for _ in range(3000)})
    assert apply(spark, values, course_id_of) == [models.course_id(v) for v in values]


def test_decode_replaces_invalid_bytes(spark):
    values = [bytearray(b"a\xffb"), bytearray(b"\xe2\x82"), bytearray(b"\xf0\x9f\x98\x80"),
              bytearray(b"\xed\xa0\x80x"), bytearray(b"")]
    got = apply(spark, values, decode_utf8, "b binary")
    assert got == [bytes(v).decode("utf-8", "replace") for v in values]


def test_strip_control_characters(spark):
    values = ["\t a b\r\n", "\x0ba\x0b", " a ", "", "  ", "a\nb"]
    assert apply(spark, values, strip_control) == [models.control_stripped(v) for v in values]


# Made-up records: names keep case, accents, quotes and outer spaces; trailing empty fields don't count.
@pytest.mark.parametrize("line, name", [
    ("20260305,Zoé O'Hara,vip,7", "Zoé O'Hara"), ("20260305,  Max ,", "  Max "), ("no comma at all", None),
    (",,,", None), ("20260305,,,late", ""), (",only a name", "only a name"), ("a,\"b,c\"", "\"b"),
    ("", None),
])
def test_second_field(spark, line, name):
    assert apply(spark, [line], lambda c: second_field(c, ",")) == [name]


def _parse_all(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")
    rows = parse_lines(df).orderBy("id").collect()
    out = []
    for r in rows:
        if r.reason is not None:
            out.append(("reject", r.reason))
        else:
            out.append(("clean", r.ip, r.log_time, r.course_id, r.status_code, r.referer))
    return out


def test_whole_line_cases(spark):
    # made-up access-log lines, several deliberately malformed
    good = "10.29.30.46\t2017-10-22 14:46:01\t\"GET /class/130.html HTTP/1.1\"\t404\thttps://www.sogou.com/web?query=Spark SQL实战"
    lines = [
        good,
        good + "\tMozilla/5.0",                                            # sixth field ignored
        "1.2.3.4\t2017-10-22 14:46:01\t\"GET /x HTTP/1.1\"\t200\t\tUA",    # empty referer, then UA
        "",                                                                # empty line
        "1.2.3.4\t2017-10-22 14:46:01\t\"GET /x HTTP/1.1\"\t200\t",        # empty referer last
        "1.2.3.4\t2017-10-22 14:46:01\t\"-\"\t200\t-",                     # request without URL
        "1.2.3.4\t2017-10-22 14:46:01\t\"GET /x HTTP/1.1\"\t 200\t-",      # padded status
        "1.2.3.4\t2017-02-30 14:46:01\t\"GET /learn/821 HTTP/1.1\"\t200\t-",  # impossible day
        "1.2.3.4\t2017-10-22T14:46:01\t\"GET /x HTTP/1.1\"\t200\t-",
        "1.2.3.4\t2017-10-22 14:46:01\t\"GET /class/ HTTP/1.1\"\t200\t-",
        "1.2.3.4\t2017-10-22 14:46:01\t\"GET /x HTTP/1.1\"\t-\t-",
        good + "\r",
    ]
    got = _parse_all(spark, lines)
    assert got == [models.parse_line(v) for v in lines]
    assert got[0] == ("clean", "10.29.30.46", "20171022144601", 130, 404,
                      "https://www.sogou.com/web?query=Spark SQL实战")
    assert [g[1] for g in got[3:11]] == ["fields", "fields", "request", "status", "time", "time",
                                         "course_id", "status"]


def test_lines_match_model_on_generated_lines(spark):
    # made-up lines assembled from valid and deliberately broken field values
    rng = random.Random(11)
    ips = ["10.0.0.1", "", "a b"]
    times = ["2026-03-02 10:00:00", "2026-02-30 10:00:00", "2026-3-2 1:0:0", "", "2026-03-02T10:00:00",
             "2026-04-31 23:59:59", "2026-12-31 23:59:59"]
    requests = ['"GET /class/12.html HTTP/1.1"', '"GET /class/ HTTP/1.1"', '"-"', '"GET "',
                '"GET  /class/1.html"', '"POST /classic/9.html?x=1 HTTP/2.0"', "", '"GET /class/12.html?v=1.2"',
                '"GET /class/01207.html"', '"HEAD /"']
    statuses = ["200", " 200", "-", "+404", "", "99999999999", "-1"]
    referers = ["-", "", "http://a.b/x", "\r", "https://A.b:80/s?q=x y"]
    lines = set()
    for _ in range(3000):
        fields = [rng.choice(ips), rng.choice(times), rng.choice(requests), rng.choice(statuses),
                  rng.choice(referers)]
        n = rng.choice([3, 4, 5, 5, 5, 6])
        extra = ["UA"] if n == 6 else []
        tail = "\t" * rng.choice([0, 0, 1, 2])
        lines.add("\t".join((fields + extra)[:n]) + tail)
    lines = sorted(lines)
    assert _parse_all(spark, lines) == [models.parse_line(v) for v in lines]


def test_time_keys_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:04.999",), ("2026-03-02 00:00:05",),
                                ("2026-03-01 23:59:59",)], "s string").select(
        F.to_timestamp(F.concat("s", F.lit("Z")), "yyyy-MM-dd HH:mm:ss[.SSS]X").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = df.select(arrival_batch_no(F.col("ts"), "2026-03-02 00:00:00").alias("b"),
                         utc_day(F.col("ts")).alias("d"),
                         F.unix_micros(utc_floor(F.col("ts"), 3600)).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.b for r in rows] == [0, 1, -1]
    assert [r.d for r in rows] == ["20260302", "20260302", "20260301"]
    assert rows[2].h == 1772409600_000000 - 3600_000000
