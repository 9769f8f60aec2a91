"""WARC archives of web pages and a globally ordered index of their captures.

Spark's text writer stores the records, so archives can lie in any file system
that Spark writes to: the header block of each record carries the byte length
of what follows, and the blank lines that end a record are the writer's line
separator.  Reading goes by those lengths, never by searching for separators.

Every archive gives one run of captures, sorted by URL key and time.  The index
is cut into ranges of the same order, and within a range the runs are merged by
a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import new_run_folder

END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Captures without a time of their own are stamped from here on, one second per page id.
FIRST_CAPTURE = "2026-01-01 00:00:00"
ARCHIVE_RECORDS = 2000

CAPTURE = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, position long")
CAPTURE_NAMES = [field.split()[0] for field in CAPTURE.split(", ")]


def payload_digests(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers name payloads."""

    @F.pandas_udf("string")
    def base32(hexes: pd.Series) -> pd.Series:
        return hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())

    return base32(F.sha1(payload))


def archive_records(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """One WARC record (string ``record``) per page.

    Of pages with the same payload of at least ``smallest_revisit`` bytes the
    largest id is stored; the others are revisit records that refer to it.
    """
    body = F.coalesce("html", F.lit(""))
    made = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        body.alias("body"), payload_digests(body.cast("binary")).alias("digest"))
    size = F.octet_length("body")
    holders = (made.where(size >= smallest_revisit).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = made.join(holders, "digest", "left")
    revisit = F.col("holder").isNotNull() & (size >= smallest_revisit) & (F.col("page_id") < F.col("holder"))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "body"))
    seconds = F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.coalesce("page_id", F.lit(0)))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), number, F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Date: "), F.date_format(seconds, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("holder").cast("string"),
            F.lit(">\r\nPayload-Length: "), size.cast("string"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), "block")
    return known.withColumn("block", block).select(head.alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to compressed archives of at most ``ARCHIVE_RECORDS`` records."""
    (records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: host parts in reverse order, then the path, in lower case."""
    rest = url.split("://", 1)[-1].split("#", 1)[0].lower()
    host, slash, path = rest.partition("/")
    host = host.removeprefix("www.")
    return ",".join(reversed(host.split(":")[0].split("."))) + ")" + (slash or "/") + path


def parse_archive(data: bytes, archive: str = "") -> list[tuple]:
    """The captures of one archive, in the order of :data:`CAPTURE`, sorted by URL key and time."""
    found, at = [], 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
                      if ": " in line)
        length = int(fields["Content-Length"])
        payload = data[head_end:head_end + length].partition(b"\r\n\r\n")[2]
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of a record at {at} in {archive} does not match its digest")
        number = fields["WARC-Record-ID"][len("<urn:page:"):-1]
        found.append((url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], int(number) if number else None,
                      int(fields["Payload-Length"]) if revisit else len(payload), digest, fields["WARC-Type"],
                      int(fields["WARC-Refers-To"][len("<urn:page:"):-1]) if revisit else None, archive, at))
        at = head_end + length + len(END_OF_RECORD)
    return sorted(found, key=capture_order)


def capture_order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each output costs one comparison per level.

    Inner nodes hold the run that lost there; the overall winner is replaced by
    its run's next capture, which plays against the losers on its way up.
    """
    size = max(1, 1 << (len(runs) - 1).bit_length()) if runs else 0
    if not size:
        return
    runs = [iter(run) for run in runs] + [iter(())] * (size - len(runs))
    heads = [next(run, None) for run in runs]

    def key(run: int) -> tuple:
        head = heads[run]
        return (1,) if head is None else (0, *capture_order(head), run)

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if key(left) <= key(right) else (right, left)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = list(zip(*rows)) or [[]] * len(CAPTURE_NAMES)
    return pa.record_batch({name: pa.array(column, kinds[field.split()[1]]) for name, column, field in
                            zip(CAPTURE_NAMES, columns, CAPTURE.split(", "))})


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in a folder; each archive's are sorted."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                yield _captures(parse_archive(gzip.decompress(content), path.rsplit("/", 1)[-1]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(parse, CAPTURE)


def capture_index(captures: DataFrame) -> DataFrame:
    """Captures in global order of URL key and time.

    Ranges are cut by URL key, time and page, so a URL captured very often is
    spread over several ranges.  A range holds its part of every run.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in CAPTURE_NAMES)):
                runs.setdefault(row[7], []).append(row)
        merged, rows = merge_runs(list(runs.values())), []
        for row in merged:
            rows.append(row)
            if len(rows) == 10_000:
                yield _captures(rows)
                rows = []
        yield _captures(rows)

    ranged = (captures.repartitionByRange("url_key", "captured", "page_id")
              .sortWithinPartitions("archive", "url_key", "captured", "page_id"))
    return ranged.mapInArrow(merge, CAPTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all stored pages, read the archives back and index their captures.

    A null page counts as empty and a null address as an empty one; a page
    without an id is a response of its own.  An empty table gives an empty
    index; other columns are ignored.
    """
    archives = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(archive_records(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")), archives)
    return capture_index(read_captures(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured", "archive", "position")
