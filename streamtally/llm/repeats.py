"""Remove passages that an earlier document already has, byte for byte.

Texts are parsed into phrases the way prefix-free parsing does it: a rolling
hash marks trigger strings, and a phrase reaches from one trigger to the next.
Triggers are the smallest hashes of their surroundings, so every 50-byte string
holds one, and equal strings hold the same.  Each trigger enters the dictionary
with the text around it, and sorting the dictionary by trigger and surroundings
brings equal passages of all documents together:

* surroundings that an earlier document has as a whole are removed as a whole;
* where surroundings of one trigger differ, as at the ends of a repeated
  passage, their 50-byte strings are compared one by one, unless the bytes next
  to the trigger already differ on both sides.

Only these last surroundings are read and shuffled as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.hashing import mixed, span_hashes
from streamtally.llm.shared import NO_ID, documents, slices_of, stored, string_bytes

LENGTH = 50
TRIGGER = 16
BATCH_BYTES = 1 << 20
REACH = LENGTH - TRIGGER  # how far a string that holds a trigger can begin before it
NEAR = REACH // 2  # a string that holds a trigger has so many more bytes before or after it
COMPARED = 1 << 17  # surroundings compared at once, unless one trigger has more


def triggers(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offset, row and hash of each trigger: the smallest hashes of all 50-byte strings."""
    count = len(data) - TRIGGER + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(count)
    hashes = span_hashes(data, starts, starts + TRIGGER)
    # Sliding minimum by doubling the width.
    span = REACH + 1
    least = hashes.copy()
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:len(least) - width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # A string begins at each offset whose 50 bytes lie in one row.
    sizes = np.diff(ends)
    left = np.repeat(ends[1:], sizes) - np.arange(len(data))
    begins = left[:len(least)] >= LENGTH
    chosen = np.zeros(count, bool)
    for offset in range(span):
        equal = hashes[offset:offset + len(least)] == least
        chosen[offset:offset + len(least)] |= equal & begins
    at = np.flatnonzero(chosen)
    return at, np.searchsorted(ends, at, side="right") - 1, hashes[at]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each trigger: its key, the hash of its surroundings, document and place.

    The key holds 40 bits for the trigger and 12 each for the trigger with the
    bytes just before and just after it.
    """
    for batch in batches:
        data, ends = string_bytes(batch["text"])
        ids, marks = batch["doc"].to_numpy(), batch["mark"].to_numpy()
        for a, b in slices_of(ends, BATCH_BYTES):
            part, cuts = data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
            at, row, hashes = triggers(part, cuts)
            first, last = np.maximum(at - REACH, cuts[row]), np.minimum(at + LENGTH, cuts[row + 1])
            around = mixed(span_hashes(part, first, last) + (at - first).astype(np.uint64))
            left = mixed(span_hashes(part, np.maximum(at - NEAR, cuts[row]), at + TRIGGER)) >> np.uint64(52)
            right = mixed(span_hashes(part, at, np.minimum(at + TRIGGER + NEAR, cuts[row + 1]))) >> np.uint64(52)
            key = (mixed(hashes) >> np.uint64(24) << np.uint64(24)) | (left << np.uint64(12)) | right
            yield pa.record_batch({
                "key": key.view(np.int64), "around": around.view(np.int64), "doc": ids[a:b][row],
                "place": (marks[a:b][row].astype(np.int64) << 32) | (at - cuts[row])})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the places where surroundings differ."""
    for batch in batches:
        data, ends = string_bytes(batch["text"])
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["places"]).to_numpy())
        places, keys = batch["places"].flatten().to_numpy(), batch["triggers"].flatten()
        for a in range(0, len(row), COMPARED):
            held, at = row[a:a + COMPARED], places[a:a + COMPARED]
            first = np.maximum(ends[held] + at - REACH, ends[held])
            sizes = np.minimum(ends[held] + at + LENGTH, ends[held + 1]) - first
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            around = data[np.repeat(first - cuts[:-1], sizes) + np.arange(cuts[-1])]
            taken = pa.array(held)
            yield pa.record_batch({
                "trigger": keys[a:a + COMPARED], "doc": batch["doc"].take(taken), "mark": batch["mark"].take(taken),
                "at": pa.array(at, pa.int32()),
                "bytes": pa.Array.from_buffers(pa.binary(), len(held), [
                    None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(around)])})


def _whole_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that ascend by trigger in tables of bounded size, those of one trigger together."""
    held, rows, most = [], 0, COMPARED
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < most:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table["trigger"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held, rows = table.slice(cut).to_batches(), table.num_rows - cut
        most = max(COMPARED, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each trigger, the bytes in 50-byte strings around it that a document with a smaller id also has."""
    for table in _whole_triggers(batches):
        docs, at = table["doc"].to_numpy(), table["at"].to_numpy().astype(np.int64)
        keys = table["trigger"].to_numpy().view(np.uint64)
        data, ends = string_bytes(table["bytes"])
        before = np.minimum(at, REACH)  # bytes that stand before the trigger
        by_doc = np.argsort(docs, kind="stable")
        # All these strings hold the trigger, so together they cover one unbroken run.
        least, most = np.full(len(at), LENGTH), np.full(len(at), -1)
        for back in range(REACH + 1):
            start = ends[:-1] + before - back
            rows = by_doc[((before >= back) & (start + LENGTH <= ends[1:]))[by_doc]]
            if not len(rows):
                continue
            value = mixed(span_hashes(data, start[rows], start[rows] + LENGTH) + keys[rows])
            # Rows ascend by document, so the first of equal strings is the earliest.
            _, first, group = np.unique(value, return_index=True, return_inverse=True)
            late = rows[docs[rows] > docs[rows[first]][group]]
            least[late] = np.minimum(least[late], back)
            most[late] = back
        found = np.flatnonzero(most >= 0)
        taken = pa.array(found)
        yield pa.record_batch({"doc": pa.array(docs[found]), "mark": table["mark"].combine_chunks().take(taken),
                               "start": pa.array((at - most)[found], pa.int32()),
                               "stop": pa.array((at - least)[found] + LENGTH, pa.int32())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that any of its spans covers."""
    for batch in batches:
        _, offsets = string_bytes(batch["text"])
        for a, b in slices_of(offsets, BATCH_BYTES):
            yield _without_spans(batch.slice(a, b - a))


def _without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, ends = string_bytes(batch["text"])
    counts = pc.fill_null(pc.list_value_length(batch["starts"]), 0).to_numpy()
    row = np.repeat(np.arange(batch.num_rows), counts)
    starts = np.maximum(ends[row] + batch["starts"].flatten().to_numpy(), ends[row])
    stops = np.minimum(ends[row] + batch["stops"].flatten().to_numpy(), ends[row + 1])
    # How many spans cover each byte: those begun less those ended.
    size = len(data) + 1
    covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size))[:-1] > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    begins[inner] = covered[inner]  # runs end with their text
    removed, runs = (np.concatenate([[0], np.cumsum(flags)])[ends] for flags in (covered, begins))
    kept_ends = ends - removed
    return pa.record_batch({
        "doc_id": batch["doc_id"], "n_bytes": pa.array(np.diff(ends), pa.int64()),
        "n_removed": pa.array(np.diff(removed), pa.int64()), "n_spans": pa.array(np.diff(runs), pa.int64()),
        "kept": pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer(kept_ends.astype(np.int32)), pa.py_buffer(data[~covered])])})


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) of every row.

    A byte goes when a 50-byte string that covers it also starts in a row with
    a smaller id, judged on the input.  Null texts count as empty; a missing id
    is smaller than all others; rows with the same id do not affect each other.
    Removal may cut inside a character, so ``kept`` is binary.  Other columns
    are ignored.
    """
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("doc"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("mark", F.hash("text"))
    parsed = rows.where(F.octet_length("text") >= LENGTH).select("doc", "mark", "text").mapInArrow(
        _parse, "key long, around long, doc long, place long")
    trigger = F.shiftright("key", 24)
    before, after = F.shiftright("key", 12), F.col("key").bitwiseAND(F.lit(0xFFF))
    same_trigger, same_around = Window.partitionBy("trigger"), Window.partitionBy("trigger", "around")
    alike = (parsed.repartition(trigger).withColumn("trigger", trigger)
             .withColumn("first_doc", F.min("doc").over(same_around))
             .withColumn("least", F.min("around").over(same_trigger)).withColumn("most", F.max("around").over(same_trigger))
             .where("first_doc < doc OR least <> most")
             .withColumn("whole", F.col("first_doc") < F.col("doc")).withColumn("open", F.expr("IF(whole, NULL, doc)")))
    # Different surroundings have a string in common only if they agree just before or just after the trigger.
    for side, near in (("before", before), ("after", after)):
        same_side = Window.partitionBy("trigger", side)
        alike = alike.withColumn(side, near).withColumn(f"meets_{side}", F.min("open").over(same_side) < F.max("open").over(same_side))
    entries = stored(
        alike.where("whole OR meets_before OR meets_after")
        .select("trigger", "doc", F.shiftright("place", 32).cast("int").alias("mark"),
                F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("at"), "whole"), "dictionary")

    differing = (entries.where("NOT whole").groupBy("doc", "mark")
                 .agg(F.collect_list(F.struct("at", "trigger")).alias("found"))
                 .select("doc", "mark", F.col("found.at").alias("places"), F.col("found.trigger").alias("triggers")))
    around = (rows.select("doc", "mark", "text").dropDuplicates(["doc", "mark"]).join(differing, ["doc", "mark"])
              .mapInArrow(_surroundings, "trigger long, doc long, mark int, at int, bytes binary"))
    ends = stored(around.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(
        _compare, "doc long, mark int, start int, stop int"), "ends")
    whole = entries.where("whole").select("doc", "mark", (F.col("at") - REACH).alias("start"),
                                          (F.col("at") + LENGTH).alias("stop"))
    spans = (whole.unionByName(ends).groupBy("doc", "mark")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
             .select("doc", "mark", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")))
    return (rows.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "starts", "stops")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without passages of earlier ones."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
