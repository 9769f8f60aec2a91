"""Exact duplicates found by inserting whole texts into compressed radix tries.

Each input partition first combines its own rows in tries, so a text copied a
million times is shuffled once per partition at most.  What remains is dealt
out by length and content hash and inserted again; the node a text ends at
keeps the smallest identifier and the number of rows.  Texts arrive sorted by
length and leading characters, and a subtree is released once its range is
over: Spark's external sort does the spilling, and only one subtree is held in
memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.shared import NO_ID, documents

# A partition's own tries are emitted and started anew beyond this many bytes of text.
LOCAL_TRIE_BYTES = 64 << 20
SUBTREE_CHARS = 4


class RadixTrie:
    """Compressed trie over byte strings; a terminal holds (smallest id, rows)."""

    def __init__(self):
        # A node is [edge bytes, children by first byte, terminal or None].
        self.root = [b"", {}, None]

    def add(self, text: bytes, owner: int, rows: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, (owner, rows)]
                return
            edge = child[0]
            if not text.startswith(edge, at):
                shared = _shared_length(edge, text, at)
                node[1][text[at]] = fork = [edge[:shared], {edge[shared]: child}, None]
                child[0] = edge[shared:]
                child = fork
                at += shared
            else:
                at += len(edge)
            node = child
        node[2] = (owner, rows) if node[2] is None else (min(owner, node[2][0]), rows + node[2][1])

    def terminals(self) -> Iterator[tuple[bytes, int, int]]:
        stack = [(self.root, b"")]
        while stack:
            (edge, children, terminal), path = stack.pop()
            path += edge
            if terminal is not None:
                yield path, *terminal
            stack.extend((child, path) for child in children.values())


def _shared_length(edge: bytes, text: bytes, at: int) -> int:
    low, high = 1, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[:middle] == text[at:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _emit(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
    texts, owners, rows, size = [], [], [], 0
    for text, owner, count in trie.terminals():
        texts.append(text)
        owners.append(owner)
        rows.append(count)
        size += len(text)
        if size > 8 << 20:
            yield _batch(texts, owners, rows)
            texts, owners, rows, size = [], [], [], 0
    if texts:
        yield _batch(texts, owners, rows)


def _batch(texts, owners, rows) -> pa.RecordBatch:
    return pa.record_batch({"text": pa.array(texts, pa.binary()), "owner": pa.array(owners, pa.int64()),
                            "rows": pa.array(rows, pa.int64())})


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries over whatever rows arrive, emitted whenever they reach the size limit."""
    trie, held = RadixTrie(), 0
    for batch in batches:
        for text, owner, rows in zip(*(c.to_pylist() for c in batch.columns)):
            trie.add(text, owner, rows)
            held += len(text)
        if held > LOCAL_TRIE_BYTES:
            yield from _emit(trie)
            trie, held = RadixTrie(), 0
    yield from _emit(trie)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries over sorted rows: one subtree at a time, released when the next begins."""
    trie, current = RadixTrie(), None
    for batch in batches:
        for text, owner, rows, subtree in zip(*(c.to_pylist() for c in batch.columns)):
            if subtree != current and current is not None:
                if len(trie.root[1]) + (trie.root[2] is not None):
                    yield from _emit(trie)
                trie = RadixTrie()
            current = subtree
            trie.add(text, owner, rows)
    yield from _emit(trie)


def text_owners(texts: DataFrame) -> DataFrame:
    """For each distinct ``text`` (binary): smallest ``owner`` and number of ``rows``.

    ``texts`` has the columns ``text`` (binary, not null) and ``owner`` (long,
    not null).
    """
    schema = "text binary, owner long, rows long"
    combined = texts.select("text", "owner", F.lit(1).cast("long").alias("rows")).mapInArrow(_combine, schema)
    size = F.octet_length("text")
    dealt = (combined.withColumn("size", size)
             .repartition(F.col("size"), F.xxhash64("text"))
             .withColumn("subtree", F.concat(F.lpad(F.hex("size"), 8, "0"), F.hex(F.substring("text", 1, SUBTREE_CHARS))))
             .sortWithinPartitions("subtree"))
    return dealt.select("text", "owner", "rows", "subtree").mapInArrow(_own, schema)


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its identifier, the one that stays, and the group's size.

    Texts are equal when they are identical after each run of ASCII white
    space has become one space; a null text counts as empty.  Of equal texts
    the smallest identifier stays; rows without an identifier come first and
    are marked with a null ``keep_id``.  Rows repeated with one identifier
    count separately and are all kept or all dropped.  An empty table gives an
    empty result; further columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = df.select(F.col(id_col).alias("doc_id"), text.cast("binary").alias("text"))
    groups = text_owners(rows.select("text", F.coalesce("doc_id", F.lit(NO_ID)).alias("owner")))
    # Only groups of several rows travel back to the rows; a text of its own is its own owner.
    several = groups.where("rows > 1").select(
        F.sha2("text", 256).alias("text_sha256"), F.nullif("owner", F.lit(NO_ID)).alias("owner"), "rows")
    named = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    joined = named.join(several, "text_sha256", "left")
    keep = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("owner"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("rows", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents are exact copies, and which copy stays."""
    return exact_duplicates(documents(spark, folder))
