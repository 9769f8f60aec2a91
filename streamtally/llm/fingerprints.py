"""Document fingerprints by a randomised embedding of edit distance.

All texts are read by the same random walk: at step ``j`` the walk writes the
character under its pointer, and a random bit that depends on ``j`` and on that
character alone decides whether the pointer moves on.  Walks over texts that
differ by a few edits fall into step again soon after each edit, so edit
distance becomes Hamming distance between the written strings (Chakraborty,
Goldenberg, Koucky).  In long texts the walk starts anew at anchors that the
characters themselves choose, which bounds its length and what one edit can
disturb.  The fingerprint samples the written string at fixed
steps, equally many in each range [2^k, 2^(k+1)), so short and very long texts
are both covered to their end.

Fingerprints that agree in a band of samples become candidates, and the
estimated likeness of whole fingerprints verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.components import components
from streamtally.llm.filters import split_by_keys
from streamtally.llm.shared import (
    NO_ID,
    documents,
    order_bounds,
    partitions_of,
    range_of,
    slices_of,
    stored,
    stored_alone,
    stored_in_turns,
)

SAMPLES = 32  # in each range of steps
OCTAVES = 40
WINDOW = 4  # characters under the pointer that a sample reads
PERIOD = 1 << 12  # steps after which the shared random bits repeat
CLASSES = 1 << 6  # characters are hashed into so many classes
LIKE = 0.8
BAND_SAMPLES = 8
BAND_STEP = 48  # a band starts at every so many samples; like fingerprints agree in most places
BLOCK_MEMBERS = 2048
ANCHOR_BITS = 10  # a walk starts anew after about 2^10 characters
LONGEST_WALK = 1 << 12
PAD_STEPS = 256
# Characters of all texts that one lock-step walk holds in memory.
WALK_CHARS = 1 << 22
# Neighbours are compared in so many turns, each of which moves its share of the texts.
TURNS = 4


def _random(shape, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 32, shape, np.uint64)


def _stay_lengths() -> np.ndarray:
    """Steps from ``j`` on that the walk spends on a character of each class, one at least."""
    moves = (_random((CLASSES, PERIOD), 1) & np.uint64(1)).astype(bool)
    moves[:, ::64] = True  # no character holds the pointer for more than 64 steps
    lengths = np.empty((CLASSES, PERIOD), np.int32)
    following = np.zeros(CLASSES, np.int32)
    for lap in range(2):
        for step in range(PERIOD - 1, -1, -1):
            following = np.where(moves[:, step], 1, following + 1)
            lengths[:, step] = following
    return lengths.ravel()


def _sampled_steps() -> np.ndarray:
    steps = [np.arange(min(2 ** k, SAMPLES)) + 2 ** k if 2 ** k <= SAMPLES
             else 2 ** k + np.sort(_random(SAMPLES, 100 + k) * np.uint64(2 ** k) >> np.uint64(32)).astype(np.int64)
             for k in range(OCTAVES)]
    return np.concatenate([np.zeros(1, np.int64), *steps])


STAY = _stay_lengths()
STEPS = _sampled_steps()
# How much of the written string each sample stands for.
WEIGHTS = np.concatenate([[1.0], *(np.full(min(2 ** k, SAMPLES), 2 ** k / min(2 ** k, SAMPLES))
                                   for k in range(OCTAVES))])


def fingerprints(texts: list[str]) -> list[bytes]:
    """One byte for each sampled step that a text's walk reaches; empty for an empty text."""
    out: list[bytes] = []
    sizes = np.cumsum([0, *map(len, texts)])
    for start, end in slices_of(sizes, WALK_CHARS):
        out += _embed(texts[start:end], sizes[start:end + 1] - sizes[start])
    return out


def _embed(texts: list[str], ends: np.ndarray) -> list[bytes]:
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(code):
        return [b""] * len(texts)
    # A new walk begins at each text and at anchors chosen by the characters before them.
    mark = code[:-3] * np.uint32(0x9E3779B1) + code[1:-2] * np.uint32(0x85EBCA6B)
    mark += code[2:-1] * np.uint32(0xC2B2AE35) + code[3:] * np.uint32(0x27D4EB2F)
    mark ^= mark >> np.uint32(15)
    mark *= np.uint32(0x2C1B3C6D)
    anchors = np.flatnonzero(mark >> np.uint32(32 - ANCHOR_BITS) == 0)
    own = np.searchsorted(ends, anchors, side="right") == np.searchsorted(ends, anchors + 4, side="right")
    starts = np.unique(np.concatenate([ends[:-1], anchors[own] + 4]))
    starts = starts[starts < len(code)]
    # Where no anchor comes for long, as in one repeated word, walks also end.
    spans = np.diff(np.append(starts, len(code)))
    extra = np.maximum(spans - 1, 0) // LONGEST_WALK
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    starts = np.sort(np.concatenate([starts, np.repeat(starts, extra) + within * LONGEST_WALK]))
    entered, lengths = _walk((code * np.uint32(2654435761) >> np.uint32(26)).astype(np.uint8), starts)
    # Each walk's string is padded, so an edit moves what follows it only rarely.
    padded = -(-lengths // PAD_STEPS) * PAD_STEPS
    before = np.cumsum(padded) - padded
    spans = np.diff(np.append(starts, len(code)))
    first = np.searchsorted(starts, ends[:-1])
    under, counts = [], np.zeros(len(texts), np.int64)
    for i, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if begin < end:
            walks = slice(first[i], first[i + 1] if i + 1 < len(first) else len(starts))
            shift = before[walks] - before[first[i]]
            steps = STEPS[:np.searchsorted(STEPS, shift[-1] + lengths[walks.stop - 1])]
            written = entered[begin:end]
            if len(shift) > 1:
                written = written + np.repeat(shift, spans[walks]).astype(np.int32)
            under.append(np.searchsorted(written, steps.astype(np.int32), side="right") - 1 + begin)
            counts[i] = len(steps)
    symbols = _symbols(code, np.concatenate(under), np.repeat(ends[1:], counts))
    cuts = np.cumsum(np.concatenate([[0], counts])).tolist()
    return [symbols[x:y] for x, y in zip(cuts, cuts[1:])]


def _walk(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All walks in lock-step, longest first: the step at which each character is entered
    and the length of each written string."""
    sizes = np.diff(np.append(starts, len(classes)))
    order = np.argsort(-sizes, kind="stable")
    sizes, at_start = sizes[order], starts[order]
    entered = np.empty(len(classes), np.int32)
    step = np.zeros(len(sizes), np.int32)
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    lap, period = np.int32(PERIOD - 1), np.int32(PERIOD)
    for at, k in enumerate(active.tolist()):
        now, place = step[:k], at_start[:k] + at
        entered[place] = now
        now += STAY[classes[place] * period + (now & lap)]
    lengths = np.empty(len(sizes), np.int64)
    lengths[order] = step
    return entered, lengths


def _symbols(code: np.ndarray, under: np.ndarray, ends: np.ndarray) -> bytes:
    """A byte for each sampled step, from the characters that begin under the pointer."""
    value = np.zeros(len(under), np.uint64)
    for offset in range(WINDOW):
        inside = under + offset < ends
        read = code[np.where(inside, under + offset, 0)].astype(np.uint64) + np.uint64(1)
        value = (value + np.where(inside, read, np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return (value >> np.uint64(56)).astype(np.uint8).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """Estimated share (0 to 1) of the written strings on which two walks agree."""
    if not left or not right:
        return float(left == right)
    shorter, longer = sorted((len(left), len(right)))
    same = np.frombuffer(left, np.uint8, shorter) == np.frombuffer(right, np.uint8, shorter)
    agreed = float(WEIGHTS[:shorter][same].sum() / WEIGHTS[:longer].sum())
    chance = 1 / 256
    return 1.0 if left == right else max(0.0, (agreed - chance) / (1 - chance))


def fingerprint_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (hexadecimal string) of each whole text; null counts as empty."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([f.hex() for f in fingerprints([t or "" for t in texts.to_pylist()])], pa.string())

    return df.withColumn("fingerprint", made(text_col))


def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype=float)


def _joining_links(like: float):
    """A function that gives links enough to join all members of a block that are alike."""
    reached = np.concatenate([[0.0], np.cumsum(WEIGHTS)])
    least = like * (1 - 1 / 256) + 1 / 256  # the share of agreement at which likeness is ``like``

    def links(block: pa.Table) -> pa.Table:
        prints = block["print"].to_pylist()
        order = np.argsort([len(x) for x in prints], kind="stable")
        sizes = np.array([len(x) for x in prints])[order]
        node, part, side = (block[name].to_numpy()[order] for name in ("node", "part", "side"))
        part = part.copy()
        across = block["block"][0].as_py() != block["other"][0].as_py()
        table = np.zeros((len(order), sizes[-1]), np.uint8)
        for row, at in enumerate(order):
            table[row, :sizes[row]] = np.frombuffer(prints[at], np.uint8)
        found = []
        for i, size in enumerate(sizes):  # all that follow are at least as long
            rest = slice(i + 1, np.searchsorted(reached[sizes], reached[size] / least, side="right"))
            fits = part[rest] != part[i]
            if across:
                fits &= side[rest] != side[i]
            others = np.flatnonzero(fits) + i + 1
            agreed, stop = np.full(len(others), reached[size]), size
            while stop and len(others):  # the last samples weigh most and rule out most
                start = max(0, stop - 64)
                agreed -= (table[others, start:stop] != table[i, start:stop]) @ WEIGHTS[start:stop]
                able = agreed >= least * reached[sizes[others]]
                others, agreed, stop = others[able], agreed[able], start
            for j, same in zip(others, agreed):
                if part[j] != part[i]:
                    share = same / reached[sizes[j]]
                    found.append((node[i], node[j], (share - 1 / 256) / (1 - 1 / 256)))
                    part[part == part[j]] = part[i]
        a, b, alike = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "likeness": pa.array(alike, pa.float64())})

    return links


def _node_links(prints: DataFrame, like: float) -> DataFrame:
    """Links ``(a, b, likeness)`` that join all of ``prints`` (``node``, ``print``) that share a band and are alike.

    Each member of a band's bucket first meets the bucket's first member.  Those
    still in different groups are compared with each other, in blocks.
    """
    bands = prints.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("print") - 1) / BAND_STEP).cast("int")),
        lambda band: F.xxhash64(band, F.substring("print", band * BAND_STEP + 1, F.lit(BAND_SAMPLES))))).alias("bucket"))
    # Texts that are alike share many buckets; of buckets with the same members one is enough.
    heads = stored(bands.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("n > 1").groupBy("first", "n", "members").agg(F.min("bucket").alias("bucket"))
        .select("bucket", "first", "n"), "band_heads")
    lists = stored(bands.join(heads, "bucket"), "band_lists")

    pairs = lists.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    alike = F.pandas_udf(_alike, "double")
    stars = stored(pairs.join(prints.select(F.col("node").alias("a"), F.col("print").alias("left")), "a")
                   .join(prints.select(F.col("node").alias("b"), F.col("print").alias("right")), "b")
                   .select("a", "b", alike("left", "right").alias("likeness")).where(F.col("likeness") >= like), "links")

    grouped = stored(lists.join(components(stars), "node", "left")
                     .select("bucket", "n", "node", F.coalesce("component", "node").alias("part")), "band_groups")
    apart = stored(grouped.groupBy("bucket").agg(F.min("part").alias("least"), F.max("part").alias("most"))
                   .where("least <> most").select("bucket"), "bands_apart")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = (grouped.join(apart, "bucket").withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("meets", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("bucket", F.least("side", "meets").alias("block"), F.greatest("side", "meets").alias("other"),
                     "side", "node", "part"))
    rest = (dealt.join(prints, "node").groupBy("bucket", "block", "other")
            .applyInArrow(_joining_links(like), "a long, b long, likeness double"))
    return stored(stars.unionByName(rest), "links")


def _nodes(prints: DataFrame) -> DataFrame:
    """One row for each fingerprint: ``node``, ``print``, the smallest ``id`` and the number of rows."""
    return stored(prints.where(F.length("fingerprint") > 0).groupBy("fingerprint")
                  .agg(F.min("id").alias("id"), F.count("*").alias("n"))
                  .select(F.xxhash64("fingerprint").alias("node"), F.unhex("fingerprint").alias("print"), "id", "n"),
                  "fingerprints")


def near_links(prints: DataFrame, id_col: str = "doc_id", like: float = LIKE) -> DataFrame:
    """Links ``(a, b, likeness)`` between ids whose fingerprints share a band and are alike.

    Equal fingerprints take part once, under their smallest id.  Not every pair
    is listed, but all ids that such pairs connect are connected by the links.
    Rows without an id are left out.
    """
    nodes = _nodes(prints.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "fingerprint"))
    links = _node_links(nodes.select("node", "print"), like)
    named = (links.join(nodes.select(F.col("node").alias("a"), F.col("id").alias("left")), "a")
             .join(nodes.select(F.col("node").alias("b"), F.col("id").alias("right")), "b").where("left <> right"))
    return named.groupBy(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).agg(
        F.max("likeness").alias("likeness"))


def with_near_group(prints: DataFrame, like: float = LIKE) -> DataFrame:
    """Add ``near_id``: the smallest ``doc_id`` that links of fingerprints reach from a row.

    ``prints`` is read several times, so it should be a stored table.  Rows
    without an id take part but never name a group; empty texts link with nothing.
    """
    def near_groups() -> DataFrame:
        nodes = _nodes(prints.select(F.col("doc_id").alias("id"), "fingerprint"))
        parts = nodes.join(components(_node_links(nodes.select("node", "print"), like)), "node", "left").select(
            "node", "id", "n", F.coalesce("component", "node").alias("part"))
        names = parts.groupBy("part").agg(F.min("id").alias("near_id"), F.sum("n").alias("n")).where("n > 1").drop("n")
        return parts.select("node", "part").join(names, "part").select("node", "near_id")

    groups = stored_alone(prints.sparkSession, "near_groups", near_groups)
    node = F.when(F.length("fingerprint") > 0, F.xxhash64("fingerprint"))
    # Most fingerprints are like no other, and only the rest is moved to where its group is known.
    grouped, alone = split_by_keys(prints.withColumn("node", node), "node", groups)
    named = grouped.join(groups, "node", "left").unionByName(
        alone.withColumn("near_id", F.lit(None).cast(groups.schema["near_id"].dataType)))
    return named.drop("node").withColumn("near_id", F.coalesce("near_id", "doc_id"))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of the next text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and id; the last row of a range only follows the one before."""
    import hashlib

    held = None  # the row that waits for its successor: (id, text, fingerprint, range)
    for batch in batches:
        ids, texts, ranges, guests = (batch[c].to_pylist() for c in ("doc_id", "text", "range_no", "guest"))
        # Texts are embedded before and after the edit in one lock-step walk.
        base = [*([held[1]] if held else []), *texts]
        owners = [*([held[3]] if held else []), *ranges]
        edits = [edited_text(a, b) if p == q else "" for a, b, p, q in zip(base, base[1:], owners, owners[1:])]
        made = fingerprints([*texts, *edits])
        prints, changed = [*([held[2]] if held else []), *made[:len(texts)]], made[len(texts):]
        names = [*([held[0]] if held else []), *ids]
        spare = [*([False] if held else []), *guests]
        # A guest row stands for the first row of the next range and gives no result here.
        rows = [(names[i], len(base[i]), hashlib.sha256(edits[i].encode("utf-8", "surrogatepass")).hexdigest(),
                 prints[i].hex(), changed[i].hex(), likeness(prints[i], changed[i]), likeness(prints[i], prints[i + 1]))
                for i in range(len(edits)) if owners[i] == owners[i + 1] and not spare[i]]
        held = (names[-1], base[-1], prints[-1], owners[-1]) if not spare[-1] else None
        if spare[-1]:
            held = None
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.record_batch({n: pa.array(c, k) for (n, k), c in zip(_RESULT, columns)})


_RESULT = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
           ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
           ("near_edited", pa.float64()), ("near_next", pa.float64())]


def compare_neighbours(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, and how alike they are.

    The edited form takes its last half from the start of the text with the
    next larger id (after the last: the first).  Null texts count as empty; a
    missing id sorts first; rows with one id follow each other by text.  An
    empty table gives an empty result; other columns are ignored.

    The table is cut into even ranges of ids and sorted within them.  The
    first row of each range also travels to the range before as a guest.
    """
    bounds = _id_bounds(df, id_col)
    return _compared(df, id_col, text_col, bounds, 0, len(bounds))


def stored_comparison(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored result of :func:`compare_neighbours`, made in turns of some ranges each."""
    bounds = _id_bounds(df, id_col)
    cuts = sorted({len(bounds) * turn // TURNS for turn in range(TURNS + 1)})
    parts = (_compared(df, id_col, text_col, bounds, low, high) for low, high in zip(cuts, cuts[1:] or cuts))
    return stored_in_turns(parts, df.sparkSession, "compared")


def _id_order(id_col: str) -> Column:
    return F.coalesce(F.col(id_col), F.lit(NO_ID))


def _id_bounds(df: DataFrame, id_col: str) -> list[int]:
    return order_bounds(df, _id_order(id_col), 2 * partitions_of(df.sparkSession))


def _compared(df: DataFrame, id_col: str, text_col: str, bounds: list[int], low: int, high: int) -> DataFrame:
    """The comparison for the rows of the ranges from ``low`` up to ``high``, which is left out."""
    order = _id_order(id_col)
    last = max(0, len(bounds) - 1)
    if high - low < len(bounds):  # the rows of these ranges, and those that open the next one
        until = order <= bounds[high] if high < len(bounds) else F.lit(True)
        df = df.where((order >= bounds[low]) & until | (order == bounds[high % len(bounds)]))
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     order.alias("order_id"), range_of(order, bounds).alias("own"))
    before = F.when(F.col("own") == 0, last).otherwise(F.col("own") - 1)
    opens = F.col("order_id") == F.get(F.array(*[F.lit(b).cast("long") for b in bounds or [0]]), F.col("own"))
    own = F.struct(F.col("own").alias("range_no"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range_no"), F.lit(True).alias("guest"))
    places = F.filter(F.when(opens, F.array(own, guest)).otherwise(F.array(own)),
                      lambda place: place["range_no"].between(low, high - 1))
    placed = rows.select("doc_id", "text", "order_id", F.explode(places).alias("to"))
    sorted_rows = (placed.select("doc_id", "text", "order_id", "to.*")
                   .repartition(F.col("range_no")).sortWithinPartitions("range_no", "guest", "order_id", "text"))
    return sorted_rows.select("doc_id", "text", "range_no", "guest").mapInArrow(
        _compare, ", ".join(f"{n} {'string' if k == pa.string() else 'double' if k == pa.float64() else 'long'}"
                            for n, k in _RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with an edit and with the next document, and groups of like ones."""
    return with_near_group(stored_comparison(documents(spark, folder)))
