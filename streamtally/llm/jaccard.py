"""Near-duplicate texts by an exact, size-aware join of their word shingle sets.

Texts link when the Jaccard similarity of their five-word shingle sets is 0.8
or more.  Small and large sets are joined in different ways (the heavy-light
method of Deng, Tao and Li):

* Small sets emit a key for each subset that a linked set can share with them;
  sets that meet under a key of the right size link without further check.
* Large sets are found through inverted lists of shingles.  Two sets of that
  similarity share several of the first quarter of their shingles in any fixed
  order, so only those are listed, the rarest first.

The size at which one way takes over is chosen by the cost of both on the sizes
at hand.  Equal sets are joined before anything else.  Lists are then searched
in turns.  At first each member meets only the list's first set.  Where members
are still in different groups, short sketches of the sets then tell which of them
can link at all: first each member's nearest partner is tried, then all that are
left.  Candidates are verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.components import components
from streamtally.llm.filters import may_hold, node_filter
from streamtally.llm.hashing import mixed, shingle_hashes
from streamtally.llm.shared import dealt_by, documents, in_buckets, slices_of, stored, stored_alone, string_bytes

WORDS = 5
PERCENT = 80
# Small sets of up to 4, 9 or 14 shingles differ from a linked set by 0, 1 or 2 of their own.
BOUNDARIES = (4, 9, 14)
LIST_COST = 20
# So many shingles are known as common and come last in the order; results do not depend on them.
COMMON_SHINGLES = 1 << 17
BATCH_BYTES = 1 << 20
LEAST_MATCHES, SIZE_PER_MATCH = 6, 25
STAR_MATCHES = 3
# Sets of up to so many shingles have short sketches, as these already tell most of them apart.
SKETCH_BITS, SHORT_BITS, SHORT_SIZE = 2048, 512, 800
BLOCK_MEMBERS = 2048
FOLLOWERS = 1000


def distinct_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, ends = string_bytes(column)
    for start, end in slices_of(ends, BATCH_BYTES):
        hashes, rows = shingle_hashes(data[ends[start]:ends[end]], ends[start:end + 1] - ends[start], WORDS)
        cuts = np.searchsorted(rows, np.arange(end - start + 1)).tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield np.unique(hashes[a:b])


def node_of(shingles: np.ndarray) -> int:
    """One number for equal sets; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].astype(np.int64))


def least_matches(size):
    """How many listed shingles two linked sets share, by the size of the smaller one."""
    return LEAST_MATCHES + size // SIZE_PER_MATCH


def listed(size: int) -> int:
    """How many of its first shingles a set lists, so that linked sets share ``least_matches``."""
    return size - -(-PERCENT * size // 100) + least_matches(size)


def subset_keys(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Keys and sizes of all subsets that a linked set can share with this one."""
    parts = mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))
    gone = [list(c) for missing in range(len(shingles) // 5 + 1)
            for c in combinations(range(len(shingles)), missing)]
    sizes = [len(shingles) - len(c) for c in gone]
    removed = np.array([parts[c].sum(dtype=np.uint64) for c in gone], np.uint64)
    keys = mixed(parts.sum(dtype=np.uint64, keepdims=True) - removed + np.array(sizes, np.uint64))
    return keys.astype(np.int64).tolist(), sizes


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size of a small set, by the keys each way would emit.

    ``sizes`` counts the sets of each size up to a little over the largest
    boundary.  An entry of a list costs more than a subset's key, as lists
    also give false candidates.
    """
    def subsets(n: int) -> int:
        return sum(len(list(combinations(range(n), k))) for k in range(n // 5 + 1))

    def cost(bound: int) -> int:
        return sum(count * ((subsets(n) if n <= bound else 0)
                            + (LIST_COST * listed(n) if 5 * n >= 4 * (bound + 1) else 0))
                   for n, count in sizes.items())

    return min(BOUNDARIES[1:], key=cost)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (0, id, node, size) for each text and (1, shingle, 0, texts) for shingles repeated nearby."""
    held: list[np.ndarray] = []

    def common() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        often = counts > 2
        return _scanned(1, pa.array(values[often].astype(np.int64)), np.zeros(often.sum(), np.int64), counts[often])

    seen: set[int] = set()
    for batch in batches:
        nodes, sizes = [], []
        for shingles in distinct_sets(batch["text"]):
            nodes.append(node_of(shingles))
            sizes.append(len(shingles))
            if nodes[-1] not in seen:  # equal sets are joined anyway and make nothing common
                seen.add(nodes[-1])
                held.append(shingles)
        yield _scanned(0, batch["doc_id"], np.array(nodes, np.int64), np.array(sizes, np.int64))
        if sum(map(len, held)) > 1 << 21:
            yield common()
            seen.clear()
    yield common()


def _scanned(kind: int, value: pa.Array, node: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"kind": pa.array(np.full(len(size), kind, np.int32)), "value": value,
                            "node": pa.array(node), "size": pa.array(size.astype(np.int64))})


class KeyMaker:
    """Turns texts into the keys under which linked sets meet."""

    def __init__(self, boundary: int, common: np.ndarray):
        self.boundary = boundary
        order = np.argsort(common)
        self.common, self.rank = common[order], order.astype(np.uint64)

    def first(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` shingles in the order of all texts: by hash, common ones last."""
        place = shingles >> np.uint64(1)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            known = self.common[at] == shingles
            place[known] = np.uint64(1 << 63) + self.rank[at[known]]
        return shingles[np.argpartition(place, count - 1)[:count]] if count < len(shingles) else shingles

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, sizes, shared = [], [], [], []
            for shingles in distinct_sets(batch["text"]):
                node, size = node_of(shingles), len(shingles)
                if not size or node in seen:
                    continue
                seen.add(node)
                if size <= self.boundary:
                    made, parts = subset_keys(shingles)
                    keys.append(np.array(made, np.int64))
                    shared.append(np.array(parts, np.int32))
                    nodes.append(np.full(len(made), node))
                    sizes.append(np.full(len(made), size, np.int32))
                if 5 * size >= 4 * (self.boundary + 1):
                    made = self.first(shingles, listed(size)).astype(np.int64)
                    keys.append(made)
                    shared.append(np.zeros(len(made), np.int32))
                    nodes.append(np.full(len(made), node))
                    sizes.append(np.full(len(made), size, np.int32))
            if keys:
                yield pa.record_batch({"key": np.concatenate(keys), "node": np.concatenate(nodes).astype(np.int64),
                                       "size": np.concatenate(sizes), "shared": np.concatenate(shared)})


def _texts_in(words: np.ndarray):
    """A function that keeps texts whose node the filter lets through, once a task, with node and sketch."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            first, nodes, bits = [], [], []
            for i, shingles in enumerate(distinct_sets(batch["text"])):
                node = node_of(shingles)
                if node and node not in seen and may_hold(words, node):
                    seen.add(node)
                    first.append(i)
                    nodes.append(node)
                    bits.append(sketch(shingles))
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "bits": pa.array(bits, pa.binary()),
                                   "text": batch["text"].take(pa.array(first, pa.int64()))})

    return texts


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(distinct_sets(batch["left"]), distinct_sets(batch["right"])):
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that link, by their whole texts.

    ``texts`` lies in buckets by node, so it is read in place and not shuffled.  The
    text of ``b`` goes to where ``a`` is; that of ``a`` is sent once for up to
    ``FOLLOWERS`` partners, so a text with many of them fills several tasks.
    """
    counted = pairs.groupBy("a").agg(F.ceil(F.count("*") / FOLLOWERS).alias("slots"))
    dealt = pairs.join(counted, "a").select("a", "b", F.pmod(F.xxhash64("b"), "slots").alias("slot"))
    left = dealt.select("a", "slot").distinct().join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
    right = dealt.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    return right.join(left, ["a", "slot"]).select("a", "b", "left", "right").mapInArrow(_linked, "a long, b long")


def _similar_sizes(left: Column, right: Column) -> Column:
    return (100 * left >= PERCENT * right) & (100 * right >= PERCENT * left)


def sketch(shingles: np.ndarray) -> bytes:
    """Bits that are set where an odd number of shingles fall.

    Two sets differ in at least as many shingles as their sketches do in bits.
    The parts of a long sketch, combined by exclusive or, are the set's short one.
    """
    width = SHORT_BITS if len(shingles) <= SHORT_SIZE else SKETCH_BITS
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def sketch_rows(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The short sketch of each set, the long ones, and each set's place among these (-1 for none)."""
    has_long = np.array([8 * len(bits) == SKETCH_BITS for bits in sketches], bool)
    long = np.frombuffer(b"".join(bits for bits in sketches if 8 * len(bits) == SKETCH_BITS), np.uint64)
    long = long.reshape(-1, SKETCH_BITS // 64)
    short = np.empty((len(sketches), SHORT_BITS // 64), np.uint64)
    short[~has_long] = np.frombuffer(b"".join(bits for bits in sketches if 8 * len(bits) == SHORT_BITS),
                                     np.uint64).reshape(-1, SHORT_BITS // 64)
    short[has_long] = np.bitwise_xor.reduce(long.reshape(-1, SKETCH_BITS // SHORT_BITS, SHORT_BITS // 64), axis=1)
    return short, long, np.where(has_long, np.cumsum(has_long) - 1, -1)


def room_to_differ(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """In how many more shingles pairs of sets may differ and still link; negative if they can't link.

    ``left`` and ``right`` hold a pair's sketches, ``sizes`` the sum of its set sizes.
    """
    return (100 - PERCENT) * sizes // (100 + PERCENT) - np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def _compared(run: pa.Table, ends: np.ndarray, nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs within the blocks of ``run``; ``ends`` has the end of each row's block."""
    node, size, part, side = (run[name].to_numpy() for name in ("node", "size", "part", "side"))
    across = run["block"].to_numpy() != run["other"].to_numpy()
    short, long, place = sketch_rows(run["bits"].to_pylist())
    best, most = np.zeros(len(node), np.int64), np.full(len(node), -1)
    left, step = np.arange(len(node)), 1
    while len(left := left[left + step < ends[left]]):  # each row with the one ``step`` places on
        right = left + step
        fits = ((part[left] != part[right]) & ~(across[left] & (side[left] == side[right]))
                & (100 * np.minimum(size[left], size[right]) >= PERCENT * np.maximum(size[left], size[right])))
        a, b = left[fits], right[fits]
        room = room_to_differ(short[a], short[b], size[a] + size[b])
        both = (room >= 0) & (place[a] >= 0) & (place[b] >= 0)
        room[both] = room_to_differ(long[place[a[both]]], long[place[b[both]]], size[a[both]] + size[b[both]])
        a, b, room = a[room >= 0], b[room >= 0], room[room >= 0]
        if nearest:
            for one, two in ((a, b), (b, a)):
                better = room > most[one]
                best[one[better]], most[one[better]] = node[two[better]], room[better]
        elif len(a):
            yield _pairs(np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), room)
        step += 1
    if nearest:
        yield _pairs(node[most >= 0], best[most >= 0], most[most >= 0])


def _pairs(a: np.ndarray, b: np.ndarray, room: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a, "b": b, "room": room})


def _partners(nearest: bool):
    """A function that compares the members of each block of a list, which come in order.

    It gives pairs ``(a, b)`` of sets of different groups that can link, and their
    ``room``: for each set its nearest partner, or all pairs.
    """
    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of a block that may go on in the next batch
        for batch in batches:
            held.append(batch)
            run = pa.Table.from_batches(held)
            names = [run[name].to_numpy() for name in ("key", "block", "other")]
            cuts = np.flatnonzero(np.any([value[1:] != value[:-1] for value in names], axis=0)) + 1
            if len(cuts):
                done = int(cuts[-1])
                yield from _compared(run.slice(0, done), cuts[np.searchsorted(cuts, np.arange(done), "right")], nearest)
                held = run.slice(done).to_batches()
        if held:
            run = pa.Table.from_batches(held)
            yield from _compared(run, np.full(len(run), len(run)), nearest)

    return partners


def _candidates(apart: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that meet in a list and whose sketches allow a link.

    Long lists are cut into blocks, and every two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (apart.withColumn("blocks", blocks).withColumn("side", side)
             .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("side", "meets").alias("block"), F.greatest("side", "meets").alias("other"),
                     "side", "node", "size", "part"))
    found = (dealt.join(sketches, "node").repartition("key", "block", "other")
             .sortWithinPartitions("key", "block", "other")
             .mapInArrow(_partners(nearest), "a long, b long, room long"))
    if nearest:
        return found.groupBy("a").agg(F.max_by("b", F.struct("room", "b")).alias("b"))
    return found.select("a", "b").distinct()


def _likely(met: DataFrame) -> DataFrame:
    """Up to two candidates ``(a, b)`` a set: its best match and the smallest number of those it met."""
    return (met.where(_similar_sizes(F.col("size"), F.col("first.size")))
            .groupBy(F.col("first.node").alias("a"), F.col("node").alias("b")).count()
            .where(F.col("count") >= STAR_MATCHES)
            .groupBy("b").agg(F.array_distinct(F.array(
                F.max_by("a", F.struct("count", "a")), F.min("a"))).alias("firsts"))
            .select(F.explode("firsts").alias("a"), "b"))


def _fewest_lists() -> Column:
    """In how many lists a set of ``size`` shingles is at least together with any linked set."""
    return LEAST_MATCHES + F.floor(F.ceil(PERCENT * F.col("size") / 100) / SIZE_PER_MATCH)


def _in_enough_lists(lists: DataFrame) -> DataFrame:
    """The ``node`` of each set that is in as many lists as it shares with any linked set."""
    return lists.groupBy("node", "size").count().where(F.col("count") >= _fewest_lists()).select("node")


def _still_apart(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose members lie in different groups, their length and the group (``part``) of each member."""
    one_list = Window.partitionBy("key")
    grouped = lists.join(components(links), "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("part"))
    apart = stored(grouped.withColumn("least", F.min("part").over(one_list))
                   .withColumn("most", F.max("part").over(one_list)).where("least <> most")
                   .drop("least", "most"), "lists_apart")
    return stored(apart.join(_in_enough_lists(apart), "node", "left_semi")
                  .withColumn("members", F.count("*").over(one_list)).where("members > 1"), "lists_to_search")


def _all_links(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of sets that link, enough to join each group."""
    # One shuffle by key serves the removal of repeated sets and the search for keys that sets share.
    by_key = Window.partitionBy("key", "shared")
    met = (keys.repartition("key").dropDuplicates(["key", "shared", "node"])
           .withColumn("first", F.min(F.struct("size", "node")).over(by_key))
           .withColumn("n", F.count("*").over(by_key)).where("n > 1"))
    # One shuffle by set then serves all that is asked of a set's lists.
    in_lists = F.count(F.when(F.col("shared") == 0, 1)).over(Window.partitionBy("node"))
    met = in_buckets(dealt_by(met.drop("n"), "node").withColumn("lists", in_lists)
                     .where((F.col("shared") > 0) | (F.col("lists") >= _fewest_lists())).drop("lists"),
                     "shared_keys", "node")

    small = met.where("shared > 0 AND node <> first.node").where(
        100 * F.col("shared") >= PERCENT * (F.col("size") + F.col("first.size") - F.col("shared")))
    small_links = small.select(F.col("first.node").alias("a"), F.col("node").alias("b"))

    lists = met.where("shared = 0")
    likely_texts = rows.mapInArrow(_texts_in(node_filter(lists.select("node").distinct())),
                                   "node long, bits binary, text string")
    texts = in_buckets(dealt_by(likely_texts, "node").dropDuplicates(["node"]), "candidate_texts", "node")
    stars = stored(_likely(lists.where("node <> first.node")), "first_candidates")
    links = stored(small_links.unionByName(verified(stars, texts)).distinct(), "links")
    sketches = texts.select("node", "bits")
    for nearest in (True, False):
        apart = _still_apart(lists, links)
        found = verified(stored(_candidates(apart, sketches, nearest), "candidates"), texts)
        links = stored(links.unionByName(found), "links")
    return links


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Words are runs of bytes that are not ASCII white space, A-Z in lower case;
    a text of fewer than five words is one shingle.  ``component_id`` is the
    smallest id reachable over links.  Texts without words (null, empty) link
    with nothing.  Repeated rows each give a row; rows without an id take part
    in links but never name a component.  Other columns are ignored.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = stored(rows.mapInArrow(_scan, "kind int, value long, node long, size long"), "shingle_sets")
    sets = scanned.where("kind = 0").select(F.col("value").alias("doc_id"), "node", "size")

    common = (scanned.where("kind = 1").groupBy("value").agg(F.sum("size").alias("texts"))
              .orderBy("texts", "value", ascending=[False, True]).limit(COMMON_SHINGLES).orderBy("texts", "value")
              .select("value").toArrow()["value"].to_numpy().astype(np.uint64))
    sizes = {r["size"]: r["count"] for r in sets.where(
        F.col("size").between(1, 2 * BOUNDARIES[-1])).groupBy("size").count().collect()}
    keys = rows.mapInArrow(KeyMaker(choose_boundary(sizes), common), "key long, node long, size int, shared int")

    links = stored_alone(spark, "links", lambda: _all_links(rows, keys))
    found = components(links)

    named = sets.join(found, "node", "left").withColumn("part", F.coalesce("component", "node"))
    groups = (named.where("size > 0").groupBy("part").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
              .where("n > 1").select("part", "least"))
    return named.join(groups, "part", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce(
            F.when(F.col("size") > 0, F.col("least")), F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole stored table."""
    return similar_groups(documents(spark, folder))
