"""A Merkle manifest of a dataset: which rows are still what they were when it was written.

Every row is a leaf, every group of rows (a source) a tree, and the trees'
roots are the leaves of one more tree, whose root stands for the whole dataset.
A node is the hash of up to ``FANOUT`` children in order.  Built levels are
stored as node rows; each names its parent and its place among the children
there, so a recursive query climbs from the leaves to the root: at each step it
appends the siblings to the proof and folds the row's present hash with them.

Leaves of one lowest node share every sibling above it and climb as one row,
so the text that moves per leaf is a sixteenth of its proof.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.shared import stored

FANOUT = 16
DIGEST_CHARS = 64
# Names of the trees: that of rows without a group, those of the groups in order, and the one above them.
NO_GROUP, GROUP, TOP = "0", "1", "2"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT tree, run, folded, CAST('' AS STRING) AS above, subroot, digest AS root,
           up_tree, up_level, up_place, slot
    FROM {{start}}
    UNION ALL
    SELECT c.tree, c.run,
           transform(c.folded, h -> sha2(concat(left(n.children, {DIGEST_CHARS} * c.slot), h,
                                                substr(n.children, {DIGEST_CHARS} * c.slot + {DIGEST_CHARS} + 1)), 256)),
           concat(c.above, left(n.children, {DIGEST_CHARS} * c.slot),
                  substr(n.children, {DIGEST_CHARS} * c.slot + {DIGEST_CHARS} + 1)),
           coalesce(c.subroot, n.subroot), n.digest,
           n.up_tree, n.up_level, n.up_place, n.slot
    FROM climb c JOIN {{nodes}} n ON n.tree = c.up_tree AND n.level = c.up_level AND n.place = c.up_place
)
SELECT tree, run, folded, above, subroot, root FROM climb WHERE up_tree IS NULL
"""


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values: '-' for null, else the length in bytes, ':' and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) in its tree and ``size``, the tree's rows.

    Rows are dealt into ranges of (tree, order).  Each range is numbered on its
    own and starts after the ranges before it, so a tree that holds most rows is
    spread over many tasks.
    """
    ranged = stored(rows.repartitionByRange("tree", *[F.col(c).asc_nulls_first() for c in order])
                    .withColumn("range_no", F.spark_partition_id()), "manifest_ranges")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range_no").agg(F.count("*").alias("n")).select(
        "tree", "range_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(tree).alias("size"))
    inside = Window.partitionBy("tree", "range_no").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (ranged.withColumn("inside", F.row_number().over(inside)).join(starts, ["tree", "range_no"])
            .withColumn("place", F.col("start") + F.col("inside") - 1).drop("range_no", "inside", "start"))


def _above(places: DataFrame, digest: str, *kept: str) -> DataFrame:
    """Gather up to ``FANOUT`` consecutive places of a tree in one node."""
    child = F.struct("place", digest, *kept)
    return (places.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("run"))
            .agg(F.sort_array(F.collect_list(child)).alias("members"))
            .withColumn("children", F.array_join(F.transform("members", lambda m: m[digest]), ""))
            # A tree of one leaf is that leaf.
            .withColumn("digest", F.when(F.col("size") == 1, F.col("children")).otherwise(F.sha2("children", 256)))
            .withColumn("size", F.ceil(F.col("size") / FANOUT)))


def _levels(lowest: DataFrame, most: int) -> DataFrame:
    """All nodes of trees whose lowest nodes are given; ``most`` is the largest tree's number of them."""
    columns = ["tree", "size", F.col("run").alias("place"), "digest", "children"]
    level = lowest.select(*columns, F.lit(1).alias("level"))
    nodes, number = level, 1
    while most > 1:
        number, most = number + 1, -(-most // FANOUT)
        level = stored(_above(level.where("size > 1"), "digest").select(*columns, F.lit(number).alias("level")),
                       "manifest_level")
        nodes = nodes.unionByName(level)
    return nodes


def _linked(nodes: DataFrame) -> DataFrame:
    """Name each node's parent in its own tree; the last node of a tree has none."""
    last = F.col("size") == 1
    return nodes.select(
        "tree", "level", "place", "digest", "children", last.alias("last"),
        F.when(~last, F.col("tree")).alias("up_tree"), F.when(~last, F.col("level") + 1).alias("up_level"),
        F.when(~last, F.floor(F.col("place") / FANOUT)).alias("up_place"),
        F.when(~last, F.pmod("place", F.lit(FANOUT))).cast("int").alias("slot"))


def _most(lowest: DataFrame) -> int:
    return lowest.agg(F.max("size")).first()[0] or 0


@contextmanager
def _unlimited_recursion(spark):
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The stored manifest of ``rows``: its lowest nodes with their leaves, and all nodes.

    ``rows`` has ``leaf``, the hash each row had when the manifest was made, and
    ``present``, the hash it has now.  Leaves stand in ascending ``order`` (null
    first, ties by hash), groups in ascending bytes, null first.  Rows repeated
    with one id are leaves of their own.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit(GROUP), F.col(group)), F.lit(NO_GROUP)).alias("tree"),
                         F.col(order).alias("id"), "leaf", "present")
    runs = stored(_above(_placed(stored(leaves, "manifest_leaves"), ["id", "leaf", "present"]), "leaf", "id", "present"),
                  "manifest_runs")
    trees = _linked(_levels(runs, _most(runs)))
    roots = _placed(trees.where("last").select(F.lit(TOP).alias("tree"), F.col("tree").alias("of_tree"), "digest"),
                    ["of_tree"])
    roots = stored(roots, "manifest_roots")
    several = F.col("size") > 1
    links = roots.select(
        F.col("of_tree").alias("tree"), F.when(several, F.lit(TOP)).alias("top_tree"),
        F.when(several, F.lit(1)).alias("top_level"), F.when(several, F.floor(F.col("place") / FANOUT)).alias("top_place"),
        F.when(several, F.pmod("place", F.lit(FANOUT))).cast("int").alias("top_slot"))
    joined = (trees.where("last").join(links, "tree")
              .select("tree", "level", "place", "digest", "children", F.col("digest").alias("subroot"),
                      F.col("top_tree").alias("up_tree"), F.col("top_level").alias("up_level"),
                      F.col("top_place").alias("up_place"), F.col("top_slot").alias("slot")))
    no_root = F.lit(None).cast("string").alias("subroot")
    inner = trees.where("not last").select(*[no_root if c == "subroot" else c for c in joined.columns])
    lowest = _above(roots.where("size > 1"), "digest")
    top = _linked(_levels(stored(lowest, "manifest_top"), _most(lowest))).select(
        *[no_root if c == "subroot" else c for c in joined.columns])
    return runs, stored(inner.unionByName(joined).unionByName(top), "manifest_nodes")


def verify_rows(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from every leaf to the root with the row's present hash.

    Returns per row ``id``, ``leaf``, ``subroot`` (root of its group), ``root``,
    ``proof`` (all siblings' hashes from the leaf upwards, left to right),
    ``folded_root`` and ``verified``: whether the present hash leads to the root.
    An empty manifest gives an empty result.
    """
    spark = runs.sparkSession
    hashes = F.transform("members", lambda m: m["leaf"])
    own = lambda i: F.concat(F.array_join(F.slice(hashes, F.lit(1), i), ""),
                             F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), ""))
    around = lambda m, i: F.sha2(F.concat(F.array_join(F.slice(hashes, F.lit(1), i), ""), m["present"],
                                          F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), "")), 256)
    # A leaf that is its whole tree has not been hashed again.
    single = (F.size("members") == 1) & (F.col("members")[0]["leaf"] == F.col("digest"))
    start = (runs.select("tree", "run", "members").join(
                nodes.where("level = 1").withColumnRenamed("place", "run"), ["tree", "run"])
             .withColumn("folded", F.when(single, F.transform("members", lambda m: m["present"]))
                         .otherwise(F.transform("members", around))))
    with _unlimited_recursion(spark):
        climbed = stored(spark.sql(CLIMB, start=start, nodes=nodes), "manifest_climb")
    each = runs.join(climbed, ["tree", "run"]).select(
        "subroot", "root", F.inline(F.transform("members", lambda m, i: F.struct(
            m["id"].alias("id"), m["leaf"].alias("leaf"), F.concat(own(i), F.col("above")).alias("proof"),
            F.get("folded", i).alias("folded_root")))))
    return each.select("id", "leaf", "subroot", "root", "proof", "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
