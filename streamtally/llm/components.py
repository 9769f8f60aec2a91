"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shared import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a").select(F.col("b").alias("node"), "least")
    own = least.select(F.col("a").alias("node"), "least")
    return (linked.unionByName(own).where("node <> least")
            .select(F.col("least").alias("a"), F.col("node").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all linked nodes.

    ``edges`` has two columns ``a`` and ``b`` of one comparable type, not null.
    Each round replaces every neighbourhood by a star around its smallest
    member, which at least halves distances in practice; the table is stored
    after each round, so neither the plan nor what a lost executor costs grows.
    """
    now = stored(edges.select("a", "b").where("a <> b"), "components")
    while True:
        new = stored(_stars(now), "components")
        # Done when every node has exactly one, smaller, neighbour that is no one's follower.
        settled = new.groupBy("b").agg(F.count("*").alias("n")).where("n > 1").isEmpty() and \
            new.join(new.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
        if settled:
            break
        now = new
    return (new.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(new.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
