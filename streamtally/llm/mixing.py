"""Mix sources to target weights by weighted random sampling without replacement.

Every source has a word budget.  Whole passes over the source ("epochs") are
taken first; what is left of the budget is filled by documents in the order of
Efraimidis-Spirakis keys: an exponential random number divided by the
document's quality weight, so better documents tend to come first.

Keys are dealt into a fixed number of bins of equal probability.  Budgets are
compared with running totals of bins, and only the bin in which a source's
budget ends is sorted, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.shared import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BINS = 4096
# Quality weights by the label of a document; documents without a label count as 1.
QUALITY = {0: 0.5, 1: 2.0}


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Word budget of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Weights repeat over the sources in code
    point order, null last.  All words are shared out by weight; a budget
    stops at ``most_epochs`` times its source and the rest is shared out
    again.  Sources fill up in the order of limit per weight, so the common
    level of those that do not fill up follows from running totals.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = sizes.withColumn("weight", F.get(
        F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))).cast("double"))
    limits = named.withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = limits.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0)))
        / F.sum("weight").over(rest))
    # The first source that the level does not fill settles it for all that follow.
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                           F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return (levels.withColumn("settled", settled)
            .select("source", "source_size", F.least("limit", F.coalesce(
                F.col("settled") * F.col("weight"), F.col("limit"))).alias("target")))


def mix(rows: DataFrame, targets_by: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 0,
        most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``rows`` has ``doc_id``, ``source``, ``size`` (long) and ``quality``
    (positive; null counts as 1).  It is read several times, so it should be a
    stored table.  Random numbers depend on seed, id and size alone: reruns
    agree, and rows repeated as a whole are told apart by their position only.
    Rows of size 0 take nothing.  A null source is a source of its own.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / F.lit(float(1 << 53))
    weight = F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-6))
    keyed = (rows.withColumn("key", -F.log(draw) / weight)
             .withColumn("bin", F.least(F.lit(BINS - 1), F.floor((1 - F.exp(-F.col("key"))) * BINS)).cast("int")))
    bins = keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                             targets_by, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("epochs", epochs.cast("int"))
            .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("bin")
    running = bins.withColumn("upto", F.sum("bin_size").over(upto))
    ends = (plan.alias("p").join(running.alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")))
            .groupBy("p.source", "source_size", "target", "epochs", "left")
            .agg(F.min(F.when(F.col("upto") > F.col("left"), F.struct("bin", (F.col("upto") - F.col("bin_size")).alias("before")))).alias("end"))
            .withColumnRenamed("source", "named"))
    # Read back from files, this small table has a known size, and a large source is never
    # gathered in one task to meet its single row.
    ends = stored(ends, "mix_plan")
    placed = keyed.join(ends, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    at_end = F.col("bin") == F.col("end.bin")
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    # A document is taken when the budget reaches its middle, so the miss is half a document at most.
    last = (placed.where(at_end).withColumn("reached", F.col("end.before") + F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
        .withColumn("more", (F.col("reached") < F.col("left")).cast("int")).drop("reached"))
    rest = placed.where(~F.coalesce(at_end, F.lit(False))).withColumn(
        "more", (F.col("end").isNull() | (F.col("bin") < F.col("end.bin"))).cast("int"))
    chosen = rest.unionByName(last)
    more = F.when(F.col("left") > 0, F.col("more")).otherwise(0)
    return (chosen.withColumn("copies", F.least(F.lit(most_epochs), F.col("epochs") + more))
            .drop("key", "bin", "epochs", "left", "end", "more"))


def sized_rows(spark: SparkSession, docs: DataFrame, folder: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Stored table of id, source, size and quality weight of each document.

    Columns named in ``carried`` go along with each row.
    """
    labels = (spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    quality = F.coalesce(*[F.when(F.col("label") == k, F.lit(v)) for k, v in QUALITY.items()], F.lit(1.0))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried)
    return stored(sized.join(labels, "doc_id", "left").select(
        "doc_id", "source", "size", quality.alias("quality"), *carried), "mixing")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each stored document the mix takes."""
    mixed = mix(sized_rows(spark, documents(spark, folder), folder))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")
