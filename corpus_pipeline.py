"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage is a function of (spark, documents, folder of tables).  Its result
is written as Parquet and read again as the next stage's documents, so a lost
executor costs a part of one stage.  Tables that no later stage reads are
removed at once.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm import jaccard, lines, mixing, tokens, toxicity
from streamtally.llm.filters import split_by_keys
from streamtally.llm.shared import documents, stored, stored_alone

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000


def send_few_texts(spark: SparkSession) -> None:
    """From now on, let the session send ``TEXTS_AT_ONCE`` rows at most to a Python worker at once.

    Workers keep the memory that their largest batch took and are used again by
    later stages, so Spark's usual 10,000 whole texts would add up.  A smaller
    limit that the session already has stays.  Stages return tables that are
    computed later, so the limit has to outlast them.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    send_few_texts(spark)
    model = toxicity.train(toxicity.labelled_texts(spark, docs, folder))
    return toxicity.score_texts(docs, model).where(F.col("score") < toxicity.TOXIC_SCORE).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many documents repeat.

    A document of which nothing is left, though it had text, goes.
    """
    cleaned = lines.dedupe_lines(docs.select(*COLUMNS))
    left = cleaned.where((F.col("n_dropped") == 0) | (F.length(F.btrim("kept", F.lit(lines.WHITE))) > 0))
    text = F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.col("kept"))
    return (left.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``: a number that only rows equal in all columns share.

    It follows from the row itself, so stages can decide on narrow tables which
    rows stay and find them again without storing all texts once more.
    """
    nulls = [F.col(column).isNull() for column in COLUMNS]
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *nulls).alias("row_key"))


def repeated_rows(rows: DataFrame) -> DataFrame:
    """``row_key`` of rows that are near duplicates of others, and whether one such row ``stays``.

    Rows that stay are listed only if they are repeated as a whole.
    """
    same = stored(jaccard.similar_groups(rows, "row_key").where("n_shingles > 0")
                  .groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("n"))
                  .where("row_key <> component_id OR n > 1"), "near_duplicates")
    members = (same.unionByName(same.select(F.col("component_id").alias("row_key"), "component_id", F.lit(1).alias("n")))
               .groupBy("row_key", "component_id").agg(F.max("n").alias("n")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row_key")
    kept = (rows.select("row_key", "doc_id", F.xxhash64("text").alias("text_hash")).join(members, "row_key")
            .groupBy("component_id").agg(F.min(order).alias("first"))
            .select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("stays")))
    return (members.join(kept, "row_key", "left").withColumn("stays", F.coalesce("stays", F.lit(False)))
            .where("n > 1 OR NOT stays").select("row_key", "stays"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Every row is a document of its own, also where rows share an id or have none.
    Rows without an id stay only if no row of their group has one.  ``docs`` is
    read several times, so it should be a stored table.
    """
    send_few_texts(spark)
    rows = numbered(docs)
    repeated = stored_alone(spark, "repeated_rows", lambda: repeated_rows(rows))
    # Most texts stay; only those that may have to go are moved to where that is decided.
    doubtful, safe = split_by_keys(rows, "row_key", repeated)
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    left = (doubtful.join(repeated, "row_key", "left").where("stays IS NULL OR stays")
            .withColumn("nth", nth).where("stays IS NULL OR nth = 1"))
    return safe.select(*COLUMNS).unionByName(left.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Each row has its own number of copies, also where rows share an id or have
    none.  The mix is made without texts, which are moved once, to their number
    of copies; rows that are equal in all columns add up theirs.
    """
    rows = numbered(docs)
    copies = stored_alone(spark, "mixed_rows", lambda: mixing.mix(
        mixing.sized_rows(spark, rows, folder, ("row_key",)))
        .groupBy("row_key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0"))
    mixed = rows.join(copies, "row_key").dropDuplicates(["row_key"])
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    send_few_texts(spark)
    return tokens.encode_texts(docs, tokens.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents of a folder of tables.

    An empty table, or one of which a stage keeps nothing, gives an empty result.
    """
    def after(count: int) -> DataFrame:
        """The documents as the first ``count`` stages leave them."""
        if not count:
            return documents(spark, folder)
        name, stage = STAGES[count - 1]
        return stored_alone(spark, name, lambda: stage(spark, after(count - 1), folder))

    before = spark.conf.get(BATCH_ROWS)
    try:
        return after(len(STAGES))
    finally:
        spark.conf.set(BATCH_ROWS, before)
