"""Drop lines that many documents repeat, against levelled sorted runs of line hashes.

The store is a folder of runs.  A run is a table sorted by line hash with, for
each hash, in how many documents the line occurs and the largest document id
that holds it.  A new batch adds its own run to level 0; a level that has
``FANOUT`` runs is merged into one run of the next level, so a line is
rewritten once per level only.  Filtering merge-joins a batch with the runs
that are left and drops what they hold too often.

Everything here is DataFrame operations: hashing, counting, merging and
rebuilding texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.shared import documents, unused
from streamtally.session import new_run_folder

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
FANOUT = 4
BATCHES = 8

RUN_SCHEMA = "line_hash LONG, line_check INT, n_docs LONG, last_id LONG"


def line_key(line: Column) -> Column:
    """What makes two lines the same: outer ASCII white space and A-Z case do not."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def split_lines(text: Column) -> Column:
    """The lines between ``\\n``; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: row, position and 96 bits of hash."""
    lines = (docs.select("doc_id", "text", row_key().alias("row_key"))
             .select("doc_id", "row_key", F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
             .where(F.octet_length("line") >= min_chars)
             .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars))
    return lines.select("doc_id", "row_key", "at", F.xxhash64("line").alias("line_hash"),
                        F.hash("line").alias("line_check"))


def row_key() -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64("doc_id", "text")


class LineRuns:
    """Levelled runs of line hashes in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_folder(spark, "line_runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add the long lines of a batch of new documents as a run, compacting full levels."""
        self.add_parts(lines.withColumn("part", F.lit(0)), 1)

    def add_parts(self, lines: DataFrame, parts: int) -> None:
        """Add ``parts`` batches at once: ``part`` numbers the batch of each line.

        Batches must not share documents; lines repeated in one document count once.
        """
        path = self._new_path()
        once = lines.groupBy("part", "line_hash", "line_check", "doc_id").agg(F.lit(1).alias("one"))
        (once.groupBy("part", "line_hash", "line_check")
         .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
         .sortWithinPartitions("part", "line_hash").write.partitionBy("part").parquet(path))
        self.levels[0] += [f"{path}/part={part}" for part in range(parts)]
        self._compact()

    def _new_path(self) -> str:
        self.written += 1
        return f"{self.folder}/run-{self.written}"

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < FANOUT:
                continue
            path = self._new_path()
            self._merged(runs).sortWithinPartitions("line_hash").write.parquet(path)
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(path)

    def _merged(self, runs: list[str]) -> DataFrame:
        # A batch without long lines has written no files of its own.
        read = self.spark.read.schema(RUN_SCHEMA).option("ignoreMissingFiles", "true")
        tables = [read.parquet(run) for run in runs if self._exists(run)]
        if not tables:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        merged = tables[0]
        for table in tables[1:]:
            merged = merged.unionByName(table)
        return (merged.groupBy("line_hash", "line_check")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id")))

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(place)

    def frequent(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Lines that at least so many documents hold, over all runs.

        The result is a stored table, so a join with it can split a line that
        a large share of the documents holds.
        """
        path = self._new_path()
        (self._merged([run for runs in self.levels for run in runs]).where(F.col("n_docs") >= min_documents)
         .write.parquet(path))
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)


def drop_repeated(docs: DataFrame, lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept`` (the text without repeated lines).

    A frequent line stays in the document with the largest id that holds it,
    as often as it stands there.  ``lines`` are the :func:`long_lines` of ``docs``.
    """
    key, gone, parts = (unused(docs, name) for name in ("row_key", "gone", "lines"))
    dropped = (lines.join(frequent, ["line_hash", "line_check"])
               .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
               .groupBy(F.col("row_key").alias(key)).agg(F.collect_set("at").alias(gone)))
    joined = (docs.withColumn(key, row_key()).join(dropped, key, "left").drop(key)
              .withColumn(parts, split_lines(F.col("text"))))
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(gone))
    kept = F.when(F.col(gone).isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(places, lambda at: F.get(F.col(parts), at)), "\n"))
    return (joined.withColumn("n_lines", F.size(parts).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(gone), F.lit(0)).cast("long"))
            .withColumn("kept", kept).drop(parts, gone))


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """Drop repeated lines from a whole table: add ``n_lines``, ``n_dropped`` and ``kept``.

    The table is taken as ``BATCHES`` batches of documents that are counted
    in one pass.  Null texts count as empty; rows without an id count as one
    document; an empty table gives an empty result; other columns pass through.
    """
    lines = long_lines(docs)
    runs = LineRuns(docs.sparkSession)
    runs.add_parts(lines.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int")), BATCHES)
    return drop_repeated(docs, lines, runs.frequent())


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every stored document, and a checksum of what is left."""
    kept = dedupe_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
