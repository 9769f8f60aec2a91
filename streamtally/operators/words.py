"""Word counting over text lines: tokens, per-batch counts, totals, sketches.

Tokens come from :func:`streamtally.functions.tokens` (single-space split,
case and Unicode form kept).  Counts are grouped aggregations with partial
aggregation before the shuffle, so a word holding a large share of all
tokens costs one partial row per task, not one shuffled row per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import tokens
from streamtally.functions.timeparts import utc_day, utc_floor
from streamtally.operators.sketches import approx_distinct


def tokenize_lines(lines: DataFrame, keep: list[str] | None = None,
                   value_col: str = "value") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (from 0) and ``word``."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(tokens(F.col(value_col))).alias("pos", "word"))


def words_of(lines: DataFrame, keep: list[str] | None = None,
             value_col: str = "value") -> DataFrame:
    """Like :func:`tokenize_lines` without positions (cheaper to carry)."""
    keep = keep or []
    return lines.select(*keep, F.explode(tokens(F.col(value_col))).alias("word"))


def count_words(words: DataFrame, keys: list[str], count_col: str = "word_count") -> DataFrame:
    """Occurrences of each word per ``keys`` group."""
    return words.groupBy(*keys, "word").agg(F.count("*").alias(count_col))


def word_count_per_batch(lines: DataFrame, count_col: str = "word_count") -> DataFrame:
    """Per arrival batch word counts; counts start afresh in each batch."""
    return count_words(words_of(lines, ["batch_no"]), ["batch_no"], count_col)


def word_totals(lines: DataFrame) -> DataFrame:
    return count_words(words_of(lines), [], "total")


def word_count_per_file(lines: DataFrame) -> DataFrame:
    return count_words(words_of(lines, ["source_name"]), ["source_name"])


def windowed_word_counts(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Word counts per tumbling arrival-time window (UTC aligned)."""
    start = utc_floor(F.col("arrival_ts"), seconds).alias("window_start")
    return count_words(words_of(lines.select(start, "value"), ["window_start"]),
                       ["window_start"])


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """The words that best tell each file from the others.

    A word scores its occurrences in the file times the logarithm of the share of
    files that have it, inverted; a word of all files scores 0 and is left out.
    """
    counts = word_count_per_file(lines)
    spread = counts.groupBy("word").agg(F.count("*").alias("spread"))
    files = lines.where(F.size(tokens(F.col("value"))) > 0).select(F.count_distinct("source_name")).scalar()
    scored = counts.join(spread, "word").select(
        "source_name", "word", F.col("word_count").alias("occurrences"),
        (F.col("word_count") * F.ln(files / F.col("spread"))).alias("score")).where("score > 0")
    best = Window.partitionBy("source_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "source_name", "rank", "word", "occurrences", "score")


def trending_words(hourly: DataFrame, top: int = 10, hours: int = 24) -> DataFrame:
    """Each hour's words that rose most above their hourly average over the ``hours`` before.

    ``hourly`` has one row per ``window_start`` (a whole hour) and word, so a word's
    history is as long as the hours it occurs in.  Rises are compared as whole
    numbers (times ``hours``), free of rounding.
    """
    hour_no = F.floor(F.unix_seconds("window_start") / 3600)
    before = Window.partitionBy("word").orderBy("hour_no").rangeBetween(-hours, -1)
    counted = hourly.withColumn("hour_no", hour_no).withColumn(
        "previous_count", F.coalesce(F.sum("word_count").over(before), F.lit(0).cast("bigint")))
    rises = counted.withColumn("rise", hours * F.col("word_count") - F.col("previous_count")).where("rise > 0")
    best = Window.partitionBy("window_start").orderBy(F.desc("rise"), "word")
    return rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("window_start").alias("hour_start"), "rank", "word", "word_count", "previous_count")


def running_word_totals(per_batch: DataFrame) -> DataFrame:
    """Running totals per word after each batch it occurs in.

    The window runs over per-(batch, word) counts, one row per batch a word
    occurs in, so its size is bounded by the number of batches.
    """
    frame = (Window.partitionBy("word").orderBy("batch_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch_no", "word", F.sum("word_count").over(frame).alias("total"))


def approx_distinct_words_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Vocabulary estimate (sketches, see ``approx_distinct``) and exact token count per UTC day."""
    words = words_of(lines.select(utc_day(F.col("arrival_ts")).alias("day"), "value"), ["day"])
    return words.groupBy("day").agg(
        approx_distinct("word", rsd).alias("words_est"),
        F.count("*").alias("tokens"))


# Heavy hitters ---------------------------------------------------------------
# Words at or above REPORT_SHARE of all tokens must be reported and words
# below NEVER_SHARE must not be; the cut sits between them, and the sketch is
# sized so its count error stays below half the gap.
REPORT_SHARE = 0.001
NEVER_SHARE = 0.0005


def approx_heavy_hitters(lines: DataFrame, report_share: float = REPORT_SHARE,
                         never_share: float = NEVER_SHARE,
                         max_items_tracked: int = 16_384, groups: int = 16) -> DataFrame:
    """Frequent words with approximate counts, in bounded memory.

    Words are hashed into ``groups`` disjoint groups; each group keeps a
    mergeable frequent-items sketch (``approx_top_k``) of at most
    ``max_items_tracked`` items, built per task and merged per group, so the
    final merges run in ``groups`` tasks instead of one.  A sketch's count
    error is at most about 3.5 * n_group / max_items_tracked <= 3.5 * N /
    max_items_tracked (0.00021 N with the defaults, whatever share of the
    tokens one group holds), inside the gap between the two shares; a word
    is reported when its estimate reaches the middle of the gap.  A task
    holds at most ``groups * max_items_tracked`` tracked items.
    """
    cut = (report_share + never_share) / 2.0
    capacity = int(1.0 / (never_share + (cut - never_share) / 2.0)) + 1
    words = words_of(lines).withColumn("group", F.pmod(F.xxhash64("word"), F.lit(groups)))
    sketches = words.groupBy("group").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(word, {capacity}, {max_items_tracked})").alias("top"))
    # one row per group: the total over all groups is a sum over a few rows
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    with_total = sketches.select(total.alias("total"), "top")
    items = with_total.select("total", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.col("total") * F.lit(cut)).select(
        F.col("item.item").alias("word"), F.col("item.count").cast("double").alias("count_est"))
