"""Small document tables with awkward rows; all texts are made up for the tests."""

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key int, rows int"


def texts(seed=0, count=60):
    """Made-up prose with copies, near copies, shared passages, odd white space and a long text."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéñ中") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, line = prose(40), "  This LINE is repeated in many of the made-up documents. "
    out = [None, "", " ", "\n\n", "a", "Two words", "two  WORDS", "x" * 300, prose(30_000)]
    for _ in range(count):
        text = prose(draw.randint(3, 120))
        kind = draw.randrange(6)
        if kind == 0:
            text += " " + passage + prose(5)
        elif kind == 1:
            text += f"\n{line}\n{line.strip().upper()}\n"
        elif kind == 2:
            text = draw.choice([t for t in out if t]).replace(" ", "\t ", 1)
        elif kind == 3:
            old = draw.choice([t for t in out if t]).split(" ")
            old[draw.randrange(len(old))] = "changed"
            text = " ".join(old)
        out.append(text)
    return out


def table(spark, seed=0, count=60):
    """Documents in mixed order with columns whose names clash with the operators' own."""
    rows = [(i * 3, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "x", i, None)
            for i, t in enumerate(texts(seed, count))]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {r[0]: r[1] or "" for r in rows}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def odd(spark):
    """Repeated rows and rows without an id."""
    row = (7, "the same made-up text stands here more than once " * 3, None, None, None, None, None, None)
    nothing = (None, *row[1:])
    return spark.createDataFrame([row, row, nothing, (None,) * 8], SCHEMA)


def moved_bytes(spark, df):
    """Size of the shuffle files that reading ``df`` makes where no table is small enough to be broadcast."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data") and "shuffle_" in f}
    setting, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.write.format("noop").mode("overwrite").save()
        return sum(os.path.getsize(f) for f in files() - before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
