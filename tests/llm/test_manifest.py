"""The manifest against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from streamtally.llm import manifest
from tests.llm import rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def around(tree, at):
    """Hashes before and after a node's own, level by level."""
    found = []
    for level in tree[:-1]:
        start = at // 16 * 16
        found.append(("".join(level[start:at]), "".join(level[at + 1:start + 16])))
        at //= 16
    return found


def expected(table):
    """(id, leaf, present) of rows by source -> what verification returns for each."""
    order = sorted(table, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        table[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    trees = [levels([leaf for _, leaf, _ in table[source]]) for source in order]
    top = levels([tree[-1][0] for tree in trees])
    for number, (source, tree) in enumerate(zip(order, trees)):
        for at, (row_id, leaf, present) in enumerate(table[source]):
            path = around(tree, at) + around(top, number)
            folded = present
            for before, after in path:
                folded = sha(before + folded + after)
            yield (row_id, leaf, tree[-1][0], top[-1][0], "".join(a + b for a, b in path), folded,
                   folded == top[-1][0])


def verified(df):
    return sorted(map(tuple, manifest.verify_rows(*manifest.build_manifest(df)).collect()), key=repr)


def test_digest_marks_nulls_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, "é:", None)], "a long, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("2:123:é:-")


def test_every_row_is_proved_or_refuted(spark):
    # Made-up rows: sources of one row, of just 16 and 17, of several levels, and one without a name;
    # more sources than one node holds; every seventh row altered.
    sizes = {None: 3, "s": 300, "é": 16, "f": 17, **{f"one{i}": 1 for i in range(20)}}
    data, number = {}, 0
    for source, size in sizes.items():
        for _ in range(size):
            leaf = sha(f"row {number}")
            data.setdefault(source, []).append((number, leaf, sha("altered") if number % 7 == 0 else leaf))
            number += 1
    df = spark.createDataFrame([(i, s, leaf, now) for s, held in data.items() for i, leaf, now in held],
                               "doc_id long, source string, leaf string, present string").repartition(5)
    got = verified(df)
    assert got == sorted(expected(data), key=repr)
    assert sum(not r[-1] for r in got) == len(range(0, number, 7))


def test_odd_tables(spark):
    digest = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    hashed = lambda df: df.withColumn("leaf", digest).withColumn("present", digest).withColumn("place", F.lit(1))
    assert verified(hashed(rows.empty(spark))) == []
    got = verified(hashed(rows.odd(spark)))
    assert len(got) == 4 and all(r[-1] for r in got)
    single = verified(hashed(rows.odd(spark).limit(1)))
    assert single[0][1] == single[0][2] == single[0][3] == single[0][5] and single[0][4] == ""
