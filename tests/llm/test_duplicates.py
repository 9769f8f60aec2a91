"""Exact copies, near copies, repeated passages and repeated lines against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from streamtally.llm import jaccard, repeats
from streamtally.llm.components import components
from streamtally.llm.exact import exact_duplicates
from streamtally.llm.jaccard import (
    KeyMaker,
    distinct_sets,
    least_matches,
    listed,
    room_to_differ,
    similar_groups,
    sketch,
    sketch_rows,
)
from streamtally.llm.lines import FANOUT, LineRuns, dedupe_lines, long_lines
from streamtally.llm.repeats import remove_repeats
from tests.llm import rows

SPACE = r"[\x20\x09-\x0D]"


def smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_exact_copies(spark):
    table, texts = rows.table(spark)
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(SPACE + "+", " ", text)].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(table).collect()} == want
    assert exact_duplicates(rows.empty(spark)).count() == 0
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows.odd(spark)).collect()) \
        == [(-1, None, 1, True), (-1, None, 3, True), (7, None, 3, False), (7, None, 3, False)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups(spark):
    for seed in range(2):
        table, texts = rows.table(spark, seed)
        sets = {i: shingles(t) for i, t in texts.items()}
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
                  and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = smallest_reachable(sets, linked)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table).collect()}
        assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert similar_groups(rows.empty(spark)).count() == 0
    assert [r.component_id for r in similar_groups(rows.odd(spark)).where("doc_id = 7").collect()] == [7, 7]


def test_similar_groups_of_many_variants(spark, monkeypatch):
    # Made-up texts: edits of one original, so that many pairs lie close to the limit on either side.
    draw = random.Random(5)
    texts = {}
    for i in range(150):
        words = [f"w{n}" for n in range(draw.choice([30, 110, 125]))]
        for _ in range(draw.randint(0, 3 if len(words) > 30 else 1)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 20)  # lists in several blocks
    got = similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want

    # Every pair that links meets in enough lists and is let through by its sketches.
    maker = KeyMaker(9, np.zeros(0, np.uint64))
    hashed = [s for s in distinct_sets(pa.array(texts.values())) if len(s) > 9]
    lists = [set(maker.first(s, listed(len(s))).tolist()) for s in hashed]
    bits = np.frombuffer(b"".join(map(sketch, hashed)), np.uint64).reshape(len(hashed), -1)
    sizes = np.array([len(s) for s in hashed])
    pairs = [(a, b) for a in range(len(lists)) for b in range(a)
             if 100 * len(np.intersect1d(hashed[a], hashed[b])) >= 80 * len(np.union1d(hashed[a], hashed[b]))]
    left, right = np.array(pairs).T
    assert (room_to_differ(bits[left], bits[right], sizes[left] + sizes[right]) >= 0).all()
    assert all(len(lists[a] & lists[b]) >= least_matches(min(sizes[a], sizes[b])) for a, b in pairs)


def test_sketches_of_any_length_never_overstate_a_difference():
    drawn = np.unique(np.random.default_rng(3).integers(0, 2 ** 63, 1000, dtype=np.uint64))
    sets = [drawn[:700], drawn[:800], drawn[:801], drawn[100:950], drawn, drawn[:0]]
    short, long, place = sketch_rows([sketch(s) for s in sets])
    assert place.tolist() == [-1, -1, 0, 1, 2, -1]
    for a in range(len(sets)):
        for b in range(a):
            differ = len(np.setxor1d(sets[a], sets[b]))
            assert np.bitwise_count(short[a] ^ short[b]).sum() <= differ
            if place[a] >= 0 and place[b] >= 0:
                assert np.bitwise_count(long[place[a]] ^ long[place[b]]).sum() <= differ


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40) if i % 13] + [(90, 70), (70, 80), (5, 5)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert {r.node: r.component for r in found} == want


def test_repeated_passages(spark):
    table, texts = rows.table(spark)
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        parts = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, part in enumerate(parts):
            if part in seen:
                gone[p:p + 50] = b"1" * 50
        seen.update(parts)
        runs = len(re.findall(b"1+", bytes(gone)))
        want[i] = (len(data), sum(map(bool, gone)), runs, bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table).collect()}
    assert got == want
    assert remove_repeats(rows.empty(spark)).count() == 0
    assert sorted(r.n_removed for r in remove_repeats(rows.odd(spark)).collect()) == [0, 0, 147, 147]


def test_repeated_lines(spark):
    table, texts = rows.table(spark)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    want = {i: (len(t.split("\n")), sum(drop(i, x) for x in t.split("\n")),
                "\n".join(x for x in t.split("\n") if not drop(i, x))) for i, t in texts.items()}
    assert any(n for _, n, _ in want.values())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in dedupe_lines(table).collect()}
    assert got == want
    assert dedupe_lines(rows.empty(spark)).count() == 0
    assert dedupe_lines(rows.odd(spark)).count() == 4


def test_line_runs_are_compacted(spark):
    table, _ = rows.table(spark)
    runs, lines = LineRuns(spark), long_lines(table)
    for part in range(FANOUT + 1):
        runs.add(lines.where(F.pmod("doc_id", F.lit(FANOUT + 1)) == part))
    assert [len(level) for level in runs.levels] == [1, 1]
    whole = LineRuns(spark)
    whole.add(lines)
    assert set(runs.frequent(2).collect()) == set(whole.frequent(2).collect())


def test_surroundings_are_compared_in_bounded_tables(monkeypatch):
    monkeypatch.setattr(repeats, "COMPARED", 10)
    triggers = [t for t in range(40) for _ in range(35 if t == 7 else 3)]
    batches = [pa.record_batch({"trigger": pa.array(triggers[i:i + 4], pa.int64())}) for i in range(0, len(triggers), 4)]
    tables = [t["trigger"].to_pylist() for t in repeats._whole_triggers(iter(batches))]
    assert [t for table in tables for t in table] == triggers
    assert all(a[-1] < b[0] for a, b in zip(tables, tables[1:]))
    assert max(len(t) for t in tables if 7 not in t) <= 14
