"""Tokens, fingerprints, toxicity, mixing, shards and archives."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm import archives, fingerprints, mixing, sharding, tokens, toxicity
from tests.llm import rows


def test_tokens_equal_the_library(spark):
    ranks = tokens.read_ranks()
    library = tokens.Codec(ranks).merges
    table, texts = rows.table(spark)
    coded = tokens.decode_ids(tokens.encode_texts(table, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in coded} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded) for r in coded} == {i: t.encode() for i, t in texts.items()}
    assert tokens.encode_texts(rows.empty(spark), ranks).count() == 0
    assert tokens.encode_texts(rows.odd(spark), ranks).count() == 4


def test_chunks_are_stitched_where_boundaries_agree():
    codec, draw = tokens.Codec.of(tokens.read_ranks()), random.Random(3)
    signs = ["a", "B", "é", "'", "s", "re", " ", "  ", "\n", "\t", "1", "!", "　", "中", "ll", " x"]
    for _ in range(3000):
        text = "".join(draw.choice(signs) for _ in range(draw.randrange(25)))
        count = max(1, -(-(len(text) - 4) // 5))
        chunks = [text[k * 5:k * 5 + 9] for k in range(count)]
        starts = [tokens.boundaries(c, k == count - 1) for k, c in enumerate(chunks)]
        pieces = tokens.stitches(chunks, starts, 5)
        assert "".join(pieces) == text
        ids = np.frombuffer(b"".join(map(codec.encode, pieces)), np.int32).tolist()
        assert ids == codec.merges.encode_ordinary(text)


def test_fingerprints_follow_edits(spark):
    table, texts = rows.table(spark)
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(table).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        edited = fingerprints.edited_text(texts[i], texts[after])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.fingerprints([texts[i]])[0].hex()
    long = [i for i in order[:-1] if len(texts[i]) > 300 and len(set(texts[i])) > 3]
    assert 0.35 < np.median([got[i].near_edited for i in long]) < 0.65
    assert fingerprints.compare_neighbours(rows.empty(spark)).count() == 0
    assert fingerprints.compare_neighbours(rows.odd(spark)).count() == 4
    prints = fingerprints.fingerprint_texts(table)
    links = fingerprints.near_links(prints).collect()
    assert links and all(r.a < r.b and r.likeness >= fingerprints.LIKE for r in links)


def test_neighbours_compared_in_turns_give_the_same_rows(spark):
    # One range of ids, fewer ranges than turns, and more.
    for table in (rows.table(spark)[0], rows.table(spark, count=0)[0].limit(3), rows.odd(spark), rows.empty(spark)):
        table = table.localCheckpoint()
        whole, turns = fingerprints.compare_neighbours(table), fingerprints.stored_comparison(table)
        assert turns.schema == whole.schema
        assert sorted(map(str, turns.collect())) == sorted(map(str, whole.collect()))


def test_fingerprints_without_a_group_are_not_shuffled(spark):
    draw = random.Random(3)  # made-up fingerprints, of which two are alike
    prints = [draw.randbytes(250).hex() for _ in range(2000)]
    table = spark.createDataFrame([*enumerate(prints), (2000, prints[7])], "doc_id long, fingerprint string")
    grouped = fingerprints.with_near_group(table)
    assert rows.moved_bytes(spark, grouped) < 100_000
    assert {r.doc_id: r.near_id for r in grouped.collect()} == {i: i for i in range(2000)} | {2000: 7}


def test_near_links_join_all_that_share_a_band(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_MEMBERS", 7)
    draw = random.Random(8)  # made-up fingerprints: one common beginning, then pairs that are alike
    start = draw.randbytes(104)
    prints = {0: start + draw.randbytes(146)}
    for i in range(1, 41, 2):
        end = draw.randbytes(146)
        # A change in each late band, so a pair meets in the common bands only.
        prints[i], prints[i + 1] = start + end, start + bytes(x ^ (k % 8 == 3) for k, x in enumerate(end))
    table = spark.createDataFrame([(i, x.hex()) for i, x in prints.items()] + [(None, prints[2].hex()), (50, "")],
                                  "doc_id long, fingerprint string")
    assert {(r.a, r.b) for r in fingerprints.near_links(table).collect()} == {(i, i + 1) for i in range(1, 41, 2)}
    groups = {(r.doc_id, r.near_id) for r in fingerprints.with_near_group(table).collect()}
    assert groups == {(i, i - (i % 2 == 0 and i > 0)) for i in prints} | {(None, 1), (50, 50)}


def test_toxicity_learns_insults_and_their_disguises(spark):
    draw = random.Random(5)  # made-up sentences; the insults are made up too
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    texts = []
    for i in range(400):
        sentence = [draw.choice(words) for _ in range(20)]
        if i % 4 == 0:
            sentence[draw.randrange(20)] = draw.choice(["zwackel", "grubbfix"])
        texts.append((i, " ".join(sentence), int(i % 4 == 0)))
    table = spark.createDataFrame(texts + [(900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300 OR doc_id > 800"))
    scored = toxicity.score_texts(table, model).where("doc_id BETWEEN 300 AND 399").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.95
    plain = " ".join(words[:10])
    disguised = model.scores(pa.array([plain, plain + " z.w.a.c.k.e.l", plain + " gruxbbfix", None]))
    assert disguised[1] > 0.5 > disguised[0] and disguised[2] > disguised[0] and 0 <= disguised[3] < 0.5
    assert toxicity.train(table.limit(0)).landmarks is None


def test_toxicity_learns_from_each_text_once(spark, monkeypatch):
    texts = [(f"made up sentence {i} " + ("zwackel" if i % 2 else "flowers"), i % 2) for i in range(40)]
    table = spark.createDataFrame(texts + [texts[0]] * 500 + [(texts[0][0], 1)], "text string, toxic int")
    fitted, fit = [], toxicity.fit_svm
    monkeypatch.setattr(toxicity, "fit_svm", lambda points, labels: fitted.append(labels) or fit(points, labels))
    toxicity.train(table)
    assert [(len(labels), labels.sum()) for labels in fitted] == [(40, 20)]


def test_mix_meets_its_targets(spark):
    sized = [(i, f"s{i % 7}" if i % 7 else None, (i * 37) % 90 + (3000 if i % 7 == 3 else 0), None) for i in range(2000)]
    table = spark.createDataFrame(sized, "doc_id long, source string, size long, quality double")
    mixed = mixing.mix(table).toPandas()
    assert len(mixed) == 2000 and mixed.copies.between(0, 3).all()
    # Share out by weight again and again until no source is above its limit.
    own = mixed.fillna({"source": "~"}).groupby("source")["size"].sum()
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(own.index))}
    full: set = set()
    while True:
        level = (own.sum() - sum(3 * own[s] for s in full)) / sum(weight[s] for s in own.index if s not in full)
        over = {s for s in own.index if s not in full and level * weight[s] > 3 * own[s]}
        if not over:
            break
        full |= over
    for source, part in mixed.fillna({"source": "~"}).groupby("source"):
        want = 3 * own[source] if source in full else level * weight[source]
        assert part.target.iloc[0] == pytest.approx(want)
        assert abs((part["size"] * part.copies).sum() - want) <= part["size"].max()
    again = mixing.mix(table.repartition(5)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mix(table.limit(0)).count() == 0


def test_shards_are_a_permutation(spark):
    for count in (1, 2, 3, 17, 1000):
        places = sharding.place_of(np.arange(count), count, seed=4)
        assert sorted(places) == list(range(count))
        assert (sharding.row_at(places, count, seed=4) == np.arange(count)).all()
    table, texts = rows.table(spark)
    placed = sharding.shard_rows(table, "doc_id", ["text"], 7).toPandas()
    assert placed.sort_values("doc_id").row_number.tolist() == list(range(len(texts)))
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert np.ptp(placed.groupby("shard").size().to_numpy()) <= 1
    assert sharding.shard_rows(rows.empty(spark), "doc_id", [], 7).count() == 0
    assert sharding.shard_rows(rows.odd(spark), "doc_id", [], 7).count() == 4


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://www.B.example/x y", "<p>made up\r\n\r\nWARC/1.0</p>", "x"), (2, None, None, "x"), (3, "https://a.example:80/", "é" * 50, "x"),
             (4, "http://b.example/x%20y", "<p>made up\r\n\r\nWARC/1.0</p>", "x"), (5, "http://a.example", "", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    archives.write_archives(archives.archive_records(table), f"{scratch}/warc")
    index = archives.capture_index(archives.read_captures(spark, f"{scratch}/warc")).collect()
    assert [(r.url_key, r.captured) for r in index] == sorted((r.url_key, r.captured) for r in index)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in index}
    assert got == {1: (26, "revisit", 4), 2: (0, "revisit", 5), 3: (100, "response", None), 4: (26, "response", None),
                   5: (0, "response", None)}


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for count in range(6):
        runs = [sorted((draw.choice("abc"), "t", draw.randrange(9)) for _ in range(draw.randrange(5))) for _ in range(count)]
        assert list(archives.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
    assert archives.parse_archive(b"") == []
