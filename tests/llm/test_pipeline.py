"""The corpus pipeline on tables whose ids repeat or are missing; all texts are made up for the tests."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from streamtally.session import shared_folder
from tests.llm import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeilmnorst") for _ in range(6)) for _ in range(count))


def table(spark, ids_and_texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in ids_and_texts], SCHEMA)


def labels(spark, folder):
    spark.createDataFrame([(1, 0, 1), (2, 0, 0)], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")


def test_mixing_keeps_rows_without_an_id(spark, scratch):
    labels(spark, scratch)
    # The budget of a single source is the source itself, so each row is taken once.
    texts = [(i if i % 3 else None, prose(i)) for i in range(12)] + [(1, prose(20))]
    mixed = corpus_pipeline.mix_sources(spark, table(spark, texts), scratch)
    assert mixed.columns == corpus_pipeline.COLUMNS
    assert sorted((r.doc_id or 0, r.text) for r in mixed.collect()) == sorted((i or 0, t) for i, t in texts)


def test_whole_pipeline_keeps_rows_without_an_id(spark, scratch):
    labels(spark, scratch)
    texts = [(i if i % 3 else None, prose(i)) for i in range(12)]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id or 0 for r in encoded.collect()) == sorted(i or 0 for i, _ in texts)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    first, second, third, unique = prose(100), prose(101), prose(102), prose(103)
    texts = [(1, first), (2, first + " more"), (2, unique),  # one id, but only one of its texts is a copy
             (5, second), (5, second), (6, second + " more"),  # the smallest id of a group, repeated
             (None, third), (None, third), (None, third + " more"), (9, third),
             (None, None), (None, None), (11, "")]  # texts without words are like nothing
    left = corpus_pipeline.keep_one_of_similar(spark, table(spark, texts), scratch)
    assert left.columns == corpus_pipeline.COLUMNS
    want = [(1, first), (2, unique), (5, second), (9, third), (None, None), (None, None), (11, "")]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted((i or 0, t or "") for i, t in want)


def test_texts_like_no_other_are_not_shuffled_to_drop_copies(spark, scratch):
    texts = [(i, prose(i, 200)) for i in range(300)] + [(300, prose(5, 200))]
    left = corpus_pipeline.keep_one_of_similar(spark, table(spark, texts), scratch)
    assert rows.moved_bytes(spark, left) < 50_000
    assert sorted(r.doc_id for r in left.collect()) == list(range(300))


def stored_bytes(spark):
    """Size of all tables in the folder that executors share."""
    top = shared_folder(spark).removeprefix("file://")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(top) for name in names)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix_sources])
def test_stages_store_no_texts_besides_their_result(spark, scratch, stage):
    labels(spark, scratch)
    texts = [(i, prose(i, 400)) for i in range(300)]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    before = stored_bytes(spark)
    left = stage(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == texts
    assert stored_bytes(spark) - before < sum(len(text) for _, text in texts) / 10


def test_mixing_takes_each_of_several_equal_rows(spark, scratch):
    labels(spark, scratch)
    # The budget of a single source is the source itself, so each row is taken once.
    texts = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(1)), (None, prose(1)), (3, prose(3))]
    mixed = corpus_pipeline.mix_sources(spark, table(spark, texts), scratch)
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter(texts)


def test_whole_pipeline_on_an_empty_table(spark, scratch):
    labels(spark, scratch)
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_repeated_lines_go_and_emptied_documents_with_them(spark, scratch):
    line = "this made-up line of text stands in many documents"
    texts = [(i, f"{prose(i)}\n{line}") for i in range(1, 6)] + [(6, line), (7, line), (8, None), (9, "")]
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, table(spark, texts), scratch).collect()}
    assert {i: r.text for i, r in left.items()} == {
        **{i: prose(i) for i in range(1, 6)}, 7: line, 8: None, 9: ""}  # the largest id keeps the line
    assert left[1].n_chars == len(prose(1))


def test_workers_get_few_texts_at_once(spark, scratch, monkeypatch):
    def batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n": pa.array([len(batch)], pa.int32())})

    monkeypatch.setattr(corpus_pipeline.tokens, "encode_texts", lambda docs, ranks: docs.mapInArrow(batch_rows, "n int"))
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "5000")
    try:
        sizes = [r.n for r in corpus_pipeline.encode(spark, spark.range(0, 3500, 1, 1), scratch).collect()]
        assert sum(sizes) == 3500 and max(sizes) <= 1000
        spark.conf.set(limit, "200")  # a smaller limit stays
        sizes = [r.n for r in corpus_pipeline.encode(spark, spark.range(0, 3500, 1, 1), scratch).collect()]
        assert sum(sizes) == 3500 and max(sizes) <= 200
    finally:
        spark.conf.set(limit, before)


def test_whole_pipeline_leaves_the_size_of_batches_as_it_was(spark, scratch):
    labels(spark, scratch)
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "5000")
    try:
        corpus_pipeline.run(spark, scratch)
        assert spark.conf.get(limit) == "5000"
    finally:
        spark.conf.set(limit, before)
