"""Which labelled texts the toxicity model learns from; all texts are made up for the tests."""

from streamtally.llm import toxicity


def test_texts_are_chosen_by_hash_and_counted_once(spark, scratch):
    docs = spark.createDataFrame([(i, None if i % 10 == 0 else f"text {i % 7}") for i in range(60)], "doc_id long, text string")
    spark.createDataFrame([(i, i % 2) for i in range(0, 50)] + [(50, None), (99, 1)], "doc_id long, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    found = toxicity.labelled_texts(spark, docs, scratch).collect()
    assert {r.text for r in found} == {None, *(f"text {i}" for i in range(7))} and len(found) == 8
    assert {r.toxic for r in found} <= {0, 1}
    assert toxicity.labelled_texts(spark, docs.limit(0), scratch).count() == 0


def test_labels_of_one_kind_reject_nothing(spark):
    for label in (0, 1):
        df = spark.createDataFrame([(f"made-up text number {i}", label) for i in range(9)], "text string, toxic int")
        assert {r.score for r in toxicity.score_texts(df, toxicity.train(df)).collect()} == {0.0}
