"""The shared work folder and lineage cuts."""

from streamtally.session import cut_lineage, new_run_folder, shared_folder


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_folder(spark)
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(root + "/streamtally/job/") and first != second


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("id % 3 = 0"))
    assert cut.count() == 34
    assert sorted(r.twice for r in cut.collect())[:3] == [0, 6, 12]
