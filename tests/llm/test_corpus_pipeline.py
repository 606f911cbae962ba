"""The stages of the corpus pipeline on documents with null and repeated ids."""

import corpus_pipeline

GOOD = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"term{i}" for i in range(60))
SCHEMA = "doc_id long, text string"


def kept(stage, spark, rows, data_dir=""):
    found = stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), str(data_dir)).collect()
    return sorted(map(tuple, found), key=str)


def test_quality_is_judged_per_row(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, GOOD), (1, "too short"), (None, OTHER), (None, "short too")]
    assert kept(corpus_pipeline.keep_good_quality, spark, rows, tmp_path) == [(1, GOOD), (None, OTHER)]


def test_one_row_of_near_copies_stays(spark):
    rows = [(3, GOOD), (2, GOOD), (2, GOOD), (None, GOOD + " more"), (None, OTHER), (None, OTHER)]
    assert kept(corpus_pipeline.keep_one_of_near_copies, spark, rows) == [(2, GOOD), (None, OTHER)]
