import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierstream.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_good_documents_and_drop_the_rest(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    docs, counts = raw, [raw.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == COLUMNS and [f.dataType for f in docs.schema] == [f.dataType for f in raw.schema]
        docs = docs.checkpoint()
        counts.append(docs.count())
        if name == "quality":
            kept = {r[0]: r[1] for r in docs.join(labels, "doc_id").groupBy("quality").count().collect()}
            there = {r[0]: r[1] for r in raw.join(labels, "doc_id").groupBy("quality").count().collect()}
            assert kept[1] >= 0.97 * there[1] and kept.get(0, 0) <= 0.3 * there[0]
    assert counts[2] >= 0.99 * counts[1] and counts[3] < counts[2] and counts[4] == counts[3]
    plan = corpus_pipeline.run(spark, small_dir)
    assert plan.agg(F.countDistinct("doc_id")).first()[0] == counts[4]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, None, "en", None, None), (1, "", None, "s", 0), (2, "one two", "en", "s", 7), (2, "one two", "en", "s", 7)]])
def test_empty_and_null_documents(spark, rows):
    folder = work_dir(spark, "tables")
    shape = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, shape).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    plan = corpus_pipeline.run(spark, folder).collect()
    assert [p.doc_id for p in plan] == ([2] if rows else [])
