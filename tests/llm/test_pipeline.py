"""The pipeline on the smallest corpus, and each stage on odd rows."""

import pytest

import corpus_pipeline
from alphaloom.llm import jobs


def test_pipeline(spark, sf01):
    docs = jobs.table(spark, sf01, "documents")
    mix = corpus_pipeline.run(spark, sf01)
    assert mix.columns == [*docs.columns, "copy"]
    kept = {r.doc_id for r in mix.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_odd_rows(spark, sf01, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long, cut_spans string"
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, "x"), (3, "fine words here", "en", None, 15, "x"), (None, "others", None, "b", 6, "x")]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(map(str, stage(spark, docs, sf01).select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert stage(spark, docs.limit(0), sf01).columns == docs.columns
