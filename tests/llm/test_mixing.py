"""Source targets by hand, and the properties of the mix."""

import math

from pyspark.sql import functions as F

import corpus_pipeline
from alphaloom.llm import mixing


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 10), ("c", 380), (None, 600), ("z", 0)], "source string, size long")
    got = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sizes).collect()}
    # Weights: a 1, b 2, c 3, z 1, null 2.  a, b and z stop at 30, 30 and 0; 940 are left for 3 + 2 parts.
    assert got["a"] == (10, 30.0) and got["b"] == (10, 30.0) and got["z"] == (0, 0.0)
    assert math.isclose(got["c"][1], 564.0) and math.isclose(got[None][1], 376.0)


def test_mix_comes_near_its_targets(spark):
    text = F.repeat(F.lit("wörd \t"), (F.col("id") * 37 % 90).cast("int"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"), F.lit("x").alias("size"))
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert len(rows) == 4000 and sorted(map(str, rows)) == sorted(map(str, again))
    by = {}
    for r in rows:
        assert r.size == r.doc_id * 37 % 90 and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken, target = by.get(r.source, (0, 0))
        by[r.source] = (taken + r.taken, r.target)
    assert all(abs(a - b) <= 100 for a, b in by.values())
    assert math.isclose(sum(b for _, b in by.values()), sum(r.size for r in rows))


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).collect() == []
    rows = mixing.mix_sources(spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "a")], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 3


def test_documents_without_an_id_are_mixed_like_others(spark):
    rows = [(None if k % 2 else k, f"word{k} and more", "ab"[k // 2 % 2]) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    taken = {(r.source, r.unnamed): r["count"] for r in mixed.groupBy("source", F.col("doc_id").isNull().alias("unnamed")).count().collect()}
    # Weights 1 and 2 share 800 documents of one length.
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert abs(taken["a", True] + taken["a", False] - 267) <= 2 and abs(taken["b", True] + taken["b", False] - 533) <= 2
    assert abs(taken["a", True] - 133) <= 40 and abs(taken["b", True] - 267) <= 40
