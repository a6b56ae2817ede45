"""Parts of a keyed stream table fold without losing or doubling rows."""

import os

from pyspark.sql import functions as F

from alphaloom.streaming.parts import read_parts, write_part


def fold(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_every_prefix_of_batches_adds_up(spark, tmp_path):
    table = str(tmp_path / "t")
    for batch in range(9):
        rows = spark.createDataFrame([("all", 1), (f"b{batch}", 1)], "k string, n long").where(F.lit(batch != 5))
        for _ in range(2 if batch in (3, 7) else 1):  # a replayed batch writes the same part again
            write_part(rows, fold, table, batch)
        total = {r.k: r.n for r in fold(read_parts(spark, table)).collect()}
        seen = [b for b in range(batch + 1) if b != 5]
        assert total == {"all": len(seen)} | {f"b{b}": 1 for b in seen}
    assert len(os.listdir(table)) == 9


def test_only_empty_batches(spark, tmp_path):
    table = str(tmp_path / "t")
    write_part(spark.createDataFrame([], "k string, n long"), fold, table, 0)
    assert read_parts(spark, table).columns == ["k", "n"] and read_parts(spark, table).count() == 0
