"""Keyed tables that a stream keeps current, stored in parts that are folded as they grow.

Every micro-batch writes one part under its number, counted from 1.  Part n also folds in
the parts just before it, as many as the largest power of two dividing n: part 6 covers
batches 5 and 6, part 8 covers 1 to 8.  So the table of n batches is read from about
log2(n) parts, a row is rewritten about log2(n) times, and no part is ever changed or
deleted.  A batch that is replayed after a failure writes its own part again from the
same inputs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(table: str, number: int) -> str:
    return posixpath.join(table, f"part={number}")


def write_part(rows: DataFrame, fold: Callable[[DataFrame], DataFrame], table: str, batch_id: int) -> None:
    """Store a batch's rows; ``fold`` merges rows of the same key and keeps the columns."""
    number = batch_id + 1
    before, step = [], 1
    while step < number & -number:
        before.append(_path(table, number - step))
        step *= 2
    if before:
        rows = fold(rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*before)))
    rows.write.mode("overwrite").parquet(_path(table, number))


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all batches so far; the same key may stand in several parts."""
    stored = spark.read.parquet(table)
    number = stored.agg(F.max("part")).first()[0]
    if number is None:
        return stored.drop("part")
    needed = []
    while number:
        needed.append(_path(table, number))
        number -= number & -number
    return spark.read.parquet(*needed)
