"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alphaloom.functions.dates import as_col


def nan_to_null(c: str | Column) -> Column:
    """NaN and null both mean missing; Spark treats NaN as a number, so map it to null."""
    col = as_col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    col = as_col(c)
    return col.isNull() | F.isnan(col)


def softmax_difference(logits: str | Column, pos: int, neg: int) -> Column:
    """softmax(logits)[pos] - softmax(logits)[neg], computed stably in the JVM."""
    arr = as_col(logits)
    top = F.array_max(arr)
    exps = F.transform(arr, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return (F.element_at(exps, pos + 1) - F.element_at(exps, neg + 1)) / total
