"""Exact and approximate quantiles per group.

Exact quantiles with linear interpolation need the order statistics at ranks
floor(q(n-1)) and the next one.  Collecting a whole group into one task does not
scale (one factor column may hold billions of values), so the selection runs in
two aggregate passes:

1. per group: the count and an approximate quantile sketch at q +- delta, which
   bounds a narrow value band that must contain the wanted ranks;
2. per group and q: the number of values below the band, and the distinct values
   inside it with their multiplicities.  Only the band (a fixed fraction of the
   group, with repeated values collapsed map-side) is ranked by a window.

A band whose bounds miss the wanted ranks (possible only when the sketch's error
bound is exceeded) falls back to the whole group's value range for that group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One task merges the sketches of all others, and a sketch holds up to about this many values.
# A band then has under a thousandth of its group.
DEFAULT_ACCURACY = 10_000


def _probes(qs: list[float], accuracy: int) -> list[float]:
    """Just below and just above each quantile, by more than the sketch's error."""
    delta = 4.0 / accuracy
    return [p for q in qs for p in (max(0.0, q - delta), min(1.0, q + delta))]


def column_quantiles(wide: DataFrame, columns: list[str], qs: list[float], accuracy: int, width: int = 32) -> DataFrame:
    """(column, quantiles): approximate quantiles of each column, without unpivoting the table.

    ``width`` columns share a pass, which bounds the sketches that a task holds at once.
    """
    passes = []
    for start in range(0, len(columns), width):
        entries = [
            F.struct(F.lit(c).alias("column"), F.percentile_approx(c, qs, accuracy).alias("quantiles"))
            for c in columns[start : start + width]
        ]
        passes.append(wide.agg(F.array(*entries).alias("entries")).select(F.inline("entries")))
    return reduce(DataFrame.unionByName, passes)


def column_bounds(wide: DataFrame, summary: DataFrame, qs: list[float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Bands for ``exact_quantiles`` of a wide table's columns, from their (column, count, min, max)."""
    sketched = column_quantiles(wide, wide.columns, _probes(qs, accuracy), accuracy)
    return summary.where("count > 0").join(sketched, "column").select(
        "column",
        F.col("count").alias("__n"),
        F.col("min").alias("__min"),
        F.col("max").alias("__max"),
        F.col("quantiles").alias("__probe"),
    )


def _band_bounds(long: DataFrame, group_cols: list[str], value: str, qs: list[float], accuracy: int):
    probes = _probes(qs, accuracy)
    return long.groupBy(*group_cols).agg(
        F.count(value).alias("__n"),
        F.min(value).alias("__min"),
        F.max(value).alias("__max"),
        F.percentile_approx(value, probes, accuracy).alias("__probe"),
    )


def _select_ranks(long, bounds, group_cols, value, qs, use_full):
    """Values at the wanted ranks, from (group, q) bands; ``use_full`` widens bands."""
    qarr = F.array(
        *[
            F.struct(
                F.lit(i).alias("qi"),
                F.lit(float(q)).alias("q"),
                (F.col("__probe")[2 * i] if not use_full else F.col("__min")).alias("lo"),
                (F.col("__probe")[2 * i + 1] if not use_full else F.col("__max")).alias("hi"),
            )
            for i, q in enumerate(qs)
        ]
    )
    bands = bounds.select(*group_cols, "__n", F.explode(qarr).alias("b")).select(
        *group_cols, "__n", "b.qi", "b.q", "b.lo", "b.hi"
    )
    bands = bands.withColumn("pos", F.col("q") * (F.col("__n") - 1)).withColumn(
        "r0", F.floor("pos").cast("long")
    ).withColumn("r1", F.least(F.col("r0") + 1, F.col("__n") - 1))
    # One row per (group, q) band: small (groups x quantiles), so broadcast.
    joined = long.join(F.broadcast(bands), group_cols)
    keyed = joined.filter(F.col(value) <= F.col("hi")).select(
        *group_cols,
        "qi",
        F.when(F.col(value) < F.col("lo"), F.lit(None)).otherwise(F.col(value)).alias("v"),
    )
    counted = keyed.groupBy(*group_cols, "qi", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*group_cols, "qi").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("cum", F.sum("c").over(w)).withColumn("start", F.col("cum") - F.col("c"))
    ranked = ranked.join(F.broadcast(bands.select(*group_cols, "qi", "pos", "r0", "r1")), group_cols + ["qi"])
    hit = ranked.filter(F.col("v").isNotNull())
    picked = hit.groupBy(*group_cols, "qi").agg(
        F.first("pos").alias("pos"),
        F.first("r0").alias("r0"),
        F.max(F.when((F.col("start") <= F.col("r0")) & (F.col("r0") < F.col("cum")), F.col("v"))).alias("v0"),
        F.max(F.when((F.col("start") <= F.col("r1")) & (F.col("r1") < F.col("cum")), F.col("v"))).alias("v1"),
    )
    return picked.select(
        *group_cols,
        "qi",
        (F.col("v0") + (F.col("pos") - F.col("r0")) * (F.col("v1") - F.col("v0"))).alias("qv"),
        (F.col("v0").isNotNull() & F.col("v1").isNotNull()).alias("ok"),
    )


def exact_quantiles(
    long: DataFrame,
    group_cols: list[str],
    value: str,
    qs: list[float],
    names: list[str],
    accuracy: int = DEFAULT_ACCURACY,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """One row per group: ``names[i]`` is the exact q_i quantile, linear interpolation.

    Position q(n-1) in the sorted non-null values (0-based), as in pandas and
    DuckDB's ``quantile_cont``.  Groups without values are absent.  ``bounds`` replaces
    the sketches per group where they are already known.
    """
    long = long.select(*group_cols, F.col(value).cast("double").alias(value)).filter(
        F.col(value).isNotNull() & ~F.isnan(value)
    )
    from alphaloom.session import cut_lineage

    if bounds is None:
        bounds = _band_bounds(long, group_cols, value, qs, accuracy)
    # One small row per (group, quantile); checkpointed so the check below is cheap.
    first = cut_lineage(long.sparkSession, _select_ranks(long, bounds, group_cols, value, qs, use_full=False))
    if first.filter(~F.col("ok")).limit(1).count() == 0:
        allq = first.select(*group_cols, "qi", "qv")
    else:
        # Bands whose approximate bounds missed the ranks are redone on the full range.
        missed = first.filter(~F.col("ok")).select(*group_cols).distinct()
        retry_bounds = bounds.join(missed, group_cols, "left_semi")
        second = _select_ranks(
            long.join(missed, group_cols, "left_semi"), retry_bounds, group_cols, value, qs, use_full=True
        )
        good = first.filter(F.col("ok")).join(missed, group_cols, "left_anti")
        allq = good.unionByName(second).select(*group_cols, "qi", "qv")
    out = allq.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(n) for i, n in enumerate(names)]
    )
    return out
