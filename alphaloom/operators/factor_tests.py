"""How factors relate to later returns and to each other."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.models import PARTIAL_SCHEMA, sum_partials

# Below this amount a mean, a deviation or a coefficient is rounding noise.
NOISE = 1e-12
# Factor values that one task ranks, about: its sorts and sums hold them several times.
VALUES_PER_TASK = 500_000


def information_coefficients(panel: DataFrame, factors: list[str]) -> DataFrame:
    """Rank correlation of each factor with the next month's return, per factor and date.

    A security's value on a date is the mean of its different values there, so repeated
    rows change nothing.  The next return joins the wide panel; then one shuffle by
    (factor, date) serves the averaging, both rankings and the correlation.  A window
    holds one month's securities and spills when they are many.  The panel's rows are counted
    first, so that larger panels take more tasks and not larger ones.
    """
    n_tasks = max(panel.sparkSession.sparkContext.defaultParallelism, panel.count() * len(factors) // VALUES_PER_TASK + 1)
    returns = panel.where("stock_exret is not null").groupBy("permno", "date").agg(
        F.expr("avg(distinct stock_exret)").alias("next_return")
    )
    upcoming = returns.withColumn("date", F.last_day(F.add_months("date", -1)))
    rows = panel.select("permno", "date", *factors).join(upcoming, ["permno", "date"])
    long = rows.unpivot(["permno", "date", "next_return"], factors, "factor", "value").where("value is not null")
    pairs = long.repartition(n_tasks, "factor", "date").groupBy("factor", "date", "permno").agg(
        F.expr("avg(distinct value)").alias("value"), F.max("next_return").alias("next_return")
    )

    def average_rank(column: str):
        ordered = Window.partitionBy("factor", "date").orderBy(column)
        peers = ordered.rangeBetween(Window.currentRow, Window.currentRow)
        return F.rank().over(ordered) + (F.count(F.lit(1)).over(peers) - 1) / 2

    ranked = pairs.select("factor", "date", average_rank("value").alias("x"), average_rank("next_return").alias("y"))
    return ranked.groupBy("factor", "date").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("ic"),
    )


def with_coefficient_summary(coefficients: DataFrame) -> DataFrame:
    """Repeat each factor's mean coefficient, t-statistic and hit rate on its rows.

    A factor has one row per month, so its window is bounded by the calendar.
    """
    own = Window.partitionBy("factor")
    months = F.count("ic").over(own)
    mean = F.avg("ic").over(own)
    deviation = F.stddev_samp("ic").over(own)
    settled = F.when(F.abs(mean) < NOISE, 0.0).otherwise(mean)
    return coefficients.select(
        "factor",
        "date",
        "n_pairs",
        "ic",
        months.alias("n_months"),
        mean.alias("mean_ic"),
        F.when((months >= 2) & (deviation >= NOISE), F.try_divide(settled * F.sqrt(months), deviation)).alias("t_stat"),
        F.avg(F.when(F.col("ic").isNotNull(), (F.col("ic") > NOISE).cast("double"))).over(own).alias("hit_rate"),
    )


def factor_exposures(panel: DataFrame, holdings: DataFrame, factors: list[str]) -> DataFrame:
    """Weighted sum of the holdings' standardised factor values, per date and factor.

    A security's value on a date is the mean of its different values there; it is
    standardised over all securities of the date.  A missing value, or a factor that is the
    same for all, counts as 0; ``n_missing`` tells how many holdings lack a value.  The panel
    moves once, with all factors of a row in one array; only sums per date are unpivoted.
    """
    rows = panel.select("permno", "date", F.array(*[F.col(f).cast("double") for f in factors]).alias("v"))

    def own_value(i):
        known = F.array_distinct(F.filter(F.transform("versions", lambda v: v[i]), lambda x: x.isNotNull()))
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known))

    positions = F.sequence(F.lit(0), F.lit(len(factors) - 1))
    securities = rows.groupBy("date", "permno").agg(F.collect_set("v").alias("versions")).select(
        "date", "permno", F.when(F.size("versions") == 1, F.col("versions")[0]).otherwise(F.transform(positions, own_value)).alias("v")
    )
    spread = securities.select("date", F.posexplode("v").alias("i", "x")).groupBy("date", "i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.min("x").alias("low"), F.max("x").alias("high")
    )
    held = holdings.groupBy("date", "permno").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    values = held.join(securities, ["date", "permno"]).select("date", "weight", "n", F.posexplode("v").alias("i", "x"))
    varies = F.col("high") - F.col("low") > NOISE * F.greatest(F.abs("high"), F.abs("low"))
    z = F.when(F.col("x").isNotNull() & varies, (F.col("x") - F.col("mean")) / F.col("sd")).otherwise(0.0)
    exposures = values.join(spread, ["date", "i"]).groupBy("date", "i").agg(
        F.sum(F.col("weight") * z).alias("exposure"), F.sum(F.when(F.col("x").isNull(), F.col("n")).otherwise(0)).alias("n_missing")
    )
    names = F.array(*[F.lit(f) for f in factors])
    return exposures.select("date", names[F.col("i")].alias("factor"), "exposure", "n_missing")


def _pair_sums(mean: np.ndarray, scale: np.ndarray, chunk: int):
    """Per partition: sums of z, z^2, 1 and z z' over the rows where both of a pair are present."""

    def run(batches):
        total = None
        for pdf in batches:
            z = (pdf.to_numpy(dtype=np.float64, na_value=np.nan) - mean) / scale
            present = ~np.isnan(z)
            z = np.where(present, z, 0.0)
            sums = np.hstack([z, z * z, present]).T @ np.hstack([z, present])
            total = sums if total is None else total + sums
        if total is not None:
            flat = total.ravel()
            for c, start in enumerate(range(0, flat.size, chunk)):
                yield pd.DataFrame({"segment": [0], "chunk": [c], "values": [flat[start : start + chunk]]})

    return run


def factor_correlations(panel: DataFrame, factors: list[str], chunk: int = 8192) -> DataFrame:
    """Pearson correlation of every pair of factors over the rows that hold both.

    One pass sums small matrices per partition; the driver gets a few numbers for each
    pair.  Where a factor hardly varies on a pair's rows, those sums lose digits: such
    pairs are computed again from the rows themselves.
    """
    spark = panel.sparkSession
    factors = sorted(factors)
    p = len(factors)
    values = panel.select(*factors)
    columns = {
        r.factor: r
        for r in values.unpivot([], factors, "factor", "x")
        .groupBy("factor")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.min("x").alias("low"), F.max("x").alias("high"))
        .collect()
    }
    varies = np.array([f in columns and columns[f].low is not None and columns[f].low < columns[f].high for f in factors])
    mean = np.array([columns[f].mean if v else 0.0 for f, v in zip(factors, varies)])
    scale = np.array([columns[f].sd or 1.0 if v else 1.0 for f, v in zip(factors, varies)])

    partials = values.mapInPandas(_pair_sums(mean, scale, chunk), PARTIAL_SCHEMA)
    parts = sorted(sum_partials(partials, values.rdd.getNumPartitions()).collect(), key=lambda r: r.chunk)
    flat = np.concatenate([np.asarray(r["values"]) for r in parts]) if parts else np.zeros(6 * p * p)
    sums = flat.reshape(3 * p, 2 * p)
    products, first, squares, n = sums[:p, :p], sums[:p, p:], sums[p : 2 * p, p:], sums[2 * p :, p:]
    with np.errstate(invalid="ignore", divide="ignore"):
        spread = squares - first * first / n
        r = (products - first * first.T / n) / np.sqrt(spread * spread.T)
    narrow = ~(spread > 1e-5 * squares)
    defined = (n >= 2) & varies[:, None] & varies[None, :]
    again = defined & (narrow | narrow.T)
    exact = _pairs_from_rows(values, factors, [(i, j) for i, j in np.argwhere(again).tolist() if i < j])
    rows = []
    for i in range(p):
        for j in range(i + 1, p):
            value = exact.get((i, j)) if again[i, j] else float(r[i, j]) if defined[i, j] else None
            rows.append((factors[i], factors[j], int(round(n[i, j])), value))
    return spark.createDataFrame(rows, "factor_a string, factor_b string, n_rows long, correlation double")


def _pairs_from_rows(values: DataFrame, factors: list[str], pairs: list[tuple[int, int]]) -> dict:
    """Correlations of chosen pairs (at most all pairs of columns) by grouped aggregates over the rows."""
    if not pairs:
        return {}
    wanted = F.from_json(F.lit(json.dumps([{"i": i, "j": j} for i, j in pairs])), "array<struct<i:int,j:int>>")
    both = (
        values.select(F.array(*factors).alias("v"), F.explode(wanted).alias("pair"))
        .select("pair.i", "pair.j", F.expr("v[pair.i]").alias("a"), F.expr("v[pair.j]").alias("b"))
        .where("a is not null and b is not null")
    )
    found = both.groupBy("i", "j").agg(
        F.covar_pop("a", "b").alias("c"),
        F.stddev_pop("a").alias("sa"),
        F.stddev_pop("b").alias("sb"),
        (F.min("a") < F.max("a")).alias("a_varies"),
        (F.min("b") < F.max("b")).alias("b_varies"),
    )
    return {
        (r.i, r.j): r.c / r.sa / r.sb if r.a_varies and r.b_varies and r.sa and r.sb else None for r in found.collect()
    }
