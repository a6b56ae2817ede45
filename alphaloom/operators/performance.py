"""Performance and risk figures of monthly return series.

Every function takes a series with ``date`` and optional ``by`` columns (one
series per strategy, factor or ticker).  Aggregates run as one grouped pass;
running figures are windows partitioned by ``by`` (a series has one row per
month, so each window partition is bounded by the calendar).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SQRT12 = math.sqrt(12.0)


def _w(by: list[str]):
    return Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _group(df: DataFrame, by: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def sharpe_ratio(aligned: DataFrame, by=None, periods: int = 12) -> DataFrame:
    by = list(by or [])
    g = _group(
        aligned,
        by,
        F.avg("excess").alias("__m"),
        F.stddev_samp("excess").alias("__sd"),
        F.count(F.lit(1)).alias("n_months"),
    )
    ok = (F.col("n_months") >= 2) & (F.col("__sd") > 0)
    sr = F.when(ok, F.lit(math.sqrt(periods)) * F.col("__m") / F.col("__sd"))
    return g.select(*by, sr.alias("sharpe_ratio"), F.col("n_months").cast("long"))


def alpha_beta(aligned: DataFrame, by=None, periods: int = 12) -> DataFrame:
    by = list(by or [])
    g = _group(
        aligned,
        by,
        F.regr_slope("excess", "market_excess").alias("beta"),
        F.regr_intercept("excess", "market_excess").alias("__a"),
        F.count(F.lit(1)).alias("__n"),
        F.var_pop("market_excess").alias("__vm"),
    )
    ok = (F.col("__n") >= 2) & (F.col("__vm") > 0)
    return g.select(
        *by,
        F.when(ok, F.lit(float(periods)) * F.col("__a")).alias("alpha"),
        F.when(ok, F.col("beta")).alias("beta"),
    )


def information_ratio(aligned: DataFrame, by=None, periods: int = 12) -> DataFrame:
    by = list(by or [])
    active = F.col("excess") - F.col("market_excess")
    g = _group(
        aligned,
        by,
        F.avg(active).alias("__m"),
        F.stddev_samp(active).alias("__sd"),
        F.count(F.lit(1)).alias("__n"),
    )
    te = F.when(F.col("__n") >= 2, F.lit(math.sqrt(periods)) * F.col("__sd"))
    return g.select(*by, te.alias("tracking_error"), "__m").select(
        *by,
        "tracking_error",
        F.when(F.col("tracking_error") > 0, F.lit(float(periods)) * F.col("__m") / F.col("tracking_error")).alias(
            "information_ratio"
        ),
    )


def max_monthly_loss(aligned: DataFrame, by=None) -> DataFrame:
    by = list(by or [])
    g = _group(aligned, by, F.min(F.struct("portfolio_return", "date")).alias("__w"))
    return g.select(*by, F.col("__w.portfolio_return").alias("max_monthly_loss"), F.col("__w.date").alias("date"))


def cumulative_returns(aligned: DataFrame, by=None) -> DataFrame:
    """Running growth of one unit: wealth = prod(1 + e), market_wealth = prod(1 + m)."""
    by = list(by or [])
    w = _w(by)
    return aligned.select(
        *by,
        "date",
        F.product(F.lit(1.0) + F.col("excess")).over(w).alias("wealth"),
        F.product(F.lit(1.0) + F.col("market_excess")).over(w).alias("market_wealth"),
    )


def drawdown_series(aligned: DataFrame, by=None, include_initial: bool = False) -> DataFrame:
    """Drawdown below the running peak of wealth; the starting 1 counts only with ``include_initial``."""
    by = list(by or [])
    w = _w(by)
    wealth = aligned.select(*by, "date", F.product(F.lit(1.0) + F.col("excess")).over(w).alias("wealth"))
    peak = F.max("wealth").over(w)
    if include_initial:
        peak = F.greatest(peak, F.lit(1.0))
    out = wealth.withColumn("peak", peak)
    return out.withColumn("drawdown", F.try_divide(F.col("wealth") - F.col("peak"), F.col("peak")))


def max_drawdown(drawdowns: DataFrame, by=None) -> DataFrame:
    by = list(by or [])
    g = _group(drawdowns, by, F.min(F.struct("drawdown", "date")).alias("__d"))
    return g.select(*by, F.col("__d.drawdown").alias("max_drawdown"), F.col("__d.date").alias("trough_date"))


def turnover_exposure(holdings: DataFrame, by=None, periods: int = 12) -> DataFrame:
    """12 x mean |g(d) - g(previous date)|, g = half the gross weight of a date."""
    by = list(by or [])
    g = holdings.groupBy(*by, "date").agg((F.sum(F.abs("weight")) / 2).alias("g"))
    w = Window.partitionBy(*by).orderBy("date")
    change = g.withColumn("chg", F.abs(F.col("g") - F.lag("g").over(w)))
    return _group(change, by, (F.lit(float(periods)) * F.avg("chg")).alias("turnover"))


def turnover_traded(holdings: DataFrame, by=None, periods: int = 12) -> DataFrame:
    """12 x mean over dates of half the summed absolute weight change per ticker.

    Each (date, ticker) weight is emitted as the current weight of its date and as
    the previous weight of the next holding date, then summed per (date, ticker):
    no self-join of the holdings.
    """
    by = list(by or [])
    w_t = holdings.groupBy(*by, "date", "stock_ticker").agg(F.sum("weight").alias("w"))
    dates = holdings.select(*by, "date").distinct()
    wd = Window.partitionBy(*by).orderBy("date")
    dates = dates.withColumn("next_date", F.lead("date").over(wd)).withColumn(
        "is_first", F.lag("date").over(wd).isNull()
    )
    tagged = w_t.join(dates, by + ["date"])
    cur = tagged.select(*by, "date", "stock_ticker", F.col("w").alias("cur"), F.lit(0.0).alias("prev"), "is_first")
    nxt = tagged.filter(F.col("next_date").isNotNull()).select(
        *by,
        F.col("next_date").alias("date"),
        "stock_ticker",
        F.lit(0.0).alias("cur"),
        F.col("w").alias("prev"),
        F.lit(False).alias("is_first"),
    )
    both = cur.unionByName(nxt).groupBy(*by, "date", "stock_ticker").agg(
        F.sum("cur").alias("cur"), F.sum("prev").alias("prev"), F.max("is_first").alias("is_first")
    )
    per_date = both.groupBy(*by, "date").agg(
        (F.sum(F.abs(F.col("cur") - F.col("prev"))) / 2).alias("c"), F.max("is_first").alias("is_first")
    )
    return _group(per_date.filter(~F.col("is_first")), by, (F.lit(float(periods)) * F.avg("c")).alias("turnover"))


def performance_report(aligned: DataFrame, holdings: DataFrame | None, by=None, periods: int = 12) -> DataFrame:
    """Sharpe, alpha, beta, information ratio, tracking error, worst month, max drawdown,
    turnover and month count, one row per ``by`` group.

    Turnover uses every holding date; the other figures use dates matched to the market.
    """
    by = list(by or [])
    parts = [
        sharpe_ratio(aligned, by, periods),
        alpha_beta(aligned, by, periods),
        information_ratio(aligned, by, periods),
        max_monthly_loss(aligned, by).drop("date"),
        max_drawdown(drawdown_series(aligned, by), by).drop("trough_date"),
    ]
    if holdings is not None:
        parts.append(turnover_exposure(holdings, by, periods))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, by, "full") if by else out.crossJoin(p)
    cols = [
        "sharpe_ratio",
        "alpha",
        "beta",
        "information_ratio",
        "tracking_error",
        "max_monthly_loss",
        "max_drawdown",
    ]
    if holdings is not None:
        cols.append("turnover")
    return out.select(*by, *cols, F.coalesce(F.col("n_months"), F.lit(0)).cast("long").alias("n_months"))


def report_from_holdings(holdings: DataFrame, market: DataFrame, by=None, with_turnover: bool = True, periods: int = 12) -> DataFrame:
    """The performance report computed from one pass over the holdings.

    Holdings are reduced to one row per (``by``, date) with the portfolio return and
    half the gross weight; that series (months x groups rows) is checkpointed, and
    every figure is derived from it, so the holdings are read once however many
    figures are reported.
    """
    from alphaloom.session import broadcast_if_small, cut_lineage

    by = list(by or [])
    per_date = holdings.groupBy(*by, "date").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("stock_exret")), F.lit(0.0)).alias("portfolio_return"),
        (F.sum(F.abs("weight")) / 2).alias("g"),
    )
    m = broadcast_if_small(market.select("date", "rf", "sp_ret"))
    series = cut_lineage(holdings.sparkSession, per_date.join(m, "date", "left"))
    aligned = series.filter(F.col("rf").isNotNull() & F.col("sp_ret").isNotNull()).withColumn(
        "excess", F.col("portfolio_return") - F.col("rf")
    ).withColumn("market_excess", F.col("sp_ret") - F.col("rf"))
    report = performance_report(aligned, None, by, periods)
    if with_turnover:
        w = Window.partitionBy(*by).orderBy("date")
        chg = series.withColumn("chg", F.abs(F.col("g") - F.lag("g").over(w)))
        turnover = _group(chg, by, (F.lit(float(periods)) * F.avg("chg")).alias("turnover"))
        report = report.join(turnover, by, "full") if by else report.crossJoin(turnover)
        cols = [c for c in report.columns if c not in by and c not in ("turnover", "n_months")]
        report = report.select(*by, *cols, "turnover", "n_months")
    return report
