"""Report tables over per-ticker bar returns and account values.

These are the figures a tear sheet shows, as tables: yearly and monthly compounded
returns, drawdown spells, rolling beta, volatility and Sharpe, and summary
statistics.  Windows are partitioned by ticker and bounded by its bars.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.session import broadcast_if_small

Z95 = 1.6448536


def _valid(returns: DataFrame) -> DataFrame:
    return returns.filter(F.col("ret").isNotNull())


def yearly_returns(returns: DataFrame) -> DataFrame:
    r = _valid(returns)
    return r.groupBy("stock_ticker", F.year("date").cast("int").alias("year")).agg(
        (F.product(F.lit(1.0) + F.col("ret")) - 1).alias("yearly_return"),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
    )


def monthly_return_matrix(returns: DataFrame) -> DataFrame:
    r = _valid(returns).select(
        "stock_ticker", F.year("date").cast("int").alias("year"), F.month("date").alias("month"), "ret"
    )
    piv = r.groupBy("stock_ticker", "year").pivot("month", list(range(1, 13))).agg(
        F.product(F.lit(1.0) + F.col("ret")) - 1
    )
    return piv.select("stock_ticker", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def drawdown_spells(equity: DataFrame) -> DataFrame:
    """Every maximal run of bars below the running peak, with trough, end, depth, length."""
    w = Window.partitionBy("stock_ticker").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = equity.select(
        "stock_ticker",
        "date",
        "value",
        F.max("value").over(run).alias("peak"),
        F.lead("date").over(w).alias("next_date"),
    )
    below = F.col("value") < F.col("peak")
    e = e.withColumn("below", below).withColumn(
        "spell", F.sum(F.when(below, F.lit(0)).otherwise(F.lit(1))).over(run)
    )
    spells = e.filter("below").groupBy("stock_ticker", "spell").agg(
        F.min("date").alias("start_date"),
        F.min(F.struct("value", "date")).alias("t"),
        F.max(F.struct("date", "next_date")).alias("last"),
        F.min(F.col("value") / F.col("peak")).alias("ratio"),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
    )
    return spells.select(
        "stock_ticker",
        "start_date",
        F.col("t.date").alias("trough_date"),
        F.col("last.next_date").alias("end_date"),
        (F.col("ratio") - 1).alias("depth"),
        "n_bars",
    )


def drawdown_periods(equity: DataFrame, n: int = 5) -> DataFrame:
    spells = drawdown_spells(equity)
    w = Window.partitionBy("stock_ticker").orderBy(F.col("depth").asc(), F.col("start_date").asc())
    ranked = spells.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("stock_ticker", "rank", "start_date", "trough_date", "end_date", "depth", "n_bars")


def _rolling(n: int):
    return Window.partitionBy("stock_ticker").orderBy("date").rowsBetween(1 - n, 0)


def with_market(returns: DataFrame, market: DataFrame) -> DataFrame:
    m = broadcast_if_small(market.select("date", "sp_ret"))
    return _valid(returns).join(m, "date")


def rolling_beta(returns: DataFrame, market: DataFrame, windows=(6, 12)) -> DataFrame:
    r = with_market(returns, market)
    cols = []
    for n in windows:
        w = _rolling(n)
        full = F.count(F.lit(1)).over(w) == n
        cols.append(F.when(full, F.regr_slope("ret", "sp_ret").over(w)).alias(f"beta_{n}"))
    return r.select("stock_ticker", "date", *cols)


def rolling_volatility(returns: DataFrame, window: int = 6, periods: int = 12) -> DataFrame:
    w = _rolling(window)
    full = F.count(F.lit(1)).over(w) == window
    vol = F.when(full, F.lit(math.sqrt(periods)) * F.stddev_samp("ret").over(w))
    return _valid(returns).select("stock_ticker", "date", vol.alias("volatility"))


def rolling_sharpe(returns: DataFrame, window: int = 6, periods: int = 12) -> DataFrame:
    w = _rolling(window)
    full = F.count(F.lit(1)).over(w) == window
    sd = F.stddev_samp("ret").over(w)
    sr = F.when(full & (sd > 0), F.lit(math.sqrt(periods)) * F.avg("ret").over(w) / sd)
    return _valid(returns).select("stock_ticker", "date", sr.alias("sharpe"))


def tear_sheet_returns(returns: DataFrame, equity: DataFrame, periods: int = 12) -> DataFrame:
    r = _valid(returns)
    g = r.groupBy("stock_ticker").agg(
        F.count(F.lit(1)).alias("n"),
        (F.product(F.lit(1.0) + F.col("ret")) - 1).alias("total_return"),
        F.avg("ret").alias("mean"),
        F.stddev_samp("ret").alias("sd"),
        F.sum(F.pow(F.least(F.col("ret"), F.lit(0.0)), 2)).alias("down2"),
    )
    dd = drawdown_spells(equity).groupBy("stock_ticker").agg(F.min("depth").alias("max_drawdown"))
    g = g.join(dd, "stock_ticker", "left").withColumn("max_drawdown", F.coalesce("max_drawdown", F.lit(0.0)))
    root = math.sqrt(periods)
    has_sd = (F.col("n") >= 2) & (F.col("sd") > 0)
    cagr = F.when(
        F.col("total_return") > -1, F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(periods)) / F.col("n")) - 1
    )
    downside = F.sqrt(F.col("down2") / F.col("n"))
    out = g.select(
        "stock_ticker",
        "total_return",
        cagr.alias("cagr"),
        F.when(F.col("n") >= 2, F.lit(root) * F.col("sd")).alias("volatility"),
        F.when(has_sd, F.lit(root) * F.col("mean") / F.col("sd")).alias("sharpe"),
        F.when((F.col("n") >= 2) & (downside > 0), F.lit(root) * F.col("mean") / downside).alias("sortino"),
        "max_drawdown",
    )
    return out.withColumn(
        "calmar", F.when(F.col("max_drawdown") < 0, F.col("cagr") / F.abs("max_drawdown"))
    )


def tear_sheet_distribution(returns: DataFrame) -> DataFrame:
    r = _valid(returns)
    whole = Window.partitionBy("stock_ticker")
    r = r.withColumn("__var", F.avg("ret").over(whole) - F.lit(Z95) * F.stddev_samp("ret").over(whole))
    nz = F.col("ret") != 0
    gain = F.when(F.col("ret") > 0, F.col("ret"))
    loss = F.when(F.col("ret") < 0, F.col("ret"))
    g = r.groupBy("stock_ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness("ret").alias("g1"),
        F.kurtosis("ret").alias("g2"),
        F.stddev_samp("ret").alias("sd"),
        F.first("__var").alias("var_95"),
        F.avg(F.when(F.col("ret") < F.col("__var"), F.col("ret"))).alias("__cvar"),
        F.count_if(nz).alias("n_nz"),
        F.count_if(F.col("ret") > 0).alias("n_gain"),
        F.avg(gain).alias("mean_gain"),
        F.avg(loss).alias("mean_loss"),
        F.sum(gain).alias("sum_gain"),
        F.sum(loss).alias("sum_loss"),
        F.max("ret").alias("best"),
        F.min("ret").alias("worst"),
    )
    n = F.col("n").cast("double")
    varies = F.col("sd") > 0
    skew = F.when((F.col("n") >= 3) & varies, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        (F.col("n") >= 4) & varies, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return g.select(
        "stock_ticker",
        skew.alias("skew"),
        kurt.alias("kurtosis"),
        "var_95",
        F.coalesce("__cvar", "var_95").alias("cvar_95"),
        F.when(F.col("n_nz") > 0, F.col("n_gain") / F.col("n_nz")).alias("win_rate"),
        F.when(F.col("mean_loss") < 0, F.col("mean_gain") / F.abs("mean_loss")).alias("payoff_ratio"),
        F.when(F.col("sum_loss") < 0, F.coalesce("sum_gain", F.lit(0.0)) / F.abs("sum_loss")).alias("profit_factor"),
        "best",
        "worst",
    )


def tear_sheet_benchmark(returns: DataFrame, market: DataFrame, periods: int = 12) -> DataFrame:
    r = with_market(returns, market)
    g = r.groupBy("stock_ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("ret", "sp_ret").alias("beta"),
        F.regr_intercept("ret", "sp_ret").alias("a"),
        F.covar_pop("ret", "sp_ret").alias("cv"),
        F.var_pop("ret").alias("vr"),
        F.var_pop("sp_ret").alias("vm"),
    )
    ok = (F.col("n") >= 2) & (F.col("vr") > 0) & (F.col("vm") > 0)
    return g.select(
        "stock_ticker",
        F.when(ok, F.col("beta")).alias("beta"),
        F.when(ok, F.lit(float(periods)) * F.col("a")).alias("alpha"),
        F.when(ok, F.try_divide(F.col("cv") * F.col("cv"), F.col("vr") * F.col("vm"))).alias("r2"),
    )


def html_tear_sheet(summary: DataFrame, equity: DataFrame, width: int = 640, height: int = 200) -> DataFrame:
    """One HTML page per ticker: a figures table and an SVG line of account value.

    The chart's points are gathered per ticker (at most one per bar) and scaled with
    array functions, so the page is built in the JVM without a plotting library.
    """
    pts = equity.groupBy("stock_ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("pts"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    n = F.greatest(F.size("pts") - 1, F.lit(1))
    span = F.greatest(F.col("hi") - F.col("lo"), F.lit(1e-12))
    coords = F.transform(
        "pts",
        lambda p, i: F.concat_ws(
            ",",
            F.round(i * F.lit(float(width)) / n, 1).cast("string"),
            F.round(F.lit(float(height)) - (p["value"] - F.col("lo")) * F.lit(float(height)) / span, 1).cast("string"),
        ),
    )
    svg = F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}">'),
        F.lit('<polyline fill="none" stroke="#3366cc" stroke-width="1.5" points="'),
        F.array_join(coords, " "),
        F.lit('"/></svg>'),
    )
    figures = [c for c in summary.columns if c != "stock_ticker"]
    rows = F.concat(
        *[
            F.concat(F.lit(f"<tr><th>{c}</th><td>"), F.coalesce(F.round(F.col(c).cast("double"), 4).cast("string"), F.lit("")), F.lit("</td></tr>"))
            for c in figures
        ]
    )
    page = summary.join(pts, "stock_ticker", "left").select(
        "stock_ticker",
        F.concat(
            F.lit("<html><head><meta charset=\"utf-8\"><title>Tear sheet "),
            F.col("stock_ticker"),
            F.lit("</title></head><body><h1>"),
            F.col("stock_ticker"),
            F.lit("</h1><table>"),
            rows,
            F.lit("</table><h2>Account value</h2>"),
            F.coalesce(svg, F.lit("")),
            F.lit("</body></html>"),
        ).alias("html"),
    )
    return page
