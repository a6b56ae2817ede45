"""Long/short portfolio formation and monthly portfolio returns.

Rows are ranked by a signal with a full tiebreak (ticker, date, permno, then the
return with nulls first), since Spark has no row order.  Over all dates at once
the two legs are distributed top-k selections (``TakeOrderedAndProject``); per
group (``by``, e.g. each date) they are ``row_number`` windows whose limit Spark
applies partially before the shuffle (``WindowGroupLimit``), so a hot date never
moves more than n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.session import broadcast_if_small

HOLDING_COLUMNS = ["stock_ticker", "date", "permno", "stock_exret", "predicted_return", "leg", "weight"]


def _order(signal: str, descending: bool) -> list[Column]:
    if descending:
        return [
            F.col(signal).desc(),
            F.col("stock_ticker").asc(),
            F.col("date").asc(),
            F.col("permno").asc(),
            F.col("stock_exret").asc_nulls_first(),
        ]
    return [
        F.col(signal).asc(),
        F.col("stock_ticker").desc(),
        F.col("date").desc(),
        F.col("permno").desc(),
        F.col("stock_exret").desc_nulls_last(),
    ]


def long_short(
    df: DataFrame,
    signal: str = "predicted_return",
    n: int = 50,
    by: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Top n rows long (+1/k) and bottom n short (-1/k) by ``signal``.

    Rows with a null signal are dropped.  Within each ``by`` group (or over all rows
    when ``by`` is empty), k = min(n, m div 2) for m rows, so the legs never share a
    row.  The signal is returned as ``predicted_return``.
    """
    by = list(by or [])
    keep = list(keep or [])
    base = ["stock_ticker", "date", "permno", "stock_exret"]
    cols = list(dict.fromkeys(by + base + keep))
    rows = df.filter(F.col(signal).isNotNull() & ~F.isnan(signal)).select(*cols, F.col(signal).alias("__s"))
    if by:
        counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("__m"))
        legs = []
        for leg, desc in (("long", True), ("short", False)):
            w = Window.partitionBy(*by).orderBy(*_order("__s", desc))
            ranked = rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
            legs.append(ranked.withColumn("leg", F.lit(leg)))
        picked = legs[0].unionByName(legs[1]).join(counts, by)
    else:
        m = rows.agg(F.count(F.lit(1)).alias("__m"))
        legs = []
        for leg, desc in (("long", True), ("short", False)):
            top = rows.orderBy(*_order("__s", desc)).limit(n)
            # at most n rows after the limit, so a global window is fine
            w = Window.orderBy(*_order("__s", desc))
            legs.append(top.withColumn("__rn", F.row_number().over(w)).withColumn("leg", F.lit(leg)))
        picked = legs[0].unionByName(legs[1]).crossJoin(m)
    k = F.least(F.lit(n), F.floor(F.col("__m") / 2))
    sign = F.when(F.col("leg") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))
    out = picked.filter(F.col("__rn") <= k).withColumn("weight", sign / k)
    extra = [c for c in by + keep if c not in base]
    return out.select(*extra, *base, F.col("__s").alias("predicted_return"), "leg", "weight")


def portfolio_returns(holdings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum of weight x return per date; missing returns are skipped, all-missing gives 0."""
    by = list(by or [])
    return holdings.groupBy(*by, "date").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("stock_exret")), F.lit(0.0)).alias("portfolio_return"),
        F.count(F.lit(1)).alias("n_holdings"),
        F.count_if(F.col("stock_exret").isNull()).alias("n_missing"),
    )


def align_market(returns: DataFrame, market: DataFrame, how: str = "inner", subtract_rf: bool = True) -> DataFrame:
    """Join the market series on date and form returns over the risk-free rate.

    With ``subtract_rf`` false, the portfolio's returns count as excess returns already and stay as they are.
    The market series has one row per month, so it is broadcast after a size check.
    """
    m = broadcast_if_small(market.select("date", "rf", "sp_ret"))
    joined = returns.join(m, "date", how)
    excess = F.col("portfolio_return") - F.col("rf") if subtract_rf else F.col("portfolio_return")
    return joined.withColumn("excess", excess).withColumn(
        "market_excess", F.col("sp_ret") - F.col("rf")
    )
