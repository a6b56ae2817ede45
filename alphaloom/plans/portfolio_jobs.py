"""Portfolio formation and evaluation jobs on the stand-in momentum signal.

The stand-in strategy ranks clean panel rows by ``ret_12_1`` (past 12-1 month
return) in place of a model prediction, so the evaluation chain runs without a
fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import panel as P
from alphaloom.operators import performance as R
from alphaloom.operators import portfolio as PF
from alphaloom.plans.panel_jobs import clean_panel_wide, market_series

STAND_IN_SIGNAL = "ret_12_1"


def long_short_holdings(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top/bottom n rows by the stand-in signal over all dates at once."""
    return PF.long_short(clean_panel_wide(spark, data_dir), STAND_IN_SIGNAL, n)


def monthly_long_short_holdings(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top/bottom n rows by the stand-in signal on each date."""
    return PF.long_short(clean_panel_wide(spark, data_dir), STAND_IN_SIGNAL, n, by=["date"]).select(
        *PF.HOLDING_COLUMNS
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.portfolio_returns(monthly_long_short_holdings(spark, data_dir))


def portfolio_market_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = PF.align_market(portfolio_returns(spark, data_dir), market_series(spark, data_dir))
    return aligned.select("date", "portfolio_return", "rf", "sp_ret", "excess", "market_excess")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sharpe_ratio(portfolio_market_aligned(spark, data_dir))


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alpha_beta(portfolio_market_aligned(spark, data_dir))


def information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.information_ratio(portfolio_market_aligned(spark, data_dir))


def max_monthly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_monthly_loss(portfolio_market_aligned(spark, data_dir))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_returns(portfolio_market_aligned(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.drawdown_series(portfolio_market_aligned(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_drawdown(drawdown_series(spark, data_dir))


def turnover_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.turnover_exposure(monthly_long_short_holdings(spark, data_dir))


def turnover_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.turnover_traded(monthly_long_short_holdings(spark, data_dir))


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings = monthly_long_short_holdings(spark, data_dir)
    return R.report_from_holdings(holdings, market_series(spark, data_dir))


def factor_long_short_report(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Every factor as a monthly long/short signal: one performance row per factor.

    The panel is unpivoted to (factor, row) pairs and ranked per (factor, date); a
    factor without holdings keeps a row with n_months 0.
    """
    wide = clean_panel_wide(spark, data_dir)
    factors = P.factor_columns(wide.drop("year_month"))
    long = wide.select("stock_ticker", "date", "permno", "stock_exret", *factors).unpivot(
        ["stock_ticker", "date", "permno", "stock_exret"], factors, "factor", "value"
    )
    holdings = PF.long_short(long, "value", n, by=["factor", "date"])
    report = R.report_from_holdings(holdings, market_series(spark, data_dir), by=["factor"], with_turnover=False)
    names = spark.createDataFrame([(f,) for f in factors], "factor string")
    return F.broadcast(names).join(report, "factor", "left").select(
        "factor",
        "sharpe_ratio",
        "alpha",
        "beta",
        "information_ratio",
        "tracking_error",
        "max_monthly_loss",
        "max_drawdown",
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
    )
