"""Model-driven portfolio, evaluation, signal frame, backtest and report jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.functions.dates import RESEARCH_END, RESEARCH_START, in_range
from alphaloom.operators import models as M
from alphaloom.operators import panel as P
from alphaloom.operators import performance as R
from alphaloom.operators import portfolio as PF
from alphaloom.operators import reports as RP
from alphaloom.operators import sentiment as S
from alphaloom.operators import signals as SG
from alphaloom.plans import inputs
from alphaloom.plans.filing_jobs import lexicon_events
from alphaloom.plans.model_jobs import stored_model
from alphaloom.plans.panel_jobs import clean_panel_wide, market_series
from alphaloom.session import job_dir, path_missing

# ----------------------------------------------------------- portfolio from model


def holdings_path(spark: SparkSession, data_dir: str) -> str:
    """Where the holdings formed from the input tables as they stand are stored."""
    version = inputs.version(
        spark, data_dir, "stock_panel", "factor_list", "company_pages", "filing_feed", "filing_docs", "tone_lexicon"
    )
    return job_dir(spark, f"holdings/{version}", data_dir)


def portfolio_construction_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Score the panel with sentiment using the stored model; hold the n best rows long
    and the n worst short over all dates; store the holdings.

    Rows are scored before sentiment joins them, so that the factors do not move.  A filter on
    the score must not cross that join either: over many factors, planning it takes the
    driver's memory.
    """
    model = stored_model(spark, data_dir)
    scored = M.predict_returns(clean_panel_wide(spark, data_dir), model).select(*P.KEY_COLUMNS, "predicted_return")
    attached = S.attach_exact(scored, lexicon_events(spark, data_dir))
    holdings = PF.long_short(attached, "predicted_return", n, keep=["form_type", "sentiment"])
    holdings = holdings.select(
        "stock_ticker", "date", "permno", "stock_exret", "form_type", "sentiment", "predicted_return", "leg", "weight"
    )
    out = holdings_path(spark, data_dir)
    sources.write_table(holdings, out)
    return spark.read.schema(sources.tables.HOLDINGS_SCHEMA).parquet(out)


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Stored holdings with a declared schema; fails when weight, stock_exret or date is absent."""
    cols = spark.read.parquet(path).columns
    for needed in ("weight", "stock_exret", "date"):
        if needed not in cols:
            raise ValueError(f"holdings lack column {needed!r}")
    return spark.read.schema(sources.tables.HOLDINGS_SCHEMA).parquet(path)


def performance_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored holdings and the market series, compute monthly returns and the report.

    The monthly return series and the wealth curves are kept as tables.
    """
    path = holdings_path(spark, data_dir)
    try:
        holdings = read_holdings(spark, path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        portfolio_construction_job(spark, data_dir)
        holdings = read_holdings(spark, path)
    holdings = holdings.filter(in_range("date", RESEARCH_START, RESEARCH_END))
    market = market_series(spark, data_dir)
    returns_path = job_dir(spark, "portfolio_returns", data_dir)
    sources.write_table(PF.portfolio_returns(holdings), returns_path)
    aligned = PF.align_market(spark.read.parquet(returns_path), market)
    sources.write_table(R.cumulative_returns(aligned), job_dir(spark, "wealth_curves", data_dir))
    return R.report_from_holdings(holdings, market)


# ------------------------------------------------------------------ signal frame


def signal_frame_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel rows with the model prediction, same-day mean sentiment and sp_ret."""
    model = stored_model(spark, data_dir)
    wide = M.predict_returns(clean_panel_wide(spark, data_dir), model)
    wide = S.attach_exact_mean(wide, lexicon_events(spark, data_dir))
    return PF.align_market(
        wide.withColumn("portfolio_return", F.lit(0.0)), market_series(spark, data_dir), how="left"
    ).drop("portfolio_return", "rf", "excess", "market_excess")


def signal_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the signal frame: prediction, filing sentiment and benchmark on each panel row."""
    wide = signal_frame_wide(spark, data_dir)
    added = ("predicted_return", "sentiment", "sp_ret")
    factors = P.factor_columns(wide.drop("year_month", *added))
    out_df = P.with_factor_map(wide, factors, keep=added)
    out = job_dir(spark, "signal_frame", data_dir)
    sources.write_table(out_df, out)
    return spark.read.parquet(out)


# ------------------------------------------------------------- stand-in bar chain


def signal_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per ticker and month: price (prc), stand-in prediction (ret_12_1), month sentiment."""
    wide = S.attach_month(clean_panel_wide(spark, data_dir), lexicon_events(spark, data_dir))
    return SG.bars(wide, "prc", "ret_12_1", "sentiment").select(
        "stock_ticker", "date", "price", "predicted_return", "sentiment"
    )


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.trade_signals(signal_bars(spark, data_dir)).select("stock_ticker", "date", "entry", "exit")


def position_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.position_state(SG.trade_signals(signal_bars(spark, data_dir))).select(
        "stock_ticker", "date", "position"
    )


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.position_state(SG.trade_signals(signal_bars(spark, data_dir)))


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.trade_ledger(_positions(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = _positions(spark, data_dir)
    return SG.equity_curve(pos, SG.trade_ledger(pos))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.bar_returns(equity_curve(spark, data_dir))


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.yearly_returns(bar_returns(spark, data_dir))


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_return_matrix(bar_returns(spark, data_dir))


def drawdown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.drawdown_periods(equity_curve(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.rolling_beta(bar_returns(spark, data_dir), market_series(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.rolling_volatility(bar_returns(spark, data_dir))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.rolling_sharpe(bar_returns(spark, data_dir))


def tear_sheet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    eq = equity_curve(spark, data_dir)
    return RP.tear_sheet_returns(SG.bar_returns(eq), eq)


def tear_sheet_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.tear_sheet_distribution(bar_returns(spark, data_dir))


def tear_sheet_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.tear_sheet_benchmark(bar_returns(spark, data_dir), market_series(spark, data_dir))


# --------------------------------------------------------- model-driven backtest


def _backtest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = signal_frame_wide(spark, data_dir)
    return SG.bars(frame, "prc", "predicted_return", "sentiment")


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rule per ticker over the signal frame; store ledger and equity curve;
    one row per ticker with its number of trades and final account value."""
    pos = SG.position_state(SG.trade_signals(_backtest_bars(spark, data_dir)))
    ledger_path = job_dir(spark, "trade_ledger", data_dir)
    sources.write_table(SG.trade_ledger(pos), ledger_path)
    ledger = spark.read.parquet(ledger_path)
    equity_path = job_dir(spark, "equity_curve", data_dir)
    sources.write_table(SG.equity_curve(pos, ledger), equity_path)
    equity = spark.read.parquet(equity_path)
    return SG.backtest_summary(pos, ledger, equity)


def backtest_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML tear sheet per ticker over the backtest's account values and returns against
    the benchmark; pages are stored as a table (stock_ticker, html)."""
    signal_backtest_job(spark, data_dir)
    equity = spark.read.parquet(job_dir(spark, "equity_curve", data_dir))
    returns = SG.bar_returns(equity)
    market = market_series(spark, data_dir)
    summary = (
        RP.tear_sheet_returns(returns, equity)
        .join(RP.tear_sheet_distribution(returns), "stock_ticker", "left")
        .join(RP.tear_sheet_benchmark(returns, market), "stock_ticker", "left")
    )
    pages = RP.html_tear_sheet(summary, equity)
    out = job_dir(spark, "tear_sheets", data_dir)
    sources.write_table(pages, out)
    return spark.read.parquet(out)
