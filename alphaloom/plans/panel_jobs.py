"""Panel preparation and profiling jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.functions.dates import RESEARCH_END, RESEARCH_START, in_range
from alphaloom.operators import panel as P
from alphaloom.operators import quantiles as Q
from alphaloom.plans import inputs
from alphaloom.session import cut_lineage, job_dir

log = logging.getLogger(__name__)

QUARTILES = [0.25, 0.5, 0.75]


def clean_panel_wide(spark: SparkSession, data_dir: str, snap: bool = False) -> DataFrame:
    """The clean panel with one column per factor (for jobs that use a few factors)."""
    return P.clean_panel(inputs.panel(spark, data_dir), snap=snap)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel with the ``factors`` map (date, stock_ticker, permno, stock_exret, factors, year_month)."""
    return P.with_factor_map(clean_panel_wide(spark, data_dir))


def clean_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw panel, report repeated keys, and store the clean panel table.

    The table is written (replacing earlier output) below the shared folder and the
    returned frame reads it back.
    """
    wide = clean_panel_wide(spark, data_dir)
    repeated = wide.groupBy("stock_ticker", "date").count().where("count > 1").count()
    log.info("clean panel: %d (stock_ticker, date) keys occur more than once", repeated)
    out = job_dir(spark, "clean_panel", data_dir)
    sources.write_table(P.with_factor_map(wide), out)
    return spark.read.parquet(out)


def unique_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with one row per ticker and date.

    Exact copies are dropped.  Where rows of one key disagree, nothing tells which is
    right: all of them go to a quarantine table and none to the unique panel.
    """
    rows = cut_lineage(spark, P.mark_conflicts(clean_panel_wide(spark, data_dir)))
    out = job_dir(spark, "unique_panel", data_dir)
    factors = P.factor_columns(rows.drop("year_month"))
    sources.write_table(
        P.with_factor_map(rows.where("in_conflict"), factors), job_dir(spark, "panel_quarantine", data_dir)
    )
    sources.write_table(P.with_factor_map(rows.where("not in_conflict"), factors), out)
    return spark.read.parquet(out)


def security_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which security carried which ticker when.

    Rows of dates on which a security carries several tickers go to a conflict table.
    """
    wide = clean_panel_wide(spark, data_dir)
    conflicts = wide.join(P.ticker_conflicts(wide), ["permno", "date"], "left_semi")
    sources.write_table(P.with_factor_map(conflicts), job_dir(spark, "ticker_conflicts", data_dir))
    out = job_dir(spark, "security_history", data_dir)
    sources.write_table(P.ticker_spells(wide), out)
    return spark.read.parquet(out)


def month_end_snapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel keeping off-month-end rows, moved to their calendar month-end."""
    return P.with_factor_map(clean_panel_wide(spark, data_dir, snap=True))


def ticker_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ticker_month_coverage(inputs.panel(spark, data_dir))


def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(inputs.panel(spark, data_dir))


def panel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.key_audit(clean_panel_wide(spark, data_dir))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ticker_universe(clean_panel_wide(spark, data_dir))


def describe_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_keys(clean_panel_wide(spark, data_dir))


def describe_panel_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max of the target and every factor."""
    wide = clean_panel_wide(spark, data_dir).drop("year_month")
    cols = ["stock_exret"] + P.factor_columns(wide)
    long = wide.select(*cols).unpivot([], cols, "column", "value")
    basic = cut_lineage(spark, long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ))
    bounds = cut_lineage(spark, Q.column_bounds(wide.select(*cols), basic, QUARTILES))
    quart = Q.exact_quantiles(long, ["column"], "value", QUARTILES, ["p25", "p50", "p75"], bounds=bounds)
    return basic.join(quart, "column", "left").select(
        "column",
        F.col("count").cast("long"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def approx_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error far below 1% of the count) and exact counts."""
    wide = clean_panel_wide(spark, data_dir).drop("year_month")
    cols = ["stock_exret"] + P.factor_columns(wide)
    counts = wide.select(*cols).unpivot([], cols, "column", "value").groupBy("column").agg(F.count("value").alias("count"))
    quartiles = Q.column_quantiles(wide, cols, QUARTILES, accuracy=10_000)
    return counts.join(quartiles, "column").select(
        "column", "count", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    )


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark and risk-free returns of the research range."""
    m = inputs.market(spark, data_dir)
    return m.filter(in_range("date", RESEARCH_START, RESEARCH_END)).select("date", "rf", "sp_ret")
