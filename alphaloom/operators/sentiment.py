"""Dated filing sentiment events and their attachment to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.session import broadcast_if_small

EVENT_COLUMNS = ["stock_ticker", "accession_number", "date", "form_type", "sentiment"]


def sentiment_events(tickers: DataFrame, filings: DataFrame, scores: DataFrame) -> DataFrame:
    """(ticker, accession) events: ticker's cik = filing's cik, filing link = scored url.

    ``tickers`` has one row per looked-up ticker, so it is broadcast after a size
    check; the filing-to-score join is a shuffle join on the unique url.
    """
    t = broadcast_if_small(tickers.select("stock_ticker", "cik"))
    joined = filings.join(t, "cik").join(
        scores.select(F.col("url").alias("filing_href"), "sentiment"), "filing_href"
    )
    return joined.select(
        "stock_ticker", "accession_number", F.col("filing_date").alias("date"), "form_type", "sentiment"
    )


def attach_exact(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Left join on (ticker, same date): k events give k rows, none gives sentiment 0."""
    e = events.select("stock_ticker", "date", "form_type", F.col("sentiment").alias("__s"))
    return panel.join(e, ["stock_ticker", "date"], "left").withColumn(
        "sentiment", F.coalesce(F.col("__s"), F.lit(0.0))
    ).drop("__s")


def attach_exact_mean(panel: DataFrame, events: DataFrame) -> DataFrame:
    """One sentiment per panel row: the mean of same-day events, 0 when none."""
    e = events.groupBy("stock_ticker", "date").agg(F.avg("sentiment").alias("__s"))
    return panel.join(e, ["stock_ticker", "date"], "left").withColumn(
        "sentiment", F.coalesce(F.col("__s"), F.lit(0.0))
    ).drop("__s")


def attach_month(panel: DataFrame, events: DataFrame) -> DataFrame:
    """One row per panel row: number and mean of the ticker's events in its month.

    Events are aggregated per (ticker, month) before the join, so the panel side
    never multiplies.
    """
    e = events.groupBy("stock_ticker", F.trunc("date", "month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("__n"), F.avg("sentiment").alias("__s")
    )
    out = panel.join(e, ["stock_ticker", "year_month"], "left")
    return out.withColumn("n_filings", F.coalesce(F.col("__n"), F.lit(0)).cast("long")).withColumn(
        "sentiment", F.coalesce(F.col("__s"), F.lit(0.0))
    ).drop("__n", "__s")


def monthly_returns(panel: DataFrame) -> DataFrame:
    """Mean return of each upper-cased ticker in each month; months without a return are absent."""
    return panel.where("stock_exret is not null").groupBy(F.upper("stock_ticker").alias("ticker"), "year_month").agg(
        F.avg("stock_exret").alias("month_return")
    )


def event_study(panel: DataFrame, events: DataFrame, months: int = 3, noise: float = 1e-12) -> DataFrame:
    """Mean return in each month around the events, by form type and tone.

    A ticker's return in a month is the mean of its rows' returns.  An event without a
    return in a month does not count there; several events in one month each count.
    """
    returns = monthly_returns(panel)
    tone = F.when(F.col("sentiment") > noise, "positive").when(F.col("sentiment") < -noise, "negative").otherwise("neutral")
    around = events.select(
        F.upper("stock_ticker").alias("ticker"),
        "form_type",
        tone.alias("tone"),
        F.trunc("date", "month").alias("event_month"),
        F.explode(F.sequence(F.lit(-months), F.lit(months))).alias("month_offset"),
    ).withColumn("year_month", F.add_months("event_month", F.col("month_offset")))
    found = around.join(returns, ["ticker", "year_month"]).groupBy("form_type", "tone", "month_offset").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("month_return").alias("mean_exret"),
        F.stddev_samp("month_return").alias("deviation"),
    )
    t_stat = F.try_divide(F.col("mean_exret") * F.sqrt("n_events"), F.col("deviation"))
    known = (F.col("n_events") >= 2) & (F.col("deviation") >= noise)
    return found.select("form_type", "tone", "month_offset", "n_events", "mean_exret", F.when(known, t_stat).alias("t_stat"))


def sentiment_coverage(attached: DataFrame) -> DataFrame:
    """Per calendar year: rows, rows with a same-month filing, coverage and their mean score."""
    covered = F.col("n_filings") > 0
    g = attached.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(covered).alias("n_covered"),
        F.avg(F.when(covered, F.col("sentiment"))).alias("mean_sentiment"),
    )
    return g.select(
        F.col("year").cast("int"),
        "n_rows",
        "n_covered",
        (F.col("n_covered") / F.col("n_rows")).alias("coverage"),
        "mean_sentiment",
    )


def resolved_panel(panel: DataFrame, tickers: DataFrame) -> DataFrame:
    """Panel rows whose upper-cased ticker resolved to a filer id, with that id."""
    t = broadcast_if_small(tickers.select(F.col("stock_ticker").alias("__t"), "cik"))
    return panel.join(t, F.upper(panel["stock_ticker"]) == F.col("__t")).drop("__t")
