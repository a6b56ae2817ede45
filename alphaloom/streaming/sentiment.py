"""Filing sentiment as streams of feed entries and fetched bodies.

Two queries keep two keyed tables current: the filings table of
:mod:`alphaloom.streaming.feed`, and a scores table with, per url, each status-200
body's fetch time, length and lexicon sentiment (scored once, when the body
arrives).  The events table is their join with the resolved tickers: the latest
score per url (latest fetch, then longer body) for every selected filing, so a
later fetch replaces an earlier score and a body that arrives before its entry is
used as soon as the entry arrives.  Parts are written per batch id, so replays
and restarts neither rescore nor lose filings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import filings as FL
from alphaloom.operators import sentiment as S
from alphaloom.operators import text as TX
from alphaloom.sources.tables import FILING_DOCS_SCHEMA
from alphaloom.streaming.feed import read_filings
from alphaloom.streaming.parts import read_parts, write_part


def latest(rows: DataFrame) -> DataFrame:
    """The latest score of each url, then that of the longer body."""
    return rows.groupBy("url").agg(F.max("s").alias("s"))


def _score_writer(table: str, positive: list[str], negative: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("status") == 200)
        best = TX.latest_bodies(ok)
        texts = TX.paragraph_text(best)
        scores = TX.tone_score(TX.tone_counts(texts, positive, negative))
        keyed = best.select("url", "fetched_at", F.length("html").alias("n")).join(scores, "url")
        write_part(keyed.select("url", F.struct("fetched_at", "n", "sentiment").alias("s")), latest, table, batch_id)

    return write


def start_docs_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lexicon: DataFrame,
    max_files: int = 1000,
    available_now: bool = True,
):
    positive, negative = TX.lexicon_arrays(lexicon)
    stream = spark.readStream.schema(FILING_DOCS_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    writer = stream.writeStream.foreachBatch(_score_writer(table, positive, negative)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """Current score per url: the latest status-200 fetch, then the longer body."""
    return latest(read_parts(spark, table)).select("url", F.col("s.sentiment").alias("sentiment"))


def read_events(spark: SparkSession, filings_table: str, scores_table: str, tickers: DataFrame) -> DataFrame:
    """The current sentiment events: selected filings of resolved tickers with a score."""
    filings = FL.select_filings(read_filings(spark, filings_table))
    return S.sentiment_events(tickers, filings, read_scores(spark, scores_table))
