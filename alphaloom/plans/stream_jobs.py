"""Streaming jobs run to completion over the tables as they stand.

Each call starts the queries with an available-now trigger over the table files,
waits for them, and returns the current keyed table.  Checkpoints live below the
shared folder, so calling again resumes and processes only new files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from alphaloom import sources
from alphaloom.plans import inputs
from alphaloom.plans.filing_jobs import ticker_cik
from alphaloom.session import job_dir
from alphaloom.sources import table_path
from alphaloom.streaming import feed as FS
from alphaloom.streaming import sentiment as SS


def _glob(path: str) -> str:
    """A glob naming the table, whether it is one parquet file or a folder of them."""
    return path.rstrip("/") + "*"


def _feed(spark: SparkSession, data_dir: str) -> str:
    base = job_dir(spark, "feed_stream", data_dir)
    q = FS.start_feed_stream(
        spark,
        _glob(table_path(data_dir, "filing_feed")),
        posixpath.join(base, "filings"),
        posixpath.join(base, "rejected"),
        posixpath.join(base, "_checkpoint"),
    )
    q.awaitTermination()
    return posixpath.join(base, "filings")


def feed_entries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the filing feed as a stream; stores and returns the filings table, one row per filing."""
    out = job_dir(spark, "filings", data_dir)
    sources.write_table(FS.read_filings(spark, _feed(spark, data_dir)), out)
    return spark.read.parquet(out)


def filing_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score filing bodies as they arrive; stores and returns the events table, one row per ticker and filing."""
    filings = _feed(spark, data_dir)
    base = job_dir(spark, "docs_stream", data_dir)
    q = SS.start_docs_stream(
        spark,
        _glob(table_path(data_dir, "filing_docs")),
        posixpath.join(base, "scores"),
        posixpath.join(base, "_checkpoint"),
        inputs.tone_lexicon(spark, data_dir),
    )
    q.awaitTermination()
    out = job_dir(spark, "streamed_events", data_dir)
    sources.write_table(SS.read_events(spark, filings, posixpath.join(base, "scores"), ticker_cik(spark, data_dir)), out)
    return spark.read.parquet(out)
