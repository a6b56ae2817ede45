"""Filing feed as a stream: a filings table kept current by accession number.

Each micro-batch is parsed and pre-aggregated per accession number (earliest
fetch, copy count and the earliest copy's values) and stored as a part of the table
(:mod:`alphaloom.streaming.parts`), so a batch that is replayed after a failure
replaces its own part; the stream's checkpoint makes a restart resume where it stopped.  Reading the table merges the parts per
accession number with the same associative aggregate, so the result equals the
batch job over all rows, in any arrival order and however late a row arrives.
Entries that are not well-formed are set aside in their own table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import filings as FL
from alphaloom.sources.tables import FILING_FEED_SCHEMA
from alphaloom.streaming.parts import read_parts, write_part


def batch_partial(parsed: DataFrame) -> DataFrame:
    """Per accession number: min fetch time, copy count and min (fetched_at, entry_xml, fields)."""
    good = parsed.filter(F.col("well_formed") & F.col("accession_number").isNotNull())
    pick = F.struct("fetched_at", "entry_xml", "cik", "form_type", "filing_date", "filing_href", "updated")
    return good.groupBy("accession_number").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min(pick).alias("p"),
    )


def fold(rows: DataFrame) -> DataFrame:
    """Merge partial rows of the same accession number."""
    return rows.groupBy("accession_number").agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("n_copies").alias("n_copies"),
        F.min("p").alias("p"),
    )


def read_filings(spark: SparkSession, table: str) -> DataFrame:
    """The current filings, one row per accession number."""
    return fold(read_parts(spark, table)).select(
        "accession_number",
        F.col("p.cik").alias("cik"),
        F.col("p.form_type").alias("form_type"),
        F.col("p.filing_date").alias("filing_date"),
        F.col("p.filing_href").alias("filing_href"),
        F.col("p.updated").alias("updated"),
        "first_fetched_at",
        F.col("n_copies").cast("long"),
    )


def _writer(table: str, rejected: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = FL.parse_entries(batch).persist()
        try:
            write_part(batch_partial(parsed), fold, table, batch_id)
            parsed.filter(~F.col("well_formed")).select("cik", "fetched_at", "entry_xml").write.mode(
                "overwrite"
            ).parquet(posixpath.join(rejected, f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    return write


def start_feed_stream(
    spark: SparkSession,
    source: str,
    table: str,
    rejected: str,
    checkpoint: str,
    max_files: int = 1000,
    available_now: bool = True,
):
    """Start the feed ingestion query over the parquet files under ``source``."""
    stream = (
        spark.readStream.schema(FILING_FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(_writer(table, rejected)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
