"""Loading the research tables from a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom import sources


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_panel(spark, sources.table_path(data_dir, "stock_panel"))


def factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_factor_list(spark, sources.table_path(data_dir, "factor_list"))


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_market(spark, sources.table_path(data_dir, "market_monthly"))


def company_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_company_pages(spark, sources.table_path(data_dir, "company_pages"))


def filing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_filing_feed(spark, sources.table_path(data_dir, "filing_feed"))


def filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_filing_docs(spark, sources.table_path(data_dir, "filing_docs"))


def tone_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_tone_lexicon(spark, sources.table_path(data_dir, "tone_lexicon"))


def tone_model_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_tone_model_pieces(spark, sources.table_path(data_dir, "tone_model_pieces"))


def tone_model_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_tone_model_units(spark, sources.table_path(data_dir, "tone_model_units"))


def version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short text that changes whenever a file of the tables does.

    Only file names, sizes and times are read, so results stored under it are found
    again as long as their inputs stay the same.
    """
    files = [
        spark.read.parquet(sources.table_path(data_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        )
        for name in tables
    ]
    seen = reduce(DataFrame.union, files).distinct()
    mixed = seen.agg(F.bit_xor(F.xxhash64(*seen.columns))).first()[0] or 0
    return f"{mixed & (2**64 - 1):016x}"
