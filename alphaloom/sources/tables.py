"""Declared schemas and readers for the research tables.

Every reader declares the key columns' types instead of inferring them, so a
changed export fails loudly at the scan.  The stock panel is wide (one DOUBLE
column per factor); its factor columns are taken from the file footer and
validated as floating point, since the set of factors differs between exports.
Parquet is the default format; headered CSV is accepted as well.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alphaloom.functions.dates import date_from_year_month

PANEL_KEYS = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("permno", T.LongType()),
        T.StructField("stock_exret", T.DoubleType()),
    ]
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("rf", T.DoubleType()),
        T.StructField("sp_ret", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

FACTOR_LIST_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

COMPANY_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

FILING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("entry_xml", T.StringType()),
    ]
)

FILING_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

TONE_LEXICON_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("tone", T.StringType())]
)

_NUMBERS = T.ArrayType(T.DoubleType())

TONE_MODEL_PIECES_SCHEMA = T.StructType([T.StructField("piece", T.StringType()), T.StructField("vector", _NUMBERS)])

TONE_MODEL_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("unit", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("input_weights", _NUMBERS),
        T.StructField("output_weights", _NUMBERS),
    ]
)

HOLDINGS_SCHEMA = T.StructType(
    [
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("permno", T.LongType()),
        T.StructField("stock_exret", T.DoubleType()),
        T.StructField("form_type", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("predicted_return", T.DoubleType()),
        T.StructField("leg", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.{fmt}")


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table with a declared schema (Parquet or headered CSV)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def panel_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The panel's schema: declared key types, then every other column as DOUBLE.

    Only the footer (or CSV header) is read to learn the factor column names.
    Raises when a key column is missing or a factor column is not numeric.
    """
    if fmt == "csv":
        names = spark.read.option("header", True).csv(path).columns
        found = {n: T.DoubleType() for n in names}
    else:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        names = list(found)
    keys = {f.name: f for f in PANEL_KEYS.fields}
    if fmt == "csv":  # text files may hold dates as yyyyMMdd or as ISO text
        keys["date"] = T.StructField("date", T.StringType())
    fields = []
    for name in names:
        if name in keys:
            fields.append(keys[name])
            continue
        dtype = found[name]
        if fmt != "csv" and not isinstance(
            dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType)
        ):
            raise TypeError(f"panel column {name!r} is {dtype.simpleString()}, expected a number")
        fields.append(T.StructField(name, T.DoubleType()))
    missing = [k for k in keys if k not in names and k != "stock_exret"]
    if missing:
        raise ValueError(f"panel lacks key columns {missing}")
    return T.StructType(fields)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw monthly stock panel with declared key types and DOUBLE factors."""
    return read_table(spark, path, panel_schema(spark, path, fmt), fmt)


def read_factor_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw lines of the factor name file as (line_no, line).

    A plain text file (one name per line) is read with its line numbers as well.
    """
    if fmt == "text":
        from pyspark.sql import functions as F

        lines = spark.read.text(path, wholetext=True)
        return lines.select(
            F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
        ).select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return read_table(spark, path, FACTOR_LIST_SCHEMA, fmt)


def read_market(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the benchmark and risk-free series.

    Accepts a ``date`` column, or ``year`` and ``month`` columns that are anchored to
    the calendar month-end.  Fails when rf, sp_ret or a date is absent.
    """
    if fmt == "csv":
        cols = spark.read.option("header", True).csv(path).columns
    else:
        cols = spark.read.parquet(path).columns
    for needed in ("rf", "sp_ret"):
        if needed not in cols:
            raise ValueError(f"market series lacks column {needed!r}")
    if "date" in cols:
        return read_table(spark, path, MARKET_SCHEMA, fmt).select("date", "rf", "sp_ret")
    if "year" in cols and "month" in cols:
        schema = T.StructType(
            [
                T.StructField("year", T.IntegerType()),
                T.StructField("month", T.IntegerType()),
                T.StructField("rf", T.DoubleType()),
                T.StructField("sp_ret", T.DoubleType()),
            ]
        )
        df = read_table(spark, path, schema, fmt)
        return df.select(date_from_year_month("year", "month", "end").alias("date"), "rf", "sp_ret")
    raise ValueError("market series lacks a date (or year and month) column")


def read_company_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COMPANY_PAGES_SCHEMA)


def read_filing_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FILING_FEED_SCHEMA)


def read_filing_docs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FILING_DOCS_SCHEMA)


def read_tone_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TONE_LEXICON_SCHEMA)


def read_tone_model_pieces(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TONE_MODEL_PIECES_SCHEMA)


def read_tone_model_units(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TONE_MODEL_UNITS_SCHEMA)


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> None:
    """Write a table, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
