"""Panel cleaning, alignment and profiling.

The raw panel arrives wide (one DOUBLE column per factor) with dirty keys: dates as
``yyyyMMdd`` integers, some on the last weekday or mid-month, tickers with stray
spaces, NaN and null both meaning missing.  These operators keep the panel wide so
later scans prune columns, and build the ``factors`` map only for outputs that ask
for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.dates import (
    RESEARCH_END,
    RESEARCH_START,
    in_range,
    is_month_end,
    month_sequence,
    month_start,
    parse_yyyymmdd,
)
from alphaloom.functions.numeric import is_missing, nan_to_null
from alphaloom.functions.text import strip_ws

KEY_COLUMNS = ("date", "stock_ticker", "permno", "stock_exret")


def factor_columns(panel: DataFrame) -> list[str]:
    """The panel's factor columns: every column after ``stock_exret``, in table order."""
    cols = panel.columns
    types = dict(panel.dtypes)
    after = cols[cols.index("stock_exret") + 1 :] if "stock_exret" in cols else cols
    return [c for c in after if c not in KEY_COLUMNS and types[c] in ("double", "float")]


def typed_panel(raw: DataFrame, start=RESEARCH_START, end=RESEARCH_END) -> DataFrame:
    """Rows with a non-empty trimmed ticker and a valid ``yyyyMMdd`` date in range.

    Any day of the month is kept; ``date`` becomes DATE, the ticker is trimmed (case
    kept) and every floating column has NaN turned into null.
    """
    factors = factor_columns(raw)
    ticker = strip_ws("stock_ticker")
    date = parse_yyyymmdd("date")
    out = raw.select(
        date.alias("date"),
        ticker.alias("stock_ticker"),
        F.col("permno"),
        nan_to_null("stock_exret").alias("stock_exret"),
        *[nan_to_null(c).alias(c) for c in factors],
    )
    return out.filter(
        (F.length("stock_ticker") > 0) & F.col("date").isNotNull() & in_range("date", start, end)
    )


def clean_panel(
    raw: DataFrame, start=RESEARCH_START, end=RESEARCH_END, snap: bool = False
) -> DataFrame:
    """The clean panel, wide: calendar month-end rows of the research range.

    With ``snap=False`` rows dated on an earlier trading day are dropped (the
    default research convention); with ``snap=True`` every valid date is moved to its
    calendar month-end.  Repeated rows and repeated keys are all kept.  Adds
    ``year_month``, the first day of the month.
    """
    typed = typed_panel(raw, start, end)
    if snap:
        typed = typed.withColumn("date", F.last_day("date"))
    else:
        typed = typed.filter(is_month_end("date"))
    return typed.withColumn("year_month", month_start("date"))


def factor_map(cols: list[str]) -> Column:
    """MAP<STRING, DOUBLE> from factor name to value (null for missing)."""
    if not cols:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]),
        F.array(*[nan_to_null(c).cast("double") for c in cols]),
    )


def with_factor_map(panel: DataFrame, cols: list[str] | None = None, keep: tuple = ()) -> DataFrame:
    """Clean-panel output shape: keys, ``factors`` map, ``year_month`` and ``keep`` columns."""
    cols = factor_columns(panel) if cols is None else cols
    base = [c for c in ("date", "stock_ticker", "permno", "stock_exret") if c in panel.columns]
    extra = [c for c in ("year_month",) if c in panel.columns] + list(keep)
    return panel.select(*base, factor_map(cols).alias("factors"), *extra)


def ticker_month_coverage(
    raw: DataFrame, start=RESEARCH_START, end=RESEARCH_END
) -> DataFrame:
    """Every ticker crossed with every research month, with its panel row count.

    Counts are aggregated per (ticker, month), folded into one map per ticker (at
    most one entry per research month, so bounded), and laid over the month
    sequence with ``explode``; no grid join and no cross product of the panel.
    """
    typed = typed_panel(raw, start, end).select("stock_ticker", month_start("date").alias("ym"))
    counts = typed.groupBy("stock_ticker", "ym").agg(F.count(F.lit(1)).alias("n"))
    per_ticker = counts.groupBy("stock_ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("ym", "n"))).alias("counts")
    )
    return per_ticker.select(
        "stock_ticker",
        F.explode(month_sequence(start, end)).alias("year_month"),
        "counts",
    ).select(
        "stock_ticker",
        "year_month",
        F.coalesce(F.element_at("counts", F.col("year_month")), F.lit(0)).cast("long").alias("n_rows"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its type and number of missing values.

    One aggregate pass; NaN counts as missing in floating columns.  Output rows are
    made by exploding the single aggregate row, so nothing is collected.
    """
    fields = df.schema.fields
    flags = []
    for f in fields:
        floating = f.dataType.typeName() in ("double", "float")
        miss = is_missing(f.name) if floating else F.col(f.name).isNull()
        flags.append(miss.cast("int"))
    # One flag per column, exploded with its position and summed per column.
    long = df.select(F.posexplode(F.array(*flags)).alias("pos", "miss"))
    counts = long.groupBy("pos").agg(F.sum("miss").alias("n_missing"), F.count(F.lit(1)).alias("n_rows"))
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "pos int, column string, position int, data_type string",
    )
    total = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        F.broadcast(meta)
        .join(counts.drop("n_rows"), "pos", "left")
        .crossJoin(total)
        .select(
            "column",
            "position",
            "data_type",
            F.col("n_rows").cast("long"),
            F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        )
    )


def key_audit(panel: DataFrame) -> DataFrame:
    """Each (ticker, date) occurring more than once, with copies and versions.

    First the narrow key columns are counted (partial aggregation keeps a hot key
    cheap); only rows of repeated keys are then grouped on every column to count
    distinct versions (null equals null in grouping).
    """
    from alphaloom.session import broadcast_if_small

    keys = panel.groupBy("stock_ticker", "date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("permno").alias("n_permnos")
    ).filter(F.col("n_rows") > 1)
    dup_keys = broadcast_if_small(keys.select("stock_ticker", "date"))
    dups = panel.join(dup_keys, ["stock_ticker", "date"], "left_semi")
    versions = (
        dups.groupBy(*panel.columns)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("stock_ticker", "date")
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return keys.join(versions, ["stock_ticker", "date"]).select(
        "stock_ticker", "date", "n_rows", "n_versions", "n_permnos"
    )


def mark_conflicts(panel: DataFrame) -> DataFrame:
    """The different rows of the panel, with ``in_conflict``: other values stand under the same (ticker, date).

    Copies are combined on every task before they move.
    """
    same_key = Window.partitionBy("stock_ticker", "date")
    return panel.distinct().withColumn("in_conflict", F.count(F.lit(1)).over(same_key) > 1)


def ticker_universe(panel: DataFrame) -> DataFrame:
    """Each ticker with its first and last date, row count and distinct permnos."""
    return panel.groupBy("stock_ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("permno").alias("n_permnos"),
    )


def describe_keys(panel: DataFrame, columns=("stock_ticker", "date")) -> DataFrame:
    """count, distinct, top and freq per key column; ties for top go to the smallest value.

    Values are counted per (column, value) first, so a hot value is combined
    map-side; the top value is the minimum of (-freq, value).
    """
    pairs = None
    for c in columns:
        value = F.date_format(c, "yyyy-MM-dd") if dict(panel.dtypes)[c] == "date" else F.col(c).cast("string")
        part = panel.select(F.lit(c).alias("column"), value.alias("value")).filter(F.col("value").isNotNull())
        pairs = part if pairs is None else pairs.unionByName(part)
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    best = counts.groupBy("column").agg(
        F.sum("freq").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("value").alias("v"))).alias("top"),
    )
    return best.select(
        "column",
        F.col("count").cast("long").alias("count"),
        F.col("distinct").cast("long").alias("distinct"),
        F.col("top.v").alias("top"),
        (-F.col("top.nf")).cast("long").alias("freq"),
    )


def filter_date_range(df: DataFrame, col: str = "date", start=RESEARCH_START, end=RESEARCH_END) -> DataFrame:
    """Rows whose ``col`` lies in the inclusive range (pushed to the scan when ``col`` is stored)."""
    return df.filter(in_range(col, start, end))


def month_keys(df: DataFrame, col: str = "date") -> DataFrame:
    """Adds the month's first day (``year_month``) and calendar last day (``month_end``)."""
    return df.withColumn("year_month", month_start(col)).withColumn("month_end", F.last_day(col))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """The ticker universe."""
    return df.select("stock_ticker").distinct()


def ticker_month_counts(df: DataFrame, col: str = "date") -> DataFrame:
    """Rows per (ticker, month)."""
    return df.groupBy("stock_ticker", month_start(col).alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def ticker_month_grid(df: DataFrame, start=RESEARCH_START, end=RESEARCH_END) -> DataFrame:
    """Every ticker crossed with every month of the range (months generated per ticker row)."""
    return distinct_tickers(df).select("stock_ticker", F.explode(month_sequence(start, end)).alias("year_month"))


def filter_tickers(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose ticker is in ``universe`` (a semi-join; the universe is not multiplied in)."""
    return df.join(universe.select("stock_ticker").distinct(), "stock_ticker", "left_semi")


def check_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """(column, present) for each required column, read from the schema only."""
    spark = df.sparkSession
    have = set(df.columns)
    return spark.createDataFrame([(c, c in have) for c in required], "column string, present boolean")


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Raise when any required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}")


def fill_neutral(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Missing sentiment means neutral: replace null with 0."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(0.0)))


def sort_panel(df: DataFrame, keys=("year_month", "stock_ticker"), limit: int | None = None) -> DataFrame:
    """Order by the keys (a distributed range sort); ``limit`` previews the first rows."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit else out


def ticker_conflicts(panel: DataFrame) -> DataFrame:
    """(permno, date) keys on which a security carries several tickers."""
    tickers = panel.groupBy("permno", "date").agg(F.min("stock_ticker").alias("low"), F.max("stock_ticker").alias("high"))
    return tickers.where("low <> high").select("permno", "date")


def ticker_spells(panel: DataFrame) -> DataFrame:
    """Runs of dates on which a security carries one ticker, and how many securities ever carry that ticker.

    Dates with several tickers for the security are left out; repeated rows change nothing.
    A window holds one security's months.
    """
    dates = panel.groupBy("permno", "date").agg(F.min("stock_ticker").alias("stock_ticker"), F.max("stock_ticker").alias("high"))
    dates = dates.where("stock_ticker = high").drop("high")
    own = Window.partitionBy("permno").orderBy("date")
    starts = F.coalesce((F.lag("stock_ticker").over(own) != F.col("stock_ticker")).cast("int"), F.lit(1))
    spells = (
        dates.withColumn("starts", starts)
        .withColumn("spell", F.sum("starts").over(own))
        .groupBy("permno", "spell", "stock_ticker")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_dates"))
    )
    carriers = spells.groupBy("stock_ticker").agg(F.countDistinct("permno").alias("n_securities"))
    return spells.join(carriers, "stock_ticker").select(
        "permno", "stock_ticker", "first_date", "last_date", "n_dates", "n_securities"
    )
