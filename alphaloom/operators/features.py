"""Factor lists, the model frame, and imputation/scaling statistics.

Statistics are aggregated on the executors in one pass; the driver only receives
one row per feature (count, mean, scale), which it inlines as literals when
transforming rows, so no join with the statistics table is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.functions.dates import RESEARCH_END, RESEARCH_START
from alphaloom.functions.text import strip_ws
from alphaloom.operators.panel import factor_map


def factor_names(lines: DataFrame) -> DataFrame:
    """Ordered factor names from raw list lines: header, blanks and repeats removed.

    The factor list is a fixed, small file, so one ordered window is acceptable.
    """
    named = lines.select("line_no", strip_ws("line").alias("factor")).filter(
        (F.col("line_no") > F.lit(1)) & (F.length("factor") > 0)
    )
    first = named.groupBy("factor").agg(F.min("line_no").alias("first_line"))
    w = Window.orderBy("first_line")
    return first.select("factor", F.row_number().over(w).cast("int").alias("position"))


def feature_availability(names: DataFrame, panel_columns: list[str]) -> DataFrame:
    """Each listed factor with ``present`` = the panel has a column of exactly that name."""
    spark = names.sparkSession
    cols = spark.createDataFrame([(c,) for c in panel_columns], "column string")
    return names.join(F.broadcast(cols), names["factor"] == cols["column"], "left").select(
        "factor", "position", F.col("column").isNotNull().alias("present")
    )


def present_features(availability: DataFrame) -> list[str]:
    """Present factor names in position order (a list of at most a few hundred names)."""
    rows = availability.filter("present").orderBy("position").select("factor").collect()
    return [r[0] for r in rows]


def model_frame(raw: DataFrame, features: list[str], start=RESEARCH_START, end=RESEARCH_END) -> DataFrame:
    """Rows used to fit models: any valid date in range and a non-null target.

    Models train on the raw panel rather than the clean one, so every day of the
    month counts and the ticker may be empty.  NaN is null.  Columns: date, stock_ticker, permno,
    stock_exret and the features.
    """
    if "stock_exret" not in raw.columns:
        raise ValueError("the panel has no stock_exret column; no model can be fit")
    from alphaloom.functions.dates import in_range, parse_yyyymmdd
    from alphaloom.functions.numeric import nan_to_null

    frame = raw.select(
        parse_yyyymmdd("date").alias("date"),
        F.col("stock_ticker"),
        F.col("permno"),
        nan_to_null("stock_exret").alias("stock_exret"),
        *[nan_to_null(c).cast("double").alias(c) for c in features],
    )
    return frame.filter(in_range("date", start, end) & F.col("stock_exret").isNotNull())


@dataclass(frozen=True)
class FeatureStats:
    """Fitted statistics of one feature: count of present values, mean and scale."""

    feature: str
    position: int
    n_present: int
    mean: float | None
    scale: float | None

    @property
    def kept(self) -> bool:
        return self.n_present > 0


STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("n_present", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def feature_statistics_frame(frame: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: n_present, mean and population scale of the filled column.

    scale = sqrt(sum over present (x - mean)^2 / N), N = all rows; 1 when 0.
    One aggregate pass over the wide frame (partial aggregation on every task).
    """
    # Long form (feature, value): three aggregates per group instead of three per
    # column keeps the generated code small however many features there are.
    total = frame.agg(F.count(F.lit(1)).alias("__N"))
    long = frame.select(*features).unpivot([], features, "feature", "x")
    per = long.groupBy("feature").agg(
        F.count("x").alias("n_present"), F.avg("x").alias("mean"), F.var_pop("x").alias("var_present")
    )
    spark = frame.sparkSession
    order = spark.createDataFrame([(c, i + 1) for i, c in enumerate(features)], "feature string, position int")
    rows = F.broadcast(order).join(per, "feature", "left").crossJoin(total).withColumn(
        "n_present", F.coalesce("n_present", F.lit(0))
    )
    sd = F.sqrt(F.col("var_present") * F.col("n_present") / F.col("__N"))
    return rows.select(
        "feature",
        F.col("position").cast("int"),
        F.col("n_present").cast("long"),
        F.when(F.col("n_present") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n_present") > 0, F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias("scale"),
        (F.col("n_present") > 0).alias("kept"),
    )


def collect_statistics(stats: DataFrame) -> list[FeatureStats]:
    """Bring the per-feature statistics (one small row per feature) to the driver."""
    rows = stats.orderBy("position").collect()
    return [FeatureStats(r.feature, r.position, r.n_present, r.mean, r.scale) for r in rows]


def standardize(frame: DataFrame, stats: list[FeatureStats], as_map: bool = True) -> DataFrame:
    """Impute with the mean and scale: z = (coalesce(x, mean) - mean) / scale.

    Only kept features appear.  Statistics are inlined as literals.
    """
    kept = [s for s in stats if s.kept]
    zcols = [
        ((F.coalesce(F.col(s.feature), F.lit(s.mean)) - F.lit(s.mean)) / F.lit(s.scale)).alias(s.feature)
        for s in kept
    ]
    keys = [c for c in ("date", "stock_ticker", "permno", "stock_exret") if c in frame.columns]
    wide = frame.select(*keys, *zcols)
    if not as_map:
        return wide
    return wide.select(*keys, factor_map([s.feature for s in kept]).alias("factors"))


__all__ = [
    "FeatureStats",
    "collect_statistics",
    "factor_names",
    "feature_availability",
    "feature_statistics_frame",
    "model_frame",
    "present_features",
    "standardize",
]


def select_features(df: DataFrame, factors: list[str], extra: tuple[str, ...] = ("sentiment",)) -> tuple[DataFrame, list[str], list[str]]:
    """Project the listed factors that exist (list order), plus ``extra`` columns present.

    Returns the projected frame, the feature names used and the listed names missing.
    """
    present = [f for f in factors if f in df.columns]
    missing = [f for f in factors if f not in df.columns]
    used = present + [e for e in extra if e in df.columns and e not in present]
    keys = [c for c in ("date", "stock_ticker", "permno", "stock_exret") if c in df.columns]
    return df.select(*keys, *used), used, missing


def impute_mean(frame: DataFrame, stats: list[FeatureStats]) -> DataFrame:
    """Replace missing values of each kept feature by its fitted mean; drop all-missing features."""
    kept = {s.feature: s for s in stats if s.kept}
    dropped = {s.feature for s in stats if not s.kept}
    cols = []
    for c in frame.columns:
        if c in dropped:
            continue
        if c in kept:
            cols.append(F.coalesce(F.col(c), F.lit(kept[c].mean)).alias(c))
        else:
            cols.append(F.col(c))
    return frame.select(*cols)
