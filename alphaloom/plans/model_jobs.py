"""Factor statistics, model fitting, cross-validation and scoring jobs."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.functions.text import strip_ws
from alphaloom.operators import features as FT
from alphaloom.operators import models as M
from alphaloom.operators.panel import require_columns
from alphaloom.plans import inputs
from alphaloom.plans.panel_jobs import clean_panel_wide
from alphaloom.session import job_dir, path_missing

log = logging.getLogger(__name__)


def factor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.factor_names(inputs.factor_lines(spark, data_dir))


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.panel(spark, data_dir)
    return FT.feature_availability(FT.factor_names(inputs.factor_lines(spark, data_dir)), raw.columns)


def listed_features(spark: SparkSession, data_dir: str) -> tuple[list[str], list[int]]:
    """The listed factors that the panel has, with their list positions; the missing ones are reported.

    Fails when the panel has no target column.
    """
    raw = inputs.panel(spark, data_dir)
    require_columns(raw, ["stock_exret"])
    listed = FT.feature_availability(FT.factor_names(inputs.factor_lines(spark, data_dir)), raw.columns)
    rows = listed.orderBy("position").collect()
    missing = [r.factor for r in rows if not r.present]
    if missing:
        log.warning("listed factors missing from the panel: %s", ", ".join(missing))
    return [r.factor for r in rows if r.present], [int(r.position) for r in rows if r.present]


def _frame(spark: SparkSession, data_dir: str):
    features, positions = listed_features(spark, data_dir)
    return FT.model_frame(inputs.panel(spark, data_dir), features), features, positions


def factor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, features, positions = _frame(spark, data_dir)
    stats = FT.feature_statistics_frame(frame, features)
    pos = spark.createDataFrame(list(zip(features, positions)), "feature string, pos int")
    return stats.join(F.broadcast(pos), "feature").select(
        "feature", F.col("pos").alias("position"), "n_present", "mean", "scale", "kept"
    )


def standardized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, features, positions = _frame(spark, data_dir)
    stats = FT.collect_statistics(FT.feature_statistics_frame(frame, features))
    return FT.standardize(frame, stats, as_map=True)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _, _ = _frame(spark, data_dir)
    return M.time_series_folds(frame)


class ModelRun:
    """Shared state of one model-selection run: frame, grams and cross-validation."""

    def __init__(self, spark: SparkSession, data_dir: str, n_splits: int = 5, specs=M.DEFAULT_SPECS):
        self.spark = spark
        self.frame, self.features, self.positions = _frame(spark, data_dir)
        self.segments = M.fold_segments(self.frame, n_splits)
        self.grams = M.segment_grams(self.frame, self.features, self.segments)
        self.cv = M.cross_validate(self.grams, self.positions, specs, n_splits)

    def fit_table(self, name: str) -> DataFrame:
        return M.model_table(self.spark, self.cv.full_fits[name]).drop("model")

    def best_table(self) -> DataFrame:
        return M.model_table(self.spark, self.cv.full_fits[self.cv.best])


def _full_fit(spark: SparkSession, data_dir: str, spec: M.ModelSpec) -> DataFrame:
    frame, features, positions = _frame(spark, data_dir)
    grams = M.segment_grams(frame, features, None)
    fitted = M.fit_from_gram(grams.total(), grams, spec, positions)
    return M.model_table(spark, fitted).drop("model")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_fit(spark, data_dir, M.ModelSpec("lasso", "lasso", 0.1))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_fit(spark, data_dir, M.ModelSpec("elastic_net", "elastic_net", 0.1, 0.5))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_fit(spark, data_dir, M.ModelSpec("ridge", "ridge", 0.1))


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cv_table(spark, ModelRun(spark, data_dir).cv)


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model of the input tables as they stand is stored."""
    return job_dir(spark, "model/" + inputs.version(spark, data_dir, "stock_panel", "factor_list"), data_dir)


def _store_model(spark: SparkSession, data_dir: str, model_df: DataFrame) -> str:
    path = _model_path(spark, data_dir)
    sources.write_table(model_df.coalesce(1), path)
    return path


def best_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose by mean cross-validated R^2, refit on all rows, store and read back."""
    run = ModelRun(spark, data_dir)
    path = _store_model(spark, data_dir, run.best_table())
    return spark.read.parquet(path)


def stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model table, fitting and storing it first when absent or when its inputs changed."""
    path = _model_path(spark, data_dir)
    try:
        return spark.read.schema(M.MODEL_TABLE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return best_model_table(spark, data_dir)


def predicted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean panel row with the model chosen by cross-validation."""
    model = best_model_table(spark, data_dir)
    wide = clean_panel_wide(spark, data_dir)
    return M.predict_returns(wide, model).select(
        "stock_ticker", "date", "permno", "stock_exret", "predicted_return"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importance(best_model_table(spark, data_dir))


def top_tickers(frame: DataFrame, model: DataFrame, n: int = 100) -> DataFrame:
    """The n tickers with the highest mean prediction over the frame (ties by ticker)."""
    scored = M.predict_returns(frame.withColumn("stock_ticker", strip_ws("stock_ticker")), model)
    # Averaging what is above the intercept keeps equal predictions exactly equal.
    base = F.lit(float(model.agg(F.max("intercept")).first()[0] or 0.0))
    means = scored.filter(F.length("stock_ticker") > 0).groupBy("stock_ticker").agg(
        (F.avg(F.col("predicted_return") - base) + base).alias("mean_predicted_return")
    )
    top = means.orderBy(F.desc("mean_predicted_return"), F.asc("stock_ticker")).limit(n)
    w = Window.orderBy(F.desc("mean_predicted_return"), F.asc("stock_ticker"))
    # at most n rows after the limit: a global window is fine
    return top.select("stock_ticker", "mean_predicted_return", F.row_number().over(w).cast("int").alias("rank"))


def feature_removal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much mean cross-validated R^2 the ridge model loses without each feature."""
    frame, features, _ = _frame(spark, data_dir)
    grams = M.segment_grams(frame, features, M.fold_segments(frame))
    return spark.createDataFrame(M.removal_losses(grams), "feature string, mean_r2_without double, r2_loss double")


def top_predicted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 tickers by mean predicted return; the list is written as a table."""
    frame, _, _ = _frame(spark, data_dir)
    model = best_model_table(spark, data_dir)
    out = job_dir(spark, "top_tickers", data_dir)
    sources.write_table(top_tickers(frame, model).coalesce(1), out)
    return spark.read.parquet(out)


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three penalised models in time order, refit and store the best,
    write the top 100 tickers; returns one row per model with its mean scores."""
    run = ModelRun(spark, data_dir)
    model_path = _store_model(spark, data_dir, run.best_table())
    model = spark.read.parquet(model_path)
    sources.write_table(top_tickers(run.frame, model).coalesce(1), job_dir(spark, "top_tickers", data_dir))
    rows = {}
    for name, _, _, _, mean_mse, mean_r2 in run.cv.scores:
        rows[name] = (name, mean_mse, mean_r2, name == run.cv.best)
    return spark.createDataFrame(
        list(rows.values()), "model string, mean_mse double, mean_r2 double, chosen boolean"
    )



# ------------------------------------------------------------- factor ranking


def _mi_inputs(spark: SparkSession, data_dir: str):
    """Clean panel rows with a target, features imputed and scaled on those rows."""
    from alphaloom.operators.panel import factor_columns

    wide = clean_panel_wide(spark, data_dir).filter(F.col("stock_exret").isNotNull())
    names = FT.factor_names(inputs.factor_lines(spark, data_dir))
    avail = FT.feature_availability(names, factor_columns(wide.drop("year_month")))
    features = FT.present_features(avail)
    stats = FT.collect_statistics(FT.feature_statistics_frame(wide, features))
    dropped = [s.feature for s in stats if not s.kept]
    if dropped:
        log.warning("factors without any value are not scored: %s", ", ".join(dropped))
    z = FT.standardize(wide, stats, as_map=False)
    return z, [s.feature for s in stats if s.kept]


def factor_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factor's KSG mutual information (k = 3) with the excess return."""
    from alphaloom.operators.mutual_info import mutual_information

    z, features = _mi_inputs(spark, data_dir)
    return mutual_information(z, features)


def top_factors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    from alphaloom.operators.mutual_info import rank_factors

    return rank_factors(factor_mutual_information(spark, data_dir), n)


def factor_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls of the clean panel, score every factor's mutual information with
    the target, store the scores table (factor, mi, n_rows) and return it."""
    from alphaloom.operators.panel import null_profile

    profile = null_profile(clean_panel_wide(spark, data_dir)).collect()
    worst = sorted(profile, key=lambda r: -r.n_missing)[:5]
    log.info("clean panel: %d rows; most missing: %s", profile[0].n_rows if profile else 0,
             ", ".join(f"{r.column}={r.n_missing}" for r in worst))
    scores = factor_mutual_information(spark, data_dir)
    out = job_dir(spark, "factor_scores", data_dir)
    sources.write_table(scores.orderBy(F.desc("mi"), "factor").coalesce(1), out)
    return spark.read.parquet(out)
