"""Jobs that test factors, return models and filings against later returns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.operators import factor_tests as FX
from alphaloom.operators import models as M
from alphaloom.operators import panel as P
from alphaloom.operators import performance as R
from alphaloom.operators import portfolio as PF
from alphaloom.operators import sentiment as S
from alphaloom.operators import text as TX
from alphaloom.operators import text_model as TM
from alphaloom.plans import inputs
from alphaloom.plans.filing_jobs import lexicon_events, selected_filings, ticker_cik
from alphaloom.plans.model_jobs import ModelRun, listed_features
from alphaloom.plans.panel_jobs import clean_panel_wide, market_series
from alphaloom.plans.portfolio_jobs import monthly_long_short_holdings
from alphaloom.session import cut_lineage, job_dir


def factor_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factor's monthly rank correlation with the next month's excess return."""
    wide = clean_panel_wide(spark, data_dir)
    factors = P.factor_columns(wide.drop("year_month"))
    return FX.with_coefficient_summary(FX.information_coefficients(wide, factors))


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of factors, to find factors that repeat each other."""
    wide = clean_panel_wide(spark, data_dir)
    return FX.factor_correlations(wide, P.factor_columns(wide.drop("year_month")))


def out_of_sample_strategy_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Performance of the monthly long/short strategy on months its return model has not seen.

    Every fold's fit ranks the months that follow its training months.  The holdings of
    all models are stored; a model that never ranks anything keeps a row without figures.
    """
    run = ModelRun(spark, data_dir)
    folds = run.segments.where("segment > 0").select("date", (F.col("segment") - 1).alias("fold"))
    unseen = clean_panel_wide(spark, data_dir).join(F.broadcast(folds), "date")
    keys = ["stock_ticker", "date", "permno", "stock_exret"]
    scored = M.predict_by_fold(unseen, keys, run.features, run.cv.fold_fits).withColumn(
        "predicted_return", F.round("predicted_return", 9)
    )
    out = job_dir(spark, "out_of_sample_holdings", data_dir)
    sources.write_table(PF.long_short(scored, "predicted_return", n, by=["model", "date"]), out)
    holdings = spark.read.parquet(out)

    report = R.report_from_holdings(holdings, market_series(spark, data_dir), by=["model"], with_turnover=False)
    turnover = R.turnover_traded(holdings, by=["model"])
    models = spark.createDataFrame([(name,) for name in M.MODEL_ORDER], "model string")
    return models.join(report, "model", "left").join(turnover, "model", "left").select(
        "model",
        "sharpe_ratio",
        "alpha",
        "beta",
        "information_ratio",
        "tracking_error",
        "max_monthly_loss",
        "max_drawdown",
        "turnover",
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
    )


def sentiment_model_selection_job(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    """Choose a return model that also uses filing sentiment, and show what sentiment adds.

    One pass over the rows serves the fits with and without sentiment.  The chosen model is
    stored apart from the one without sentiment.
    """
    features, positions = listed_features(spark, data_dir)
    panel = S.attach_exact(clean_panel_wide(spark, data_dir), lexicon_events(spark, data_dir))
    frame = cut_lineage(
        spark, panel.where("stock_exret is not null").select("date", "stock_exret", *features, "sentiment")
    )
    grams = M.segment_grams(frame, [*features, "sentiment"], M.fold_segments(frame, n_splits))
    cv = M.cross_validate(grams, [*positions, max(positions, default=0) + 1], n_splits=n_splits)
    plain = M.cross_validate(grams.without("sentiment"), positions, n_splits=n_splits)

    means = {name: (mse, r2) for name, _, _, _, mse, r2 in cv.scores}
    without = {name: r2 for name, _, _, _, _, r2 in plain.scores}
    highest = max((r2 for _, r2 in means.values() if r2 is not None), default=None)
    chosen = next(
        (name for name, (_, r2) in means.items() if r2 is not None and r2 >= highest - 1e-9), next(iter(means))
    )
    sources.write_table(
        M.model_table(spark, cv.full_fits[chosen]).coalesce(1), job_dir(spark, "sentiment_model", data_dir)
    )
    rows = []
    for name, (mse, r2) in means.items():
        fit = cv.full_fits[name]
        rows.append((name, mse, r2, without[name], float(fit.coef[fit.features.index("sentiment")]), name == chosen))
    return spark.createDataFrame(
        rows,
        "model string, mean_mse double, mean_r2 double, mean_r2_without double, sentiment_coef double, chosen boolean",
    )


def filing_event_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean excess return in the months around 8-K and 10-K filings, by form type and tone."""
    panel = clean_panel_wide(spark, data_dir).select("stock_ticker", "year_month", "stock_exret")
    return S.event_study(panel, lexicon_events(spark, data_dir))


def filing_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier of next-month gains on filing texts, and measure it on later filings.

    Stores every test filing's probability and label, and the word weights of a refit on all
    examples (the row without a word is the intercept).
    """
    panel = clean_panel_wide(spark, data_dir).select("stock_ticker", "year_month", "stock_exret")
    filings = selected_filings(spark, data_dir).join(ticker_cik(spark, data_dir), "cik").select(
        "stock_ticker", "accession_number", F.col("filing_date").alias("date"), F.col("filing_href").alias("url")
    )
    labelled = cut_lineage(spark, TM.labelled_filings(filings, S.monthly_returns(panel)))
    bodies = inputs.filing_docs(spark, data_dir).join(labelled.select("url"), "url", "left_semi")
    vectors, vocabulary = TM.word_vectors(
        cut_lineage(spark, TX.paragraph_text(TX.latest_bodies(bodies)).select("url", "text"))
    )
    examples = cut_lineage(spark, labelled.join(vectors, "url"))

    keys = ["stock_ticker", "accession_number"]
    folds = TM.validate_in_time(examples, keys)
    none = spark.createDataFrame(
        [], "fold int, stock_ticker string, accession_number string, date date, label int, probability double"
    )
    predictions = reduce(DataFrame.unionByName, [f.predictions for f in folds if f.predictions is not None], none)
    sources.write_table(predictions, job_dir(spark, "filing_text_predictions", data_dir))

    weights = []
    gains, n = examples.agg(F.sum("label"), F.count("*")).first()
    if n and 0 < gains < n:
        model = TM.fit_words(examples, n)
        weights = [(None, float(model.intercept)), *zip(vocabulary, model.coefficients.toArray().tolist())]
    sources.write_table(
        spark.createDataFrame(weights, "word string, weight double"), job_dir(spark, "filing_text_weights", data_dir)
    )
    return spark.createDataFrame([f.scores for f in folds], TM.FOLD_SCORES)


def annual_report_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each annual report differs from the company's previous one, and the stock's next return."""
    reports = selected_filings(spark, data_dir).where("form_type = '10-K'").select(
        "cik", "accession_number", "filing_date", F.col("filing_href").alias("url")
    )
    bodies = inputs.filing_docs(spark, data_dir).join(reports.select("url"), "url", "left_semi")
    texts = TX.paragraph_text(TX.latest_bodies(bodies)).select("url", "text")
    changes = TM.text_changes(cut_lineage(spark, reports.join(texts, "url")))

    panel = clean_panel_wide(spark, data_dir).select("stock_ticker", "year_month", "stock_exret")
    returns = S.monthly_returns(panel).withColumnRenamed("month_return", "next_exret")
    listed = changes.join(ticker_cik(spark, data_dir), "cik").select(
        "*", F.upper("stock_ticker").alias("ticker"), F.add_months(F.trunc("filing_date", "month"), 1).alias("year_month")
    )
    out = job_dir(spark, "annual_report_change", data_dir)
    sources.write_table(
        listed.join(returns, ["ticker", "year_month"], "left").select(
            "stock_ticker", "accession_number", "previous_accession_number", "filing_date", "similarity", "next_exret"
        ),
        out,
    )
    return spark.read.parquet(out)


def strategy_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, which factors the monthly long/short strategy bets on."""
    wide = clean_panel_wide(spark, data_dir)
    factors = P.factor_columns(wide.drop("year_month"))
    out = job_dir(spark, "strategy_exposure", data_dir)
    sources.write_table(FX.factor_exposures(wide, monthly_long_short_holdings(spark, data_dir), factors), out)
    return spark.read.parquet(out)
