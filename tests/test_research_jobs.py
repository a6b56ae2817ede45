"""Factor tests, out-of-sample models, event study, unique panel and crawl backlog against pandas and NumPy."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alphaloom.operators import factor_tests, filings, panel, sentiment
from alphaloom.operators import models as M
from alphaloom.plans import backtest_jobs, filing_jobs, model_jobs, panel_jobs, research_jobs, stream_jobs

MONTHS = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 4, 30)]


@pytest.fixture(scope="module")
def small_panel(spark):
    """Invented returns and factors with ties, gaps, a constant factor, copies and one huge value."""
    rng = np.random.default_rng(3)
    rows = []
    for month, permno in itertools.product(MONTHS, range(12)):
        a = float(rng.integers(0, 5))
        b = None if permno % 4 == 0 else a + float(rng.normal())
        wide = 1e12 if permno == 11 else float(rng.normal())
        c = None if permno == 11 else float(rng.normal())
        rows.append((month, permno, None if permno == 5 else float(rng.normal()), a, b, 7.1, wide, c))
    rows += rows[:3]
    names = ["date", "permno", "stock_exret", "a", "b", "still", "wide", "c"]
    frame = spark.createDataFrame(
        rows, "date date, permno long, stock_exret double, a double, b double, still double, wide double, c double"
    )
    return frame, pd.DataFrame(rows, columns=names)


def test_information_coefficients_match_pandas(small_panel):
    frame, pdf = small_panel
    factors = ["a", "b", "still"]
    found = {(r.factor, r.date): r for r in factor_tests.with_coefficient_summary(
        factor_tests.information_coefficients(frame, factors)).collect()}
    once = pdf.drop_duplicates().astype({"a": float, "b": float})
    assert len(found) == len(factors) * 3
    for factor in factors:
        ics = []
        for now, later in zip(MONTHS, MONTHS[1:]):
            left = once[once.date == now][["permno", factor]]
            right = once[once.date == later][["permno", "stock_exret"]]
            both = left.merge(right, on="permno").dropna()
            row = found[factor, now]
            assert row.n_pairs == len(both)
            if factor == "still":
                assert row.ic is None and row.n_months == 0 and row.mean_ic is None and row.hit_rate is None
                continue
            ics.append(both[factor].rank().corr(both.stock_exret.rank()))
            assert row.ic == pytest.approx(ics[-1], abs=1e-12)
        if ics:
            assert row.n_months == 3 and row.mean_ic == pytest.approx(np.mean(ics))
            assert row.t_stat == pytest.approx(np.mean(ics) * 3**0.5 / np.std(ics, ddof=1))
            assert row.hit_rate == pytest.approx(np.mean(np.array(ics) > 0))


def test_correlations_match_pandas_even_beside_a_huge_value(small_panel):
    frame, pdf = small_panel
    factors = ["wide", "a", "b", "still", "c"]
    rows = factor_tests.factor_correlations(frame, factors, chunk=7).collect()
    assert [(r.factor_a, r.factor_b) for r in rows] == list(itertools.combinations(sorted(factors), 2))
    for r in rows:
        both = pdf[[r.factor_a, r.factor_b]].astype(float).dropna()
        assert r.n_rows == len(both)
        if "still" in (r.factor_a, r.factor_b):
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(both.T.to_numpy())[0, 1], abs=1e-9)


def test_correlations_of_an_empty_panel(small_panel):
    rows = factor_tests.factor_correlations(small_panel[0].limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", 0, None)]


def test_predictions_use_the_fit_of_the_rows_fold(spark):
    def fit(name, coef, intercept):
        return M.FittedModel(name, ["x"], [1], np.array([2.0]), np.array([4.0]), np.array([coef]), intercept, 9)

    fits = {("m", 0): fit("m", 8.0, 1.0), ("m", 1): fit("m", 0.0, 1.0)}
    rows = spark.createDataFrame([("A", 3.0, 0), ("B", None, 0), ("C", 3.0, 1)], "t string, x double, fold int")
    found = {r.t: r.predicted_return for r in M.predict_by_fold(rows, ["t"], ["x"], fits).collect()}
    assert found == {"A": 3.0, "B": 1.0, "C": None}


def test_out_of_sample_figures_match_a_plain_backtest(spark, sf01):
    """Ridge predictions of every fold are formed with NumPy from the training rows alone."""
    report = {r.model: r for r in research_jobs.out_of_sample_strategy_job(spark, sf01).collect()}
    assert set(report) == set(M.MODEL_ORDER)
    run = model_jobs.ModelRun(spark, sf01)
    frame = run.frame.toPandas()
    segment = {r.date: r.segment for r in run.segments.collect()}
    clean = panel_jobs.clean_panel_wide(spark, sf01).toPandas()
    returns = {}
    for fold in range(5):
        train = frame[frame.date.map(segment) <= fold]
        x = train[run.features].to_numpy(float)
        kept = ~np.isnan(x).all(axis=0)
        x = x[:, kept]
        mean = np.nanmean(x, axis=0)
        x = np.where(np.isnan(x), mean, x)
        scale = np.where(np.ptp(x, axis=0) == 0, 1.0, x.std(axis=0))
        z = (x - mean) / scale
        y = train.stock_exret.to_numpy(float)
        w = np.linalg.solve(z.T @ z + 0.1 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        for date, rows in clean[clean.date.map(segment) == fold + 1].groupby("date"):
            t = rows[run.features].to_numpy(float)[:, kept]
            score = np.round(y.mean() + (np.where(np.isnan(t), mean, t) - mean) / scale @ w, 9)
            order = np.lexsort((rows.stock_ticker.to_numpy(), -score))
            k = min(50, len(rows) // 2)
            if k:
                gains = rows.stock_exret.fillna(0.0).to_numpy(float)[order]
                returns[date] = (gains[:k].sum() - gains[-k:].sum()) / k
    assert report["ridge"].n_months == len(returns)
    assert report["ridge"].max_monthly_loss == pytest.approx(min(returns.values()), abs=1e-9)


def test_sentiment_that_never_matches_adds_nothing(spark, sf01, monkeypatch):
    monkeypatch.setattr(research_jobs, "lexicon_events", lambda s, d: filing_jobs.lexicon_events(s, d).limit(0))
    rows = research_jobs.sentiment_model_selection_job(spark, sf01).collect()
    assert sum(r.chosen for r in rows) == 1
    for r in rows:
        assert r.sentiment_coef == 0 and r.mean_r2 == pytest.approx(r.mean_r2_without, rel=1e-6)


def test_event_study_counts_each_event_with_a_return(spark):
    rows = spark.createDataFrame(
        [("ab", dt.date(2020, 1, 1), 0.1), ("ab", dt.date(2020, 1, 1), 0.3), ("AB", dt.date(2020, 2, 1), None), ("CD", dt.date(2020, 2, 1), 0.5)],
        "stock_ticker string, year_month date, stock_exret double",
    )
    events = spark.createDataFrame(
        [("AB", "8-K", dt.date(2020, 1, 31), 0.4), ("CD", "8-K", dt.date(2020, 2, 3), 0.2), ("AB", "10-K", dt.date(2020, 4, 30), 0.0)],
        "stock_ticker string, form_type string, date date, sentiment double",
    )
    found = {(r.form_type, r.tone, r.month_offset): r for r in sentiment.event_study(rows, events).collect()}
    assert set(found) == {("8-K", "positive", 0), ("10-K", "neutral", -3)}
    both = found["8-K", "positive", 0]
    assert both.n_events == 2 and both.mean_exret == pytest.approx(0.35)
    assert both.t_stat == pytest.approx(0.35 * 2**0.5 / np.std([0.2, 0.5], ddof=1))
    assert found["10-K", "neutral", -3].t_stat is None


def test_exposures_match_pandas(small_panel):
    """One security is held twice, one lacks a value, and one has two versions of a value."""
    frame, pdf = small_panel
    changed = pdf.iloc[[1]].assign(a=99.0)
    pdf = pd.concat([pdf, changed])
    extra = frame.where(f"permno = 1 and date = '{MONTHS[0]}'").distinct().withColumn("a", F.lit(99.0))
    held = [(MONTHS[0], 1, 0.5), (MONTHS[0], 1, 0.5), (MONTHS[0], 4, -1.0)]
    holdings = frame.sparkSession.createDataFrame(held, "date date, permno long, weight double")
    found = {r.factor: r for r in factor_tests.factor_exposures(frame.union(extra), holdings, ["a", "b", "still"]).collect()}
    day = pdf[pdf.date == MONTHS[0]]
    for factor in ("a", "b", "still"):
        values = day[["permno", factor]].astype(float).dropna().drop_duplicates().groupby("permno")[factor].mean()
        z = (values - values.mean()) / values.std(ddof=0) if factor != "still" else values * 0
        assert found[factor].exposure == pytest.approx(sum(w * z.get(p, 0.0) for _, p, w in held), abs=1e-9)
        assert found[factor].n_missing == sum(p not in values for _, p, _ in held)


def test_ticker_spells_follow_changes_and_reuse(spark):
    rows = [
        (1, MONTHS[0], "A"), (1, MONTHS[1], "B"), (1, MONTHS[1], "B"), (1, MONTHS[3], "A"),
        (2, MONTHS[0], "B"), (2, MONTHS[1], "C"), (2, MONTHS[1], "D"), (2, MONTHS[3], "B"),
    ]
    history = spark.createDataFrame(rows, "permno long, date date, stock_ticker string")
    assert [tuple(r) for r in panel.ticker_conflicts(history).collect()] == [(2, MONTHS[1])]
    assert sorted(tuple(r) for r in panel.ticker_spells(history).collect()) == [
        (1, "A", MONTHS[0], MONTHS[0], 1, 1),
        (1, "A", MONTHS[3], MONTHS[3], 1, 1),
        (1, "B", MONTHS[1], MONTHS[1], 1, 2),
        (2, "B", MONTHS[0], MONTHS[3], 2, 2),
    ]


def test_conflicting_rows_are_marked_and_copies_dropped(spark):
    day = MONTHS[0]
    rows = spark.createDataFrame(
        [("A", day, 1.0), ("A", day, 1.0), ("B", day, None), ("B", day, None), ("C", day, 1.0), ("C", day, None), ("c", day, 2.0)],
        "stock_ticker string, date date, x double",
    )
    found = sorted((r.stock_ticker, r.x is None, r.in_conflict) for r in panel.mark_conflicts(rows).collect())
    assert found == [("A", False, False), ("B", True, False), ("C", False, True), ("C", True, True), ("c", False, False)]


def test_unfetched_items_keep_their_last_attempt(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    fetches = spark.createDataFrame(
        [("a", 200, early), ("a", 503, late), ("b", 429, late), ("b", 503, late), ("b", 404, early)],
        "item string, status int, fetched_at timestamp",
    )
    wanted = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "item string")
    assert sorted(tuple(r) for r in filings.unfetched(wanted, fetches).collect()) == [("b", 3, 503, late), ("c", 0, None, None)]


def test_streamed_events_equal_the_batch_job(spark, sf01):
    streamed = stream_jobs.filing_sentiment_stream(spark, sf01)
    assert sorted(streamed.collect()) == sorted(filing_jobs.lexicon_events(spark, sf01).select(*streamed.columns).collect())
    assert streamed.count() == streamed.select("stock_ticker", "accession_number").distinct().count() > 0


def test_changed_inputs_lead_to_other_stored_results(spark, tmp_path):
    from alphaloom.plans import inputs

    table = str(tmp_path / "stock_panel.parquet")
    spark.range(3).write.parquet(table)
    first = inputs.version(spark, str(tmp_path), "stock_panel")
    assert inputs.version(spark, str(tmp_path), "stock_panel") == first
    spark.range(1).write.mode("append").parquet(table)
    assert inputs.version(spark, str(tmp_path), "stock_panel") != first


def test_holdings_without_weight_are_refused(spark, tmp_path):
    path = str(tmp_path / "holdings")
    spark.sql("select 1.0D stock_exret, date'2020-01-31' date").write.parquet(path)
    with pytest.raises(ValueError, match="weight"):
        backtest_jobs.read_holdings(spark, path)


def test_rankings_take_more_tasks_for_more_values(spark, monkeypatch):
    rows = [(month, permno, 0.01 * permno, float(permno % 7)) for month in MONTHS for permno in range(50)]
    frame = spark.createDataFrame(rows, "date date, permno long, stock_exret double, a double")
    monkeypatch.setattr(factor_tests, "VALUES_PER_TASK", 4)
    found = factor_tests.information_coefficients(frame, ["a"])
    assert found.rdd.getNumPartitions() == 51
    assert {r.n_pairs for r in found.collect()} == {50}
