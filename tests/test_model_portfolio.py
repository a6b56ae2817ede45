"""The portfolio formed from a model's predictions."""

import datetime as dt

import pytest

from alphaloom.operators import models as M
from alphaloom.operators import panel as P
from alphaloom.plans import backtest_jobs


def test_portfolio_from_a_model_of_many_factors(spark, monkeypatch, tmp_path):
    factors = [f"f{i}" for i in range(60)]
    values = [f"cast((id * {i + 7}) % 101 as double) {f}" for i, f in enumerate(factors)]
    raw = spark.range(200).selectExpr("20010131 date", "concat('T', id) stock_ticker", "id permno", "0.01D stock_exret", *values)
    model = spark.createDataFrame([("ridge", f, i + 1, 1.0, 2.0, 0.01 * (i + 1), 0.5) for i, f in enumerate(factors)], M.MODEL_TABLE_SCHEMA)
    events = spark.createDataFrame(
        [("T7", "A-1", dt.date(2001, 1, 31), "8-K", 0.25)],
        "stock_ticker string, accession_number string, date date, form_type string, sentiment double",
    )
    monkeypatch.setattr(backtest_jobs, "holdings_path", lambda *_: str(tmp_path / "holdings"))
    monkeypatch.setattr(backtest_jobs, "stored_model", lambda *_: model)
    monkeypatch.setattr(backtest_jobs, "clean_panel_wide", lambda *_: P.clean_panel(raw))
    monkeypatch.setattr(backtest_jobs, "lexicon_events", lambda *_: events)

    got = {r.permno: r for r in backtest_jobs.portfolio_construction_job(spark, "unused", n=100).collect()}

    scores = {k: 0.5 + sum(0.01 * (i + 1) * ((k * (i + 7)) % 101 - 1) / 2 for i in range(60)) for k in range(200)}
    assert {k: r.predicted_return for k, r in got.items()} == pytest.approx(scores)
    assert min(r.predicted_return for r in got.values() if r.leg == "long") >= max(
        r.predicted_return for r in got.values() if r.leg == "short"
    )
    assert {k: r.sentiment for k, r in got.items() if r.sentiment} == {7: 0.25}
