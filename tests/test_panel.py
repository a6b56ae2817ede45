"""Panel cleaning rules and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.functions.dates import parse_yyyymmdd
from alphaloom.operators import features as FT
from alphaloom.operators import panel as P
from alphaloom.plans import panel_jobs


def _raw(spark, rows):
    return spark.createDataFrame(rows, "date int, stock_ticker string, permno long, stock_exret double, f1 double, f2 double")


def test_month_end_rule_and_snap(spark):
    # made-up panel rows: a month-end, a last weekday, a mid-month day, bad and out-of-range dates
    rows = [
        (20000131, " AB ", 1, 0.1, float("nan"), 1.0),
        (20000428, "AB", 1, 0.2, 1.0, None),
        (20000415, "AB", 1, 0.2, 1.0, None),
        (20000231, "AB", 1, 0.0, 1.0, 1.0),
        (19991231, "AB", 1, 0.0, 1.0, 1.0),
        (20000131, "  ", 2, 0.0, 1.0, 1.0),
        (None, "AB", 1, 0.0, 1.0, 1.0),
    ]
    raw = _raw(spark, rows)
    clean = P.clean_panel(raw).collect()
    assert [(r.date, r.stock_ticker) for r in clean] == [(dt.date(2000, 1, 31), "AB")]
    assert clean[0].f1 is None
    snapped = sorted(r.date for r in P.clean_panel(raw, snap=True).collect())
    assert snapped == [dt.date(2000, 1, 31), dt.date(2000, 4, 30), dt.date(2000, 4, 30)]
    mapped = P.with_factor_map(P.clean_panel(raw)).first()
    assert mapped.factors == {"f1": None, "f2": 1.0}
    assert mapped.year_month == dt.date(2000, 1, 1)


def test_coverage_laws(spark, sf01):
    raw = panel_jobs.inputs.panel(spark, sf01)
    cov = P.ticker_month_coverage(raw)
    typed = P.typed_panel(raw)
    n_tickers = typed.select("stock_ticker").distinct().count()
    assert cov.count() == n_tickers * 288
    assert cov.agg(F.sum("n_rows")).first()[0] == typed.count()


def test_factor_names_rules(spark):
    lines = spark.createDataFrame(
        [(1, "variable\r"), (2, " b \r"), (3, ""), (4, "a\r"), (5, "b"), (6, "  ")], "line_no int, line string"
    )
    assert [tuple(r) for r in FT.factor_names(lines).orderBy("position").collect()] == [("b", 1), ("a", 2)]


def test_describe_numeric_matches_pandas(spark, sf01):
    out = {r.column: r for r in panel_jobs.describe_panel_numeric(spark, sf01).collect()}
    pdf = panel_jobs.clean_panel_wide(spark, sf01).select("stock_exret", "age", "ret_12_1").toPandas()
    for c in ["stock_exret", "age", "ret_12_1"]:
        s = pdf[c].dropna()
        r = out[c]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(s.mean())
        assert r.std == pytest.approx(s.std())
        assert [r.p25, r.p50, r.p75] == pytest.approx(list(s.quantile([0.25, 0.5, 0.75])))
        assert r.min <= r.p25 <= r.p50 <= r.p75 <= r.max


def test_key_audit_laws(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for r in panel_jobs.panel_key_audit(spark, odd).collect():
        assert 1 <= r.n_versions <= r.n_rows and r.n_rows >= 2


def test_small_operators(spark):
    rows = [(20000131, "A", 1, 0.1, 1.0, 2.0), (20000229, "B", 2, 0.2, None, 2.0)]
    clean = P.clean_panel(_raw(spark, rows))
    assert P.ticker_month_grid(clean).count() == 2 * 288
    assert [r.stock_ticker for r in P.filter_tickers(clean, clean.filter("stock_ticker = 'B'")).collect()] == ["B"]
    assert {r.column: r.present for r in P.check_columns(clean, ["date", "weight"]).collect()} == {
        "date": True,
        "weight": False,
    }
    with pytest.raises(ValueError):
        P.require_columns(clean, ["weight"])
    filled = P.fill_neutral(clean.withColumn("sentiment", F.lit(None).cast("double")))
    assert {r.sentiment for r in filled.collect()} == {0.0}
    assert [r.stock_ticker for r in P.sort_panel(clean, limit=1).collect()] == ["A"]


def test_regression_metrics_and_model_table(spark, tmp_path):
    from alphaloom.operators import models as M

    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "y double, p double")
    r = M.regression_metrics(df, "y", "p").first()
    assert r.mse == pytest.approx(1 / 6) and r.r2 == pytest.approx(0.75)
    model = spark.createDataFrame([("lasso", "f", 1, 0.5, 2.0, 0.1, 0.01)], M.MODEL_TABLE_SCHEMA)
    M.save_model(model, str(tmp_path / "m"))
    assert M.load_model(spark, str(tmp_path / "m")).first().coef == pytest.approx(0.1)


def test_csv_panel_with_iso_dates(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text("date,stock_ticker,permno,stock_exret,be_me\n2001-01-31,AAA,1,0.5,1.5\n20010228,AAA,1,0.25,\n2001-02-30,AAA,1,0.1,2\n")
    panel = sources.read_panel(spark, str(path), "csv")
    found = panel.select(parse_yyyymmdd("date").alias("date"), "stock_exret", "be_me").collect()
    assert [tuple(r) for r in found] == [(dt.date(2001, 1, 31), 0.5, 1.5), (dt.date(2001, 2, 28), 0.25, None), (None, 0.1, 2.0)]
