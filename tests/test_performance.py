"""Hand-sized cases for portfolio returns, risk figures and turnover."""

import datetime as dt
import math

import pytest

from alphaloom.operators import performance as R
from alphaloom.operators import portfolio as PF

D = [dt.date(2000, m, 28) for m in range(1, 5)]


@pytest.fixture()
def aligned(spark):
    p = [0.10, -0.20, 0.05, 0.15]
    sp = [0.05, -0.10, 0.0, 0.09]
    rows = [(d, a, 0.01, b, a - 0.01, b - 0.01) for d, a, b in zip(D, p, sp)]
    return spark.createDataFrame(
        rows, "date date, portfolio_return double, rf double, sp_ret double, excess double, market_excess double"
    )


def test_headline_figures(aligned):
    s = R.sharpe_ratio(aligned).first()
    assert s.sharpe_ratio == pytest.approx(0.334252, abs=1e-6) and s.n_months == 4
    ab = R.alpha_beta(aligned).first()
    assert ab.beta == pytest.approx(1.856436, abs=1e-6)
    assert ab.alpha == pytest.approx(0.18, abs=1e-6)
    ir = R.information_ratio(aligned).first()
    assert ir.tracking_error == pytest.approx(0.266083, abs=1e-6)
    assert ir.information_ratio == pytest.approx(0.676481, abs=1e-6)
    assert R.max_monthly_loss(aligned).first().max_monthly_loss == pytest.approx(-0.20)
    wealth = [r.wealth for r in R.cumulative_returns(aligned).orderBy("date").collect()]
    assert wealth[-1] == pytest.approx(1.020920, abs=1e-6)
    assert R.max_drawdown(R.drawdown_series(aligned)).first().max_drawdown == pytest.approx(-0.21, abs=1e-9)


def test_drawdown_initial_value(spark):
    rows = [(D[0], -0.10), (D[1], 0.05)]
    df = spark.createDataFrame(rows, "date date, excess double")
    assert R.max_drawdown(R.drawdown_series(df)).first().max_drawdown == pytest.approx(0.0)
    with_start = R.drawdown_series(df, include_initial=True)
    assert R.max_drawdown(with_start).first().max_drawdown == pytest.approx(-0.10)


def test_turnover_definitions(spark):
    rows = [
        (D[0], "A", 1.0),
        (D[0], "B", -1.0),
        (D[1], "C", 1.0),
        (D[1], "D", -1.0),
    ]
    h = spark.createDataFrame(rows, "date date, stock_ticker string, weight double")
    assert R.turnover_exposure(h).first().turnover == pytest.approx(0.0)
    assert R.turnover_traded(h).first().turnover == pytest.approx(24.0)


def test_long_short_hand_case(spark):
    rows = [("A", D[0], 1, 0.0, 3.0), ("B", D[0], 2, 0.0, 2.0), ("C", D[0], 3, 0.0, 1.0), ("D", D[0], 4, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "stock_ticker string, date date, permno long, stock_exret double, s double")
    got = {r.stock_ticker: r.weight for r in PF.long_short(df, "s", n=2).collect()}
    assert got == {"A": 0.5, "B": 0.5, "C": -0.5, "D": -0.5}
    monthly = {r.stock_ticker: r.weight for r in PF.long_short(df, "s", n=2, by=["date"]).collect()}
    assert monthly == got


def test_legs_never_overlap_and_sum_to_zero(spark):
    # made-up rows: three dates of 7, 1 and 4 rows, with tied signals
    rows = []
    for i in range(7):
        rows.append((f"T{i}", D[0], i, 0.01 * i, float(i % 3)))
    rows.append(("T0", D[1], 0, None, 1.0))
    for i in range(4):
        rows.append((f"T{i}", D[2], i, None if i == 2 else 0.02, 1.0))
    df = spark.createDataFrame(rows, "stock_ticker string, date date, permno long, stock_exret double, s double")
    h = PF.long_short(df, "s", n=50, by=["date"]).collect()
    by_date = {}
    for r in h:
        by_date.setdefault(r.date, []).append(r)
    assert D[1] not in by_date
    for d, rs in by_date.items():
        assert math.isclose(sum(r.weight for r in rs), 0.0, abs_tol=1e-12)
        assert len({(r.stock_ticker, r.permno) for r in rs}) == len(rs)
    ret = {r.date: r for r in PF.portfolio_returns(PF.long_short(df, "s", n=50, by=["date"])).collect()}
    assert ret[D[2]].n_missing == 1


def test_excess_returns_with_and_without_the_risk_free_rate(spark):
    returns = spark.createDataFrame([(dt.date(2001, 1, 31), 0.05)], "date date, portfolio_return double")
    market = spark.createDataFrame([(dt.date(2001, 1, 31), 0.01, 0.03)], "date date, rf double, sp_ret double")
    both = [PF.align_market(returns, market, subtract_rf=s).first() for s in (True, False)]
    assert [r.excess for r in both] == pytest.approx([0.04, 0.05])
    assert [r.market_excess for r in both] == pytest.approx([0.02, 0.02])
