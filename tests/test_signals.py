"""Signal rule, trades and account values against a plain loop."""

import datetime as dt

import numpy as np
import pytest

from alphaloom.operators import reports as RP
from alphaloom.operators import signals as SG

D0 = dt.date(2001, 1, 31)


def _bars(spark, rows):
    return spark.createDataFrame(rows, "stock_ticker string, date date, price double, predicted_return double, sentiment double")


def _month(i):
    y, m = divmod(i, 12)
    first = dt.date(2001 + y, m + 1, 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_position_hand_case(spark):
    pairs = [(0, 1), (1, 1), (0, 0), (1, -1), (1, 1)]
    rows = [("A", _month(i), 10.0, float(p), float(s)) for i, (s, p) in enumerate(pairs)]
    pos = SG.position_state(SG.trade_signals(_bars(spark, rows))).orderBy("date").collect()
    assert [r.position for r in pos] == [0, 1, 1, 0, 1]


def test_single_round_trip_value(spark):
    rows = [
        ("A", _month(0), 100.0, 1.0, 1.0),
        ("A", _month(1), 100.0, 1.0, 1.0),
        ("A", _month(2), 105.0, -1.0, 1.0),
        ("A", _month(3), 110.0, -1.0, 1.0),
    ]
    pos = SG.position_state(SG.trade_signals(_bars(spark, rows)))
    ledger = SG.trade_ledger(pos)
    eq = SG.equity_curve(pos, ledger).orderBy("date").collect()
    assert eq[-1].final_value == pytest.approx(109_300.50, abs=1e-6)


def _loop(prices, preds, sents, cash=100000.0, f=0.95, c=0.001):
    n = len(prices)
    pos = []
    p = 0
    for i in range(n):
        if sents[i] > 0 and preds[i] > 0:
            p = 1
        elif sents[i] < 0 or preds[i] < 0:
            p = 0
        pos.append(p)
    trades = []
    prev = 0
    for i in range(n):
        if prev == 0 and pos[i] == 1 and i + 1 < n:
            trades.append({"sig": prices[i], "entry_i": i + 1, "entry": prices[i + 1], "exit_i": None})
        if prev == 1 and pos[i] == 0 and i + 1 < n and trades and trades[-1]["exit_i"] is None:
            trades[-1]["exit_i"] = i + 1
            trades[-1]["exit"] = prices[i + 1]
        prev = pos[i]
    values = []
    for t in range(n):
        v = cash
        for tr in trades:
            if tr["exit_i"] is not None and tr["exit_i"] <= t:
                v *= 1 + f * (tr["exit"] * (1 - c) - tr["entry"] * (1 + c)) / tr["sig"]
            elif tr["entry_i"] <= t:
                v *= 1 + f * (prices[t] - tr["entry"] * (1 + c)) / tr["sig"]
        values.append(v)
    return pos, trades, values


def test_matches_plain_loop(spark):
    rng = np.random.default_rng(11)
    rows = []
    for tk in ["A", "B", "C"]:
        n = 40
        prices = list(np.round(50 * np.exp(np.cumsum(rng.normal(scale=0.05, size=n))), 4))
        preds = list(np.round(rng.normal(size=n), 2))
        sents = list(np.where(rng.random(n) < 0.3, 0.0, np.round(rng.normal(size=n), 2)))
        rows += [(tk, _month(i), float(prices[i]), float(preds[i]), float(sents[i])) for i in range(n)]
    bars = _bars(spark, rows)
    pos = SG.position_state(SG.trade_signals(bars))
    ledger = SG.trade_ledger(pos)
    eq = SG.equity_curve(pos, ledger)
    got_eq = {(r.stock_ticker, r.date): r.value for r in eq.collect()}
    got_pos = {(r.stock_ticker, r.date): r.position for r in pos.collect()}
    n_trades = {r.stock_ticker: 0 for r in eq.collect()}
    for r in ledger.collect():
        n_trades[r.stock_ticker] += 1
    for tk in ["A", "B", "C"]:
        mine = [r for r in rows if r[0] == tk]
        p, trades, values = _loop([r[2] for r in mine], [r[3] for r in mine], [r[4] for r in mine])
        assert [got_pos[(tk, r[1])] for r in mine] == p
        assert n_trades[tk] == len(trades)
        assert [got_eq[(tk, r[1])] for r in mine] == pytest.approx(values, rel=1e-12)
    spells = RP.drawdown_periods(eq).collect()
    assert all(s.depth < 0 for s in spells)


def test_negative_threshold_rejected(spark):
    with pytest.raises(ValueError):
        SG.trade_signals(_bars(spark, [("A", D0, 1.0, 1.0, 1.0)]), s=-0.1)


def test_zero_price_gives_null(spark):
    rows = [("A", D0, 0.0, 1.0, 1.0), ("A", D0.replace(year=D0.year + 1), 2.0, 1.0, 1.0), ("A", D0.replace(year=D0.year + 2), 3.0, 1.0, 1.0)]
    pos = SG.position_state(SG.trade_signals(_bars(spark, rows)))
    ledger = SG.trade_ledger(pos)
    assert [r.net_return for r in ledger.collect()] == [None]
    assert SG.equity_curve(pos, ledger).count() == 3
