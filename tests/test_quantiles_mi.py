"""Exact quantiles and the mutual-information estimator against brute force."""

import numpy as np
import pytest
from alphaloom.operators import quantiles as Q


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(4):
        n = [1, 2, 37, 5000][g]
        vals = np.round(rng.normal(size=n), 1 if g == 3 else 6)  # group 3 has many ties
        rows += [(f"g{g}", float(v)) for v in vals]
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in Q.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], accuracy=100).collect()}
    for g in range(4):
        vals = np.array([v for k, v in rows if k == f"g{g}" and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        r = got[f"g{g}"]
        assert [r.a, r.b, r.c] == pytest.approx(list(want), abs=1e-12)


def _panel(spark, columns):
    names = list(columns)
    rows = [(i, i, "T", *(float(columns[c][i]) for c in names)) for i in range(len(columns[names[0]]))]
    return spark.createDataFrame(rows, "permno long, date long, stock_ticker string, " + ", ".join(f"{c} double" for c in names))


def test_sketches_that_meet_in_one_task_are_small(spark, monkeypatch):
    asked = []
    taken = Q.column_quantiles
    monkeypatch.setattr(Q, "column_quantiles", lambda wide, columns, qs, accuracy: asked.append(accuracy) or taken(wide, columns, qs, accuracy))
    wide = spark.range(1000).selectExpr("cast(id as double) a")
    summary = wide.selectExpr("'a' column", "a value").groupBy("column").agg({"value": "count"}).selectExpr("column", "`count(value)` count", "0D min", "999D max")
    bounds = Q.column_bounds(wide, summary, [0.5])
    got = Q.exact_quantiles(wide.selectExpr("'a' column", "a value"), ["column"], "value", [0.5], ["median"], bounds=bounds)
    assert got.first().median == 499.5 and max(asked) <= 10_000
