"""Model statistics and fits against direct NumPy solutions."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from alphaloom.operators import features as FT
from alphaloom.operators import models as M
from alphaloom.plans import model_jobs


def _frame(spark, x, y, dates=None):
    n = len(y)
    dates = dates or [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    cols = [f"f{j}" for j in range(x.shape[1])]
    rows = []
    for i in range(n):
        vals = [None if np.isnan(v) else float(v) for v in x[i]]
        rows.append((dates[i], "T", i, float(y[i]), *vals))
    schema = "date date, stock_ticker string, permno long, stock_exret double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), cols


def _standardise(x):
    m = np.nanmean(x, axis=0)
    filled = np.where(np.isnan(x), m, x)
    s = filled.std(axis=0)
    s = np.where(s == 0, 1.0, s)
    return (filled - m) / s, m, s


def test_impute_and_scale_hand_case(spark):
    x = np.array([[1.0], [np.nan], [3.0]])
    frame, cols = _frame(spark, x, np.array([0.0, 1.0, 2.0]))
    stats = FT.collect_statistics(FT.feature_statistics_frame(frame, cols))
    assert stats[0].mean == pytest.approx(2.0)
    z = [r.f0 for r in FT.standardize(frame, stats, as_map=False).orderBy("permno").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_folds_hand_case(spark):
    dates = [dt.date(2001, 1, 31) + dt.timedelta(days=31 * i) for i in range(14)]
    x = np.zeros((14, 1))
    frame, _ = _frame(spark, x, np.arange(14.0), dates)
    folds = M.time_series_folds(frame).collect()
    for fold in range(5):
        test = sorted(r.date for r in folds if r.fold == fold and r.role == "test")
        train = sorted(r.date for r in folds if r.fold == fold and r.role == "train")
        assert len(test) == 2 and len(train) == 4 + 2 * fold
        assert max(train) < min(test)


@pytest.fixture(scope="module")
def problem(spark):
    rng = np.random.default_rng(7)
    n, p = 400, 6
    x = rng.normal(size=(n, p)) * [1, 2, 0.5, 3, 1, 1] + [0, 5, -2, 100, 0, 0]
    x[:, 5] = 4.0  # a constant column
    y = 0.02 * x[:, 0] - 0.01 * x[:, 1] + 0.005 * (x[:, 3] - 100) + rng.normal(scale=0.05, size=n)
    x[rng.random((n, p)) < 0.15] = np.nan
    frame, cols = _frame(spark, x, y)
    grams = M.segment_grams(frame, cols, None)
    return x, y, grams


def test_ridge_matches_closed_form(problem):
    x, y, grams = problem
    z, m, s = _standardise(x)
    fit = M.fit_from_gram(grams.total(), grams, M.ModelSpec("ridge", "ridge", 0.1), list(range(1, 7)))
    zc = z - z.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + 0.1 * np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    assert fit.coef == pytest.approx(w, rel=1e-6, abs=1e-9)
    assert fit.intercept == pytest.approx(y.mean())
    assert fit.mean == pytest.approx(m)
    assert fit.scale == pytest.approx(s)


@pytest.mark.parametrize("kind,alpha", [("lasso", 0.001), ("elastic_net", 0.001), ("lasso", 0.1)])
def test_coordinate_descent_optimality(problem, kind, alpha):
    x, y, grams = problem
    z, _, _ = _standardise(x)
    spec = M.ModelSpec(kind, kind, alpha, 0.5)
    fit = M.fit_from_gram(grams.total(), grams, spec, list(range(1, 7)))
    n = len(y)
    l1, l2 = spec.penalties(n)
    resid = y - fit.intercept - z @ fit.coef
    grad = -(z.T @ resid) / n + l2 * fit.coef
    for g, w in zip(grad, fit.coef):
        if w != 0:
            assert g + l1 * np.sign(w) == pytest.approx(0.0, abs=1e-9)
        else:
            assert abs(g) <= l1 + 1e-9


def test_test_fold_error_matches_direct(spark):
    rng = np.random.default_rng(3)
    n = 300
    dates = [dt.date(2001, 1, 1) + dt.timedelta(days=i // 10) for i in range(n)]
    x = rng.normal(size=(n, 3))
    y = 0.3 * x[:, 0] + rng.normal(scale=0.1, size=n)
    x[rng.random((n, 3)) < 0.2] = np.nan
    frame, cols = _frame(spark, x, y, dates)
    segs = M.date_segments(frame)
    grams = M.segment_grams(frame, cols, segs)
    cv = M.cross_validate(grams, [1, 2, 3])
    seg_of = {r.date: r.segment for r in segs.collect()}
    seg = np.array([seg_of[d] for d in dates])
    spec = M.DEFAULT_SPECS[2]
    for fold in range(5):
        tr, te = seg <= fold, seg == fold + 1
        m = np.nanmean(x[tr], axis=0)
        filled = np.where(np.isnan(x[tr]), m, x[tr])
        s = filled.std(axis=0)
        ztr = (filled - m) / s
        w = np.linalg.solve(ztr.T @ ztr + 0.1 * np.eye(3), ztr.T @ (y[tr] - y[tr].mean()))
        zte = (np.where(np.isnan(x[te]), m, x[te]) - m) / s
        pred = y[tr].mean() + zte @ w
        mse = np.mean((y[te] - pred) ** 2)
        r2 = 1 - np.sum((y[te] - pred) ** 2) / np.sum((y[te] - y[te].mean()) ** 2)
        row = [r for r in cv.scores if r[0] == spec.name and r[1] == fold][0]
        assert row[2] == pytest.approx(mse, rel=1e-8)
        assert row[3] == pytest.approx(r2, rel=1e-8)


def test_column_constant_in_training_has_scale_one(spark):
    rng = np.random.default_rng(5)
    n = 300
    dates = [dt.date(2001, 1, 1) + dt.timedelta(days=i // 10) for i in range(n)]
    x = rng.normal(size=(n, 2))
    x[:, 1] = 11.1
    x[-40:, 1] += rng.normal(size=40)
    y = 0.3 * x[:, 0] + rng.normal(scale=0.1, size=n)
    frame, cols = _frame(spark, x, y, dates)
    segs = M.date_segments(frame)
    cv = M.cross_validate(M.segment_grams(frame, cols, segs), [1, 2])
    seg_of = {r.date: r.segment for r in segs.collect()}
    seg = np.array([seg_of[d] for d in dates])
    tr, te = seg <= 4, seg == 5
    m, s = x[tr].mean(axis=0), np.array([x[tr, 0].std(), 1.0])
    z = (x[tr] - m) / s
    w = np.linalg.solve(z.T @ z + 0.1 * np.eye(2), z.T @ (y[tr] - y[tr].mean()))
    mse = np.mean((y[te] - y[tr].mean() - (x[te] - m) / s @ w) ** 2)
    row = [r for r in cv.scores if r[0] == M.DEFAULT_SPECS[2].name and r[1] == 4][0]
    assert row[2] == pytest.approx(mse, rel=1e-7)


def test_equal_predictions_rank_by_ticker(spark):
    rows = [(t, dt.date(2001, 1, 1 + k), 0.1, float(k)) for k in range(7) for t in ("ZZ", "AB", "MM")][:-1]
    frame = spark.createDataFrame(rows, "stock_ticker string, date date, stock_exret double, f1 double")
    model = spark.createDataFrame([("lasso", "f1", 1, 3.0, 2.0, 0.0, 0.0123456789)], M.MODEL_TABLE_SCHEMA)
    assert [r.stock_ticker for r in model_jobs.top_tickers(frame, model).orderBy("rank").collect()] == ["AB", "MM", "ZZ"]


def test_unconverged_descent_is_an_error():
    with pytest.raises(RuntimeError):
        M._coordinate_descent(np.array([[1.0, 0.9], [0.9, 1.0]]), np.array([1.0, 0.5]), 0.0, 0.0, max_sweeps=1)


def test_removal_losses_equal_refits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(140, 5))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 3] = 2.0
    x[:60, 4] = np.nan
    y = np.nan_to_num(x[:, 0]) + 0.3 * np.nan_to_num(x[:, 1]) + rng.normal(scale=0.2, size=140)
    frame, cols = _frame(spark, x, y)
    grams = M.segment_grams(frame, cols, M.fold_segments(frame))
    ridge = [s for s in M.DEFAULT_SPECS if s.kind == "ridge"]

    def mean_r2(g):
        return M.cross_validate(g, list(range(g.p)), ridge).scores[0][5]

    found = {f: (r, loss) for f, r, loss in M.removal_losses(grams)}
    assert found.keys() == set(cols)
    for f in cols:
        r = mean_r2(grams.without(f))
        assert found[f] == pytest.approx((r, mean_r2(grams) - r), abs=1e-9)
    assert found["f0"][1] > 0.3 and found["f3"][1] == pytest.approx(0, abs=1e-12)


def test_gram_pass_holds_few_rows_at_once():
    frame = pd.DataFrame({"__seg": 0, "__y": 1.0, **{f"f{i}": np.arange(10_000.0) for i in range(100)}})
    run = M._gram_partials(100, np.zeros(100), 0.0, 8192)
    tracemalloc.start()
    try:
        parts = list(run([frame]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < frame.memory_usage().sum()
    assert parts[0]["values"][0][0] == pytest.approx(np.sum(np.arange(10_000.0) ** 2))
