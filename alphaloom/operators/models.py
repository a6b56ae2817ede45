"""Penalised linear return models with time-ordered cross-validation.

Design
------
Mean imputation and standardisation are linear in an augmented row vector

    v = [u_1..u_p, q_1..q_p, y - c_y, 1]

where ``u_j`` is ``x_j - c_j`` when x_j is present (else 0), ``q_j`` flags a missing
x_j, and ``c`` is a fixed shift (the whole frame's means) that keeps sums well
conditioned.  The Gram matrix ``G = sum v v'`` over any set of rows therefore
determines, for that set: counts, means and population scales of the imputed
features, the centred cross-products of the standardised features with the
target, and for *another* set of rows the squared error of a model fitted on the
first.  So one pass over the data computes G per time segment (the blocks the
expanding-window folds are made of), and every fold's fit, its test MSE and R^2,
and the refits on all rows follow from sums of those small matrices on the
driver.  The executors do the O(rows) work; the driver sees
``segments x (2p+2)^2`` numbers.

Solvers minimise, on standardised features z with a free intercept:

* lasso:       (1/2n) RSS + alpha |w|_1
* elastic net: (1/2n) RSS + alpha rho |w|_1 + alpha (1 - rho) |w|^2 / 2
* ridge:       RSS + alpha |w|^2  (no 1/n)

by cyclic coordinate descent on the covariance form (ridge in closed form).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_ORDER = ("lasso", "elastic_net", "ridge")


@dataclass(frozen=True)
class ModelSpec:
    """A penalised linear model: kind in lasso / elastic_net / ridge."""

    name: str
    kind: str
    alpha: float = 0.1
    l1_ratio: float = 0.5

    def penalties(self, n: int) -> tuple[float, float]:
        """(l1, l2) of the covariance form  w'Cw/2 - w'r + l1|w|_1 + l2|w|^2/2."""
        if self.kind == "lasso":
            return self.alpha, 0.0
        if self.kind == "elastic_net":
            return self.alpha * self.l1_ratio, self.alpha * (1.0 - self.l1_ratio)
        if self.kind == "ridge":
            return 0.0, self.alpha / n
        raise ValueError(f"unknown model kind {self.kind!r}")


DEFAULT_SPECS = (
    ModelSpec("lasso", "lasso", 0.1),
    ModelSpec("elastic_net", "elastic_net", 0.1, 0.5),
    ModelSpec("ridge", "ridge", 0.1),
)


# --------------------------------------------------------------------------- folds


def date_segments(frame: DataFrame, n_splits: int = 5) -> DataFrame:
    """Rank the frame's distinct dates and give each its segment.

    With N dates and t = N div (n_splits + 1), the last n_splits * t dates form
    segments 1..n_splits of t dates each; all earlier dates are segment 0.  Fold i
    (0-based) trains on segments 0..i and tests on segment i + 1.  Output: date,
    date_rank, segment, n_rows.  One row per distinct date (bounded by the
    calendar), so the global window is over a small table.
    """
    per_date = frame.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("date")
    ranked = per_date.withColumn("date_rank", F.row_number().over(w) - 1)
    total = ranked.agg(F.count(F.lit(1)).alias("N"))
    ranked = ranked.crossJoin(total).withColumn("t", F.floor(F.col("N") / (n_splits + 1)))
    first_test = F.col("N") - n_splits * F.col("t")
    seg = F.when(F.col("date_rank") < first_test, F.lit(0)).otherwise(
        F.floor((F.col("date_rank") - first_test) / F.col("t")) + 1
    )
    return ranked.select(
        "date", F.col("date_rank").cast("long"), seg.cast("int").alias("segment"), "n_rows", "t", "N"
    )


def fold_segments(frame: DataFrame, n_splits: int = 5) -> DataFrame:
    """(date, segment, n_rows) of ``date_segments``, worked out once: one row per date of the calendar.

    Fails when there are too few dates for the splits.
    """
    rows = date_segments(frame, n_splits).select("date", "segment", "n_rows", "t").collect()
    if any(r.t == 0 for r in rows):
        raise ValueError(f"too few distinct dates for {n_splits} time-series splits")
    return frame.sparkSession.createDataFrame(
        [(r.date, r.segment, r.n_rows) for r in rows], "date date, segment int, n_rows long"
    )


def time_series_folds(frame: DataFrame, n_splits: int = 5) -> DataFrame:
    """(fold, date, role, n_rows) for every date each expanding-window fold uses."""
    folds = fold_segments(frame, n_splits).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold")
    )
    role = F.when(F.col("segment") <= F.col("fold"), F.lit("train")).when(
        F.col("segment") == F.col("fold") + 1, F.lit("test")
    )
    return folds.select(
        F.col("fold").cast("int"), "date", role.alias("role"), F.col("n_rows").cast("long")
    ).filter(F.col("role").isNotNull())


# ---------------------------------------------------------------------- gram pass


# Rows whose augmented vectors are held at once.
GRAM_ROWS = 1000


def _gram_partials(n_features: int, shift: np.ndarray, y_shift: float, chunk: int):
    d = 2 * n_features + 2
    iu = np.triu_indices(d)

    def run(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in (batch.iloc[k : k + GRAM_ROWS] for batch in batches for k in range(0, len(batch), GRAM_ROWS)):
            x = pdf.iloc[:, 2 : 2 + n_features].to_numpy(dtype=np.float64, na_value=np.nan)
            y = pdf["__y"].to_numpy(dtype=np.float64) - y_shift
            seg = pdf["__seg"].to_numpy()
            miss = np.isnan(x)
            u = np.where(miss, 0.0, x - shift)
            v = np.empty((len(pdf), d))
            v[:, :n_features] = u
            v[:, n_features : 2 * n_features] = miss
            v[:, 2 * n_features] = y
            v[:, 2 * n_features + 1] = 1.0
            for s in np.unique(seg):
                vs = v[seg == s]
                g = vs.T @ vs
                if s in acc:
                    acc[s] += g
                else:
                    acc[s] = g
        for s, g in acc.items():
            packed = g[iu]
            for c, start in enumerate(range(0, packed.size, chunk)):
                yield pd.DataFrame(
                    {"segment": [int(s)], "chunk": [c], "values": [packed[start : start + chunk]]}
                )

    return run


def _sum_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    total = None
    for v in pdf["values"]:
        total = np.array(v, dtype=np.float64) if total is None else total + v
    return pd.DataFrame(
        {"segment": [int(pdf["segment"].iloc[0])], "chunk": [int(pdf["chunk"].iloc[0])], "values": [total]}
    )


# One piece of a flattened matrix: matrices travel in chunks so that no row grows with their size.
PARTIAL_SCHEMA = "segment int, chunk int, values array<double>"


def sum_partials(partials: DataFrame, n_partitions: int) -> DataFrame:
    """Add up matrices that every input partition gives as (segment, chunk, values).

    A two-level tree: partials are first summed within buckets of input partitions,
    then across buckets, so no group holds more than about sqrt(n_partitions) arrays.
    """
    fan_in = max(1, int(np.ceil(np.sqrt(max(1, n_partitions)))))
    bucketed = partials.withColumn("__b", F.spark_partition_id() % F.lit(fan_in))
    level1 = bucketed.groupBy("segment", "chunk", "__b").applyInPandas(_sum_chunks, PARTIAL_SCHEMA)
    return level1.groupBy("segment", "chunk").applyInPandas(_sum_chunks, PARTIAL_SCHEMA)


@dataclass
class SegmentGrams:
    """Per-segment Gram matrices of the augmented vector, plus the shift used."""

    features: list[str]
    shift: np.ndarray
    y_shift: float
    grams: dict[int, np.ndarray] = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.features)

    def total(self, segments=None) -> np.ndarray:
        keys = self.grams.keys() if segments is None else segments
        d = 2 * self.p + 2
        out = np.zeros((d, d))
        for s in keys:
            if s in self.grams:
                out += self.grams[s]
        return out

    def without(self, feature: str) -> SegmentGrams:
        """The same rows without one feature."""
        j = self.features.index(feature)
        keep = np.delete(np.arange(2 * self.p + 2), [j, self.p + j])
        return SegmentGrams(
            self.features[:j] + self.features[j + 1 :],
            np.delete(self.shift, j),
            self.y_shift,
            {s: g[np.ix_(keep, keep)] for s, g in self.grams.items()},
        )


def segment_grams(
    frame: DataFrame, features: list[str], segments: DataFrame | None, chunk: int = 8192
) -> SegmentGrams:
    """One pass over the frame: Gram matrix of the augmented vector per segment.

    ``segments`` maps date -> segment (one row per date, broadcast); ``None`` puts
    every row in segment 0.  Partial matrices are summed per partition in Arrow
    batches, then summed across partitions chunk by chunk on the executors.
    """
    spark = frame.sparkSession
    p = len(features)
    # Shift: the frame's mean of each column (long form keeps the aggregate small).
    long = frame.select("stock_exret", *features).unpivot([], ["stock_exret", *features], "c", "x")
    means = {r.c: r.m for r in long.groupBy("c").agg(F.avg("x").alias("m")).collect()}
    y_shift = float(means.get("stock_exret") or 0.0)
    shift = np.array([float(means.get(c) or 0.0) for c in features])
    if segments is None:
        tagged = frame.select(F.lit(0).alias("__seg"), F.col("stock_exret").alias("__y"), *features)
    else:
        seg = F.broadcast(segments.select("date", F.col("segment").alias("__seg")))
        tagged = frame.join(seg, "date").select("__seg", F.col("stock_exret").alias("__y"), *features)
    partials = tagged.mapInPandas(_gram_partials(p, shift, y_shift, chunk), PARTIAL_SCHEMA)
    rows = sum_partials(partials, tagged.rdd.getNumPartitions()).collect()
    d = 2 * p + 2
    iu = np.triu_indices(d)
    packed: dict[int, list] = {}
    for r in rows:
        packed.setdefault(r["segment"], []).append((r["chunk"], np.asarray(r["values"])))
    grams = {}
    for s, parts in packed.items():
        flat = np.concatenate([v for _, v in sorted(parts, key=lambda t: t[0])])
        g = np.zeros((d, d))
        g[iu] = flat
        g = g + g.T - np.diag(np.diag(g))
        grams[s] = g
    return SegmentGrams(list(features), shift, y_shift, grams)


# ------------------------------------------------------------------ fitting on G


@dataclass
class FittedModel:
    """A fitted pipeline: per-feature mean and scale, coefficients and intercept."""

    name: str
    features: list[str]
    positions: list[int]
    mean: np.ndarray
    scale: np.ndarray
    coef: np.ndarray
    intercept: float
    n_rows: int

    def rows(self) -> list[tuple]:
        return [
            (self.name, f, int(pos), float(m), float(s), float(c), float(self.intercept))
            for f, pos, m, s, c in zip(self.features, self.positions, self.mean, self.scale, self.coef)
        ]


def _moments(g: np.ndarray, p: int):
    """Counts, shifted means and population scales of the imputed features."""
    one = 2 * p + 1
    n = g[one, one]
    n_missing = g[p : 2 * p, one]
    n_present = n - n_missing
    sum_u = g[:p, one]
    with np.errstate(invalid="ignore", divide="ignore"):
        m = np.where(n_present > 0, sum_u / n_present, 0.0)
    ss = np.diag(g)[:p] - m * sum_u
    # What rounding leaves of a constant column is no spread: its scale is 1, as for exact zeros.
    ss = np.where(ss <= 1e-14 * max(100.0, float(n) ** 0.5) * np.diag(g)[:p], 0.0, ss)
    scale = np.sqrt(ss / n) if n > 0 else np.ones(p)
    scale = np.where(scale == 0, 1.0, scale)
    return n, n_present, m, scale


def _feature_map(p: int, keep: np.ndarray, m: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Matrix M with z = M v for the kept features (standardised, train-centred)."""
    d = 2 * p + 2
    one = 2 * p + 1
    idx = np.flatnonzero(keep)
    mz = np.zeros((idx.size, d))
    for r, j in enumerate(idx):
        mz[r, j] = 1.0 / scale[j]
        mz[r, p + j] = m[j] / scale[j]
        mz[r, one] = -m[j] / scale[j]
    return mz


def _coordinate_descent(c: np.ndarray, r: np.ndarray, l1: float, l2: float, tol=1e-14, max_sweeps=200_000):
    """Minimise w'Cw/2 - w'r + l1|w|_1 + l2|w|^2/2 by cyclic coordinate descent."""
    k = r.size
    w = np.zeros(k)
    if k == 0:
        return w
    diag = np.diag(c) + l2
    grad = r.copy()  # r - C w, kept current
    scale = max(np.max(np.abs(r)), 1e-300)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = grad[j] + c[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                grad -= c[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta) * diag[j])
        if biggest <= tol * scale:
            return w
    raise RuntimeError(f"coordinate descent did not converge in {max_sweeps} sweeps")


def fit_from_gram(g: np.ndarray, grams: SegmentGrams, spec: ModelSpec, positions: list[int]) -> FittedModel:
    """Fit one model on the rows summarised by ``g``."""
    p = grams.p
    yi, one = 2 * p, 2 * p + 1
    n, n_present, m, scale = _moments(g, p)
    keep = n_present > 0
    mz = _feature_map(p, keep, m, scale)
    ybar_s = g[yi, one] / n
    # centred target component: y' - ybar' = e_y - ybar' e_1
    ay = np.zeros(2 * p + 2)
    ay[yi] = 1.0
    ay[one] = -ybar_s
    czz = mz @ g @ mz.T / n
    rzy = mz @ g @ ay / n
    l1, l2 = spec.penalties(int(round(n)))
    if spec.kind == "ridge":
        w = np.linalg.solve(czz + l2 * np.eye(czz.shape[0]), rzy) if czz.size else np.zeros(0)
    else:
        w = _coordinate_descent(czz, rzy, l1, l2)
    idx = np.flatnonzero(keep)
    return FittedModel(
        name=spec.name,
        features=[grams.features[j] for j in idx],
        positions=[positions[j] for j in idx],
        mean=grams.shift[idx] + m[idx],
        scale=scale[idx],
        coef=w,
        intercept=float(grams.y_shift + ybar_s),
        n_rows=int(round(n)),
    )


def score_on_gram(g_test: np.ndarray, model: FittedModel, grams: SegmentGrams) -> tuple[float, float | None]:
    """MSE and R^2 of ``model`` on the rows summarised by ``g_test``."""
    p = grams.p
    yi, one = 2 * p, 2 * p + 1
    d = 2 * p + 2
    col = {f: j for j, f in enumerate(grams.features)}
    # residual = y - b - sum w_j (xt_j - mean_j)/s_j, as a linear form a . v
    a = np.zeros(d)
    a[yi] = 1.0
    a[one] = grams.y_shift - model.intercept
    for f, mean, s, w in zip(model.features, model.mean, model.scale, model.coef):
        j = col[f]
        ms = mean - grams.shift[j]  # training mean in shifted units
        a[j] -= w / s
        a[p + j] -= w * ms / s
        a[one] += w * ms / s
    n = g_test[one, one]
    sse = max(float(a @ g_test @ a), 0.0)
    sst = float(g_test[yi, yi] - g_test[yi, one] ** 2 / n)
    mse = sse / n
    r2 = None if sst <= 0 else 1.0 - sse / sst
    return mse, r2


@dataclass
class CrossValidation:
    scores: list[tuple]  # (model, fold, mse, r2, mean_mse, mean_r2)
    full_fits: dict[str, FittedModel]
    best: str
    fold_fits: dict[tuple[str, int], FittedModel]  # by model name and fold


def cross_validate(grams: SegmentGrams, positions: list[int], specs=DEFAULT_SPECS, n_splits: int = 5) -> CrossValidation:
    """Fit each spec on each fold's training segments and score it on the test segment."""
    raw = []
    fold_fits = {}
    for spec in specs:
        for fold in range(n_splits):
            train = grams.total(range(0, fold + 1))
            test = grams.total([fold + 1])
            model = fit_from_gram(train, grams, spec, positions)
            fold_fits[spec.name, fold] = model
            mse, r2 = score_on_gram(test, model, grams)
            raw.append((spec.name, fold, float(mse), None if r2 is None else float(r2)))
    scores = []
    means = {}
    for spec in specs:
        mine = [r for r in raw if r[0] == spec.name]
        mse_mean = float(np.mean([r[2] for r in mine]))
        r2s = [r[3] for r in mine]
        r2_mean = None if any(v is None for v in r2s) else float(np.mean(r2s))
        means[spec.name] = (mse_mean, r2_mean)
        scores += [(r[0], r[1], r[2], r[3], mse_mean, r2_mean) for r in mine]
    best = max(
        specs,
        key=lambda s: (
            means[s.name][1] if means[s.name][1] is not None else -np.inf,
            -[x.name for x in specs].index(s.name),
        ),
    ).name
    full = grams.total()
    fits = {spec.name: fit_from_gram(full, grams, spec, positions) for spec in specs}
    return CrossValidation(scores, fits, best, fold_fits)


def removal_losses(grams: SegmentGrams, alpha: float = 0.1, n_splits: int = 5) -> list[tuple[str, float | None, float | None]]:
    """What ridge loses on unseen months when one feature is left out: (feature, mean R^2 without it, loss in R^2).

    Leaving feature j out of a ridge fit moves the other coefficients along column j of the inverse
    of its normal matrix, until its own is zero.  So one inverse for each fold gives all refits exactly.
    Features without any value are left out; both figures are None when a test segment has no spread.
    """
    p, spec = grams.p, ModelSpec("ridge", "ridge", alpha)
    yi, one = 2 * p, 2 * p + 1
    whole, without = [], []
    for fold in range(n_splits):
        train, test = grams.total(range(fold + 1)), grams.total([fold + 1])
        n, n_present, m, scale = _moments(train, p)
        used = np.flatnonzero(n_present > 0)
        z = _feature_map(p, n_present > 0, m, scale)
        centred = np.zeros(2 * p + 2)
        centred[[yi, one]] = 1.0, -train[yi, one] / n
        inverse = np.linalg.inv(z @ train @ z.T / n + spec.penalties(int(round(n)))[1] * np.eye(used.size))
        coef = inverse @ (z @ train @ centred / n)
        fits = np.repeat(coef[:, None], p + 1, axis=1)
        fits[:, used] -= inverse * (coef / np.diag(inverse))
        residual = centred[:, None] - z.T @ fits
        sst = test[yi, yi] - test[yi, one] ** 2 / test[one, one]
        r2 = 1.0 - np.einsum("ij,ij->j", residual, test @ residual) / sst if sst > 0 else np.full(p + 1, np.nan)
        whole.append(r2[p])
        without.append(r2[:p])
    total, single = np.mean(whole), np.mean(without, axis=0)
    present = _moments(grams.total(), p)[1] > 0
    return [(f, *((None, None) if np.isnan(total) else (float(r), float(total - r)))) for f, r, kept in zip(grams.features, single, present) if kept]


MODEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)

CV_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("mean_mse", T.DoubleType()),
        T.StructField("mean_r2", T.DoubleType()),
    ]
)


def model_table(spark: SparkSession, model: FittedModel) -> DataFrame:
    """The fitted model as a table (one row per kept feature)."""
    return spark.createDataFrame(model.rows(), MODEL_TABLE_SCHEMA)


def cv_table(spark: SparkSession, cv: CrossValidation) -> DataFrame:
    return spark.createDataFrame(cv.scores, CV_SCHEMA)


def collect_model(model_df: DataFrame) -> tuple[list[tuple[str, float, float, float]], float]:
    """Model table rows (feature, mean, scale, coef) and the intercept, for scoring."""
    rows = model_df.orderBy("position").collect()
    if not rows:
        raise ValueError("the model table is empty")
    return [(r.feature, r.mean, r.scale, r.coef) for r in rows], float(rows[0].intercept)


def predict_column(terms: list[tuple[str, float, float, float]], intercept: float):
    """intercept + sum coef * (coalesce(x, mean) - mean) / scale, as one expression."""
    expr = F.lit(float(intercept))
    for feature, mean, scale, coef in terms:
        if coef == 0.0:
            continue
        x = F.nanvl(F.col(feature).cast("double"), F.lit(None).cast("double"))
        expr = expr + F.lit(float(coef)) * (F.coalesce(x, F.lit(float(mean))) - F.lit(float(mean))) / F.lit(float(scale))
    return expr


def predict_returns(df: DataFrame, model_df: DataFrame, name: str = "predicted_return") -> DataFrame:
    """Add the model's prediction; the model table fixes the feature list."""
    terms, intercept = collect_model(model_df)
    missing = [t[0] for t in terms if t[3] != 0.0 and t[0] not in df.columns]
    if missing:
        raise ValueError(f"the frame lacks model features {missing}")
    return df.withColumn(name, predict_column(terms, intercept))


def predict_by_fold(
    df: DataFrame, keys: list[str], features: list[str], fits: dict[tuple[str, int], FittedModel], idle: float = 1e-8
) -> DataFrame:
    """(``keys``, model, predicted_return): every model's prediction from the fit of the row's ``fold``.

    A fit whose coefficients are all zero (within ``idle``) cannot tell rows apart; its
    predictions are null.
    """
    names = list(dict.fromkeys(name for name, _ in fits))
    column = {f: j for j, f in enumerate(features)}
    terms = {}
    for key, fit in fits.items():
        mean, weight = np.zeros(len(features)), np.zeros(len(features))
        at = [column[f] for f in fit.features]
        mean[at], weight[at] = fit.mean, fit.coef / fit.scale
        terms[key] = (mean, weight, fit.intercept if np.any(np.abs(fit.coef) > idle) else np.nan)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            folds = pdf["fold"].to_numpy()
            out = pdf[keys].copy()
            for name in names:
                predicted = np.full(len(pdf), np.nan)
                for fold in np.unique(folds):
                    mean, weight, intercept = terms[name, int(fold)]
                    mine = x[folds == fold]
                    predicted[folds == fold] = intercept + np.where(np.isnan(mine), 0.0, mine - mean) @ weight
                out[name] = predicted
            yield out

    kept = df.select(*keys, "fold", *features)
    fields = [kept.schema[k] for k in keys] + [T.StructField(name, T.DoubleType()) for name in names]
    return kept.mapInPandas(score, T.StructType(fields)).unpivot(keys, names, "model", "predicted_return")


def feature_importance(model_df: DataFrame) -> DataFrame:
    """Features by |coef| descending, then name; rank from 1."""
    imp = model_df.select("feature", F.abs("coef").alias("importance"))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # one row per model feature (a few hundred at most): a global window is fine
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def regression_metrics(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """MSE and R^2 = 1 - SSE/SST (SST about the group's own label mean) per group."""
    by = list(by or [])
    err = (F.col(label) - F.col(pred)) ** 2
    aggs = [F.avg(err).alias("mse"), F.sum(err).alias("__sse"), F.var_pop(label).alias("__v"), F.count(label).alias("__n")]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    sst = F.col("__v") * F.col("__n")
    return g.select(*by, "mse", F.when(sst > 0, F.lit(1.0) - F.col("__sse") / sst).alias("r2"))


def save_model(model_df: DataFrame, path: str) -> None:
    """Store a model table (one row per feature), replacing earlier output."""
    model_df.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table with its declared schema."""
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path)
