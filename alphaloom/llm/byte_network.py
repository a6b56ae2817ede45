"""Quality of texts by a small convolutional network over their bytes, in NumPy.

A text is cut into overlapping chunks that cover all of it.  Every byte becomes a few numbers,
learned filters slide over each chunk, and each filter's largest answer stands for the chunk.  A
second layer combines these answers, its largest ones over all chunks stand for the text, and
a last layer turns them into one probability.  All weights are learned from labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a chunk, and from one chunk's begin to the next.
CHUNK, HOP = 256, 192
#: Numbers for a byte, bytes under a filter, bytes from one place of a filter to the next, filters, units of the second layer.
NUMBERS, WIDTH, STRIDE, FILTERS, UNITS = 6, 8, 2, 32, 16
#: Labelled texts of each class that are read to fit the network, at most, and chunks of each.
FIT_TEXTS, FIT_CHUNKS = 1500, 12
#: Steps of training, texts of each class in a step, and the size of the first step.
STEPS, BATCH, RATE = 500, 25, 0.004
#: Chunks that are worked on together.
_TOGETHER = 512


def chunks(text: str | None) -> np.ndarray:
    """The overlapping chunks of a text's UTF-8 bytes, one in each row; the last is padded with zeros.

    An empty or null text is one chunk of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n = 1 + max(0, -(-(len(data) - CHUNK) // HOP))
    padded = np.zeros((n - 1) * HOP + CHUNK, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::HOP]


def _starts(owners: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))


@dataclass
class Network:
    """Weights of the network: byte numbers, filters, second layer and last layer, with their biases."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int = 1) -> Network:
        """A network before training."""
        draw = np.random.default_rng(seed)
        shapes = {"bytes": (256, NUMBERS), "filters": (WIDTH * NUMBERS, FILTERS), "units": (FILTERS, UNITS), "last": (UNITS, 1)}
        weights = {k: draw.normal(0, 1 / math.sqrt(s[0] if k != "bytes" else 4), s).astype(np.float32) for k, s in shapes.items()}
        return Network(weights | {f"{k}_bias": np.zeros(shapes[k][1], dtype=np.float32) for k in ("filters", "units", "last")})

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """What each place of a filter sees: (chunks, places, bytes under the filter x numbers)."""
        seen = np.lib.stride_tricks.sliding_window_view(self.weights["bytes"][rows].reshape(len(rows), -1), WIDTH * NUMBERS, axis=1)
        return np.ascontiguousarray(seen[:, :: STRIDE * NUMBERS])

    def chunk_answers(self, rows: np.ndarray) -> np.ndarray:
        """Answers of the second layer for each chunk."""
        w = self.weights
        pooled = np.maximum((self._windows(rows) @ w["filters"]).max(axis=1) + w["filters_bias"], 0)
        return np.maximum(pooled @ w["units"] + w["units_bias"], 0)

    def probability(self, text: str | None) -> float:
        """Probability that a text is good; the whole text counts, and memory stays bounded."""
        rows, best = chunks(text), np.zeros(UNITS, dtype=np.float32)
        for at in range(0, len(rows), _TOGETHER):
            best = np.maximum(best, self.chunk_answers(rows[at : at + _TOGETHER]).max(axis=0))
        return self._last(best[None])[0]

    def _last(self, best: np.ndarray) -> list[float]:
        z = (best @ self.weights["last"] + self.weights["last_bias"])[:, 0].astype(float)
        return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()

    def probabilities(self, texts: pd.Series) -> list[float]:
        """``probability`` of many texts; short ones are worked on together."""
        out, waiting, n = [], [], 0
        for text in texts:
            if text is not None and len(text) > CHUNK * _TOGETHER // 8:
                out += self._together(waiting) + [self.probability(text)]
                waiting, n = [], 0
                continue
            waiting.append(chunks(text))
            n += len(waiting[-1])
            if n >= _TOGETHER:
                out += self._together(waiting)
                waiting, n = [], 0
        return out + self._together(waiting)

    def _together(self, waiting: list[np.ndarray]) -> list[float]:
        if not waiting:
            return []
        firsts = np.cumsum([0] + [len(rows) for rows in waiting[:-1]])
        return self._last(np.maximum.reduceat(self.chunk_answers(np.concatenate(waiting)), firsts, axis=0))

    def gradients(self, rows: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``owners`` gives each chunk's text, in ascending order."""
        w, firsts = self.weights, _starts(owners)
        seen = self._windows(rows)
        answers = seen @ w["filters"]
        at = answers.argmax(axis=1)
        raw = np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + w["filters_bias"]
        pooled = np.maximum(raw, 0)
        units = np.maximum(pooled @ w["units"] + w["units_bias"], 0)
        best = np.maximum.reduceat(units, firsts, axis=0)
        error = ((np.array(self._last(best)) - labels) / len(labels)).astype(np.float32)[:, None]
        to_best = (error @ w["last"].T)[owners]
        to_units = np.where((units == best[owners]) & (units > 0), to_best, 0)
        to_raw = np.where(raw > 0, to_units @ w["units"].T, 0)
        picked = seen[np.arange(len(rows))[:, None], at]
        to_picked = to_raw[:, :, None] * w["filters"].T[None]
        places = at[:, :, None] * STRIDE + np.arange(WIDTH)
        under = rows[np.arange(len(rows))[:, None, None], places]
        to_bytes = np.zeros_like(w["bytes"])
        np.add.at(to_bytes, under.ravel(), to_picked.reshape(-1, NUMBERS))
        return {
            "bytes": to_bytes,
            "filters": np.einsum("nf,nfk->kf", to_raw, picked),
            "filters_bias": to_raw.sum(axis=0),
            "units": pooled.T @ to_units,
            "units_bias": to_units.sum(axis=0),
            "last": best.T @ error,
            "last_bias": error.sum(axis=0),
        }


def train(good: list[np.ndarray], bad: list[np.ndarray], seed: int = 1) -> Network:
    """Fit a network to the chunks of good and bad texts, by stochastic gradient steps with moments (Adam).

    Every step takes as many good as bad texts, so probabilities are those for classes of equal size.
    """
    net, draw = Network.fresh(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    labels = np.repeat([1, 0], BATCH)
    for step in range(1, STEPS + 1):
        batch = [side[i] for side in (good, bad) for i in draw.integers(0, len(side), BATCH)]
        owners = np.repeat(np.arange(len(batch)), [len(rows) for rows in batch])
        rate = RATE * (1 - (step - 1) / STEPS)
        for k, g in net.gradients(np.concatenate(batch), owners, labels).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            net.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Network:
    """Train on at most ``FIT_TEXTS`` labelled texts of each class, drawn by the hash of their ids.

    ``labels`` has ``doc_id`` and the column ``label`` with 0 or 1; other values and null ids are
    passed over, and repeated rows count once for each ``doc_id``.  Of long texts, ``FIT_CHUNKS``
    chunks spread over the text are learned from.  The bias is then set to the classes' true shares.
    Without labels of both classes, every text gets their share (one half without any label).
    """

    @F.pandas_udf("array<binary>")
    def spread(texts: pd.Series) -> pd.Series:
        def some(rows: np.ndarray) -> list[bytes]:
            return [rows[i].tobytes() for i in np.unique(np.linspace(0, len(rows) - 1, FIT_CHUNKS).astype(int))]

        return pd.Series([some(chunks(t)) for t in texts])

    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    if len(counts) < 2:
        return _constant(share)
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "label", spread("text").alias("rows"))
    rows = sorted(texts.groupBy("doc_id").agg(F.min(F.struct("rows", "label")).alias("r")).select("doc_id", "r.*").collect(), key=lambda r: r["doc_id"])
    bad, good = ([np.frombuffer(b"".join(r["rows"]), dtype=np.uint8).reshape(-1, CHUNK) for r in rows if r["label"] == k] for k in (0, 1))
    if not good or not bad:
        return _constant(share)
    net = train(good, bad)
    net.weights["last_bias"] += np.float32(_logit(share))
    return net


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def _constant(share: float) -> Network:
    net = Network.fresh()
    net.weights["last"][:] = 0
    net.weights["last_bias"][:] = _logit(min(max(share, 1e-6), 1 - 1e-6))
    return net


def quality_column(text: Column, net: Network) -> Column:
    """Probability that a text is good, from the whole text; null and empty texts get a value too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.probabilities(texts), dtype=float)

    return score(text.cast("string"))
