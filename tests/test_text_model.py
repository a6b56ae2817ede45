"""The filing text classifier, report changes and the supplied tone classifier, against plain loops and NumPy."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pytest

from alphaloom.operators import text as TX
from alphaloom.operators import text_model as TM
from alphaloom.plans import filing_jobs, inputs, research_jobs
from alphaloom.session import job_dir

EXAMPLE = "id int, date date, known_from date, label double, text string"


def planted(n_dates=12, per_date=12):
    """Invented filings: those with 'surge' are followed by a gain, those with 'slump' by a loss."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n_dates * per_date):
        date = dt.date(2020, 1 + i // per_date, 10)
        known = dt.date(2020 + (date.month >= 11), (date.month + 1) % 12 + 1, 1) - dt.timedelta(days=1)
        gain = bool(rng.integers(0, 2))
        noise = " ".join(rng.choice(["the", "Fund", "Zürich", "report", "of"], 6))
        rows.append((i, date, known, float(gain), f"{noise}, {'SURGE' if gain else 'slump'} 2020 surge-free"))
    return rows


def exact_fit(x, y):
    """Newton's method on half the squared weights plus the summed log loss, with a free intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, hold = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(hold), hold * w + x.T @ (p - y))
    return w


def unit_counts(text, vocabulary):
    counts = Counter(w.upper() for w in re.findall(r"[^\W\d_]+", text))
    row = np.array([counts[w] for w in vocabulary], dtype=float)
    return row / max(np.linalg.norm(row), 1e-300)


def test_folds_match_newtons_method_and_find_planted_words(spark):
    rows = planted()
    vectors, vocabulary = TM.word_vectors(spark.createDataFrame(rows, EXAMPLE))
    assert vocabulary == sorted({"THE", "FUND", "ZÜRICH", "REPORT", "OF", "SURGE", "SLUMP", "FREE"})
    x = np.array([unit_counts(r[4], vocabulary) for r in rows])
    y = np.array([r[3] for r in rows])
    dates = sorted({r[1] for r in rows})
    folds = TM.validate_in_time(vectors.cache(), ["id"])
    assert [f.scores[0] for f in folds] == [0, 1, 2, 3, 4]
    for fold, result in enumerate(folds):
        block = dates[2 + 2 * fold : 4 + 2 * fold]
        train = np.array([r[2] < block[0] for r in rows])
        test = np.array([r[1] in block for r in rows])
        w = exact_fit(x[train], y[train])
        p = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
        _, n_train, n_test, accuracy, majority, loss = result.scores
        assert (n_train, n_test) == (train.sum(), test.sum())
        assert {r.id: r.probability for r in result.predictions.collect()} == pytest.approx(
            {r[0]: p[r[0]] for r in rows if test[r[0]]}, abs=1e-6
        )
        assert accuracy == pytest.approx(((p > 0.5) == y)[test].mean())
        assert majority == pytest.approx((y[test] == (y[train].mean() > 0.5)).mean())
        assert loss == pytest.approx(-np.log(np.where(y == 1, p, 1 - p))[test].mean(), abs=1e-6)
    assert folds[-1].scores[3] == 1.0


def test_folds_without_both_labels_or_enough_dates(spark):
    rows = [(*r[:3], 1.0, "") for r in planted()]
    vectors, vocabulary = TM.word_vectors(spark.createDataFrame(rows, EXAMPLE))
    assert vocabulary == []
    assert [f.scores[3:] for f in TM.validate_in_time(vectors, ["id"])] == [(None, None, None)] * 5
    assert TM.validate_in_time(vectors.where("date < '2020-06-01'"), ["id"]) == []


def test_labels_come_from_the_next_month(spark):
    filings = spark.createDataFrame(
        [("ab", dt.date(2020, 1, 31)), ("AB", dt.date(2020, 2, 1)), ("CD", dt.date(2020, 1, 1))], "stock_ticker string, date date"
    )
    returns = spark.createDataFrame(
        [("AB", dt.date(2020, 2, 1), 0.1), ("AB", dt.date(2020, 3, 1), 0.0), ("CD", dt.date(2020, 1, 1), 0.1)],
        "ticker string, year_month date, month_return double",
    )
    found = {tuple(r) for r in TM.labelled_filings(filings, returns).collect()}
    assert found == {("ab", dt.date(2020, 1, 31), 1.0, dt.date(2020, 2, 29)), ("AB", dt.date(2020, 2, 1), 0.0, dt.date(2020, 3, 31))}


def test_job_stores_weights_and_predictions(spark, sf01):
    folds = research_jobs.filing_text_model_job(spark, sf01).collect()
    predictions = spark.read.parquet(job_dir(spark, "filing_text_predictions", sf01))
    weights = spark.read.parquet(job_dir(spark, "filing_text_weights", sf01))
    scored = {r.fold: r["count"] for r in predictions.groupBy("fold").count().collect()}
    assert scored == {r.fold: r.n_test for r in folds if r.accuracy is not None}
    assert weights.where("word is null").count() == 1 and weights.count() > 100


def test_report_changes_match_a_plain_loop(spark):
    day = dt.date(2020, 3, 1)
    reports = [
        ("1", "b", day, "One two two"),
        ("1", "a", day, "two ONE two"),
        ("1", "c", dt.date(2021, 3, 1), "2021 --"),
        ("1", "d", dt.date(2022, 3, 1), "two three"),
        ("2", "e", day, "alone"),
        ("3", "f", day, "x"),
        ("3", "g", dt.date(2021, 3, 1), "y"),
    ]
    rows = TM.text_changes(spark.createDataFrame(reports, "cik string, accession_number string, filing_date date, text string"))
    found = {(r.accession_number, r.previous_accession_number): r.similarity for r in rows.collect()}
    assert found == pytest.approx({("b", "a"): 1.0, ("d", "b"): 2 / math.sqrt(5 * 2), ("g", "f"): 0.0})


def longest_pieces(text, vocabulary):
    """Longest match first, as a plain loop over the words and punctuation of a text."""
    for word in re.findall(r"\w+|[^\w\s]", text.lower()):
        found, rest, lead = [], word, ""
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if lead + rest[:n] in vocabulary), 0)
            if not size:
                found = ["[UNK]"]
                break
            found.append(lead + rest[:size])
            rest, lead = rest[size:], "##"
        yield from found


def test_supplied_classifier_matches_a_plain_loop(spark, sf01):
    vectors = {r.piece: np.array(r.vector) for r in inputs.tone_model_pieces(spark, sf01).collect()}
    units = inputs.tone_model_units(spark, sf01).collect()
    texts = {"gain": "Strong growth, record profitable gains!", "loss": "Losses and 3 fraud penalties; decline.", "none": None, "long": "gains " * 600 + "fraud " * 5000}
    scorer = filing_jobs._scorer_factory(spark, sf01)
    rows = TX.classify_texts(spark.createDataFrame(list(texts.items()), "url string, text string"), scorer)
    found = {r.url: r.logits for r in rows.collect()}
    for name, text in texts.items():
        pieces = ["[CLS]", *list(longest_pieces(text or "", vectors))[:510], "[SEP]"]
        mean = np.mean([vectors[p] for p in pieces], axis=0)
        want = sum(math.tanh(mean @ np.array(u.input_weights) + u.bias) * np.array(u.output_weights) for u in units)
        assert found[name] == pytest.approx(want.tolist(), abs=1e-9)
    assert found["gain"][1] > found["gain"][0] and found["loss"][0] > found["loss"][1]
