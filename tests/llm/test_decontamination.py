"""Leaked benchmark items with edits, and the edit distance against a plain table."""

import random

import numpy as np
import pandas as pd
import pytest

from alphaloom.llm import decontamination as d


def distance(a, b):
    """Edits between ``a`` and the nearest stretch of ``b``, cell by cell."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        edits, start, end = d.edit_distance_inside(a, b)
        assert edits == distance(a.tolist(), b.tolist())
        assert edits == distance(a.tolist(), b[start:end].tolist()) and 0 <= start <= end <= len(b)


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at : at + (kind != 1)] = [] if kind == 0 else [rng.choice(vocabulary)]
    return words


def test_finds_edited_items_and_leaves_clean_texts(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(3000)] + ["the", "of", "and"] * 500
    items = [(k, rng.choices(vocabulary, k=rng.randrange(15, 60))) for k in range(60)]
    rows, expected = [(-1, None), (-2, ""), (-3, "one two")], set()
    for n in range(600):
        text = rng.choices(vocabulary, k=rng.randrange(0, 300))
        if n % 2:
            item_id, words = rng.choice(items)
            at = rng.randrange(len(text) + 1)
            text[at:at] = edited(rng, words, rng.randrange(int(0.12 * len(words)) + 1), vocabulary)
            expected.add((n, item_id))
        rows.append((n, " ".join(text).title()))
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(k, " ".join(w), "x") for k, w in items] + [(98, None, "x"), (99, "the of", "x")], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id) for r in d.find_leaks(docs, benchmark).collect()}
    assert found <= expected and len(found) >= 0.97 * len(expected)
    assert d.without_leaks(docs, benchmark).count() == len(rows) - len({a for a, _ in found})
    assert d.find_leaks(docs, benchmark.limit(0)).collect() == [] == d.find_leaks(docs.limit(0), benchmark).collect()


@pytest.mark.parametrize(("length", "least"), [(30, 0.85), (60, 0.85), (120, 0.95), (250, 0.95), (500, 0.95)])
def test_items_of_any_length_are_found_with_all_allowed_edits(length, least):
    rng = random.Random(length)
    word = lambda: f"w{rng.randrange(5000)}"
    items, texts = [], []
    for k in range(60):
        item = [word() for _ in range(length)]
        edited = list(item)
        for at in sorted(rng.sample(range(length), length // 5), reverse=True):
            edited[at : at + 1] = rng.choice([[], [word()], [edited[at], word()]])
        items.append((k, " ".join(item)))
        texts.append(" ".join([word() for _ in range(40)] + edited + [word() for _ in range(40)]))
    found = d.BenchmarkIndex.build(items).search(pd.Series(texts))
    assert sum(k in [leak[0] for leak in leaks] for k, leaks in enumerate(found)) >= least * 60
