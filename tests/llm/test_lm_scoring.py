"""Held-out texts of two made-up languages, and odd rows."""

import math
import random
from collections import Counter

from alphaloom.llm import lm_scoring


def invented(rng, kind):
    """A made-up text; both kinds use the same words, in another order."""
    text, word = [], 0
    for _ in range(rng.randrange(30, 200)):
        word = (word * (3 if kind else 5) + rng.randrange(4) + 1) % 300
        text.append(f"w{word}")
    return " ".join(text)


def test_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(k, invented(rng, k % 2), k % 2 == 1 and k < 300, "x") for k in range(400)]
    scored = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean, n_words string").repartition(3)).collect()}
    middle = sorted(r.difference for r in scored.values())[200]
    right = sum((scored[k].difference < middle) == (k % 2 == 1) for k in range(300, 400))
    assert len(scored) == 400 and right >= 95
    assert all(r.n_words == len(rows[k][1].split()) for k, r in scored.items())


def test_odd_rows(spark):
    schema = "doc_id long, text string, target boolean"
    assert lm_scoring.cross_entropy_difference(spark.createDataFrame([], schema)).collect() == []
    got = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(spark.createDataFrame([(1, None, True), (2, "", None), (3, "a b", None), (None, "a", True)], schema)).collect()}
    assert got[1].difference is None and got[2].n_words == 0 and got[3].difference is not None and got[None].n_words == 1
    alone = lm_scoring.cross_entropy_difference(spark.createDataFrame([(3, "a b", False)], schema)).first()
    assert alone.difference is None and alone.n_words == 2


def plain(rows):
    """Both losses of every text, from counts in dictionaries."""
    words, pairs, befores = ([Counter(), Counter()] for _ in range(3))
    for _, text, target in rows:
        found = text.split()
        for k in (0, 1)[: 1 + target]:
            words[k].update(found)
            pairs[k].update(zip([None, *found], found))
            befores[k].update([None, *found])
    size = [sum(w.values()) for w in words]
    out = {}
    for doc_id, text, _ in rows:
        found = text.split()
        for k, scale in ((1, 1.0), (0, size[1] / size[0])):
            loss = 0.0
            for before, word in zip([None, *found], found):
                alone = (words[k][word] * scale + 0.5) / (size[1] + 0.5 * len(words[0]))
                loss -= math.log((pairs[k][before, word] * scale + lm_scoring.PRIOR * alone) / (befores[k][before] * scale + lm_scoring.PRIOR))
            out.setdefault(doc_id, []).append(loss / len(found))
    return out


def test_every_word_and_pair_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "GROUP_CHARS", 100_000)
    rng = random.Random(3)
    # Made-up texts with tens of thousands of distinct words.
    rows = [(k, " ".join(f"w{int(400_000 * rng.random() ** 1.3)}" for _ in range(500)), k % 4 == 0) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(4)
    want = plain(rows)
    for found in (lm_scoring.cross_entropy_difference(docs), lm_scoring.cross_entropy_difference(docs.drop("target"), docs.where("target").select("doc_id"))):
        got = {r.doc_id: (r.target_loss, r.corpus_loss) for r in found.collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(a, b, rel_tol=1e-9) for k in want for a, b in zip(got[k], want[k]))
