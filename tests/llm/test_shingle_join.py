"""Near-duplicate components against a comparison of all pairs of small texts."""

import random
import re

import pytest

from alphaloom.llm import shingle_join


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def all_pairs(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    changed = True
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[k + 1 :] if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return {(i, len(s), group[i]) for i, s in sets}


def texts():
    """Invented texts: copies, edited copies in long chains, short and odd ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    rows = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b c d e", "x " * 5000, "É b c d e f", "é b c d e f"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 12, 40, 90, 400]))
        rows.append(" ".join(base))
        for _ in range(rng.randrange(7)):
            for _ in range(rng.randrange(1, 1 + max(2, len(base) // 60))):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(words)
            rows.append("\n".join(base))
            if rng.random() < 0.3:
                rows.append(" ".join(base).upper())
    rows += [passage + " " + " ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(30)]
    rng.shuffle(rows)
    return [(1000 - i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block", [4000, 7])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, component_id int")
    got = shingle_join.near_duplicate_components(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == all_pairs(rows)


def test_empty_repeated_and_null_rows(spark):
    schema = "doc_id long, text string"
    assert shingle_join.near_duplicate_components(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c"), (None, None), (9, "only here")], schema)
    got = sorted(map(tuple, shingle_join.near_duplicate_components(docs).collect()), key=str)
    assert got == sorted([(7, 1, 7), (7, 1, 7), (None, 1, 7), (None, 0, None), (9, 1, 9)], key=str)
