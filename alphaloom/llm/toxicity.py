"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters that look like Latin ones, and digits and signs
that stand for letters.  An Aho-Corasick automaton then finds the lexicon's entries at word
starts.  An entry is a whole word or the beginning of words; matches inside exception phrases
do not count.  The summed weight per word of text gives the score.  Entries, weights and the
curve from weight to score are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that are read to learn the lexicon, at most.
FIT_ROWS = 30000
#: Entries in the lexicon, at most: those that tell most.
MOST_ENTRIES = 3000
#: Entries that a task counts before it hands them on.
HELD_ENTRIES = 200_000
#: Lengths of the word beginnings that may become entries.
STEMS = (4, 5, 6)
#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "class clown")

# Letters of other scripts, and digits and signs, that are written for Latin letters.
_LOOKALIKES = dict(zip("аеоросухіјѕԁһκνοαρτυ", "aeopocyxijsdhkvoaptu"))
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_FOLD = str.maketrans(_LOOKALIKES)
_DISGUISED = re.compile(r"(?<![^\s\"'(\[])(?=[^\s]*[^\W\d_])[\w@$!]*[013457@$!][\w@$!]*\w")
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower-case a text and undo the disguises of letters; its length may change."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    return _DISGUISED.sub(lambda m: "".join(_SUBSTITUTES.get(c, c) for c in m[0]), text)


@dataclass(frozen=True)
class Lexicon:
    """Weights of words and of word beginnings, and the curve from weight per word to score."""

    words: dict[str, float]
    stems: dict[str, float]
    slope: float
    middle: float
    exceptions: Sequence[str] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in {*self.words, *self.stems}:
            found.add_word(entry, (len(entry), self.words.get(entry, 0.0), self.stems.get(entry, 0.0)))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None, None))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Weight of the matches per word; each word counts with its strongest entry."""
        if not text or not len(automaton):
            return 0.0
        text = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, word, stem) in automaton.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalnum():
                continue
            whole = end + 1 == len(text) or not text[end + 1].isalnum()
            if word is None:
                if whole:
                    excused.append((start, end))
                continue
            weight = max(word if whole else 0.0, stem)
            if weight > best.get(start, 0.0):
                best[start] = weight
        if not best:
            return 0.0
        total = sum(w for at, w in best.items() if not any(a <= at <= b for a, b in excused))
        return total / max(1, len(text.split()))


def _entries(text: str | None) -> set[str]:
    """Words, and beginnings of longer words marked by ``*``, of one text."""
    words = set(_WORD.findall(fold(text or "")))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = FIT_ROWS) -> Lexicon:
    """Learn a lexicon from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``most_rows`` labels are used, those of the smallest id hashes.  An entry must occur
    in toxic texts more often than chance allows (by its count, to one in 100,000) and weighs
    the log-odds of its occurrence.  Null texts and labels are left out.  Without toxic rows the
    lexicon is empty and every score is near 0.
    """
    used = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    used = used.orderBy(F.xxhash64("doc_id"), "toxic").limit(most_rows)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(used), "doc_id").select("text", "toxic")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter({"": 0}), Counter()

        def counts() -> pd.DataFrame:
            keys = list({*toxic, *clean})
            return pd.DataFrame({"entry": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]})

        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                (toxic if label else clean).update(_entries(text) | {""})
                if len(toxic) + len(clean) > HELD_ENTRIES:
                    yield counts()
                    toxic.clear()
                    clean.clear()
        yield counts()

    counted = rows.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = counted.where("entry = ''").first()
    toxic, clean = (totals.toxic, totals.clean) if totals else (0, 0)
    if not toxic:
        return Lexicon({}, {}, 1.0, 0.0)
    share = min(toxic / (toxic + clean), 0.5)
    weight = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / max(clean, 1))
    surprise = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / F.lit(share))
    telling = counted.where("entry <> '' and toxic > 0").select("entry", weight.alias("weight"), surprise.alias("surprise"))
    best = telling.where((F.col("surprise") > math.log(1e5)) & (F.col("weight") > 2.5)).orderBy(F.desc("surprise"), "entry").limit(MOST_ENTRIES).collect()
    words = {r.entry: r.weight for r in best if not r.entry.endswith("*")}
    stems = {r.entry[:-1]: r.weight for r in best if r.entry.endswith("*")}
    return _with_curve(Lexicon(words, stems, 1.0, 0.0), rows)


def _with_curve(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Fit the logistic curve over the log of the weight per word, lightly held back."""
    seen = rows.select(density_column(F.col("text"), lexicon).alias("density"), "toxic").toPandas()
    x, y = np.log(seen["density"].to_numpy() + 1e-6), seen["toxic"].to_numpy(dtype=float)
    inputs, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        hold = np.array([0.05, 0.0])
        step = np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.diag(hold + 1e-6), inputs.T @ (y - p) - hold * theta)
        theta = theta + step
        if np.abs(step).max() < 1e-6:
            break
    slope = max(theta[0], 1e-3)
    return Lexicon(lexicon.words, lexicon.stems, float(slope), float(-theta[1] / slope), lexicon.exceptions)


def density_column(text: Column, lexicon: Lexicon) -> Column:
    """Weight of lexicon matches per word of each whole text; 0 for null and empty ones."""

    @F.pandas_udf("double")
    def density(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for part in parts:
            yield pd.Series([lexicon.density(t, automaton) for t in part], dtype=float)

    return density(text)


def toxicity_column(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of each whole text."""
    curve = F.log(density_column(text, lexicon) + 1e-6) - lexicon.middle
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), lexicon.slope * curve))))
