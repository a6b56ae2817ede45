"""Benchmark passages inside documents, found in spite of small edits.

Windows of a document that are as long as a benchmark item are embedded by a random walk
(CGK): each step writes the current word and moves on or stays by a random bit of that word,
so that two texts a few edits apart mostly fall into step again and differ in few places.
Sampled places of the embedding are hash keys; enough repetitions make near windows meet their
item with the wanted recall.  Every meeting is then checked by the exact edit distance in words.
The more edits, the rarer such meetings, so long items are searched for by pieces: one piece at least
has no more than its share of the edits.  The exact check is always that of the whole item.

Only windows that could match are embedded: with at most a fifth of an item's words edited, at
least four fifths of a window's words occur in the benchmark, and the item's words that are rare
in the documents are among them, but for as many as were edited.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.words import mix, text_word_hashes

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Items with fewer words are left out: so short a text can stand anywhere.
LEAST_WORDS = 8
#: Random walks, and keys sampled from each.
WALKS, SAMPLES = 6, 8
#: Places of the embedding in one key.
PLACES = 4
#: Items with more words than the first number are searched for by pieces of at most the second.
WHOLE_WORDS, PIECE_WORDS = 60, 50
#: Shares of the benchmark's words, the rarest first, whose number in a window must suffice.
RARE = (0.5, 1.0)
#: Texts are searched together up to about this many characters.
SEARCH_CHARS = 16_000_000
#: Items searched for in one pass over the documents; more items take further passes.
ITEMS_PER_PASS = 20000
_PAD = np.uint64(0)


def _pieces(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The pieces by which an item is searched for, each with the place of its first word."""
    n = 1 if len(words) <= WHOLE_WORDS else math.ceil(len(words) / PIECE_WORDS)
    bounds = [k * len(words) // n for k in range(n + 1)]
    return [(a, words[a:b]) for a, b in zip(bounds, bounds[1:])]


@dataclass
class BenchmarkIndex:
    """Benchmark items with the hash keys of their pieces' embeddings, by length in words."""

    items: list[tuple[int, np.ndarray]]
    edits: float = EDITS
    #: Item, place of the first word, and words of each piece.
    pieces: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    #: By length of the pieces: sorted keys, and the piece of each.
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    known: np.ndarray = field(default_factory=lambda: np.zeros(1 << 22, dtype=bool))

    @classmethod
    def build(cls, items: list[tuple[int, str | None]], edits: float = EDITS, least_words: int = LEAST_WORDS) -> BenchmarkIndex:
        hashes, offsets = text_word_hashes([text for _, text in items])
        found = [(item_id, hashes[a:b]) for (item_id, _), a, b in zip(items, offsets[:-1], offsets[1:]) if b - a >= least_words]
        index = cls(found, edits)
        by_length = defaultdict(list)
        for k, (_, words) in enumerate(found):
            index.pieces += [(k, first, piece) for first, piece in _pieces(words)]
            index.known[index._slots(words)] = True
        for k, (_, _, piece) in enumerate(index.pieces):
            by_length[len(piece)].append(k)
        for length, members in by_length.items():
            keys = _keys(np.stack([index.pieces[k][2] for k in members]))
            order = np.argsort(keys, axis=None)
            index.tables[length] = (keys.ravel()[order], np.repeat(members, keys.shape[1])[order])
        return index

    def _slots(self, words: np.ndarray) -> np.ndarray:
        return (words & np.uint64(len(self.known) - 1)).astype(np.int64)

    def _rare_words(self, slots: np.ndarray, share: float) -> tuple[dict[int, int], np.ndarray]:
        """That share of the benchmark's words which is rarest in these documents.

        Gives the fewest such words in the pieces of each length, and a running count of them
        along the documents, which stays level beyond their end.
        """
        fewest: dict[int, int] = {}
        often = np.bincount(slots, minlength=len(self.known))
        used = [often[self._slots(words)] for _, _, words in self.pieces]
        most = np.quantile(np.concatenate(used), share) if used else 0
        for seen in used:
            fewest[len(seen)] = min(fewest.get(len(seen), len(seen)), int((seen <= most).sum()))
        seen = np.cumsum((self.known & (often <= most))[slots], dtype=np.int32)
        beyond = np.full(max(fewest, default=0), seen[-1] if len(seen) else 0, dtype=np.int32)
        return fewest, np.concatenate([np.zeros(1, dtype=np.int32), seen, beyond])

    def search(self, texts: pd.Series) -> list[list[tuple[int, int, int, int]]]:
        """For each text its leaks: item id, first word, number of words, edits."""
        hashes, offsets = text_word_hashes(texts)
        slots = self._slots(hashes)
        filters = [self._rare_words(slots, share) for share in RARE]
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(texts))]
        meetings: dict[tuple[int, int], set[int]] = defaultdict(set)
        for length, (keys, pieces) in self.tables.items():
            if len(hashes) == 0:
                break
            starts = None
            for fewest, seen in filters:
                least = fewest[length] - int(self.edits * length)
                if starts is None:
                    starts = np.flatnonzero(seen[length : length + len(hashes)] - seen[: len(hashes)] >= least)
                else:
                    starts = starts[seen[starts + length] - seen[starts] >= least]
            for k in range(0, len(starts), 20000):
                at = starts[k : k + 20000]
                place = at[:, None] + np.arange(length)
                windows = np.where(place < len(hashes), hashes[np.minimum(place, len(hashes) - 1)], _PAD)
                wanted = _keys(windows)
                low = np.searchsorted(keys, wanted)
                rows, columns = np.nonzero(keys[np.minimum(low, len(keys) - 1)] == wanted)
                docs = np.searchsorted(offsets, at[rows], side="right") - 1
                for row, doc, first, key in zip(rows.tolist(), docs.tolist(), low[rows, columns].tolist(), wanted[rows, columns]):
                    for piece in set(pieces[first : np.searchsorted(keys, key, "right")].tolist()):
                        item, before, _ = self.pieces[piece]
                        meetings[doc, item].add(int(at[row]) - before)
        for (doc, item), starts in meetings.items():
            item_id, words = self.items[item]
            most, done = int(self.edits * len(words)), -1
            for start in sorted(starts):
                if start < done:
                    continue
                low = max(int(offsets[doc]), start - most)
                part = hashes[low : min(int(offsets[doc + 1]), start + len(words) + most)]
                edits, begin, end = edit_distance_inside(words, part)
                if edits <= most:
                    out[doc].append((item_id, low + begin - int(offsets[doc]), end - begin, edits))
                    done = low + end
        return [sorted(set(rows)) for rows in out]


def _keys(windows: np.ndarray) -> np.ndarray:
    """Keys of equally long windows (one per row), ``WALKS`` x ``SAMPLES`` of them."""
    n, length = windows.shape
    rows, out = np.arange(n), []
    wide = np.concatenate([windows, np.zeros((n, 1), dtype=np.uint64)], axis=1)
    steps = 3 * length
    for walk in range(WALKS):
        rng = np.random.default_rng([walk, length])
        # Late places are mostly padding, so keys come from the first two lengths of the walk.
        places = rng.integers(0, 2 * length, size=(SAMPLES, PLACES))
        salts = rng.integers(1, 1 << 62, size=steps, dtype=np.uint64) | np.uint64(1)
        sampled, at = {}, np.zeros(n, dtype=np.int64)
        for step in range(int(places.max()) + 1):
            word = wide[rows, at]
            sampled[step] = word
            at = np.minimum(at + ((word * salts[step]) >> np.uint64(63)).astype(np.int64), length)
        for k, row in enumerate(places):
            value = np.full(n, walk * SAMPLES + k + 1, dtype=np.uint64)
            for place in sorted(row.tolist()):
                value = mix(value + sampled[place])
            out.append(value)
    return np.stack(out, axis=1)


def edit_distance_inside(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edits that turn some stretch of ``text`` into ``item``, and that stretch.

    Words are inserted, deleted or replaced.  Of equally good stretches the first to end counts.
    """
    n = len(text)
    best, start = np.zeros(n + 1, dtype=np.int64), np.arange(n + 1)
    steps = np.arange(n + 1)
    for word in item:
        change = best[:-1] + (text != word)
        row, origin = best + 1, start.copy()
        better = change < row[1:]
        row[1:][better], origin[1:][better] = change[better], start[:-1][better]
        # Words of the text that the item lacks: a running minimum along the row.
        level = row - steps
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, steps, 0))
        best, start = lowest + steps, origin[source]
    end = int(best.argmin())
    return int(best[end]), int(start[end]), end


_LEAK = "array<struct<item_id long, first_word int, n_words int, edits int>>"


def leaks_column(text: Column, index: BenchmarkIndex) -> Column:
    """The benchmark items found in each whole text; an empty array for null and clean ones."""

    @F.pandas_udf(_LEAK)
    def leaks(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "first_word", "n_words", "edits")
        for part in parts:
            group = part.str.len().fillna(0).cumsum() // SEARCH_CHARS
            found = [rows for _, texts in part.groupby(group.to_numpy()) for rows in index.search(texts)]
            yield pd.Series([[dict(zip(names, row)) for row in rows] for rows in found], dtype=object)

    return leaks(text)


def benchmark_indexes(benchmark: DataFrame, edits: float = EDITS) -> Iterator[BenchmarkIndex]:
    """Indexes over all items of ``benchmark`` (``item_id``, ``text``), ``ITEMS_PER_PASS`` in each."""
    passes = max(1, math.ceil(benchmark.count() / ITEMS_PER_PASS))
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text")
        yield BenchmarkIndex.build([(r.item_id, r.text) for r in part.collect()], edits)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """One row per benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; further columns are
    ignored.  Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``edits``: the
    stretch of the document and its edit distance to the item in words, at most ``edits`` times the
    item's words.  Words are compared in lower case.  Null and empty texts have no leaks; items
    of fewer than ``LEAST_WORDS`` words are not searched for.
    """
    found = None
    for index in benchmark_indexes(benchmark, edits):
        part = docs.select("doc_id", F.explode(leaks_column(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; all columns stay."""
    for index in benchmark_indexes(benchmark, edits):
        docs = docs.where(F.size(leaks_column(F.col("text"), index)) == 0)
    return docs
