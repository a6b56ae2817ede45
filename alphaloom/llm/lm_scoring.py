"""Language-model scores of documents by cross-entropy difference.

Two bigram models share one vocabulary: one is counted over target texts, the other over
the whole corpus, with its counts scaled to the size of the target so that both are smoothed alike.  A document's score
is the mean difference of the two losses per word: the lower, the more it reads like the target.

Every word and every pair of words has a count of its own, under a 64-bit hash.  The counts grow with
the corpus and are never gathered in one place: documents are dealt into groups, each group sends its
distinct words and pairs to be summed by range of hashes, and gets back their counts in the whole corpus.
A frequent pair is sent once by each group, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.words import mix, text_word_hashes

#: Weight of the single-word model in a word's chance, as a number of sightings.
PRIOR = 2.0
#: Characters of text in a group of documents; there are as many ranges of hashes as groups.
GROUP_CHARS = 6_000_000
#: Stands before the first word of a text.  Keys of words are even, all others odd.
_BEGIN = np.uint64(1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, then of each word with the one before, then one for each text's beginning.

    Also gives the place in these keys of the word before each word, and text offsets.
    """
    hashes, offsets = text_word_hashes(texts)
    words = hashes << np.uint64(1)
    begins = offsets[:-1][np.diff(offsets) > 0]
    before = np.arange(-1, len(words) - 1)
    before[begins] = 2 * len(words) + np.arange(len(begins))
    keys = np.concatenate([words, words, np.full(len(begins), _BEGIN)])
    keys[len(words) : 2 * len(words)] = mix(keys[before] * _FACTOR + words) | np.uint64(1)
    return keys, before, offsets


def _pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pieces of an array as bytes: all first bytes, then all second ones, which compresses well."""
    return pa.array([x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in np.split(values, ends)], pa.binary())


def _read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of packed pieces, one piece after the other."""
    size = np.dtype(kind).itemsize
    pieces = [np.frombuffer(x, dtype=np.uint8).reshape(size, len(x) // size).T for x in column.to_pylist()]
    return np.concatenate(pieces).ravel().view(kind)


def _ask(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """What a group of documents sends to every range: its distinct keys there, with their counts in the group."""

    def ask(group: pa.Table) -> pa.Table:
        marked = group.filter(group.column("mark")).column("doc_id")
        docs = group.filter(pc.invert(group.column("mark")))
        target = np.array(pc.or_(docs.column("target"), pc.is_in(docs.column("doc_id"), marked)).to_pylist(), dtype=np.int64)
        keys, _, offsets = _keys(docs.column("text").to_pylist())
        n = np.diff(offsets)
        weights = np.concatenate([np.tile(np.repeat(target, n), 2), target[n > 0]])
        distinct, at = np.unique(keys, return_inverse=True)
        counts = [np.bincount(at, w, len(distinct)).astype(np.uint32) for w in (None, weights)]
        # Keys are in order, and so are their ranges.
        part = (distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        ends = np.searchsorted(part, np.arange(1, ranges, dtype=np.uint64))
        packed = [_pack(c, ends) for c in (distinct, *counts)]
        number = group.column("group")[0].as_py()
        return pa.table([pa.array(range(ranges), pa.int32()), pa.array([number] * ranges, pa.int32()), *packed], names=["range", "group", "keys", "n", "n_target"])

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each group the counts of its keys in the whole corpus, in the order of the keys.

    With them go the number of distinct words in the range, and of all words in the corpus and in the target.
    """
    distinct, at = np.unique(_read(asked.column("keys"), np.uint64), return_inverse=True)
    ends = np.cumsum([len(x) // 8 for x in asked.column("keys").to_pylist()])
    word = distinct & np.uint64(1) == 0
    packed, totals = [], [int(word.sum())]
    for name in ("n", "n_target"):
        sums = np.bincount(at, _read(asked.column(name), np.uint32), len(distinct)).astype(np.int64)
        packed.append(_pack(sums[at], ends[:-1]))
        totals.append(int(sums[word].sum()))
    return pa.table([asked.column("range"), asked.column("group"), *packed, pa.array([totals] * len(ends), pa.list_(pa.int64()))], names=["range", "group", "n", "n_target", "totals"])


def _losses(counts: np.ndarray, before: np.ndarray, size: int, vocabulary: int) -> np.ndarray:
    n = len(before)
    alone = (counts[:n] + 0.5) / (size + 0.5 * vocabulary)
    return -np.log((counts[n : 2 * n] + PRIOR * alone) / (counts[before] + PRIOR))


def _score(group: pa.Table, answers: pa.Table) -> pa.Table:
    docs = group.filter(pc.invert(group.column("mark")))
    keys, before, offsets = _keys(docs.column("text").to_pylist())
    n = np.diff(offsets)
    answers = answers.sort_by("range")
    vocabulary, corpus, size = np.sum(answers.column("totals").to_pylist(), axis=0).tolist()
    each = [np.zeros(len(n)), np.zeros(len(n))]
    if size and len(keys):
        at = np.unique(keys, return_inverse=True)[1]
        for k, (name, scale) in enumerate((("n_target", 1.0), ("n", size / corpus))):
            counts = _read(answers.column(name), np.int64)[at] * scale
            total = np.concatenate([[0.0], np.cumsum(_losses(counts, before, size, vocabulary))])
            each[k] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n, 1)
    columns = [pa.array(e, pa.float64(), mask=(n == 0) | (size == 0)) for e in (*each, each[0] - each[1])]
    return pa.table([docs.column("doc_id"), pa.array(n, pa.int64()), *columns], names=["doc_id", "n_words", "target_loss", "corpus_loss", "difference"])


def cross_entropy_difference(docs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``target_loss``, ``corpus_loss`` and ``difference``.

    ``docs`` has ``doc_id``, ``text`` and ``target`` (boolean; null counts as false); further columns are
    ignored.  Instead of the column ``target``, the table ``targets`` can name the target texts by
    ``doc_id``, which saves joining it to the texts.  ``docs`` is read more than once and must give the
    same rows each time.  Losses are natural logarithms per word.  Texts without words have null
    losses, as has every text when no target text has any word.
    """
    target = F.coalesce("target", F.lit(False)) if targets is None else F.lit(False)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), target.alias("target"), F.lit(False).alias("mark"))
    groups = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS + 1
    if targets is not None:
        rows = rows.union(targets.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(None).cast("string"), F.lit(False), F.lit(True)))
    # Documents without an id are dealt out by their text.
    dealt = rows.withColumn("group", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(groups)).cast("int"))
    asked = dealt.groupBy("group").applyInArrow(_ask(groups), "range int, group int, keys binary, n binary, n_target binary")
    answers = asked.groupBy("range").applyInArrow(_answer, "range int, group int, n binary, n_target binary, totals array<long>")
    schema = "doc_id long, n_words long, target_loss double, corpus_loss double, difference double"
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(_score, schema)
