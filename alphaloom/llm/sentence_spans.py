"""Removal of repeated passages by sliding spans of sentences.

Every run of several consecutive sentences is hashed.  Where a run occurs more than once in
the whole corpus, its first place (the smallest ``doc_id``, then the earliest in the text) stays,
and the sentences covered by any later place are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.words import hash_runs, hash_spans, text_slices, word_spans

#: Consecutive sentences in a span.
SPAN = 3
#: A span with fewer words than this says too little to count as a repeated passage.
LEAST_WORDS = 8
#: So many words in a row without an end of a sentence hold an end that the words themselves choose.
LONGEST = 8
#: Words that a span needs when it has such an end.
PASSAGE_WORDS = 24
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def _chosen_ends(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ends inside long sentences: the last of the least hashes of every run of ``LONGEST`` words without an end."""
    chosen = np.zeros(len(words), dtype=bool)
    if len(words) >= LONGEST:
        ends = np.concatenate([[0], np.cumsum(last)])
        runs = np.flatnonzero(ends[LONGEST:] == ends[:-LONGEST])
        windows = np.lib.stride_tricks.sliding_window_view(words[::-1], LONGEST)[len(words) - LONGEST - runs]
        chosen[runs + LONGEST - 1 - windows.argmin(axis=1)] = True
    return chosen


def _spans(texts: list[str | None], width: int, least_words: int) -> tuple[np.ndarray, ...]:
    """Hash, text number, sentence number and length of each span, and what is needed to cut sentences.

    A sentence ends at a word that ends in ``.``, ``!`` or ``?``, and at every line end.  Long sentences
    also end at the word of least hash among any ``LONGEST`` words in a row, so a passage that is shared
    falls into the same sentences in every text, wherever it begins.  A span over such an end goes on
    until it has ``PASSAGE_WORDS`` words, so that one repeated sentence is no passage.
    Returns (hashes, owners, numbers, lengths, sentence starts, first sentence of each text); sentence
    starts are byte offsets into the joined UTF-8 texts.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    starts, ends = word_spans(data)
    nothing = np.empty(0, dtype=np.int64)
    if not len(starts):
        return nothing.astype(np.uint64), nothing, nothing, nothing, nothing, np.zeros(len(parts) + 1, dtype=np.int64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = _ENDS[data[ends - 1]]
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[-1] = True
    words = hash_spans(data, starts, ends)
    chosen = _chosen_ends(words, last)
    last |= chosen
    first = np.flatnonzero(np.concatenate([[True], last[:-1]]))
    at = starts[first]
    owner = np.searchsorted(begins, at, side="right") - 1
    offsets = np.searchsorted(at, begins)
    n = len(first) - width + 1
    if n < 1:
        return nothing.astype(np.uint64), nothing, nothing, nothing, at, offsets
    bounds = np.append(first, len(words))
    chosen_before = np.concatenate([[0], np.cumsum(chosen[bounds[1:] - 1])])
    run = np.arange(n) + width
    short = chosen_before[run] > chosen_before[:n]
    run[short] = np.maximum(run[short], np.searchsorted(bounds, bounds[:n][short] + PASSAGE_WORDS))
    whole = np.flatnonzero((run <= len(first)) & (bounds[np.minimum(run, len(first))] - bounds[:n] >= least_words))
    whole = whole[owner[whole] == owner[run[whole] - 1]]
    hashes = hash_runs(words, bounds[whole], bounds[run[whole]])
    return hashes, owner[whole], whole - offsets[owner[whole]], run[whole] - whole, at, offsets


def sentence_spans(docs: DataFrame, width: int = SPAN, least_words: int = LEAST_WORDS) -> DataFrame:
    """All spans of ``docs``: ``span`` (hash), ``doc_id``, ``sentence`` and ``again``.

    ``again`` marks a span that stands earlier in the same text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                hashes, owners, numbers, _, _, _ = _spans(batch.column(1).to_pylist(), width, least_words)
                order = np.lexsort((numbers, hashes, owners))
                again = np.zeros(len(hashes), dtype=bool)
                again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
                ids = batch.column(0).take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(numbers, pa.int32()), pa.array(again)], names=["span", "doc_id", "sentence", "again"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "span long, doc_id long, sentence int, again boolean")


def cut_sentences(text: str, cuts: list[tuple[int, int]], width: int, least_words: int) -> str:
    """Remove the sentences covered by the given spans (sentence number and hash).

    A span that is not in this text is passed over: it belongs to another text of the same id.
    """
    hashes, _, numbers, lengths, starts, _ = _spans([text], width, least_words)
    found = dict(zip(zip(numbers.tolist(), hashes.view(np.int64).tolist()), lengths.tolist()))
    covered = {k for cut in cuts for k in range(cut[0], cut[0] + found.get(cut, 0))}
    if not covered:
        return text
    data = text.encode("utf-8", "surrogatepass")
    bounds = [0, *starts[1:].tolist(), len(data)]
    kept = b"".join(data[a:b] for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if k not in covered)
    return kept.decode("utf-8", "surrogatepass").rstrip()


def remove_repeated_spans(docs: DataFrame, width: int = SPAN, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the column ``cut_spans``.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay as they are.  ``cut_spans`` counts the
    repeated spans in a text, zero for texts that stay untouched, null and empty ones included.
    Rows with the same ``doc_id`` count as one document, so repeated rows keep each other's text;
    a null ``doc_id`` comes last.
    """
    last = F.lit((1 << 63) - 1)
    spans = sentence_spans(docs, width, least_words).withColumn("place", F.coalesce("doc_id", last))
    repeated = spans.groupBy("span").agg(F.min("place").alias("first"), F.max("place").alias("final")).where("first < final").select("span", "first")
    later = spans.join(repeated, "span").where("place > first").select("place", "sentence", "span")
    cuts = later.union(spans.where("again").select("place", "sentence", "span"))
    by_doc = cuts.groupBy("place").agg(F.collect_set(F.struct("sentence", "span")).alias("cuts")).select(F.col("place").alias("cut_place"), "cuts")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or c is None else cut_sentences(t, [(s["sentence"], s["span"]) for s in c], width, least_words) for t, c in zip(texts, found)], dtype=object)

    # Spark repeats a deterministic function for every filter on its result; this one runs once for each text.
    cut = cut.asNondeterministic()
    met = docs.join(by_doc, F.coalesce(docs["doc_id"].cast("long"), last) == by_doc["cut_place"], "left")
    text = F.when(by_doc["cuts"].isNull(), docs["text"]).otherwise(cut(docs["text"], by_doc["cuts"]))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "cut_spans"]
    return met.select(*columns, F.when(docs["text"].isNull() | by_doc["cuts"].isNull(), 0).otherwise(F.size(by_doc["cuts"])).alias("cut_spans"))
