"""Vectorised word and shingle hashing over batches of texts.

A word is a run of characters other than blank, tab, newline, vertical tab, form feed
and carriage return; only A-Z is lower-cased.  Words are hashed in NumPy over the bytes of
the whole batch, so no per-word Python work is done.  Hashes are 64 bits wide and the same
in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
#: Bytes of text that are hashed together, so that the arrays stay small.
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of UTF-8 bytes."""
    gap = np.empty(len(data) + 2, dtype=bool)
    gap[0] = gap[-1] = True
    np.take(_SPACE, data, out=gap[1:-1])
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    return turns[0::2], turns[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: a polynomial sum taken from running totals."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=total[1:])
    value = (total[ends] - total[starts]) * _powers(inverse, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def hash_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of word hashes, taken like those of byte spans."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=total[1:])
    value = (total[ends] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(words) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, column: int, most: int = _PIECE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts in ``column`` have at most ``most`` bytes together.

    A longer text is a slice of its own.
    """
    ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) + 1]))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_word_hashes(texts: Iterable[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in one array, and the offsets at which each text's words begin.

    A null text has no words.  Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([0] + [len(p) + 1 for p in parts])
    hashes, offsets, first = [], [np.zeros(1, dtype=np.int64)], 0
    while first < len(parts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PIECE)))
        joined = b"\n".join(parts[first:last])
        data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        starts, stops = word_spans(data)
        hashes.append(hash_spans(data, starts, stops))
        offsets.append(offsets[-1][-1] + np.searchsorted(starts, ends[first + 1 : last + 1] - ends[first]))
        first = last
    return np.concatenate(hashes or [np.empty(0, dtype=np.uint64)]), np.concatenate(offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text is one run of all its words."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    n = max(1, len(words) - width + 1)
    value = np.full(n, min(width, len(words)), dtype=np.uint64)
    for i in range(min(width, len(words))):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(value)
