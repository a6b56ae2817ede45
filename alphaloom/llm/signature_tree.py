"""Signature trees over token sets, and a dual traversal that links similar members.

Leaves hold one member's token bitmap; every inner node holds the OR of its children's
bitmaps and the range of their set sizes.  Two subtrees can only hold a similar pair when
their size ranges are compatible and the bits they share leave room for the overlap that the
threshold asks for, so whole node pairs are dropped without looking at their members.
Members already linked with each other are not compared again: the result is a forest of
links with the same connected groups as all links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

FANOUT = 8
_CHUNK = 8192


def bitmaps(tokens: np.ndarray, owners: np.ndarray, n: int, bits: int) -> np.ndarray:
    """One row of ``bits`` bits (a power of two, 64 at least) per owner, a bit set per token."""
    flat = np.zeros(n * bits, dtype=bool)
    flat[owners * bits + (tokens & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flat.reshape(n, bits), axis=1).view(np.uint64)


class _Groups:
    """Disjoint groups of members (union by smaller index)."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.links: list[tuple[int, int]] = []

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = self.find(a), self.find(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                self.links.append((a, b))

    def labels(self) -> np.ndarray:
        return np.fromiter((self.find(i) for i in range(len(self.parent))), dtype=np.int64, count=len(self.parent))


def _levels(bits: np.ndarray, sizes: np.ndarray, slack: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    levels = [(bits, sizes, sizes, slack)]
    while len(levels[-1][1]) > 1:
        b, low, high, s = levels[-1]
        at = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(b, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(s, at)))
    return levels


def linked_forest(
    bits: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    needed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    percent: int,
    similar: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> list[tuple[int, int]]:
    """Links that join the members into the groups formed by all similar pairs.

    ``tokens`` counts the tokens behind each bitmap and ``needed`` gives the least overlap of
    two members (or nodes) from their smallest sizes.  ``similar`` decides pairs of members
    that pass the bitmap bound; without it, passing the bound is enough.
    """
    n = len(sizes)
    order = np.argsort(sizes, kind="stable")
    bits, sizes = bits[order], sizes[order]
    slack = tokens[order] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels, groups = _levels(bits, sizes, slack), _Groups(n)

    def possible(level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        b, low, high, s = levels[level]
        fits = (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
        i, j, at = i[fits], j[fits], np.flatnonzero(fits)
        most = np.bitwise_count(b[i] & b[j]).sum(axis=1, dtype=np.int64) + np.minimum(s[i], s[j])
        return at[most >= needed(low[i], low[j])]

    def decide(i: np.ndarray, j: np.ndarray) -> None:
        for k in range(0, len(i), _CHUNK):
            a, b = i[k : k + _CHUNK], j[k : k + _CHUNK]
            at = possible(0, a, b)
            a, b = a[at], b[at]
            if similar is None:
                groups.link(a, b)
                continue
            for m in range(0, len(a), 256):  # links found on the way spare exact comparisons
                x, y = a[m : m + 256], b[m : m + 256]
                apart = np.array([groups.find(p) != groups.find(q) for p, q in zip(x.tolist(), y.tolist())], dtype=bool)
                x, y = x[apart], y[apart]
                yes = similar(order[x], order[y]) if len(x) else apart[apart]
                groups.link(x[yes], y[yes])

    everyone = np.arange(n)
    decide(everyone[:-1], everyone[1:])
    if n > 3:
        decide(np.full(n, n // 2), everyone)
    ranges: list[tuple[np.ndarray, np.ndarray]] = []
    known = -1
    stack = [(len(levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        level, i, j = stack.pop()
        if known != len(groups.links):
            known, low = len(groups.links), groups.labels()
            ranges, high = [(low, low)], low
            for _ in levels[1:]:
                at = np.arange(0, len(low), FANOUT)
                low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
                ranges.append((low, high))
        low, high = ranges[level]
        apart = (low[i] != high[j]) | (high[i] != low[j]) | (low[i] != high[i])
        i, j = i[apart], j[apart]
        if level == 0:
            decide(i, j)
            continue
        at = possible(level, i, j)
        i, j = i[at], j[at]
        below = len(levels[level - 1][1])
        for k in range(0, len(i), _CHUNK // 64):
            a = (i[k : k + _CHUNK // 64, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
            b = (j[k : k + _CHUNK // 64, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
            real = (a < below) & (b < below) & ((a < b) if level == 1 else (a <= b))
            if real.any():
                stack.append((level - 1, a[real], b[real]))
    return [(int(order[a]), int(order[b])) for a, b in groups.links]


def groups_in_order(frames: Iterator, keys: list[str]) -> Iterator:
    """Whole groups from batches that arrive sorted by ``keys``; a group may span batches."""
    import pandas as pd

    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if rest and (rest[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        begin = 0
        for cut in cuts.tolist():
            part = frame.iloc[begin:cut]
            yield pd.concat([*rest, part], ignore_index=True) if rest else part
            rest, begin = [], cut
        rest.append(frame.iloc[begin:])
    if rest:
        yield pd.concat(rest, ignore_index=True)
