"""Links between similar sets, found by walking a tree of bitmap signatures against itself.

Every set has a bitmap with one bit per hashed element.  A tree node holds the
OR of the bitmaps below it and the range of their set sizes.  Two nodes can be
skipped together when their sizes differ too much, when their bitmaps share
too few bits for any pair below them to overlap enough, or when everything
below both is known to be connected already.
"""

from __future__ import annotations

import numpy as np

_BITS = 4096
_FAN_OUT = 16


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(sets), _BITS // 64), np.uint64)
    for first in range(0, len(sets), 1024):
        marks = np.zeros((min(1024, len(sets) - first), _BITS), np.uint8)
        a, b = np.searchsorted(rows, [first, first + 1024])
        marks[rows[a:b] - first, np.concatenate(sets[first : first + 1024]) % np.uint64(_BITS)] = 1
        out[first : first + 1024] = np.packbits(marks, axis=1).view(np.uint64)
    return out


class _Level:
    """Nodes of one height: OR of bitmaps, size range, and the most elements that share a bit with others of their set."""

    def __init__(self, bits, low, high, hidden, span):
        self.bits, self.low, self.high, self.hidden, self.span = bits, low, high, hidden, span

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.hidden, at),
            self.span * _FAN_OUT,
        )

    def may_link(self, i, j, percent: int):
        """Whether a pair below nodes ``i`` and ``j`` can reach the similarity; both may be arrays."""
        overlap = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=-1, dtype=np.int64)
        overlap = overlap + np.minimum(self.hidden[i], self.hidden[j])
        largest = np.maximum(self.low[i], self.low[j])
        return (100 * np.minimum(overlap, np.minimum(self.high[i], self.high[j])) >= percent * largest) & (largest > 0)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def link_labels(sets: list[np.ndarray], percent: int, labels: np.ndarray) -> np.ndarray:
    """Merge ``labels`` over every link between ``sets``; each group takes its smallest label.

    ``labels`` says which sets are known to be connected; distinct labels at
    the start find all connections.  Empty sets link with nothing.
    """
    if not len(sets):
        return labels
    order = np.lexsort(([len(s) for s in sets], [s[0] if len(s) else 0 for s in sets]))
    sets, known = [sets[i] for i in order], labels[order].copy()
    bits, sizes = _bitmaps(sets), np.array([len(s) for s in sets])
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), 1)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())

    def joined(level: _Level, i: int, j: int) -> bool:
        one, two = (known[x * level.span : (x + 1) * level.span] for x in (i, j))
        return bool((one == one[0]).all() and (two == one[0]).all())

    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        height, i, j = stack.pop()
        level = levels[height]
        if height == 0 or joined(level, i, j) or i != j and not level.may_link(i, j, percent):
            continue
        below = levels[height - 1]
        left = np.arange(i * _FAN_OUT, min((i + 1) * _FAN_OUT, len(below.low)))
        right = np.arange(j * _FAN_OUT, min((j + 1) * _FAN_OUT, len(below.low)))
        x, y = (m.ravel() for m in np.meshgrid(left, right, indexing="ij"))
        x, y = x[x <= y], y[x <= y]
        if height > 1:
            keep = (x == y) | below.may_link(x, y, percent)
            pairs = sorted(zip(x[keep].tolist(), y[keep].tolist(), strict=True), key=lambda p: p[0] == p[1])
            stack.extend((height - 1, *p) for p in pairs)  # nodes against themselves come off the stack first
            continue
        keep = (x != y) & (known[x] != known[y]) & below.may_link(x, y, percent)
        for a, b in zip(x[keep].tolist(), y[keep].tolist(), strict=True):
            if known[a] != known[b] and linked(sets[a], sets[b], percent):
                low, high = sorted((known[a], known[b]))
                known[known == high] = low
    out = labels.copy()
    out[order] = known
    return out
