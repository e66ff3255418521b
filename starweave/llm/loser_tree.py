"""Merging of many sorted runs with a tree of losers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

_END = object()


def merge_runs(runs: Iterable[Iterable[Any]]) -> Iterator[Any]:
    """All items of the sorted ``runs`` in order; equal items come in the order of their runs.

    Each inner node keeps the run that lost there, so the next item takes one
    comparison per level on the way from its leaf to the root.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, _END) for source in sources]
    count = len(sources)

    def beats(a: int, b: int) -> bool:
        if heads[a] is _END or heads[b] is _END:
            return heads[b] is _END and (heads[a] is not _END or a < b)
        return heads[a] < heads[b] or heads[a] == heads[b] and a < b

    losers = [-1] * count
    winners = [-1] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if count > 1 else 0
    while count and heads[top] is not _END:
        yield heads[top]
        heads[top] = next(sources[top], _END)
        node = (top + count) // 2
        while node:
            if beats(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2
