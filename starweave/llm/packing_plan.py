"""Filling sequences of fixed capacity with pieces, planned on the number of pieces of each length.

Pieces of equal length are interchangeable, so the plan depends on at most
``capacity`` counts, and its size does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class Pattern:
    """``times`` sequences with the same content: ``(length, pieces of that length)`` in order."""

    times: int
    content: list[tuple[int, int]] = field(default_factory=list)


def _partner(counts: dict[int, int], size: int, room: int) -> int | None:
    """The piece that provably belongs with one of ``size``, 0 if it stays alone, None if there is no proof.

    A piece that fills the room exactly, or the largest one that fits when no
    several others fit with a larger sum, can replace whatever else an optimal
    packing puts there.
    """
    left = dict(counts)
    left[size] -= 1
    fitting = sorted(s for s, n in left.items() if n and s <= room)
    if not fitting:
        return 0
    largest = fitting[-1]
    if largest == room:
        return largest
    smallest = [s for s in fitting[:3] for _ in range(min(3, left[s]))][:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return largest
    if len(smallest) < 3 or sum(smallest) > room:  # at most two others fit
        best, low, high = 0, 0, len(fitting) - 1
        while low <= high:
            total = fitting[low] + fitting[high]
            if total > room or low == high and left[fitting[low]] < 2:
                high -= 1
            else:
                best, low = max(best, total), low + 1
        if best <= largest:
            return largest
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Martello and Toth's reduction: sequences that some optimal packing has, and the counts that remain."""
    counts, fixed, changed = {s: n for s, n in counts.items() if n}, [], True
    while changed:
        changed = False
        for size in sorted(counts, reverse=True):
            while counts.get(size):
                partner = _partner(counts, size, capacity - size)
                if partner is None:
                    break
                if partner == size:
                    times, content = counts[size] // 2, [(size, 2)]
                elif partner:
                    times, content = min(counts[size], counts[partner]), [(size, 1), (partner, 1)]
                else:
                    times, content = (counts[size] if size > capacity - size else 1), [(size, 1)]
                fixed.append(Pattern(times, content))
                for length, n in content:
                    counts[length] -= n * times
                changed = True
    return fixed, {s: n for s, n in counts.items() if n}


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece goes where it leaves the least room; equal sequences are handled together."""
    by_room: dict[int, list[Pattern]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, found in by_room.items() if r >= size and found), default=None)
            pattern = by_room[room].pop() if room is not None else Pattern(left)
            room = capacity if room is None else room
            each = min(room // size, left)
            times = min(pattern.times, left // each)
            left -= times * each
            by_room.setdefault(room - each * size, []).append(Pattern(times, [*pattern.content, (size, each)]))
            if pattern.content and times < pattern.times:
                by_room[room].append(Pattern(pattern.times - times, pattern.content))
    return [p for found in by_room.values() for p in found]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every piece once, in as few sequences as reduction and best fit reach."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(rest, capacity)
