"""The cheapest edits that make a conversation's roles alternate, found over shared pieces of role sequences.

A legal conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Every turn is one letter: its role and its fault.  A
grammar names the pairs of letters that occur most often over all conversations
(Re-Pair), then pairs of those names, and so on.  For each letter and name a
table holds the cheapest way from every state of a conversation to every other.
The table of a name follows from those of its two parts, so a long sequence costs
one step for each name that is left in it.

Edits are ``K`` keep, ``R`` change the role, ``D`` delete and ``I`` insert before.
Of equally cheap edits the first in ASCII order counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Letters of turns: role s, u, a or o (any other), in upper case if truncated; b blank and d duplicate must go.
LETTERS = "suaoSUAObd"
_FIRST_NAME = 0x100

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START = 0
_NEXT = (2, 2, 3, 2)
_REACHED = {"s": 1, "u": 2, "a": 3}
_LEFT_TO_INSERT = (0, 2, 1, 0)

# From one state: for each state that can be reached, the cost, the rank of its edits in ASCII order, and the edits.
# Edits are text or a pair of edits.  They all end with the same turn, so that none continues another.
Ways = dict[int, tuple[int, int, object]]


def added_role(state: int) -> str:
    """The role that an inserted or changed turn takes to reach ``state``."""
    return "user" if state == _REACHED["u"] else "assistant"


def state_after(edit: str, role: str, state: int) -> int:
    """The state after a turn that was kept (with its role), changed, deleted or inserted."""
    if edit == DELETE:
        return state
    return _REACHED[role[0]] if edit == KEEP else _NEXT[state]


def _of_letter(letter: str, start: int) -> Ways:
    found: dict[int, tuple[int, str]] = {}
    state = start
    # A third insertion would only lead back to where one of the first two did.
    for inserted in range(3):
        edits = [(DELETE, DELETE_COST, state)]
        if letter not in "bd":
            late = TRUNCATED_COST if letter.isupper() else 0
            edits.append((REROLE, REROLE_COST + late, _NEXT[state]))
            reached = _REACHED.get(letter.lower())
            if reached == _NEXT[state] or (reached == 1 and state == START):
                edits.append((KEEP, late, reached))
        for edit, cost, end in edits:
            way = (inserted * INSERT_COST + cost, INSERT * inserted + edit)
            found[end] = min(found.get(end, way), way)
        state = _NEXT[state]
    ranks = sorted(found, key=lambda end: found[end][1])
    return {end: (found[end][0], rank, found[end][1]) for rank, end in enumerate(ranks)}


def onward(ways: Ways, table: list[Ways]) -> Ways:
    """The cheapest ways that first take one of ``ways`` and then one of ``table``, which has those from every state."""
    best: dict[int, tuple] = {}
    for middle, (cost, rank, edits) in ways.items():
        for end, (more, next_rank, next_edits) in table[middle].items():
            way = (cost + more, rank, next_rank, edits, next_edits)
            if end not in best or way[:3] < best[end][:3]:
                best[end] = way
    ranks = sorted(best, key=lambda end: best[end][1:3])
    return {end: (best[end][0], rank, best[end][3:]) for rank, end in enumerate(ranks)}


def as_text(edits: object) -> str:
    """The letters of edits that are nested in pairs."""
    parts, left = [], [edits]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left.extend(reversed(part))
    return "".join(parts)


def count_pairs(sequences: Iterable[tuple[str, int]]) -> Counter[str]:
    """How often two neighbours stand side by side, without overlap; each sequence counts as often as stated."""
    pairs: Counter[str] = Counter()
    for sequence, times in sequences:
        for pair in set(map("".join, zip(sequence, sequence[1:], strict=False))):
            pairs[pair] += times * sequence.count(pair)
    return pairs


class Grammar:
    """Names for frequent pairs, and the cheapest ways through each letter and name."""

    def __init__(self) -> None:
        self.rules: list[tuple[str, str]] = []
        self.tables = {letter: [_of_letter(letter, start) for start in range(4)] for letter in LETTERS}

    def add(self, pairs: dict[str, int]) -> bool:
        """Name the most frequent pairs that share no letter with a more frequent one; False if no pair occurs twice."""
        taken: set[str] = set()
        for pair in sorted(pairs, key=lambda p: (-pairs[p], p)):
            if pairs[pair] > 1 and not taken & set(pair):
                taken |= set(pair)
                name = chr(_FIRST_NAME + len(self.rules))
                self.rules.append((pair, name))
                one, other = (self.tables[part] for part in pair)
                self.tables[name] = [onward(ways, other) for ways in one]
        return bool(taken)

    def shortened(self, sequence: str) -> str:
        """``sequence`` with every named pair replaced by its name."""
        for pair, name in self.rules:
            sequence = sequence.replace(pair, name)
        return sequence

    def follow(self, ways: Ways, sequence: str) -> Ways:
        """``ways`` continued through all turns of ``sequence``."""
        for name in self.shortened(sequence):
            ways = onward(ways, self.tables[name])
        return ways


def beginning() -> Ways:
    """The ways through a conversation before its first turn."""
    return {START: (0, 0, "")}


def cheapest(ways: Ways) -> tuple[int, str]:
    """Cost and edits of the best way to end a legal conversation."""
    ends = ((cost + INSERT_COST * _LEFT_TO_INSERT[end], rank, end) for end, (cost, rank, _) in ways.items())
    cost, _, end = min(ends)
    return cost, as_text(ways[end][2]) + INSERT * _LEFT_TO_INSERT[end]


def repaired(turns: Iterable[tuple[str, str]], edits: Iterator[str], state: int) -> Iterator[tuple[int, str, str]]:
    """State, role and text of each turn that stays or is inserted before one of ``turns``; takes their ``edits``."""
    for role, text in turns:
        for edit in edits:
            state = state_after(edit, role, state)
            if edit == INSERT:
                yield state, added_role(state), ""
                continue
            if edit != DELETE:
                yield state, role if edit == KEEP else added_role(state), text
            break
