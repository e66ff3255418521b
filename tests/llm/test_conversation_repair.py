import collections
import functools
import hashlib
import itertools
import random
import re

import pytest

from starweave.llm.conversation_repair import RepairedConversations
from starweave.llm.role_repair import LETTERS, Grammar, beginning, cheapest, count_pairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"
# Turns made up for the test, with every kind of fault.
TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n\t", "Well. ", "a. b", None]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", "User", None]


@functools.cache
def all_repairs(letters):
    """Cheapest legal result of every choice of edits, tried one by one."""
    inserted = [("", 0), ("u", 5), ("a", 5), ("ua", 10), ("au", 10)]
    choices = []
    for letter in letters:
        late = 5 if letter.isupper() else 0
        edits = [("D", 2, "")]
        if letter not in "bd":
            edits += [("K", late, letter.lower()), ("R", 1 + late, "u"), ("R", 1 + late, "a")]
        choices.append([("I" * len(i) + e, c + d, i + r) for i, c in inserted for e, d, r in edits])
    choices.append([("I" * len(i), c, i) for i, c in inserted])
    found = []
    for edits in itertools.product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in edits)):
            found.append((sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits)))
    return min(found)


def test_tables_equal_all_choices_of_edits():
    cases = ["", *LETTERS, *map("".join, itertools.product("suAobS", repeat=2)), "uau", "sua", "auu", "oSa", "UUd", "ssu", "uoA", "bas"]
    plain, shared = Grammar(), Grammar()
    for _ in range(4):
        shared.add(count_pairs((shared.shortened(c), 3) for c in [*cases, "sua" * 9]))
    assert len(shared.rules) > 5
    for letters in cases:
        assert cheapest(plain.follow(beginning(), letters)) == cheapest(shared.follow(beginning(), letters)) == all_repairs(letters)


def test_names_do_not_change_the_result():
    draw = random.Random(3)
    sequences = ["".join(draw.choices(LETTERS, (1, 9, 9, 1, 1, 3, 3, 1, 1, 1), k=draw.randrange(60))) for _ in range(300)]
    plain, shared = Grammar(), Grammar()
    while len(shared.rules) < 60:
        assert shared.add(count_pairs((shared.shortened(s), 1) for s in sequences))
    assert sum(map(len, map(shared.shortened, sequences))) < 0.6 * sum(map(len, sequences))
    for s in sequences:
        assert cheapest(shared.follow(beginning(), s)) == cheapest(plain.follow(beginning(), s))


def read_plainly(turns):
    """Report and repaired turns of one conversation, in plain Python."""
    turns = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in turns if r is not None or x is not None)
    seen, letters = set(), ""
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        initial = role[0] if role[:1] in ("s", "u", "a") else "o"
        letters += "b" if not words else "d" if (role, text) in seen else initial if words[-1] in ".!?" else initial.upper()
        seen.add((role, text))
    numbers = {t for (known, t), _, _ in turns if known}
    cost, audit = cheapest(Grammar().follow(beginning(), letters))
    kept, left = [], list(turns)
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (None, "", "")
        if edit != "D":
            other = "assistant" if kept and kept[-1][0][0] == "u" else "user"
            kept.append((role if edit == "K" else other, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = letters.count("b"), letters.count("d"), sum(map(str.isupper, letters))
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest()), kept


def compare(spark, rows):
    found = RepairedConversations(spark.createDataFrame(rows, SCHEMA))
    by_id = collections.defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        by_id[conversation].append((turn, role, text))
    expected = {c: read_plainly(turns) for c, turns in by_id.items()}
    assert {r[0]: tuple(r[1:]) for r in found.digests().collect()} == {c: report for c, (report, _) in expected.items()}
    turns = collections.defaultdict(list)
    for r in sorted(found.turns().collect(), key=lambda r: r["turn"]):
        turns[r["conv_id"]].append((r["role"], r["text"]))
    assert turns == {c: kept for c, (_, kept) in expected.items() if kept}
    assert found.reports().count() == len(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_repair_equals_a_plain_reading(spark, seed):
    draw = random.Random(seed)
    rows = [
        (draw.choice([None, *range(60)]), draw.choice([None, *range(12)]), draw.choice(ROLES), draw.choice(TEXTS), "clash") for _ in range(700)
    ]
    compare(spark, rows)


def test_a_conversation_spread_over_bundles_and_tasks(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i % 9000}." if i % 5 else "cut", "x") for i in range(20_000)]
    rows += [(8, 1, "user", "Same.", "x")] * 9000 + [(9, 0, "user", "x" * 2_000_000, "x"), (9, 1, "assistant", "Yes.", "x")]
    compare(spark, rows)


def test_conversations_without_turns(spark):
    assert RepairedConversations(spark.createDataFrame([], SCHEMA)).digests().count() == 0
    row = RepairedConversations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).digests().first()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
