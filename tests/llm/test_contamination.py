"""Decontamination against a search for every window."""

import random
import re

import pytest

from starweave.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window=10):
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for at in range(len(found) - n + 1) if n else ():
            windows.setdefault(tuple(found[at : at + n]), set()).add(item)
    out = {}
    for i, text in enumerate(texts):
        found, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(found) - n + 1):
                if tuple(found[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names |= {str(x) for x in windows[tuple(found[at : at + n])] if x is not None}
        out[i] = (len(found), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("short_items", [False, True])
def test_hits_equal_a_full_search(spark, short_items):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ß9", "É"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(10, 40)))) for i in range(12)]
    items += [(50, "same same " * 10), (None, items[0][1]), (51, None), (52, "!!"), (3, items[4][1])]
    if short_items:
        items += [(60, "w1 w2"), (61, "É"), (62, "w7 w7 w7 w7 w7 w7 w7")]
    texts = [None, "", "?!", "w1", "same " * 200]
    for _ in range(40):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        part = words(rng.choice(items[:12])[1])
        at = rng.randint(0, len(part) - 9)
        text[rng.randint(0, len(text)) :] = part[at : at + rng.randint(8, 20)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text).upper())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected(texts, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
    assert find_contamination(docs.limit(0), items).collect() == []


def test_rows_without_id_and_rows_that_share_one(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(None, f"x {item}"), (None, "clean"), (7, item), (7, "clean too"), (7, item), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    key = lambda r: (r[0] or 0, r[1], r[2])
    assert sorted([(r["doc_id"], r["n_words"], r["n_hit"]) for r in found], key=key) == [(None, 1, 0), (None, 11, 10), (7, 0, 0), (7, 2, 0), (7, 10, 10), (7, 10, 10)]
