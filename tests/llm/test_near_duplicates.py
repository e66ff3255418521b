"""The near-duplicate join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starweave.llm.near_duplicates import near_duplicate_groups
from starweave.llm.shingles import pieces, shingle_sets
from starweave.llm.signature_tree import link_labels
from starweave.operators.components import connected_components

SCHEMA = "doc_id long, text string, n_shingles string, label int"


def made_up_texts(seed):
    """Random texts with exact copies, edited copies and a passage that many of them share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 90))
        if rng.random() < 0.5:
            base += passage
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper())
    return [*texts, None, "", " \t\n", "a b", "A  b", "one", "x " * 3000]


def expected_groups(texts, percent=75):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("seed", "block"), [(1, 2_000_000), (2, 700)])
def test_groups_equal_all_pairs(spark, seed, block):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = near_duplicate_groups(docs, block_shingles=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(texts)
    assert len(found) == len(texts)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_link_labels_find_all_links():
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 2**63, 40).astype(np.uint64) for _ in range(30)]
    sets = [np.unique(np.concatenate([b[rng.random(40) < 0.9], rng.integers(0, 2**63, 2).astype(np.uint64)])) for b in bases for _ in range(6)]
    labels = link_labels(sets, 75, np.arange(len(sets)))
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(set(a.tolist()) & set(sets[j].tolist()))
            if 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    assert labels.tolist() == group.tolist()


def test_shingles_ignore_case_and_white_space_only():
    one, two, other = shingle_sets(pa.array(["The  quick\tbrown fox jumps Over", "the quick brown fox JUMPS over ", "thé quick brown fox jumps over"]))
    assert one.tolist() == two.tolist()
    assert len(other) == 2 and len(set(one) & set(other)) == 1


def test_pieces_hold_every_row_once():
    texts = ["a" * 5_000_000, None, "b" * 20_000_000, "", "c", None]
    batch = pa.RecordBatch.from_pydict({"id": range(6), "text": texts})
    found = list(pieces([batch, batch.slice(6), batch.slice(3)], 1))
    assert [i for piece in found for i in piece["id"].to_pylist()] == [0, 1, 2, 3, 4, 5, 3, 4, 5]
    assert len(found) == 3 and [len(s) for s in shingle_sets(found[1].column(1))] == [1, 0, 1, 0]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}
