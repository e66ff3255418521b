"""Packing: the plan, whole documents, and token ids equal to those of the tokenizer's own library."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from starweave.llm.packing import pack_documents, read_vocabulary, token_ids
from starweave.llm.packing_plan import plan_sequences, reduce_by_dominance


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(sizes, capacity, bins=()):
    """Fewest sequences, by trying every place."""
    if not sizes:
        return len(bins)
    best = len(bins) + len(sizes)
    for i in range(len(bins)):
        if bins[i] + sizes[0] <= capacity and bins[i] not in bins[:i]:
            best = min(best, fewest(sizes[1:], capacity, (*bins[:i], bins[i] + sizes[0], *bins[i + 1 :])))
    return min(best, fewest(sizes[1:], capacity, (*bins, sizes[0])))


def test_plans_are_complete_and_the_reduction_is_safe():
    rng = random.Random(1)
    for _ in range(150):
        capacity = rng.randint(5, 30)
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        counts = {s: len(list(g)) for s, g in groupby(sizes)}
        used = []
        for pattern in plan_sequences(counts, capacity):
            content = [s for s, n in pattern.content for _ in range(n)]
            assert sum(content) <= capacity and pattern.times > 0
            used += content * pattern.times
        assert sorted(used, reverse=True) == sizes
        fixed, rest = reduce_by_dominance(counts, capacity)
        left = [s for s, n in rest.items() for _ in range(n)]
        assert sum(p.times for p in fixed) + fewest(left, capacity) == fewest(sizes, capacity)


def test_plan_size_does_not_grow_with_the_counts():
    counts = {s: 10**9 + s * 7919 for s in range(1, 2049)}
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 20_000
    assert sum(p.times * n * s for p in plan for s, n in p.content) == sum(s * n for s, n in counts.items())


def test_pieces_hold_every_token_once(spark, tokenizer):
    texts = [None, "", "a", "Ünïcode 😀\n\n  x", "<|endoftext|> in a text", "word " * 5000, *["copy of a text"] * 20, "x" * 9000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, tokenizer, capacity=64, keep_ids=True).collect()
    reference = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in pieces for x in r["ids"]] == ids
        assert all(r["length"] == 64 for r in pieces[1:])
        for r in pieces:
            assert ids[r["start"] : r["start"] + r["length"]] == r["ids"]
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for _, sequence in groupby(places, key=lambda p: p[0]):
        end = 0
        for _, offset, length in sequence:
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_a_million_spaces_are_tokenized(tokenizer):
    vocabulary = read_vocabulary(tokenizer)
    text = "a" + " " * 1_000_000 + "word\n and more"
    assert token_ids(text, vocabulary).tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
