"""The word-pair model against a plain-Python reading of interpolated Kneser-Ney smoothing."""

import math
import os
import random
from collections import Counter
from urllib.parse import urlparse

import pytest

from starweave.llm import quality
from starweave.llm.quality import classify_quality, perplexity, train_model
from starweave.sources.store import shared_folder


def discounts(counts):
    n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    if not all(n):
        return lambda c: (0.5, 0.75, 0.9)[min(c, 3) - 1]
    y = n[0] / (n[0] + 2 * n[1])
    return lambda c: min(max((k := min(c, 3)) - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05)


def plain_perplexity(trusted, text):
    def pairs(t):
        words = ["", *t.lower().split(), ""]
        return list(zip(words, words[1:], strict=False))

    seen = Counter(p for t in trusted for p in pairs(t))
    behind = Counter(b for _, b in seen)
    cut, cut_behind = discounts(seen), discounts(behind)
    unseen = sum(map(cut_behind, behind.values())) / sum(behind.values()) / (len(behind) + 1)
    total = 0.0
    for a, b in pairs(text):
        p = unseen + (behind[b] - cut_behind(behind[b])) / sum(behind.values()) if b in behind else unseen
        after = [n for (x, _), n in seen.items() if x == a]
        if after:
            own = seen[a, b] - cut(seen[a, b]) if (a, b) in seen else 0
            p = (own + sum(map(cut, after)) * p) / sum(after)
        total += math.log(p)
    return math.exp(-total / len(pairs(text)))


def test_perplexity_matches_plain_kneser_ney(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    draw = lambda: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(40)], k=rng.randint(1, 30)))
    trusted = [draw() for _ in range(30)]
    texts = [*(draw() for _ in range(30)), "unheard of", "W1 w1 W1", trusted[0], "é w2", "w3 " * 5000]
    model, unseen = train_model(spark.createDataFrame([(t,) for t in [*trusted, None, "", " "]], "text string"))
    rows = [*enumerate(texts), (3, texts[3]), (100, None), (101, ""), (102, " \n")]
    found = {r["key"]: r["perplexity"] for r in perplexity(spark.createDataFrame(rows, "key long, text string"), model, unseen).collect()}
    assert found == {i: pytest.approx(plain_perplexity(trusted, t), rel=1e-4) for i, t in enumerate(texts)}


def test_joins_in_parts_give_the_same_and_leave_only_the_scores(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randint(0, 30)}" for _ in range(20)), "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = lambda: {r["doc_id"]: r["perplexity"] for r in classify_quality(docs, docs.where("doc_id < 30")).collect()}
    whole = found()
    monkeypatch.setattr(quality, "_PART_PAIRS", 100)
    monkeypatch.setattr(quality, "_SHARD_BYTES", 1000)
    folder = urlparse(shared_folder(spark)).path
    before = set(os.listdir(folder))
    assert found() == pytest.approx(whole, rel=1e-6)
    assert {name.split("-")[0] for name in set(os.listdir(folder)) - before} == {"perplexity"}
