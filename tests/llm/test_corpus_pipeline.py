"""Stages of the corpus pipeline on documents without an id and with repeated ones."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def made_up_texts(n):
    rng = random.Random(3)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(n)]


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d = made_up_texts(4)
    rows = [(1, a), (1, a), (1, b), (2, f"{a} more"), (None, c), (None, c), (None, f"{b} more"), (5, d), (4, d)]
    kept = corpus_pipeline.distinct(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {tuple(r) for r in kept if r["doc_id"]} == {(1, a), (1, b), (4, d)}
    assert [tuple(r) for r in kept if r["doc_id"] is None] == [(None, c)] and len(kept) == 4


def test_decontamination_with_missing_and_repeated_ids(spark, scratch):
    a, b, c = made_up_texts(3)
    spark.createDataFrame([("x", a)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, a), (1, b), (None, f"so {a}"), (None, c), (2, c)]
    kept = corpus_pipeline.uncontaminated(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, b), (None, c), (2, c)], key=str)
