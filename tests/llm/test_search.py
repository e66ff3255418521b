"""Nearest vectors against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from starweave.llm.impact_index import integer_vector, nearest_vectors


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)).astype(np.float32)
    vectors[40:140] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"), F.lit("x").alias("score"))
    asked = table.where("vec_id % 7 = 0 or vec_id > 899")
    found = {}
    for r in nearest_vectors(table, asked, block_rows=64).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(v.astype(np.float64) * 256).astype(int) for i, v in enumerate(vectors)}
    whole |= {904: np.zeros(12, int), 905: np.array([256] + [0] * 11)}
    assert set(found) == {i for i in whole if i % 7 == 0 or i > 899}
    for query, rows in found.items():
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert rows == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1]), (2, [2]), (3, None)], "vec_id long, vector array<long>")
    assert sorted(tuple(r) for r in nearest_vectors(table, table).collect()) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []
