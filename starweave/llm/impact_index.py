"""Exact nearest vectors by inner product, from an index ordered by impact.

A block of the index holds, for every level of magnitude and every dimension,
the vectors whose component has that level.  A search adds these segments from
the highest level down.  What is still missing from a score is at most the length
of the query times that of the unread rest of the vector, so after each level it is
known which vectors can still be among the best.  Reading stops only when
these are few or nothing is left, and their exact scores decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_LEVELS = 16


class ImpactIndex:
    """The segments of one block of integer vectors, one row each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors).astype(np.float64)
        step = max(1.0, size.max(initial=0) / _LEVELS)
        level = np.ceil(size / step).astype(np.int64)
        impact = np.sign(vectors) * np.maximum(level - 0.5, 0) * step
        self.levels, rest = [], np.where(level > 0, vectors, 0).astype(np.float64)
        for at in range(_LEVELS + 1, 0, -1):
            segments = [(d, rows, impact[rows, d]) for d in range(vectors.shape[1]) if len(rows := np.flatnonzero(level[:, d] == at))]
            if segments:
                rest = np.where(level == at, vectors - impact, rest)
                self.levels.append((segments, np.sqrt((rest**2).sum(axis=1))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """``(query id, id, score)`` of each query's ``k`` best vectors with another id; ties go to smaller ids."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        own = self.ids[:, None] == query_ids[None, :]
        score = np.zeros((len(self.ids), len(queries)))
        possible, tried = ~own, np.inf
        for segments, rest in self.levels:
            for d, rows, impact in segments:
                score[rows] += impact[:, None] * queries[:, d]
            # A proof takes about as long as reading a level, so it is tried whenever what is missing has halved.
            if rest.sum() > tried / 2 and rest is not self.levels[-1][1]:
                continue
            tried = rest.sum()
            missing = rest[:, None] * length * (1 + 1e-9) + 1e-6
            if len(self.ids) > k:
                least = np.where(own, -np.inf, score - missing)
                least = np.partition(least, len(least) - k, axis=0)[len(least) - k]
                possible = ~own & (score + missing >= least)
            if possible.sum() <= 4 * k * len(queries):
                break
        found = []
        for column, query in enumerate(queries):
            rows = np.flatnonzero(possible[:, column])
            exact = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -exact))[:k]
            found += [(query_ids[column], i, s) for i, s in zip(self.ids[rows][best], exact[best], strict=True)]
        return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def integer_vector(vector: Column, scale: float = 256) -> Column:
    """Every component as floor(``scale`` * x); NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", block_rows: int = 4096
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: per query the ``k`` vectors of other ids with the highest inner product.

    Both tables hold ids and integer vectors; rows with a NULL in either take no
    part, and shorter vectors are filled up with zeros.  Inner products must
    fit 64 bits.  Ties go to the smaller id.  Each block of
    queries meets each block of the index in a task of its own.  For rows that share an id
    the best score counts, once.
    """

    def blocked(table: DataFrame, block: str) -> tuple[DataFrame, int]:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
        blocks = rows.count() // block_rows + 1
        return rows.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    index, index_blocks = blocked(vectors, "index_block")
    asked, query_blocks = blocked(queries, "query_block")
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = asked.withColumn("index_block", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(asked):
            width = max(index["vector"].map(len).max(), asked["vector"].map(len).max())
            block = ImpactIndex(index["id"].to_numpy(), _matrix(index["vector"], width))
            ids, wanted = asked["id"].to_numpy(), _matrix(asked["vector"], width)
            for at in range(0, len(ids), 512):
                found += block.search(ids[at : at + 512], wanted[at : at + 512], k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    keys = ["query_block", "index_block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
