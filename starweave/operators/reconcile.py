"""Rows on which two copies of a table disagree, found through digests.

Each copy is summed up in small digests: its rows are dealt by some columns in
which differences tend to lie together, such as the day, and within them by a hash
of the whole row.  Only rows under digests that differ are then compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GROUPS, _PARTS = 4096, 64
_LEAF = "_sw_leaf"


def _with_leaf(rows: DataFrame, near: Sequence[str]) -> DataFrame:
    group = F.pmod(F.xxhash64(*near), F.lit(_GROUPS)) if near else F.lit(0).cast("long")
    return rows.withColumn(_LEAF, group * _PARTS + F.pmod(F.xxhash64(*rows.columns), F.lit(_PARTS)))


def _digests(rows: DataFrame) -> DataFrame:
    """Per leaf, the number of rows and two sums over different hashes of them; the order of rows doesn't matter."""
    columns = [c for c in rows.columns if c != _LEAF]

    def total(hashed: Column) -> Column:
        return F.sum(hashed.cast("decimal(20,0)"))

    digest = F.struct(F.count("*").alias("n"), total(F.xxhash64(*columns)).alias("one"), total(F.xxhash64(F.lit(1), *columns)).alias("other"))
    return rows.groupBy(_LEAF).agg(digest.alias("digest"))


def differing_rows(first: DataFrame, second: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Every distinct row that the copies don't hold equally often, with ``first_rows`` and ``second_rows``.

    NULL equals NULL, and texts are compared exactly.  ``near`` names columns in
    which differences lie together; it changes the cost, not the result.  For
    equal copies no row is moved.  There are at most 262,144 digests.
    """
    second = second.select(*first.columns)
    one, other = _with_leaf(first, near), _with_leaf(second, near)
    pairs = _digests(one).join(_digests(other).withColumnRenamed("digest", "second"), _LEAF, "full")
    leaves = F.broadcast(pairs.where(~F.col("digest").eqNullSafe(F.col("second"))).select(_LEAF))
    marked = one.withColumn("_sw_first", F.lit(1)).unionByName(other.withColumn("_sw_first", F.lit(0)))
    counts = marked.join(leaves, _LEAF, "left_semi").groupBy(*first.columns)
    counts = counts.agg(F.sum("_sw_first").alias("first_rows"), F.sum(1 - F.col("_sw_first")).alias("second_rows"))
    return counts.where("first_rows <> second_rows")
