"""Validation of extract rows before they are loaded into a dimension.

A natural key must identify one row.  Exact repeats collapse to one row;
a key with two or more different rows in the same batch is ambiguous and is
left out, as are rows with a NULL key.  Both checks are one aggregation on
the key with map-side partial aggregation, comparing the smallest and the
largest row of each key: they are equal exactly when all rows agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _extremes(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    body = F.struct(*attrs)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return rows.where(present).groupBy(*keys).agg(F.min(body).alias("_sw_lo"), F.max(body).alias("_sw_hi"))


def validated_rows(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key whose rows all agree: ``keys`` then ``attrs``.

    Keys with a NULL part and keys with conflicting rows are left out.
    """
    ext = _extremes(rows, keys, attrs)
    return ext.where(F.col("_sw_lo").eqNullSafe(F.col("_sw_hi"))).select(
        *keys, *[F.col(f"_sw_lo.{a}").alias(a) for a in attrs]
    )


def conflicting_keys(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Keys (no NULL part) that have at least two different rows."""
    ext = _extremes(rows, keys, attrs)
    return ext.where(~F.col("_sw_lo").eqNullSafe(F.col("_sw_hi"))).select(*keys)


def rejected_rows(
    rows: DataFrame,
    batch_col: str,
    key_col: str,
    attrs: Sequence[str],
) -> DataFrame:
    """Every input row that cannot be loaded, repeats included, with a ``reason`` column.

    ``null_key``: the key is NULL.  ``conflict``: the key has two or more
    different rows in the same ``batch_col`` value.
    """
    null_rows = rows.where(F.col(key_col).isNull()).withColumn("reason", F.lit("null_key"))
    conflicts = conflicting_keys(rows, [batch_col, key_col], attrs)
    conflict_rows = rows.join(conflicts, [batch_col, key_col], "left_semi").withColumn("reason", F.lit("conflict"))
    return null_rows.unionByName(conflict_rows)


def check_unique_keys(snapshot: DataFrame, key_col: str) -> None:
    """Raise ValueError when ``key_col`` is NULL or repeated in ``snapshot``.

    Loading such a snapshot would give a key several current versions and
    multiply the facts that look it up.
    """
    bad = (
        snapshot.groupBy(key_col)
        .count()
        .where(F.col(key_col).isNull() | (F.col("count") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"snapshot key {key_col} is NULL or repeated, for example {bad[0][key_col]!r}")
