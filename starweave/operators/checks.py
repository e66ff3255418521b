"""Data-quality checks over warehouse tables; each returns a small DataFrame to inspect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.scd2 import OPEN_END, current_rows, open_end


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows of ``df``; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def dimension_counts(tables: Mapping[str, tuple[DataFrame, bool]]) -> DataFrame:
    """One ``(dim, row_count)`` row per table, in the given order.

    The flag says whether to count only current rows.  A missing table should
    be passed as an empty DataFrame and reports 0.
    """
    counts = None
    for name, (df, only_current) in tables.items():
        rows = current_rows(df) if only_current else df
        one = rows.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("dim"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def range_profile(df: DataFrame, col: str) -> DataFrame:
    """Row count, smallest and largest value of ``col``: ``rows``, ``min_<col>``, ``max_<col>``."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
    )


def first_rows(
    df: DataFrame,
    order_by: Sequence[Column | str] | None = None,
    n: int = 10,
    where: Column | None = None,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (any ``n`` rows when no order is given).

    Spark plans an ordered limit as a top-k in every partition followed by a
    merge of the partial results, so the table is never sorted whole.
    """
    rows = df if where is None else df.where(where)
    if order_by:
        rows = rows.orderBy(*order_by)
    rows = rows.limit(n)
    return rows.select(*cols) if cols else rows


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "repetitions") -> DataFrame:
    """Keys that occur more than once, with their number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_current_keys(dim: DataFrame, natural_key: str) -> DataFrame:
    """Natural keys with more than one current row, as ``natural_key`` and ``current_rows``."""
    return (
        current_rows(dim)
        .groupBy(F.col(natural_key).alias("natural_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("current_rows"))
        .where(F.col("current_rows") > 1)
    )


def broken_versions(dim: DataFrame, key_col: str, natural_key: str) -> DataFrame:
    """Versions whose validity does not meet the next version of the same natural key.

    A row is returned when it is closed and no version of its key starts at
    its end, when it is current and does not end at 9999-12-31 00:00:00, or
    when it does not end after it starts.
    """
    starts = dim.select(F.col(natural_key).alias("_sw_nk"), F.col("start_date").alias("_sw_start"))
    closed = dim.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    unmet = closed.join(
        starts,
        (closed[natural_key] == starts["_sw_nk"]) & (closed["end_date"] == starts["_sw_start"]),
        "left_anti",
    )
    bad_current = dim.where(
        F.coalesce(F.col("is_current"), F.lit(False)) & ~F.col("end_date").eqNullSafe(open_end())
    )
    reversed_rows = dim.where(~F.coalesce(F.col("end_date") > F.col("start_date"), F.lit(False)))
    out = [key_col, natural_key, "start_date", "end_date", "is_current"]
    return unmet.select(*out).union(bad_current.select(*out)).union(reversed_rows.select(*out)).distinct()


def repeated_surrogate_keys(dim: DataFrame, key_col: str) -> DataFrame:
    """Surrogate keys held by more than one row, as ``surrogate_key`` and ``occurrences``."""
    return (
        dim.groupBy(F.col(key_col).alias("surrogate_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_keys(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Keys of ``fact[fact_col]`` that no ``dim`` row holds, with ``fact_rows``.

    The fact is first reduced to one row per key (map-side combined), so the
    anti join compares distinct keys, never fact rows; the dimension keys are
    broadcast when their count is proven small.
    """
    from starweave.operators.keys import checked_broadcast

    used = fact.groupBy(F.col(fact_col).alias("surrogate_key")).agg(F.count(F.lit(1)).cast("long").alias("fact_rows"))
    keys, _ = checked_broadcast(dim.select(F.col(dim_col).alias("_sw_key")).distinct(), max_broadcast_rows)
    return used.join(keys, used["surrogate_key"] == keys["_sw_key"], "left_anti")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows present in only one of two tables (all columns, as multisets), with ``side``."""
    gone = before.exceptAll(after).withColumn("side", F.lit("before"))
    added = after.exceptAll(before).withColumn("side", F.lit("after"))
    return gone.unionByName(added)


__all__ = [
    "OPEN_END",
    "broken_versions",
    "changed_rows",
    "dimension_counts",
    "duplicate_keys",
    "first_rows",
    "orphan_keys",
    "range_profile",
    "repeated_current_keys",
    "repeated_surrogate_keys",
    "row_count",
]
