"""Surrogate keys: numbering new rows and resolving keys into facts.

Numbering must follow a total order of natural keys without moving every
row into one partition, as an unpartitioned ``row_number`` would.  The rows
are range-partitioned on the order, sorted inside each partition and tagged
with ``monotonically_increasing_id``, whose high bits hold the partition
index and low bits the position inside it.  That tagged table is
checkpointed into the shared folder, so a lost executor cannot re-sample
the ranges and shift a key; then the per-partition counts (one small row
per partition) give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.store import shared_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the position inside a partition in 33 bits
_ROW_ID = "_sw_row_id"
_POSITION = "_sw_position"

# Largest dimension broadcast to every executor in a key lookup; beyond it the lookup shuffles.
DEFAULT_BROADCAST_ROWS = 2_000_000
# A lookup key on at least this many fact rows is spread over several tasks when the lookup shuffles.
DEFAULT_HOT_KEY_ROWS = 5_000_000


def with_position(rows: DataFrame) -> DataFrame:
    """``rows``, read from storage, with the position by which :func:`lookup_key` deals the rows of hot keys.

    Taken before the first of several lookups it stays the same when a lost
    executor makes Spark repeat a shuffle, which can change the order of rows.
    """
    return rows if rows.isStreaming else rows.withColumn(_POSITION, F.monotonically_increasing_id())


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest surrogate key in ``dim``, 0 when it is empty."""
    top = dim.agg(F.max(key_col)).first()[0]
    return int(top) if top is not None else 0


def assign_keys(
    rows: DataFrame,
    order_by: Sequence[Column],
    key_col: str,
    after: int = 0,
) -> DataFrame:
    """Add ``key_col`` numbering ``rows`` ``after + 1, after + 2, ...`` in ``order_by`` order.

    Rows that tie on ``order_by`` get distinct keys in an unspecified order, so
    pass a total order for stable keys.  The returned table has ``key_col``
    first, then the columns of ``rows``.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    columns = rows.columns
    tagged = (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    partition = F.shiftright(F.col(_ROW_ID), _LOCAL_BITS).cast("int")
    counts = tagged.groupBy(partition.alias("_sw_part")).count()
    before = Window.orderBy("_sw_part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per partition: how many rows the partitions before it hold.
    offsets = counts.select("_sw_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_sw_offset"))
    position = F.col(_ROW_ID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    key = F.lit(after) + F.col("_sw_offset") + position + 1
    keyed = tagged.join(F.broadcast(offsets), partition == F.col("_sw_part"))
    return keyed.select(key.cast("long").alias(key_col), *columns)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, counted where they lie; else ``df`` unchanged."""
    if df.count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def _match(left: DataFrame, left_cols: Sequence[str], right: DataFrame, right_cols: Sequence[str], null_safe: bool):
    cond = None
    for lc, rc in zip(left_cols, right_cols, strict=True):
        part = left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc]
        cond = part if cond is None else cond & part
    return cond


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    row_cols: Sequence[str],
    dim_cols: Sequence[str],
    key_col: str,
    null_safe: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Attach ``dim[key_col]`` to every row of ``rows`` whose key columns match one ``dim`` row.

    Rows without a match are dropped (``how="inner"``) or kept with a NULL
    key (``how="left"``).  ``dim`` should hold one row per key
    (the current rows of a dimension).  A dimension proven small is broadcast
    so the rows are never shuffled.  Otherwise both sides shuffle on the key,
    and a key value on at least ``hot_key_rows`` rows is spread: its rows are
    dealt over several tasks, and its one dimension row goes to each of them.
    That covers NULL keys too, which a left lookup keeps.  ``rows`` is read
    twice then, once to count its keys; there are at most
    ``rows / hot_key_rows`` hot ones.  ``hot_key_rows=None`` skips that count,
    as a streaming input must.  With ``null_safe`` NULL matches NULL.
    """
    probe = [f"_sw_lk{i}" for i in range(len(dim_cols))]
    lookup = dim.select(*[F.col(c).alias(p) for c, p in zip(dim_cols, probe, strict=True)], F.col(key_col))

    small, is_small = checked_broadcast(lookup, max_broadcast_rows)
    if is_small or hot_key_rows is None or rows.isStreaming:
        return rows.join(small, _match(rows, row_cols, small, probe, null_safe), how).drop(*probe)

    shared_folder(rows.sparkSession)
    marks = [f"_sw_hot{i}" for i in range(len(row_cols))]
    hot = rows.groupBy(*[F.col(c).alias(m) for c, m in zip(row_cols, marks, strict=True)]).count()
    hot = hot.where(F.col("count") >= hot_key_rows)
    hot = hot.select(*marks, F.ceil(F.col("count") / hot_key_rows + 1).alias("_sw_tasks")).checkpoint()
    hot = F.broadcast(hot)

    spread = rows.join(hot, _match(rows, row_cols, hot, marks, True), "left")
    # Not a hash of the row: exact repeats would share it.
    position = F.col(_POSITION) if _POSITION in rows.columns else F.monotonically_increasing_id()
    task = F.pmod(position, F.col("_sw_tasks"))
    spread = spread.withColumn("_sw_task", F.coalesce(task, F.lit(0))).drop(*marks, "_sw_tasks")
    tasks = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_sw_tasks") - 1, F.lit(0)))
    copies = lookup.join(hot, _match(lookup, probe, hot, marks, True), "left")
    copies = copies.select(*probe, key_col, F.explode(tasks).alias("_sw_copy"))
    same = _match(spread, row_cols, copies, probe, null_safe) & (spread["_sw_task"] == copies["_sw_copy"])
    return spread.join(copies, same, how).drop(*probe, "_sw_task", "_sw_copy")
