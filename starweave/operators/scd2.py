"""Type-2 slowly changing dimensions with digest-based change detection.

A dimension row carries a surrogate key, the natural key, the tracked
attributes and four audit columns: ``start_date``, ``end_date``,
``is_current`` and ``hash_diff``.  A load compares a snapshot (one row per
natural key, with the digest of its tracked attributes) with the current
rows:

* key in the snapshot, no current row: a new version opens at ``as_of``;
* same digest, or a NULL stored digest: nothing changes, so reruns are no-ops;
* different digest: the current row closes at ``as_of`` and a new version opens;
* current key missing from the snapshot: nothing changes (deletions are not detected).

Validity intervals are half-open, ``[start_date, end_date)``, and the open
end is 9999-12-31 00:00:00.  Closed rows never change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import assign_keys, max_key
from starweave.operators.snapshot import check_unique_keys
from starweave.sources.store import empty_table

OPEN_END = "9999-12-31 00:00:00"
AUDIT_COLUMNS = ("start_date", "end_date", "is_current", "hash_diff")


def open_end() -> Column:
    """The end instant of a version that is still valid."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def instant(value: str | dt.datetime | Column | None) -> Column:
    """A ``timestamp_ntz`` literal from text, a naive datetime or a column; None gives NULL."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


@dataclass(frozen=True)
class Scd2Spec:
    """Column layout of one type-2 dimension."""

    key_col: str
    natural_key: str
    attrs: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key_col, self.natural_key, *self.attrs, *AUDIT_COLUMNS]

    def schema(self, snapshot_schema: T.StructType) -> T.StructType:
        """Dimension schema, taking natural key and attribute types from a snapshot schema."""
        by_name = {f.name: f.dataType for f in snapshot_schema.fields}
        return T.StructType(
            [T.StructField(self.key_col, T.LongType())]
            + [T.StructField(c, by_name[c]) for c in (self.natural_key, *self.attrs)]
            + [
                T.StructField("start_date", T.TimestampNTZType()),
                T.StructField("end_date", T.TimestampNTZType()),
                T.StructField("is_current", T.BooleanType()),
                T.StructField("hash_diff", T.StringType()),
            ]
        )


def _is_current() -> Column:
    return F.coalesce(F.col("is_current"), F.lit(False))


def expire_changed(dim: DataFrame, snapshot: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """The whole dimension with changed current rows closed at ``as_of``.

    Only current rows join the snapshot; closed rows pass through untouched.
    A NULL stored digest never counts as changed.  No row is added.
    """
    closed = dim.where(~_is_current())
    incoming = snapshot.select(F.col(spec.natural_key), F.col("hash_diff").alias("_sw_new_hash"))
    current = dim.where(_is_current()).join(incoming, spec.natural_key, "left")
    changed = (
        F.col("_sw_new_hash").isNotNull()
        & F.col("hash_diff").isNotNull()
        & (F.col("hash_diff") != F.col("_sw_new_hash"))
    )
    current = current.withColumn("end_date", F.when(changed, instant(as_of)).otherwise(F.col("end_date")))
    current = current.withColumn("is_current", F.when(changed, F.lit(False)).otherwise(F.col("is_current")))
    return closed.select(*spec.columns).unionByName(current.select(*spec.columns))


def opening_rows(dim: DataFrame, snapshot: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """Snapshot rows that have no current row once changed rows are closed, without keys.

    ``_sw_closes`` is the surrogate key of the version that each one replaces, NULL for a new natural key.
    """
    current = dim.where(_is_current()).select(
        F.col(spec.natural_key),
        F.col("hash_diff").alias("_sw_cur_hash"),
        F.lit(True).alias("_sw_has_cur"),
        F.col(spec.key_col).alias("_sw_closes"),
    )
    joined = snapshot.join(current, spec.natural_key, "left")
    stays = F.col("_sw_has_cur") & (
        F.col("_sw_cur_hash").isNull() | (F.col("_sw_cur_hash") == F.col("hash_diff"))
    )
    return joined.where(~F.coalesce(stays, F.lit(False))).select(
        F.col(spec.natural_key),
        *[F.col(a) for a in spec.attrs],
        instant(as_of).alias("start_date"),
        open_end().alias("end_date"),
        F.lit(True).alias("is_current"),
        F.col("hash_diff"),
        F.col("_sw_closes"),
    )


def keyed_changes(dim: DataFrame, snapshot: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """The opening rows of a load with their keys and ``_sw_closes``: all that the load changes, computed once."""
    rows = opening_rows(dim, snapshot, spec, as_of)
    return assign_keys(rows, [F.col(spec.natural_key).asc_nulls_first()], spec.key_col, max_key(dim, spec.key_col))


def apply_changes(dim: DataFrame, changes: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """``dim`` after the load that :func:`keyed_changes` describes."""
    closing = changes.where(F.col("_sw_closes").isNotNull()).select(F.col("_sw_closes").alias(spec.key_col), F.lit(True).alias("_sw_ends"))
    ends = F.col("_sw_ends").isNotNull()
    kept = dim.join(closing, spec.key_col, "left").withColumns(
        {
            "end_date": F.when(ends, instant(as_of)).otherwise(F.col("end_date")),
            "is_current": F.when(ends, F.lit(False)).otherwise(F.col("is_current")),
        }
    )
    return kept.select(*spec.columns).unionByName(changes.select(*spec.columns))


def new_versions(dim: DataFrame, snapshot: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """The versions a load inserts, keyed from one above the largest key of ``dim`` in natural-key order."""
    return keyed_changes(dim, snapshot, spec, as_of).drop("_sw_closes")


def scd2_merge(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: Scd2Spec,
    as_of,
    validate: bool = True,
) -> DataFrame:
    """One SCD2 load: ``dim`` with changed rows closed plus the new versions.

    ``snapshot`` holds the natural key, the tracked attributes and
    ``hash_diff``.  With ``validate`` a NULL or repeated natural key raises
    ValueError instead of creating several current rows.
    """
    if validate:
        check_unique_keys(snapshot, spec.natural_key)
    return apply_changes(dim, keyed_changes(dim, snapshot, spec, as_of), spec, as_of)


def _marked_loads(snapshots: DataFrame, spec: Scd2Spec, load_col: str) -> DataFrame:
    """Each snapshot row flagged as opening a version or not, by comparison with the key's previous load."""
    w = Window.partitionBy(spec.natural_key).orderBy(load_col)
    previous = F.lag("hash_diff").over(w)
    first = F.row_number().over(w) == 1
    return (
        snapshots.withColumn("_sw_first", first)
        .withColumn("_sw_opens", F.col("_sw_first") | ~previous.eqNullSafe(F.col("hash_diff")))
    )


def scd2_history(snapshots: DataFrame, spec: Scd2Spec, load_col: str) -> DataFrame:
    """The dimension after loading every snapshot in ``load_col`` order into an empty dimension.

    ``snapshots`` holds one row per (load, natural key); ``load_col`` is the
    load instant, used as ``as_of``.  Because a key present in a load always
    leaves it with a current row of the snapshot's digest, a load opens a
    version exactly where the digest differs from the key's previous
    appearance; absent loads keep the row current.  The replay is therefore
    one window pass partitioned by natural key (a group holds one row per
    load, never more), and keys follow (load, natural key) order, the order
    in which successive loads would have numbered them.
    """
    versions = _marked_loads(snapshots, spec, load_col).where("_sw_opens")
    w = Window.partitionBy(spec.natural_key).orderBy(load_col)
    following = F.lead(load_col).over(w)
    rows = versions.withColumn("_sw_next", following).select(
        F.col(spec.natural_key),
        *[F.col(a) for a in spec.attrs],
        F.col(load_col).alias("start_date"),
        F.coalesce(F.col("_sw_next"), open_end()).alias("end_date"),
        F.col("_sw_next").isNull().alias("is_current"),
        F.col("hash_diff"),
    )
    return assign_keys(rows, [F.col("start_date"), F.col(spec.natural_key).asc_nulls_first()], spec.key_col)


def scd2_load_summary(
    snapshots: DataFrame,
    spec: Scd2Spec,
    load_col: str,
    loads: DataFrame,
) -> DataFrame:
    """Per-load change counts of the replay that :func:`scd2_history` performs.

    ``loads`` lists every load instant in ``load_col`` (a load may have an
    empty snapshot).  Columns: snapshot_keys, new_keys (never loaded
    before), changed_keys (current row closed), unchanged_keys and
    absent_keys (current before the load, missing from its snapshot).
    """
    marked = _marked_loads(snapshots, spec, load_col)
    per_load = marked.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("snapshot_keys"),
        F.count(F.when(F.col("_sw_first"), 1)).alias("new_keys"),
        F.count(F.when(~F.col("_sw_first") & F.col("_sw_opens"), 1)).alias("changed_keys"),
        F.count(F.when(~F.col("_sw_opens"), 1)).alias("unchanged_keys"),
    )
    counts = loads.select(load_col).distinct().join(per_load, load_col, "left").fillna(
        0, ["snapshot_keys", "new_keys", "changed_keys", "unchanged_keys"]
    )
    # One row per load: the running total of keys seen so far needs a global order over the loads only.
    seen_before = F.coalesce(
        F.sum("new_keys").over(Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return counts.select(
        F.col(load_col),
        *[F.col(c).cast("long") for c in ("snapshot_keys", "new_keys", "changed_keys", "unchanged_keys")],
        (seen_before - F.col("changed_keys") - F.col("unchanged_keys")).cast("long").alias("absent_keys"),
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows of a dimension that are current."""
    return dim.where(_is_current())


def valid_at(dim: DataFrame, at) -> DataFrame:
    """Versions valid at instant ``at``: ``start_date <= at < end_date``."""
    t = instant(at)
    return dim.where((F.col("start_date") <= t) & (t < F.col("end_date")))


def empty_dimension(spark, schema: T.StructType) -> DataFrame:
    """A dimension with no rows, to load a first snapshot into."""
    return empty_table(spark, schema)
