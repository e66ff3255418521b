"""Loading a snapshot that arrives after newer ones into a type-2 dimension.

The dimension ends as if all snapshots had been loaded in time.  For a key whose
value at that time was another one than the dimension holds, the late value is
spliced in.  It lasts until the next snapshot that holds the key.  That one
either returns to the value before (the old version is split in two), or already
opened a version of its own, which starts earlier when it has the late value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.keys import assign_keys, max_key
from starweave.operators.scd2 import Scd2Spec, instant, open_end
from starweave.sources.store import shared_folder


def _spliced(dim: DataFrame, snapshot: DataFrame, later: DataFrame, spec: Scd2Spec, at, load_col: str) -> DataFrame:
    """What ``snapshot`` changes, one row per key: its values, the version it cuts and the next snapshot's row."""
    natural_key, values = spec.natural_key, [*spec.attrs, "hash_diff"]
    holds = (F.col("start_date") <= instant(at)) & (F.col("end_date") > instant(at))
    held = dim.where(holds).select(natural_key, F.struct(spec.key_col, "end_date", "is_current", "hash_diff").alias("_sw_held"))
    found = snapshot.select(natural_key, F.struct(*values).alias("_sw_new")).join(held, natural_key, "left")
    # As in a load on time, a NULL stored digest never counts as changed.
    changed = F.col("_sw_held").isNull() | (F.col("_sw_held.hash_diff") != F.col("_sw_new.hash_diff"))
    found = found.where(changed).checkpoint()
    after = later.join(found.select(natural_key), natural_key, "left_semi").groupBy(natural_key)
    after = after.agg(F.min_by(F.struct(F.col(load_col).alias("start_date"), *values), load_col).alias("_sw_next"))
    same = F.coalesce(F.col("_sw_next.hash_diff") == F.col("_sw_new.hash_diff"), F.lit(False))
    return found.join(after, natural_key, "left").withColumn("_sw_joined", same)


def scd2_late_merge(dim: DataFrame, snapshot: DataFrame, later: DataFrame, spec: Scd2Spec, at, load_col: str) -> DataFrame:
    """``dim`` after loading the ``snapshot`` taken at ``at``, though newer ones are loaded already.

    ``later`` holds the validated rows of all newer snapshots, with their time in
    ``load_col``; only keys that the late snapshot changes are looked up there.
    Every surrogate key stays: with its product and start, or with the version
    that now starts at ``at``.  New versions are numbered above the largest key
    by natural key and start.  Loading the same snapshot again changes nothing.
    """
    shared_folder(dim.sparkSession)
    natural_key, values = spec.natural_key, [*spec.attrs, "hash_diff"]
    changes = _spliced(dim, snapshot, later, spec, at, load_col).checkpoint()

    late = changes.where("not _sw_joined").select(
        natural_key,
        *[F.col(f"_sw_new.{c}").alias(c) for c in values],
        instant(at).alias("start_date"),
        F.coalesce("_sw_next.start_date", open_end()).alias("end_date"),
        F.col("_sw_next").isNull().alias("is_current"),
    )
    back = changes.where("_sw_next.hash_diff = _sw_held.hash_diff").select(
        natural_key,
        *[F.col(f"_sw_next.{c}").alias(c) for c in values],
        F.col("_sw_next.start_date").alias("start_date"),
        F.col("_sw_held.end_date").alias("end_date"),
        F.col("_sw_held.is_current").alias("is_current"),
    )
    order = [F.col(natural_key).asc_nulls_first(), F.col("start_date")]
    opened = assign_keys(late.unionByName(back), order, spec.key_col, max_key(dim, spec.key_col))

    cut = F.coalesce(F.col(spec.key_col) == F.col(f"_sw_held.{spec.key_col}"), F.lit(False))
    earlier = F.coalesce(F.col("_sw_joined") & (F.col("start_date") == F.col("_sw_next.start_date")), F.lit(False))
    kept = dim.join(changes, natural_key, "left").select(
        spec.key_col,
        natural_key,
        *[F.when(earlier, F.col(f"_sw_new.{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(earlier, instant(at)).otherwise(F.col("start_date")).alias("start_date"),
        F.when(cut, instant(at)).otherwise(F.col("end_date")).alias("end_date"),
        (F.col("is_current") & ~cut).alias("is_current"),
    )
    return kept.select(*spec.columns).unionByName(opened.select(*spec.columns))
