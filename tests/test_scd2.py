import datetime as dt
from decimal import Decimal

import pytest
from helpers import bag, ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions import field_digest
from starweave.operators import Scd2Spec, expire_changed, new_versions, scd2_history, scd2_merge
from starweave.operators.checks import broken_versions, repeated_current_keys, repeated_surrogate_keys
from starweave.operators.scd2 import scd2_load_summary

SPEC = Scd2Spec("item_key", "item_id", ("name", "price"))
SNAP = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)
DIM = SPEC.schema(SNAP)


def snapshot(spark, rows):
    rows = [(i, n, None if p is None else Decimal(p)) for i, n, p in rows]
    df = spark.createDataFrame(rows, SNAP)
    return df.withColumn("hash_diff", field_digest([F.col("name"), F.col("price").cast("string")]))


def empty(spark):
    return spark.createDataFrame([], DIM)


def test_first_load_numbers_keys_in_natural_key_order(spark):
    dim = scd2_merge(empty(spark), snapshot(spark, [(30, "c", 3), (10, "a", 1), (20, "b", 2)]), SPEC, "2024-01-01")
    rows = sorted((r.item_key, r.item_id, r.is_current, r.start_date, r.end_date) for r in dim.collect())
    assert rows == [
        (1, 10, True, ts("2024-01-01"), ts("9999-12-31")),
        (2, 20, True, ts("2024-01-01"), ts("9999-12-31")),
        (3, 30, True, ts("2024-01-01"), ts("9999-12-31")),
    ]


def test_transitions(spark):
    first = scd2_merge(empty(spark), snapshot(spark, [(1, "a", 10), (2, "b", 20), (3, "c", 30)]), SPEC, "2024-01-01")
    # 1 unchanged, 2 changed, 3 absent (stays current), 4 new.
    second = scd2_merge(first, snapshot(spark, [(1, "a", 10), (2, "b", 21), (4, "d", 40)]), SPEC, "2024-02-01")
    rows = {(r.item_id, r.item_key): r for r in second.collect()}
    assert len(rows) == 5
    assert rows[(1, 1)].is_current and rows[(3, 3)].is_current
    assert rows[(2, 2)].is_current is False and rows[(2, 2)].end_date == ts("2024-02-01")
    new = {k: r for k, r in rows.items() if r.start_date == ts("2024-02-01")}
    assert sorted(new) == [(2, 4), (4, 5)]
    assert broken_versions(second, "item_key", "item_id").count() == 0


def test_rerun_changes_nothing(spark):
    rows = [(1, "a", 10), (2, "b", 20)]
    first = scd2_merge(empty(spark), snapshot(spark, rows), SPEC, "2024-01-01")
    again = scd2_merge(first, snapshot(spark, rows), SPEC, "2024-03-01")
    assert bag(first) == bag(again)


def test_price_going_back_makes_three_versions(spark):
    dim = empty(spark)
    for when, price in [("2024-01-01", 10), ("2024-02-01", 12), ("2024-03-01", 10)]:
        dim = scd2_merge(dim, snapshot(spark, [(1, "a", price)]), SPEC, when)
    rows = sorted(dim.collect(), key=lambda r: r.start_date)
    assert [r.price for r in rows] == [10, 12, 10]
    assert [r.end_date for r in rows] == [ts("2024-02-01"), ts("2024-03-01"), ts("9999-12-31")]
    assert [r.item_key for r in rows] == [1, 2, 3]


def test_case_only_change_makes_a_version(spark):
    first = scd2_merge(empty(spark), snapshot(spark, [(1, "Widget", 1)]), SPEC, "2024-01-01")
    second = scd2_merge(first, snapshot(spark, [(1, "widget", 1)]), SPEC, "2024-02-01")
    assert second.count() == 2


def test_null_stored_hash_never_differs(spark):
    stored = spark.createDataFrame(
        [(1, 1, "a", Decimal(10), ts("2024-01-01"), ts("9999-12-31"), True, None)], DIM
    )
    merged = scd2_merge(stored, snapshot(spark, [(1, "z", 99)]), SPEC, "2024-02-01")
    assert bag(merged) == bag(stored)
    assert expire_changed(stored, snapshot(spark, [(1, "z", 99)]), SPEC, "2024-02-01").count() == 1
    assert new_versions(stored, snapshot(spark, [(1, "z", 99)]), SPEC, "2024-02-01").count() == 0


def test_repeated_or_null_natural_key_is_rejected(spark):
    with pytest.raises(ValueError):
        scd2_merge(empty(spark), snapshot(spark, [(1, "a", 1), (1, "b", 2)]), SPEC, "2024-01-01")
    with pytest.raises(ValueError):
        scd2_merge(empty(spark), snapshot(spark, [(None, "a", 1)]), SPEC, "2024-01-01")


def test_history_equals_load_by_load(spark):
    loads = {
        "2024-01-01": [(1, "a", 10), (2, "b", 20), (3, "c", 30)],
        "2024-02-01": [(1, "a", 11), (2, "b", 20), (5, "e", 50)],
        "2024-03-01": [(1, "a", 10), (3, "c", 30), (5, "e", 50)],
        "2024-04-01": [],
        "2024-05-01": [(2, "B", 20), (4, "d", None), (1, "a", 10)],
    }
    dim = empty(spark)
    parts = []
    for when, rows in loads.items():
        dim = scd2_merge(dim, snapshot(spark, rows), SPEC, when, validate=False)
        dim = spark.createDataFrame(dim.collect(), DIM)
        parts.append(snapshot(spark, rows).withColumn("load_at", F.lit(when).cast("timestamp_ntz")))
    snapshots = parts[0]
    for p in parts[1:]:
        snapshots = snapshots.unionByName(p)
    history = scd2_history(snapshots, SPEC, "load_at")
    assert bag(history.select(*DIM.fieldNames())) == bag(dim)
    assert repeated_current_keys(history, "item_id").count() == 0
    assert repeated_surrogate_keys(history, "item_key").count() == 0

    loads_df = spark.createDataFrame([(dt.datetime.fromisoformat(w),) for w in loads], "load_at timestamp_ntz")
    summary = {r.load_at.strftime("%Y-%m-%d"): r for r in scd2_load_summary(snapshots, SPEC, "load_at", loads_df).collect()}
    assert (summary["2024-02-01"].new_keys, summary["2024-02-01"].changed_keys, summary["2024-02-01"].absent_keys) == (1, 1, 1)
    assert summary["2024-04-01"].snapshot_keys == 0 and summary["2024-04-01"].absent_keys == 4
    assert (summary["2024-05-01"].changed_keys, summary["2024-05-01"].new_keys, summary["2024-05-01"].unchanged_keys) == (1, 1, 1)
