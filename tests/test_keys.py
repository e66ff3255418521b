from helpers import bag
from pyspark.sql import functions as F

from starweave.operators import assign_keys, lookup_key


def test_keys_follow_the_order_across_partitions(spark):
    rows = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("nk"), F.lit("x").alias("v"))
    keyed = assign_keys(rows.repartition(11), [F.col("nk")], "k", after=100)
    got = sorted((r.nk, r.k) for r in keyed.collect())
    assert got == [(nk, 101 + nk) for nk in range(5000)]


def test_keys_of_an_empty_input(spark):
    rows = spark.createDataFrame([], "nk long")
    assert assign_keys(rows, [F.col("nk")], "k").count() == 0


def test_nulls_come_first(spark):
    rows = spark.createDataFrame([(3,), (None,), (1,)], "nk long")
    got = sorted((r.k, r.nk) for r in assign_keys(rows, [F.col("nk").asc_nulls_first()], "k").collect())
    assert got == [(1, None), (2, 1), (3, 3)]


def test_lookup_drops_misses_and_keeps_repeats(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (9, "d")], "pid long, tag string")
    dim = spark.createDataFrame([(1, 100), (2, 200)], "nk long, key long")
    got = bag(lookup_key(facts, dim, ["pid"], ["nk"], "key"))
    assert got == bag(spark.createDataFrame([(1, "a", 100), (1, "a", 100), (2, "b", 200)], "pid long, tag string, key long"))


def test_shuffled_lookup_with_hot_keys_equals_broadcast(spark):
    facts = spark.range(0, 3000).select((F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50)).alias("pid"), "id")
    dim = spark.range(0, 40).select(F.col("id").alias("nk"), (F.col("id") * 10).alias("key"))
    small = lookup_key(facts, dim, ["pid"], ["nk"], "key")
    split = lookup_key(facts, dim, ["pid"], ["nk"], "key", max_broadcast_rows=5, hot_key_rows=500)
    plain = lookup_key(facts, dim, ["pid"], ["nk"], "key", max_broadcast_rows=5, hot_key_rows=10**9)
    assert bag(small) == bag(split) == bag(plain)
    assert small.count() == sum(1 for i in range(3000) if (7 if i % 3 == 0 else i % 50) < 40)


def test_null_safe_lookup(spark):
    facts = spark.createDataFrame([(None, 1), ("a", 2)], "code string, n int")
    dim = spark.createDataFrame([(None, 10), ("a", 20)], "code string, key long")
    assert bag(lookup_key(facts, dim, ["code"], ["code"], "key", null_safe=True).select("n", "key")) == bag(
        spark.createDataFrame([(1, 10), (2, 20)], "n int, key long")
    )
    assert lookup_key(facts, dim, ["code"], ["code"], "key").count() == 1


def test_null_safe_composite_hot_keys_equal_broadcast(spark):
    facts = spark.range(0, 4000).select(
        F.when(F.col("id") % 5 < 3, F.lit(None)).otherwise((F.col("id") % 7).cast("string")).alias("code"),
        (F.col("id") % 2 == 0).alias("flag"),
        "id",
    )
    dim = spark.createDataFrame(
        [(None, True, 1), (None, False, 2)] + [(str(i), b, 10 + 2 * i + int(b)) for i in range(6) for b in (True, False)],
        "code string, flag boolean, key long",
    )
    args = (["code", "flag"], ["code", "flag"], "key")
    small = lookup_key(facts, dim, *args, null_safe=True)
    split = lookup_key(facts, dim, *args, null_safe=True, max_broadcast_rows=5, hot_key_rows=300)
    plain = lookup_key(facts, dim, *args, null_safe=True, max_broadcast_rows=5, hot_key_rows=10**9)
    assert bag(small) == bag(split) == bag(plain)
    assert small.where(F.col("code").isNull()).count() == 2400
