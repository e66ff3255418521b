import pytest
from helpers import bag
from pyspark.sql import functions as F

from starweave.sources.store import TableStore


def test_missing_table_reads_empty(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t", spark.range(1).schema).count() == 0
    assert store.version("t") is None


def test_versions_and_rewrite_from_itself(spark, scratch):
    store = TableStore(spark, scratch)
    schema = spark.range(1).schema
    store.write(spark.range(3), "t")
    grown = store.read("t", schema).union(spark.range(3, 5))
    store.write(grown, "t")
    assert store.version("t") == 2
    assert sorted(r.id for r in store.read("t", schema).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.id for r in store.read("t", schema, version=1).collect()) == [0, 1, 2]


def test_failed_write_leaves_previous_version_readable(spark, scratch):
    store = TableStore(spark, scratch)
    schema = spark.range(1).schema
    store.write(spark.range(3), "t")
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert store.version("t") == 1
    assert bag(store.read("t", schema)) == bag(spark.range(3))
