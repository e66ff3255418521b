"""Loads of empty sources, rejects, failures half way, and reports with expected values."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starweave.operators import lookup_key
from starweave.plans import products, states
from starweave.plans.facts import sales_by_month
from starweave.plans.warehouse import DIM_DATE, DIM_PRODUCT, DIM_SALES_FLAGS, DIM_STATE, FACT_SALES, Warehouse
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore

DAY = dt.datetime(2020, 1, 1)


@pytest.mark.parametrize("name", ["product_extract", "state_extract", "region_extract", "order_lines"])
def test_an_empty_source_loads_empty_tables(spark, sf_small, scratch, name):
    sources = Sources.from_folder(spark, sf_small)
    sources = dataclasses.replace(sources, **{name: getattr(sources, name).limit(0)})
    warehouse = Warehouse(TableStore(spark, scratch))
    warehouse.load(sources)
    assert warehouse.table(FACT_SALES).count() == 0
    assert warehouse.table(DIM_PRODUCT).count() == 0 or name != "product_extract"
    assert (warehouse.table(DIM_SALES_FLAGS).count() == 0) == (name == "order_lines")


def test_a_failed_product_load_leaves_later_tables_alone(spark, sf_small, scratch):
    sources = Sources.from_folder(spark, sf_small)
    broken = sources.product_extract.withColumn("retail_price", F.raise_error(F.lit("bad row")).cast("decimal(18,2)"))
    warehouse = Warehouse(TableStore(spark, scratch))
    with pytest.raises(Exception, match="bad row"):
        warehouse.load(dataclasses.replace(sources, product_extract=broken))
    assert warehouse.store.exists(DIM_DATE)
    assert not any(warehouse.store.exists(t) for t in (DIM_PRODUCT, DIM_STATE, DIM_SALES_FLAGS, FACT_SALES))


def product(at, key, price="1.00", name="kite"):
    return (at, key, "SKU", name, "Toys", "Air", "Kit", 1, "Adults", Decimal(price))


PRODUCT_COLUMNS = (
    "extracted_at timestamp_ntz, product_id long, product_sku string, product_name string, product_category string, "
    "item_group string, kit_type string, channels int, demographic string, retail_price decimal(18,2)"
)


def test_rejects_and_version_changes(spark):
    later = DAY + dt.timedelta(days=90)
    rows = [product(DAY, 1), product(DAY, 1), product(DAY, 2), product(DAY, 2, "2.00"), product(DAY, None), product(DAY, 3, name=None)]
    rows += [product(later, 1, "5.00", "KITE"), product(later, 3, name="")]
    extract = spark.createDataFrame(rows, PRODUCT_COLUMNS)
    rejects = products.product_rejects(extract).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejects} == {"null_key": 1, "conflict": 2}
    found = products.version_changes(products.product_history(extract)).orderBy("product_id_nk", "version_number").collect()
    changed = {(r["product_id_nk"], r["version_number"]): [c for c in r.asDict() if c.endswith("_changed") and r[c]] for r in found}
    assert changed == {(1, 1): [], (1, 2): ["name_changed", "price_changed"], (3, 1): []}
    assert found[0]["sku_changed"] is None and found[1]["sku_changed"] is False


def test_states_without_a_region_and_with_a_renamed_one(spark):
    later = DAY + dt.timedelta(days=90)
    state_rows = [(at, i, f"S{i}", f"State {i}", None, region) for at in (DAY, later) for i, region in ((1, 1), (2, 99))]
    extract = spark.createDataFrame(
        state_rows, "extracted_at timestamp_ntz, state_id int, state_code string, state_name string, time_zone string, region_id int"
    )
    regions = spark.createDataFrame([(DAY, 1, "North"), (later, 1, "Far North")], "extracted_at timestamp_ntz, region_id int, region_name string")
    found = states.state_history(extract, regions).orderBy("start_date").collect()
    assert [(r["state_id_nk"], r["region_name"], r["is_current"]) for r in found] == [(1, "North", False), (1, "Far North", True)]


def test_monthly_sales(spark):
    rows = [(20200105, 1, "2.00", "1.50"), (20200131, 2, "3.00", None), (20200201, 1, "4.00", "4.00"), (20200105, 3, None, None)]
    rows = [(d, p, g and Decimal(g), n and Decimal(n)) for d, p, g, n in rows]
    fact = spark.createDataFrame(rows, "order_date_key int, product_key long, gross_amount decimal(28,2), net_amount decimal(28,2)")
    dim = spark.createDataFrame([(1, "Toys"), (2, "Toys"), (3, None)], "product_key long, product_category string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_by_month(fact, dim).collect()}
    assert found == {
        (2020, 1, "Toys"): (Decimal("5.00"), Decimal("1.50")),
        (2020, 2, "Toys"): (Decimal("4.00"), Decimal("4.00")),
        (2020, 1, None): (None, None),
    }


def test_null_keys_of_a_left_lookup_are_spread(spark):
    facts = spark.range(0, 4000, numPartitions=4).select(F.when(F.col("id") % 2 == 0, F.col("id") % 9).alias("pid"), "id")
    dim = spark.range(0, 8).select(F.col("id").alias("nk"), (F.col("id") * 10).alias("key"))
    args = (["pid"], ["nk"], "key")
    split = lookup_key(facts, dim, *args, how="left", max_broadcast_rows=2, hot_key_rows=300)
    plain = lookup_key(facts, dim, *args, how="left")
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))
