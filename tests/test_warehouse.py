from helpers import bag

from starweave.operators import calendar
from starweave.plans import jobs
from starweave.plans.warehouse import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALES_FLAGS,
    DIM_STATE,
    FACT_SALES,
    LOAD_LOG,
    Warehouse,
)
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore

TABLES = (DIM_DATE, DIM_PRODUCT, DIM_STATE, DIM_SALES_FLAGS, FACT_SALES)


def snapshot_of(warehouse):
    return {name: bag(warehouse.table(name)) for name in TABLES}


def test_full_load_stores_the_five_tables_and_reruns_identically(spark, sf_small, scratch):
    sources = Sources.from_folder(spark, sf_small)
    warehouse = Warehouse(TableStore(spark, scratch))
    warehouse.load(sources)
    first = snapshot_of(warehouse)
    assert first[DIM_DATE] == bag(calendar(spark))
    assert first[DIM_PRODUCT] == bag(jobs.dim_product_scd2(spark, sf_small))
    assert first[DIM_STATE] == bag(jobs.dim_state_scd2(spark, sf_small))
    assert first[FACT_SALES] == bag(jobs.fact_sales_calendar_checked(spark, sf_small))
    warehouse.load(sources)
    assert snapshot_of(warehouse) == first


def test_partial_loads_leave_other_tables(spark, sf_small, scratch):
    sources = Sources.from_folder(spark, sf_small)
    warehouse = Warehouse(TableStore(spark, scratch))
    warehouse.load(sources, only={"dimensions"})
    assert not warehouse.store.exists(DIM_DATE) and not warehouse.store.exists(FACT_SALES)
    warehouse.load(sources, only={"calendar"})
    assert warehouse.store.version(DIM_PRODUCT) == 1 and warehouse.store.version(DIM_DATE) == 1
    warehouse.load(sources, only={"facts"})
    assert warehouse.store.version(DIM_PRODUCT) == 1 and warehouse.store.version(FACT_SALES) == 1


def test_quarterly_loads_resume_after_a_stop(spark, sf_small, scratch):
    sources = Sources.from_folder(spark, sf_small)
    warehouse = Warehouse(TableStore(spark, scratch))
    assert warehouse.quarterly_loads(sources, stop_after=5) is False
    assert len(warehouse.loaded_extracts()) == 5
    assert warehouse.quarterly_loads(sources) is True
    assert len(warehouse.loaded_extracts()) == 13
    assert warehouse.store.version(LOAD_LOG) == 13
    assert bag(warehouse.table(DIM_PRODUCT)) == bag(jobs.dim_product_history(spark, sf_small))
    assert bag(warehouse.table(DIM_STATE)) == bag(jobs.dim_state_history(spark, sf_small))


def test_incremental_merges_equal_history(spark, sf_small):
    assert bag(jobs.dim_product_incremental_merge(spark, sf_small)) == bag(jobs.dim_product_history(spark, sf_small))
    assert bag(jobs.dim_state_incremental_merge(spark, sf_small)) == bag(jobs.dim_state_history(spark, sf_small))
    assert jobs.check_rerun_no_change(spark, sf_small).count() == 0


def test_failed_fact_rebuild_keeps_the_previous_fact(spark, sf_small, scratch):
    import dataclasses

    import pytest
    from pyspark.sql import functions as F

    sources = Sources.from_folder(spark, sf_small)
    warehouse = Warehouse(TableStore(spark, scratch))
    warehouse.load(sources)
    before = bag(warehouse.table(FACT_SALES))
    # A line that fails while the new fact is being written.
    broken_lines = sources.order_lines.withColumn(
        "quantity", F.when(F.col("quantity") > 40, F.raise_error(F.lit("bad line"))).otherwise(F.col("quantity"))
    )
    with pytest.raises(Exception):
        warehouse.load(dataclasses.replace(sources, order_lines=broken_lines), only={"facts"})
    assert warehouse.store.version(FACT_SALES) == 1
    assert bag(warehouse.table(FACT_SALES)) == before


def test_a_load_that_changes_nothing_writes_nothing(spark, sf_small, scratch):
    sources = Sources.from_folder(spark, sf_small)
    warehouse = Warehouse(TableStore(spark, scratch))
    warehouse.load(sources, only={"dimensions"})
    versions = {n: warehouse.store.version(n) for n in (DIM_PRODUCT, DIM_STATE)}
    warehouse.load(sources, only={"dimensions"})
    assert {n: warehouse.store.version(n) for n in (DIM_PRODUCT, DIM_STATE)} == versions
