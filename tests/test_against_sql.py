"""Each job against the DuckDB statement of its result, on the smallest tables and on odd data."""

import collections
import os

import duckdb
import pytest

from starweave.plans import duckdb_sql as sql
from starweave.plans import jobs
from starweave.plans.incremental import appended_fact, run_incremental_loads
from starweave.plans.load_metrics import load_metrics
from starweave.plans.releases import release_sizes
from starweave.plans.warehouse import Warehouse
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore

CASES = {
    "dim_calendar": sql.CALENDAR_SQL,
    "state_region_snapshot": sql.STATE_SNAPSHOT_SQL,
    "state_row_hash": sql.STATE_ROW_HASH_SQL,
    "dim_state_scd2": sql.STATE_FIRST_LOAD_SQL,
    "dim_state_history": sql.STATE_HISTORY_SQL,
    "scd2_expire_state": sql.STATE_EXPIRE_SQL,
    "scd2_new_versions_state": sql.STATE_NEW_VERSIONS_SQL,
    "scd2_load_summary_product": sql.PRODUCT_LOAD_SUMMARY_SQL,
    "scd2_load_summary_state": sql.STATE_LOAD_SUMMARY_SQL,
    "check_one_current_per_key": sql.ONE_CURRENT_PER_KEY_SQL,
    "check_version_contiguity": sql.VERSION_CONTIGUITY_SQL,
    "check_surrogate_key_unique": sql.SURROGATE_KEY_UNIQUE_SQL,
    "check_rerun_no_change": sql.RERUN_NO_CHANGE_SQL,
    "fact_amounts": sql.FACT_AMOUNTS_SQL,
    "fact_date_keys": sql.FACT_DATE_KEYS_SQL,
    "fact_sales_calendar_checked": sql.FACT_CALENDAR_CHECKED_SQL,
    "fact_sales_unchecked": sql.FACT_UNCHECKED_SQL,
    "fact_sales_point_in_time": sql.FACT_POINT_IN_TIME_SQL,
    "fact_sales_by_month": sql.SALES_BY_MONTH_SQL,
    "sales_cube": sql.SALES_CUBE_SQL,
    "products_bought_together": sql.BOUGHT_TOGETHER_SQL,
    "warehouse_reconcile": sql.RECONCILED_FACTS_SQL,
    "sales_by_price_version": sql.PRICE_PERIODS_SQL,
    "daily_sales_outliers": sql.SALES_OUTLIERS_SQL,
    "fact_lookup_misses": sql.LOOKUP_MISSES_SQL,
    "fact_ship_date_profile": sql.SHIP_DATE_PROFILE_SQL,
    "check_fact_totals": sql.FACT_TOTALS_SQL,
    "order_lines_duplicate_rows": sql.DUPLICATE_LINES_SQL,
    "deleted_product_members": sql.DELETED_PRODUCT_MEMBERS_SQL,
    "sales_flag_combinations": sql.FLAG_COMBINATIONS_SQL,
    "flags_row_hash": sql.FLAGS_ROW_HASH_SQL,
    "dim_flags_junk": sql.FLAGS_JUNK_SQL,
    "dim_flags_incremental": sql.FLAGS_BY_MONTH_SQL,
    "flags_spelling_variants": sql.SPELLING_VARIANTS_SQL,
    "current_key_lookup_product": sql.LOOKUP_PRODUCT_SQL,
    "current_key_lookup_state": sql.LOOKUP_STATE_SQL,
    "current_key_lookup_flags": sql.LOOKUP_FLAGS_SQL,
    "product_snapshot": sql.PRODUCT_SNAPSHOT_SQL,
    "product_snapshot_rejects": sql.PRODUCT_REJECTS_SQL,
    "product_row_hash": sql.PRODUCT_ROW_HASH_SQL,
    "scd2_expire_product": sql.PRODUCT_EXPIRE_SQL,
    "scd2_new_versions_product": sql.PRODUCT_NEW_VERSIONS_SQL,
    "dim_product_scd2": sql.PRODUCT_FIRST_LOAD_SQL,
    "dim_product_history": sql.PRODUCT_HISTORY_SQL,
    "dim_product_late_extract": sql.PRODUCT_LATE_EXTRACT_SQL,
    "dim_product_current": sql.PRODUCT_CURRENT_SQL,
    "dim_product_as_of": sql.PRODUCT_AS_OF_SQL,
    "dim_state_current": sql.STATE_CURRENT_SQL,
    "check_fact_orphan_keys": sql.FACT_ORPHAN_KEYS_SQL,
    "warehouse_full_load": sql.FACT_CALENDAR_CHECKED_SQL,
    "warehouse_load_dimensions": sql.DIMENSION_SIZES_SQL,
    "check_dimension_counts": sql.DIMENSION_COUNTS_SQL,
    "check_calendar_range": sql.CALENDAR_RANGE_SQL,
    "check_first_dates": sql.FIRST_DATES_SQL,
    "check_first_weekends": sql.FIRST_WEEKENDS_SQL,
    "check_duplicate_keys": sql.DUPLICATE_DATE_KEYS_SQL,
}
TABLES = ("product_extract", "state_extract", "region_extract", "order_lines")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    result = duck(folder).sql(CASES[name])
    assert df.columns == result.columns
    assert collections.Counter(tuple(r) for r in df.collect()) == collections.Counter(result.fetchall())


def test_fact_preview_is_part_of_the_fact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    preview = collections.Counter(tuple(r) for r in jobs.check_fact_preview(spark, folder).collect())
    fact = collections.Counter(tuple(r) for r in duck(folder).sql(sql.FACT_CALENDAR_CHECKED_SQL).fetchall())
    assert sum(preview.values()) == 10 and not preview - fact


def test_incremental_loads_equal_their_sql(spark, folder):
    warehouse = Warehouse(TableStore.fresh(spark))
    run_incremental_loads(warehouse, Sources.from_folder(spark, folder), with_metrics=True)
    results = {
        sql.FACT_AFTER_INCREMENTAL_LOADS_SQL: appended_fact(warehouse),
        sql.RELEASE_SIZES_SQL: release_sizes(warehouse),
        sql.LOAD_METRICS_SQL: load_metrics(warehouse.store),
    }
    for statement, df in results.items():
        result = duck(folder).sql(statement)
        assert df.columns == result.columns
        assert collections.Counter(tuple(r) for r in df.collect()) == collections.Counter(result.fetchall())
