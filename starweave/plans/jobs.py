"""Named jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding ``product_extract``,
``state_extract``, ``region_extract`` and ``order_lines`` (one Parquet file
each) and returns a DataFrame.  Jobs that persist tables write them to a
new warehouse under the session's shared folder (``spark.checkpoint.dir``)
and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import checks
from starweave.operators.calendar import DEFAULT_END, DEFAULT_START, calendar
from starweave.operators.reconcile import differing_rows
from starweave.operators.scd2 import current_rows, expire_changed, new_versions
from starweave.plans import facts, flags, orders, products, reports, states
from starweave.plans.concurrent import run_together
from starweave.plans.incremental import appended_fact, run_incremental_loads
from starweave.plans.load_metrics import load_metrics as metrics_of_loads
from starweave.plans.releases import release_sizes
from starweave.plans.similar_products import similar_products
from starweave.plans.warehouse import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALES_FLAGS,
    DIM_STATE,
    FACT_SALES,
    FACT_SCHEMA,
    Warehouse,
)
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore, empty_table

AS_OF_DEFAULT = dt.datetime(2019, 7, 15)
QUARANTINE = "product_extract_rejects"
ORDER_MONTHS = "order_months"
SCRIPT_FACT = "fact_sales_unchecked"


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.from_folder(spark, source_dir)


# Calendar -----------------------------------------------------------------


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the default range 2018-01-01 to 2022-12-31."""
    return calendar(spark)


# Products -----------------------------------------------------------------


def product_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of the tracked attributes of every product extract row."""
    return products.product_row_hashes(_sources(spark, source_dir).product_extract)


def product_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean snapshot of the latest product extract."""
    return products.product_snapshot(_sources(spark, source_dir).product_extract)


def product_snapshot_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unloadable product extract rows, written to a quarantine table and read back."""
    store = TableStore.fresh(spark, "quarantine")
    rejects = products.product_rejects(_sources(spark, source_dir).product_extract)
    store.write(rejects, QUARANTINE)
    return store.read(QUARANTINE, rejects.schema)


def dim_product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after one load of the latest extract into an empty dimension."""
    extract = _sources(spark, source_dir).product_extract
    empty = empty_table(spark, products.PRODUCT_DIM_SCHEMA)
    return products.load_product_dim(empty, extract)


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after loading every quarterly extract in order."""
    return products.product_history(_sources(spark, source_dir).product_extract)


def _product_before_latest(extract: DataFrame) -> tuple[DataFrame, dt.datetime]:
    latest = products.latest_extract(extract)
    earlier = extract.where(F.col("extracted_at") < products.instant(latest))
    return products.product_history(earlier), latest


def scd2_expire_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """History before the latest extract with the versions it changes closed."""
    extract = _sources(spark, source_dir).product_extract
    dim, latest = _product_before_latest(extract)
    return expire_changed(dim, products.product_snapshot(extract, latest), products.PRODUCT_DIM, latest)


def scd2_new_versions_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions the latest extract inserts into the history of the earlier ones."""
    extract = _sources(spark, source_dir).product_extract
    dim, latest = _product_before_latest(extract)
    return new_versions(dim, products.product_snapshot(extract, latest), products.PRODUCT_DIM, latest)


def dim_product_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored history of the earlier extracts, merged with the latest one and replaced in place."""
    extract = _sources(spark, source_dir).product_extract
    dim, latest = _product_before_latest(extract)
    warehouse = Warehouse(TableStore.fresh(spark))
    warehouse.store.write(dim, DIM_PRODUCT)
    merged = products.load_product_dim(warehouse.table(DIM_PRODUCT), extract, latest)
    warehouse.store.write(merged, DIM_PRODUCT)
    return warehouse.table(DIM_PRODUCT)


def dim_product_late_extract(spark: SparkSession, source_dir: str, late: dt.datetime | None = None) -> DataFrame:
    """Stored history of all extracts but one (default: the middle one), after that one has arrived at last."""
    extract = _sources(spark, source_dir).product_extract
    if late is None:
        taken = sorted(r[0] for r in extract.select("extracted_at").distinct().collect())
        late = taken[len(taken) // 2] if taken else None
    warehouse = Warehouse(TableStore.fresh(spark))
    in_time = extract.where(F.col("extracted_at") != products.instant(late))
    warehouse.store.write(products.product_history(in_time), DIM_PRODUCT)
    warehouse.store.write(products.load_late_extract(warehouse.table(DIM_PRODUCT), extract, late), DIM_PRODUCT)
    return warehouse.table(DIM_PRODUCT)


def dim_product_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every product ever loaded."""
    return products.current_products(dim_product_history(spark, source_dir))


def dim_product_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Product versions valid at ``at`` (default 2019-07-15 00:00:00)."""
    return products.products_valid_at(dim_product_history(spark, source_dir), at)


def deleted_product_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawn products that the history still shows as current."""
    extract = _sources(spark, source_dir).product_extract
    return products.withdrawn_but_current(products.product_history(extract), extract)


def scd2_load_summary_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-extract change counts of the product history."""
    return products.product_load_summary(_sources(spark, source_dir).product_extract)


def check_version_contiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose validity does not meet the next version."""
    history = dim_product_history(spark, source_dir)
    return checks.broken_versions(history, "product_key", "product_id_nk")


def check_rerun_no_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed by loading the latest extract again, a day later, onto the finished history."""
    extract = _sources(spark, source_dir).product_extract
    latest = products.latest_extract(extract)
    store = TableStore.fresh(spark, "rerun")
    store.write(products.product_history(extract), DIM_PRODUCT)
    before = store.read(DIM_PRODUCT, products.PRODUCT_DIM_SCHEMA)
    after = products.load_product_dim(before, extract, latest, latest + dt.timedelta(days=1))
    return checks.changed_rows(before, after)


# States -------------------------------------------------------------------


def state_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of the tracked state attributes of every extract."""
    s = _sources(spark, source_dir)
    return states.state_row_hashes(s.state_extract, s.region_extract)


def state_region_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened snapshot of the latest state and region extracts."""
    s = _sources(spark, source_dir)
    return states.state_snapshot(s.state_extract, s.region_extract)


def dim_state_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """State dimension after one load of the latest extracts into an empty dimension."""
    s = _sources(spark, source_dir)
    empty = empty_table(spark, states.STATE_DIM_SCHEMA)
    as_of = products.latest_extract(s.product_extract)
    return states.load_state_dim(empty, s.state_extract, s.region_extract, as_of=as_of)


def dim_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """State dimension after loading every extract in order."""
    s = _sources(spark, source_dir)
    return states.state_history(s.state_extract, s.region_extract)


def _state_before_latest(s: Sources) -> tuple[DataFrame, dt.datetime]:
    latest = states.latest_state_extract(s.state_extract)
    before = states.instant(latest)
    dim = states.state_history(
        s.state_extract.where(F.col("extracted_at") < before), s.region_extract.where(F.col("extracted_at") < before)
    )
    return dim, latest


def scd2_expire_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """State history before the latest extract with the versions it changes closed."""
    s = _sources(spark, source_dir)
    dim, latest = _state_before_latest(s)
    snapshot = states.state_snapshot(s.state_extract, s.region_extract, latest)
    return expire_changed(dim, snapshot, states.STATE_DIM, latest)


def scd2_new_versions_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """State versions the latest extract inserts."""
    s = _sources(spark, source_dir)
    dim, latest = _state_before_latest(s)
    snapshot = states.state_snapshot(s.state_extract, s.region_extract, latest)
    return new_versions(dim, snapshot, states.STATE_DIM, latest)


def dim_state_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored state history of the earlier extracts, merged with the latest one and replaced in place."""
    s = _sources(spark, source_dir)
    dim, latest = _state_before_latest(s)
    warehouse = Warehouse(TableStore.fresh(spark))
    warehouse.store.write(dim, DIM_STATE)
    merged = states.load_state_dim(warehouse.table(DIM_STATE), s.state_extract, s.region_extract, latest)
    warehouse.store.write(merged, DIM_STATE)
    return warehouse.table(DIM_STATE)


def dim_state_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every state ever loaded, without ``is_current`` and ``end_date``."""
    return current_rows(dim_state_history(spark, source_dir)).drop("is_current", "end_date")


def scd2_load_summary_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-extract change counts of the state history."""
    s = _sources(spark, source_dir)
    return states.state_load_summary(s.state_extract, s.region_extract)


def check_one_current_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys with more than one current version in the product or state history."""
    product = checks.repeated_current_keys(dim_product_history(spark, source_dir), "product_id_nk")
    state = checks.repeated_current_keys(dim_state_history(spark, source_dir), "state_id_nk")
    return (
        product.select(F.lit("dim_product").alias("dim"), F.col("natural_key").cast("long"), "current_rows")
        .unionByName(state.select(F.lit("dim_state").alias("dim"), F.col("natural_key").cast("long"), "current_rows"))
    )


# Flags --------------------------------------------------------------------


def sales_flag_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct observed promotion code and flag combinations."""
    return flags.flag_combinations(_sources(spark, source_dir).order_lines)


def flags_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed flag combinations with their digest."""
    return flags.flag_row_hashes(_sources(spark, source_dir).order_lines)


def dim_flags_junk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags dimension after one load of all order lines into an empty dimension."""
    s = _sources(spark, source_dir)
    empty = empty_table(spark, flags.FLAGS_DIM_SCHEMA)
    return flags.load_flags_dim(empty, s.order_lines, products.latest_extract(s.product_extract))


def dim_flags_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags dimension built by monthly loads of the order lines in arrival order."""
    return flags.flags_by_month(_sources(spark, source_dir).order_lines)


def flags_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw promotion-code spelling with its stored spelling and line count."""
    return flags.spelling_variants(_sources(spark, source_dir).order_lines)


# Facts --------------------------------------------------------------------


def _product_dim(spark: SparkSession, s: Sources) -> DataFrame:
    """Product dimension of a first load of the latest extract."""
    return products.load_product_dim(empty_table(spark, products.PRODUCT_DIM_SCHEMA), s.product_extract)


def _state_dim(spark: SparkSession, s: Sources) -> DataFrame:
    """State dimension of a first load of the latest extracts."""
    return states.load_state_dim(empty_table(spark, states.STATE_DIM_SCHEMA), s.state_extract, s.region_extract)


def _flags_dim(spark: SparkSession, s: Sources) -> DataFrame:
    """Flags dimension of a first load of all order lines."""
    as_of = products.latest_extract(s.product_extract)
    return flags.load_flags_dim(empty_table(spark, flags.FLAGS_DIM_SCHEMA), s.order_lines, as_of)


def _dimensions(spark: SparkSession, s: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product, state and flags dimensions of a first load; their rows are checkpointed when keys are assigned."""
    return tuple(run_together(*[lambda build=build: build(spark, s) for build in (_product_dim, _state_dim, _flags_dim)]))


def fact_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer date keys of the order and ship dates of every order line."""
    return facts.line_date_keys(_sources(spark, source_dir).order_lines)


def fact_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact gross and net amounts of every order line."""
    return facts.line_amounts(_sources(spark, source_dir).order_lines)


def current_key_lookup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the key of their current product."""
    s = _sources(spark, source_dir)
    return facts.lookup_product(s.order_lines, _product_dim(spark, s))


def current_key_lookup_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the key of their customer's current state."""
    s = _sources(spark, source_dir)
    return facts.lookup_state(s.order_lines, _state_dim(spark, s))


def current_key_lookup_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the key of their flag combination."""
    s = _sources(spark, source_dir)
    return facts.lookup_flags(s.order_lines, _flags_dim(spark, s))


def fact_sales_calendar_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with order dates inside the default calendar."""
    s = _sources(spark, source_dir)
    product, state, flag_dim = _dimensions(spark, s)
    return facts.sales_fact(s.order_lines, product, state, flag_dim, calendar(spark))


def fact_sales_unchecked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact without any check of the order dates."""
    s = _sources(spark, source_dir)
    product, state, flag_dim = _dimensions(spark, s)
    return facts.sales_fact(s.order_lines, product, state, flag_dim)


def fact_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines rejected by each lookup and by the calendar check."""
    s = _sources(spark, source_dir)
    product, state, flag_dim = _dimensions(spark, s)
    return facts.lookup_misses(s.order_lines, product, state, flag_dim, calendar(spark))


def fact_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net sales per order month and present product category."""
    s = _sources(spark, source_dir)
    product, state, flag_dim = _dimensions(spark, s)
    return facts.sales_by_month(facts.sales_fact(s.order_lines, product, state, flag_dim, calendar(spark)), product)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, region, product category and promotion, with all subtotals."""
    s = _sources(spark, source_dir)
    dims = _dimensions(spark, s)
    return reports.sales_cube(facts.sales_fact(s.order_lines, *dims, calendar(spark)), *dims)


def _point_in_time_fact(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored point-in-time fact and the product history it points to."""
    s = _sources(spark, source_dir)
    product, state = products.product_history(s.product_extract), states.state_history(s.state_extract, s.region_extract)
    store = TableStore.fresh(spark)
    store.write(facts.point_in_time_fact(s.order_lines, product, state, _flags_dim(spark, s), calendar(spark)), FACT_SALES)
    return store.read(FACT_SALES, FACT_SCHEMA), product


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with the product and state versions of each order day, stored in place of the previous one."""
    return _point_in_time_fact(spark, source_dir)[0]


def sales_by_price_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net sales of every product during each of its list prices."""
    return reports.sales_by_price_version(*_point_in_time_fact(spark, source_dir))


def daily_sales_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose net sales differ clearly from the same weekday in the 13 weeks before."""
    return reports.daily_sales_outliers(fact_sales_calendar_checked(spark, source_dir))


def orders_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders in every span of the calendar's months, from one stored summary per month."""
    store = TableStore.fresh(spark, "order-months")
    fact = fact_sales_calendar_checked(spark, source_dir)
    store.write(reports.order_months(fact, DEFAULT_START, DEFAULT_END), ORDER_MONTHS)
    return reports.orders_in_any_period(store.read(ORDER_MONTHS, reports.ORDER_MONTHS_SCHEMA), DEFAULT_START, DEFAULT_END)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two products are on the same order, and how much more often than chance."""
    return orders.products_bought_together(_sources(spark, source_dir).order_lines)


def product_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products of one category whose names are nearly the same, grouped for review."""
    return similar_products(dim_product_history(spark, source_dir))


def product_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tracked attributes every product version changed."""
    return products.version_changes(dim_product_history(spark, source_dir))


def fact_ship_date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-date quality of the calendar-checked fact."""
    return facts.ship_date_profile(fact_sales_calendar_checked(spark, source_dir), calendar(spark))


def check_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and exact money totals of the calendar-checked fact."""
    return facts.fact_totals(fact_sales_calendar_checked(spark, source_dir))


def order_lines_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines repeated with every column equal."""
    return facts.duplicate_lines(_sources(spark, source_dir).order_lines)


# Warehouse loads ------------------------------------------------------------


def full_load(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse with all five tables loaded from the sources."""
    warehouse = Warehouse(TableStore.fresh(spark))
    warehouse.load(_sources(spark, source_dir))
    return warehouse


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load of the whole warehouse; returns the stored fact."""
    return full_load(spark, source_dir).table(FACT_SALES)


def warehouse_load_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh only the calendar of a loaded warehouse; returns the stored calendar."""
    warehouse = full_load(spark, source_dir)
    warehouse.load(_sources(spark, source_dir), only={"calendar"})
    return warehouse.table(DIM_DATE)


def warehouse_load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only the three dimensions into an empty warehouse; returns their sizes."""
    warehouse = Warehouse(TableStore.fresh(spark))
    warehouse.load(_sources(spark, source_dir), only={"dimensions"})
    return warehouse.dimension_sizes()


def warehouse_load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild only the fact of a loaded warehouse; returns the stored fact."""
    warehouse = full_load(spark, source_dir)
    warehouse.load(_sources(spark, source_dir), only={"facts"})
    return warehouse.table(FACT_SALES)


def fact_sales_script_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact of a loaded warehouse without the calendar check; returns the stored fact."""
    warehouse = full_load(spark, source_dir)
    warehouse.load_facts(_sources(spark, source_dir), calendar_check=False)
    return warehouse.table(FACT_SALES)


def warehouse_quarterly_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every extract as a stored load, then rebuild the fact; returns the stored fact."""
    warehouse = Warehouse(TableStore.fresh(spark))
    warehouse.quarterly_loads(_sources(spark, source_dir))
    return warehouse.table(FACT_SALES)


def warehouse_incremental_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract with the order lines that arrived up to it, then the rest; returns the stored fact."""
    warehouse = Warehouse(TableStore.fresh(spark))
    run_incremental_loads(warehouse, _sources(spark, source_dir))
    return appended_fact(warehouse)


def warehouse_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all incremental loads, each published as one release; returns the size of every released table."""
    warehouse = Warehouse(TableStore.fresh(spark))
    run_incremental_loads(warehouse, _sources(spark, source_dir))
    return release_sizes(warehouse)


def warehouse_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in which the facts with and without a calendar check differ, both stored from the same warehouse."""
    warehouse = full_load(spark, source_dir)
    warehouse.store.write(warehouse.build_facts(_sources(spark, source_dir), calendar_check=False), SCRIPT_FACT)
    unchecked = warehouse.store.read(SCRIPT_FACT, FACT_SCHEMA)
    return differing_rows(warehouse.table(FACT_SALES), unchecked, near=["order_date_key"])


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all incremental loads and return what each of them read, column by column, compared with the load before."""
    warehouse = Warehouse(TableStore.fresh(spark))
    run_incremental_loads(warehouse, _sources(spark, source_dir), with_metrics=True)
    return metrics_of_loads(warehouse.store)


# Checks of a loaded warehouse ----------------------------------------------


def check_dimension_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the calendar and current rows of the other dimensions after a full load."""
    w = full_load(spark, source_dir)
    return checks.dimension_counts(
        {
            DIM_DATE: (w.table(DIM_DATE), False),
            DIM_PRODUCT: (w.table(DIM_PRODUCT), True),
            DIM_STATE: (w.table(DIM_STATE), True),
            DIM_SALES_FLAGS: (w.table(DIM_SALES_FLAGS), True),
        }
    )


def check_calendar_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, first and last date of the stored calendar."""
    profile = checks.range_profile(full_load(spark, source_dir).table(DIM_DATE), "date")
    return profile.select("rows", "min_date", "max_date")


def check_first_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten stored calendar rows by date."""
    return checks.first_rows(full_load(spark, source_dir).table(DIM_DATE), ["date"], 10)


def check_first_weekends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten weekend days of the stored calendar."""
    return checks.first_rows(
        full_load(spark, source_dir).table(DIM_DATE),
        ["date"],
        10,
        where=F.col("is_weekend"),
        cols=["date", "day_name", "is_weekend"],
    )


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored calendar date keys that occur more than once."""
    return checks.duplicate_keys(full_load(spark, source_dir).table(DIM_DATE), ["date_key"])


def check_fact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of rows of the stored fact after a full load."""
    return checks.row_count(full_load(spark, source_dir).table(FACT_SALES))


def check_fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of the stored fact."""
    return checks.first_rows(full_load(spark, source_dir).table(FACT_SALES), None, 10)


def check_fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact surrogate keys that no row of the stored dimension holds, after a full load."""
    w = full_load(spark, source_dir)
    fact = w.table(FACT_SALES)
    out = None
    for name, column in ((DIM_PRODUCT, "product_key"), (DIM_STATE, "state_key"), (DIM_SALES_FLAGS, "flags_key")):
        one = checks.orphan_keys(fact, column, w.table(name), column).select(
            F.lit(name).alias("dim"), "surrogate_key", "fact_rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def check_surrogate_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys held by more than one row of the product, state or flags dimension."""
    parts = [
        ("dim_product", dim_product_history(spark, source_dir), "product_key"),
        ("dim_state", dim_state_history(spark, source_dir), "state_key"),
        ("dim_sales_flags", dim_flags_junk(spark, source_dir), "flags_key"),
    ]
    out = None
    for name, dim, key in parts:
        one = checks.repeated_surrogate_keys(dim, key).select(F.lit(name).alias("dim"), "surrogate_key", "occurrences")
        out = one if out is None else out.unionByName(one)
    return out
