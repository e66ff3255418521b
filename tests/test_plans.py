"""Plan checks: pushdown and pruning reach the scan, no Python or Cartesian operators, few exchanges."""

import pytest

from starweave.plans import jobs, products
from starweave.sources.extracts import read_source


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_filter_reaches_the_scan(spark, sf_small):
    extract = read_source(spark, sf_small, "product_extract")
    latest = products.latest_extract(extract)
    plan = plan_of(products.product_snapshot(extract, latest))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(extracted_at," in pushed and "IsNotNull(product_id)" in pushed


def test_date_keys_read_only_needed_columns(spark, sf_small):
    plan = plan_of(jobs.fact_date_keys(spark, sf_small))
    assert "ReadSchema: struct<order_number:string,order_date:date,ship_date:date>" in plan


def test_history_shuffles_once_for_its_window(spark, sf_small):
    extract = read_source(spark, sf_small, "product_extract")
    snapshots = products.product_snapshots(extract)
    from starweave.operators.scd2 import _marked_loads

    plan = plan_of(_marked_loads(snapshots, products.PRODUCT_DIM, "extracted_at").where("_sw_opens"))
    assert plan.count("Exchange hashpartitioning(product_id_nk") == 1


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales_calendar_checked",
        "fact_sales_unchecked",
        "fact_lookup_misses",
        "dim_product_history",
        "dim_flags_incremental",
        "flags_spelling_variants",
        "order_lines_duplicate_rows",
        "check_version_contiguity",
    ],
)
def test_no_python_or_cartesian_operators(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_fact_reads_order_lines_without_shuffling_them(spark, sf_small):
    fact = jobs.fact_sales_calendar_checked(spark, sf_small)
    fact.write.format("noop").mode("overwrite").save()
    final = fact._jdf.queryExecution().executedPlan().toString()
    scan_side = final.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in scan_side
