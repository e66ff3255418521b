"""Instants are wall-clock timestamps without zone, so no result depends on the session time zone."""

from helpers import bag

from starweave.plans import jobs

NAMES = ["dim_flags_incremental", "dim_product_history", "scd2_load_summary_state", "dim_product_as_of", "fact_date_keys"]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: bag(getattr(jobs, n)(spark, sf_small)) for n in NAMES}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = {n: bag(getattr(jobs, n)(spark, sf_small)) for n in NAMES}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == pacific
