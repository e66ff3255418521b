from decimal import Decimal

from helpers import LINE_SCHEMA, bag, ts
from pyspark.sql import functions as F

from starweave.plans.flags import (
    FLAGS_DIM_SCHEMA,
    flag_combinations,
    flags_by_month,
    load_flags_dim,
    spelling_variants,
)
from starweave.plans.jobs import dim_flags_incremental
from starweave.sources.extracts import read_source


def lines(spark, rows):
    """Order lines made up for the test: (promotion_code, discount_amount, loaded_at)."""
    full = [
        ("SO1", None, None, 1, 1, 1, Decimal("1.00"), None if d is None else Decimal(d), code, ts(at))
        for code, d, at in rows
    ]
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_discount_flag(spark):
    df = lines(spark, [(None, None, "2020-01-01"), (None, "0", "2020-01-01"), (None, "-5", "2020-01-01")])
    assert [tuple(r) for r in flag_combinations(df).collect()] == [(None, False, False)]


def test_null_empty_and_literal_null_codes_are_three_rows(spark):
    df = lines(spark, [(None, "1", "2020-01-01"), ("", "1", "2020-01-01"), ("<NULL>", "1", "2020-01-01")])
    got = {tuple(r) for r in flag_combinations(df).collect()}
    assert got == {(None, True, False), ("", True, True), ("<NULL>", True, True)}


def test_spellings_collapse_to_the_smallest(spark):
    df = lines(spark, [("save", "1", "2020-01-01"), ("SAVE", "1", "2020-01-01"), ("SAVE ", "1", "2020-01-01"),
                       (" SAVE", "1", "2020-01-01"), ("NIÑOS20", "1", "2020-01-01"), ("niños20", "1", "2020-01-01")])
    got = {tuple(r) for r in flag_combinations(df).collect()}
    assert got == {("SAVE", True, True), (" SAVE", True, True), ("NIÑOS20", True, True)}
    variants = {r.promotion_code: (r.stored_spelling, r.line_count) for r in spelling_variants(df).collect()}
    assert variants["SAVE "] == ("SAVE", 1) and variants[" SAVE"] == (" SAVE", 1)


def test_junk_load_appends_only_unseen(spark):
    empty = spark.createDataFrame([], FLAGS_DIM_SCHEMA)
    first = load_flags_dim(empty, lines(spark, [(None, "1", "2020-01-01"), (None, None, "2020-01-01")]), "2024-01-01")
    assert sorted((r.flags_key, r.promotion_code, r.has_discount) for r in first.collect()) == [
        (1, None, False), (2, None, True)]
    more = lines(spark, [(None, "1", "2020-01-01"), ("b", "1", "2020-01-01"), ("A", None, "2020-01-01")])
    second = load_flags_dim(first, more, "2024-02-01")
    rows = sorted((r.flags_key, r.promotion_code, r.has_discount, r.start_date) for r in second.collect())
    assert rows[:2] == [(1, None, False, ts("2024-01-01")), (2, None, True, ts("2024-01-01"))]
    assert rows[2:] == [(3, "A", False, ts("2024-02-01")), (4, "b", True, ts("2024-02-01"))]
    assert bag(load_flags_dim(second, more, "2024-03-01")) == bag(second)


def test_monthly_loads_equal_replaying_every_month(spark, sf_small):
    order_lines = read_source(spark, sf_small, "order_lines")
    month = F.date_trunc("month", "loaded_at")
    months = sorted(r[0] for r in order_lines.select(month).distinct().collect())
    dim = spark.createDataFrame([], FLAGS_DIM_SCHEMA)
    for m in months:
        batch = order_lines.where(month == F.lit(m).cast("timestamp_ntz"))
        next_month = ts(f"{m.year + (m.month == 12)}-{m.month % 12 + 1:02d}-01")
        dim = spark.createDataFrame(load_flags_dim(dim, batch, next_month).collect(), FLAGS_DIM_SCHEMA)
    assert bag(flags_by_month(order_lines)) == bag(dim)
    assert bag(dim_flags_incremental(spark, sf_small)) == bag(dim)
