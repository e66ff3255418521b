import datetime as dt
from decimal import Decimal

from helpers import LINE_SCHEMA, bag, ts
from pyspark.sql import functions as F

from starweave.functions import gross_amount, net_amount
from starweave.operators import calendar
from starweave.plans.facts import fact_totals, lookup_misses, sales_fact, ship_date_profile
from starweave.plans.flags import FLAGS_DIM_SCHEMA, load_flags_dim
from starweave.plans.products import PRODUCT_DIM, PRODUCT_DIM_SCHEMA
from starweave.plans.states import STATE_DIM_SCHEMA


def test_amounts_round_once(spark):
    df = spark.sql(
        "select 3 q, cast(0.3350 as decimal(19,4)) p, cast(0.0040 as decimal(19,4)) d, "
        "cast(null as decimal(19,4)) n"
    )
    row = df.select(
        gross_amount(F.col("q"), F.col("p")), net_amount(F.col("q"), F.col("p"), F.col("d")),
        net_amount(F.col("q"), F.col("p"), F.col("n")),
    ).first()
    assert tuple(row) == (Decimal("1.01"), Decimal("1.00"), None)


def _dims(spark):
    """Small dimensions made up for the test."""
    far = ts("9999-12-31")
    start = ts("2024-01-01")
    product = spark.createDataFrame(
        [
            (1, 10, "s", "n", "c", "g", "Kit", 1, "d", Decimal("5.00"), start, ts("2024-02-01"), False, "h1"),
            (2, 10, "s", "n", "c", "g", "Kit", 1, "d", Decimal("6.00"), ts("2024-02-01"), far, True, "h2"),
            (3, 11, "s", "n", "c", "g", "Kit", 1, "d", Decimal("7.00"), start, far, True, "h3"),
        ],
        PRODUCT_DIM_SCHEMA,
    )
    state = spark.createDataFrame([(1, 5, "AA", "Alpha", "East", 1, "R", start, far, True, "h")], STATE_DIM_SCHEMA)
    return product, state


def _lines(spark):
    """Order lines made up for the test: repeats, misses, NULL and out-of-range dates."""
    d = dt.date
    base = ("SO1", d(2019, 5, 1), d(2019, 5, 3), 10, 5, 2, Decimal("3.00"), Decimal("1.00"), None, ts("2019-05-02"))
    rows = [
        base,
        base,
        ("SO2", d(2019, 5, 1), None, 11, 5, 1, Decimal("7.00"), None, "save", ts("2019-05-02")),
        ("SO3", d(2019, 5, 1), d(2030, 1, 1), 99, 5, 1, Decimal("7.00"), Decimal("0"), None, ts("2019-05-02")),
        ("SO4", d(2019, 5, 1), d(2019, 4, 1), 11, 77, 1, Decimal("7.00"), Decimal("0"), None, ts("2019-05-02")),
        ("SO5", None, None, 11, 5, 1, Decimal("7.00"), Decimal("0"), "SAVE ", ts("2019-05-02")),
        ("SO6", d(2110, 5, 1), d(2019, 4, 1), 11, 5, 1, Decimal("7.00"), Decimal("0"), None, ts("2019-05-02")),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_fact_lookups_and_calendar_check(spark):
    product, state = _dims(spark)
    lines = _lines(spark)
    flags = load_flags_dim(spark.createDataFrame([], FLAGS_DIM_SCHEMA), lines, "2024-01-01")
    checked = sales_fact(lines, product, state, flags, calendar(spark))
    unchecked = sales_fact(lines, product, state, flags)
    got = sorted((r.order_number, r.product_key, r.order_date_key) for r in checked.collect())
    # Old sales carry the product's newest key; the unknown product and state are dropped.
    assert got == [("SO1", 2, 20190501), ("SO1", 2, 20190501), ("SO2", 3, 20190501)]
    assert sorted(r.order_number for r in unchecked.collect()) == ["SO1", "SO1", "SO2", "SO5", "SO6"]
    so2 = [r for r in checked.collect() if r.order_number == "SO2"][0]
    assert so2.gross_amount == Decimal("7.00") and so2.net_amount is None and so2.ship_date_key is None
    totals = fact_totals(checked).first()
    assert (totals.row_count, totals.gross_total, totals.net_total, totals.null_net_rows) == (
        3, Decimal("19.00"), Decimal("10.00"), 1)
    assert tuple(ship_date_profile(checked, calendar(spark)).first()) == (3, 1, 0, 0)
    misses = {r.check_name: r.rows for r in lookup_misses(lines, product, state, flags, calendar(spark)).collect()}
    assert misses == {"source": 7, "product": 1, "state": 1, "flags": 0, "order_date": 2, "loaded": 3}


def test_fact_does_not_depend_on_partitioning(spark):
    product, state = _dims(spark)
    lines = _lines(spark)
    flags = load_flags_dim(spark.createDataFrame([], FLAGS_DIM_SCHEMA), lines, "2024-01-01")
    one = sales_fact(lines.coalesce(1), product, state, flags)
    many = sales_fact(lines.repartition(5), product.repartition(3), state, flags)
    assert bag(one) == bag(many)
    assert PRODUCT_DIM.key_col == "product_key"


def test_fact_plan_broadcasts_small_dimensions(spark):
    product, state = _dims(spark)
    lines = _lines(spark)
    flags = load_flags_dim(spark.createDataFrame([], FLAGS_DIM_SCHEMA), lines, "2024-01-01").checkpoint()
    fact = sales_fact(lines, product, state, flags, calendar(spark))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_duplicate_lines_both_ways(spark):
    from starweave.plans.facts import duplicate_lines

    lines = _lines(spark)
    rows = lines.union(lines.limit(2)).union(lines.where("order_number = 'SO5'"))
    expected = bag(rows.groupBy(*rows.columns).count().where("count > 1"))
    assert bag(duplicate_lines(rows)) == expected
    assert bag(duplicate_lines(rows, max_broadcast_rows=0)) == expected
    assert sum(expected.values()) == 2


def test_lookup_misses_shuffled_equals_broadcast(spark):
    product, state = _dims(spark)
    lines = _lines(spark)
    flags = load_flags_dim(spark.createDataFrame([], FLAGS_DIM_SCHEMA), lines, "2024-01-01")
    small = lookup_misses(lines, product, state, flags, calendar(spark))
    shuffled = lookup_misses(lines, product, state, flags, calendar(spark), max_broadcast_rows=0)
    assert bag(small) == bag(shuffled)


def test_orphan_keys(spark):
    from starweave.operators.checks import orphan_keys

    fact = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "k long")
    dim = spark.createDataFrame([(1,), (2,)], "k long")
    assert {tuple(r) for r in orphan_keys(fact, "k", dim, "k").collect()} == {(9, 1), (None, 1)}
