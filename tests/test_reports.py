"""Reports on the sales fact, and the comparison of two copies of it."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

from helpers import bag, ts
from pyspark.sql import functions as F

from starweave.operators.reconcile import differing_rows
from starweave.plans import jobs
from starweave.plans.reports import daily_sales_outliers, orders_in_any_period, sales_by_price_version, sales_cube


def test_random_edits_are_found(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(30), draw.choice(["a", "A", "a ", "é", None]), draw.choice([Decimal("1.50"), None])) for _ in range(3000)]
    edited = [r for r in rows if draw.random() > 0.01] + [(31, None, None)] * 2 + [(3, "new", None), rows[0]]
    draw.shuffle(edited)
    first, second = (spark.createDataFrame(r, "day int, text string, price decimal(18,2)") for r in (rows, edited))
    one, other = collections.Counter(rows), collections.Counter(edited)
    expected = collections.Counter((*r, one[r], other[r]) for r in one | other if one[r] != other[r])
    assert bag(differing_rows(first, second, near=["day"])) == bag(differing_rows(first, second)) == expected
    swapped = differing_rows(second.select("price", "day", "text"), first, near=["day"])
    assert bag(swapped.select("day", "text", "price", "second_rows", "first_rows")) == expected
    assert differing_rows(first, first.repartition(7), near=["day"]).count() == 0
    assert differing_rows(first.limit(0), first.limit(0)).count() == 0


def test_a_price_that_returns_starts_a_new_period(spark):
    days = [ts(f"2020-0{m}-01") for m in range(1, 7)] + [ts("9999-12-31")]
    prices = [5, 5, 7, 5, None, None]
    history = [(i + 1, 1, start, end, p and Decimal(p)) for i, (start, end, p) in enumerate(zip(days, days[1:], prices, strict=False))]
    history = spark.createDataFrame(
        history, "product_key long, product_id_nk long, start_date timestamp_ntz, end_date timestamp_ntz, retail_price decimal(18,2)"
    )
    fact = [(1, 2, Decimal(3)), (2, None, Decimal(4)), (2, 1, None), (5, None, None)]
    found = sales_by_price_version(spark.createDataFrame(fact, "product_key long, quantity int, net_amount decimal(18,2)"), history)
    rows = {r["period_start"]: (r["period_end"], r["line_count"], r["units"], r["net_total"]) for r in found.collect()}
    assert rows == {
        days[0]: (days[2], 3, 3, Decimal(7)),
        days[2]: (days[3], 0, None, None),
        days[3]: (days[4], 0, None, None),
        days[4]: (days[6], 1, None, None),
    }


def test_planted_days_stand_out(spark):
    first = dt.date(2020, 1, 1)
    sales = {first + dt.timedelta(days=i): 100 * (1 + (first + dt.timedelta(days=i)).weekday()) + i % 5 for i in range(200)}

    def outliers(changes):
        rows = [(int(day.strftime("%Y%m%d")), Decimal(amount)) for day, amount in (sales | changes).items() if amount]
        fact = spark.createDataFrame(rows, "order_date_key int, net_amount decimal(18,2)")
        return {r["date"] for r in daily_sales_outliers(fact).collect()}

    high, missing, early = (first + dt.timedelta(days=n) for n in (150, 120, 30))
    assert outliers({}) == set()
    assert outliers({high: 5000, missing: 0, early: 9000}) == {high, missing}


def test_orders_of_any_period_are_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {(r[0], r[1]): r[2] for r in jobs.orders_in_any_period(spark, folder).collect()}
    months = collections.defaultdict(set)
    fact = jobs.fact_sales_calendar_checked(spark, folder).select("order_number", "order_date_key", "ship_date_key")
    for order, *keys in fact.distinct().collect():
        for key in keys:
            if key:
                months[dt.date(key // 10000, key // 100 % 100, 1)].add(order)
    assert len(found) == 1830
    for start in {first for first, _ in found}:
        seen = set()
        for last in sorted(last for first, last in found if first == start):
            seen |= months[last]
            assert abs(found[start, last] - len(seen)) <= 0.02 * len(seen)


def test_no_summaries_give_no_orders(spark):
    empty = spark.range(0).select(F.current_date().alias("month"), F.lit(b"").alias("orders"))
    assert [tuple(r) for r in orders_in_any_period(empty, "2020-01-05", "2020-01-20").collect()] == [(dt.date(2020, 1, 1), dt.date(2020, 1, 1), 0.0)]


def test_sales_cube_counts_an_order_once_in_every_subtotal(spark):
    fact = spark.createDataFrame(
        [("A", 20200105, 1, 1, 1, 2, "3.00"), ("A", 20200105, 2, 1, 1, 1, None), ("A", 20200105, 2, 1, 1, 1, "1.50"), (None, 20210101, 2, 1, 1, 5, "1.00")],
        "order_number string, order_date_key int, product_key long, state_key long, flags_key long, quantity int, amount string",
    )
    amount = F.col("amount").cast("decimal(18,2)")
    fact = fact.select("*", amount.alias("gross_amount"), amount.alias("net_amount"))
    product = spark.createDataFrame([(1, "toys"), (2, None)], "product_key long, product_category string")
    state = spark.createDataFrame([(1, "west")], "state_key long, region_name string")
    flags = spark.createDataFrame([(1, False)], "flags_key long, is_promo boolean")
    found = {tuple(r)[:8]: tuple(r)[8:12] for r in sales_cube(fact, product, state, flags).collect()}
    no = (False,) * 4
    assert found[(*no, None, None, None, None)] == (4, 1, 9, Decimal("5.50"))
    assert found[(False, False, True, False, None, None, "toys", None)] == (1, 1, 2, Decimal("3.00"))
    assert found[(False, False, True, False, None, None, None, None)] == (3, 1, 7, Decimal("2.50"))
    assert found[(True, False, False, False, 2021, None, None, None)] == (1, 0, 5, Decimal("1.00"))
    assert sales_cube(fact.limit(0), product, state, flags).collect() == []
