"""Extracts that arrive after newer ones."""

import random
from decimal import Decimal

from helpers import bag, ts

from starweave.plans.products import load_late_extract, product_history
from starweave.sources.extracts import PRODUCT_EXTRACT_SCHEMA

DAYS = [ts(f"2020-0{month}-01") for month in range(1, 7)]


def extract(spark, prices):
    """One row per (day, product, price); a name of None or '' has the same digest."""
    rows = [(day, product, "sku", name, "c", "g", "k", 1, "d", Decimal(price)) for day, product, price, name in prices]
    return spark.createDataFrame(rows, PRODUCT_EXTRACT_SCHEMA)


def without_keys(dim):
    return bag(dim.drop("product_key"))


def test_any_order_of_arrival_gives_the_same_history(spark):
    draw = random.Random(11)
    prices = [(day, product, draw.randrange(1, 3), draw.choice(["", None])) for day in DAYS for product in range(60) if draw.random() < 0.7]
    whole = extract(spark, prices)
    order = draw.sample(DAYS, len(DAYS))
    dim = product_history(extract(spark, [p for p in prices if p[0] == order[0]]))
    for number, day in enumerate(order[1:], 2):
        arrived = extract(spark, [p for p in prices if p[0] in order[:number]])
        before = {(r["product_id_nk"], r["start_date"]): r["product_key"] for r in dim.collect()}
        dim = load_late_extract(dim, arrived, day).checkpoint()
        assert without_keys(dim) == without_keys(product_history(arrived))
        rows = dim.collect()
        keys = {(r["product_id_nk"], r["start_date"]): r["product_key"] for r in rows}
        assert len(set(keys.values())) == len(rows)
        for (product, start), key in before.items():
            assert key in (keys.get((product, start)), keys.get((product, day)))
    assert bag(load_late_extract(dim, whole, order[-1])) == bag(dim)
    assert without_keys(dim) == without_keys(product_history(whole))


def test_a_version_is_split_moved_or_joined(spark):
    first, late, third = DAYS[:3]
    rows = [(first, 1, 5, "n"), (late, 1, 6, "n"), (third, 1, 5, "n")]  # split in two by another price between
    rows += [(first, 2, 5, "n"), (late, 2, 6, "n"), (third, 2, 6, "n")]  # the new price held earlier than known
    rows += [(late, 3, 7, "n"), (third, 3, 7, "n"), (late, 4, 1, "n"), (first, 5, 2, "n"), (late, 5, 3, "n")]
    dim = product_history(extract(spark, [r for r in rows if r[0] != late]))
    found = load_late_extract(dim, extract(spark, rows), late)
    periods = {(r["product_id_nk"], r["start_date"], int(r["retail_price"])): (r["product_key"], r["end_date"]) for r in found.collect()}
    end = ts("9999-12-31")
    assert periods == {
        (1, first, 5): (1, late), (1, late, 6): (6, third), (1, third, 5): (7, end),
        (2, first, 5): (2, late), (2, late, 6): (4, end), (3, late, 7): (5, end), (4, late, 1): (8, end),
        (5, first, 2): (3, late), (5, late, 3): (9, end),
    }
