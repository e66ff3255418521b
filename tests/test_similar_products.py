"""Products under several ids, against a comparison of all pairs."""

from pyspark.sql import functions as F

from starweave.plans.jobs import dim_product_history
from starweave.plans.similar_products import _sharing, _shortened, similar_products


def edits(a, b):
    """Least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(products):
    """Smallest linked id of every product that has a link."""
    names = {i: " ".join(p for p in (name or "").lower().split(" ") if p) for i, _, name in products}
    groups = {i: {i} for i, *_ in products}
    for i, category, _ in products:
        for j, other, _ in products:
            if i < j and category is not None and category == other and names[i] and names[j] and edits(names[i], names[j]) <= 2:
                both = groups[i] | groups[j]
                groups.update(dict.fromkeys(both, both))
    return {i: min(group) for i, group in groups.items() if len(group) > 1}


def test_groups_equal_a_comparison_of_all_pairs(spark, sf_small):
    history = dim_product_history(spark, sf_small).checkpoint()
    products = [tuple(r) for r in history.where("is_current").select("product_id_nk", "product_category", "product_name").collect()]
    found = {r["product_id_nk"]: r["group_id"] for r in similar_products(history).collect()}
    assert found == all_pairs(products) != {}


def test_made_up_names(spark):
    names = ["Falcon 500", " falcon  500", "Falcon 50", "Falcon 5012", "Fälcon 500", "", "  ", None, "ab", "x", "Lark", "Bark!", "Dark!?", "ab", "\U0001f600\U0001f600"]
    names += ["a very long name " * 10 + end for end in ("", "x", "yz", "1234")]
    products = [(i, "c" if i != 13 else None, name) for i, name in enumerate(names)]
    history = spark.createDataFrame(products, "product_id_nk long, product_category string, product_name string")
    history = history.withColumns({"product_key": F.col("product_id_nk"), "is_current": F.lit(True)})
    found = {r["product_id_nk"]: r["group_id"] for r in similar_products(history).collect()}
    assert found == all_pairs(products)
    assert similar_products(history.limit(0)).count() == 0


def test_shortened_names_are_not_gathered_by_the_driver(spark):
    names = spark.createDataFrame([(1, "c", "Falcon"), (2, "c", "Falcons"), (3, "c", "Lark")], "id long, category string, name string")
    pairs = _sharing(_shortened(names).checkpoint())
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
