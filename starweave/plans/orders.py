"""Reports about whole orders: their fulfilment, and which products they hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import checked_broadcast
from starweave.sources.store import shared_folder

ORDER_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("first_ship_date", T.DateType()),
        T.StructField("last_ship_date", T.DateType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("open_lines", T.LongType()),
    ]
)


def order_sums(lines: DataFrame) -> DataFrame:
    """Dates and line counts of every order in ``lines``; sums of parts of an order can be merged."""
    return lines.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("ship_date").isNull()).alias("open_lines"),
    )


def merge_order_sums(sums: DataFrame) -> DataFrame:
    """One row per order from the sums of its parts."""
    merge = {"order_date": F.min, "first_ship_date": F.min, "last_ship_date": F.max, "line_count": F.sum, "open_lines": F.sum}
    return sums.groupBy("order_number").agg(*[how(column).alias(column) for column, how in merge.items()])


def order_fulfilment(sums: DataFrame) -> DataFrame:
    """Merged orders with the days from order to last shipment, NULL while a line is open."""
    days = F.when(F.col("open_lines") == 0, F.datediff("last_ship_date", "order_date"))
    return merge_order_sums(sums).withColumn("days_to_complete", days)


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with order counts and lift.

    ``lift`` above 1 means that the pair is more frequent than chance.  A
    product counts once per order.  The distinct products of the orders are
    written once; an order's pairs are summed before they are exchanged.
    """
    shared_folder(lines.sparkSession)
    held = lines.where(F.col("product_id").isNotNull()).select("order_number", "product_id").distinct().checkpoint()
    orders = held.select("order_number").distinct().count()
    one, other = (held.select("order_number", F.col("product_id").alias(f"product_id_{side}")) for side in "ab")
    pairs = one.join(other, "order_number").where("product_id_a < product_id_b")
    pairs = pairs.groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together"))
    popularity, _ = checked_broadcast(held.groupBy("product_id").agg(F.count("*").alias("orders")))
    for side in "ab":
        of_side = popularity.select(F.col("product_id").alias(f"product_id_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(of_side, f"product_id_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * orders / by_chance
    return pairs.select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
