"""Reports on the stored sales fact: subtotals, prices, unusual days and orders in any period."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import checked_broadcast, lookup_key

ORDER_MONTHS_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("orders", T.BinaryType())])
# A sketch of 2 ** 16 registers is off by 0.4 percent on average.
_SKETCH_BITS = 16
# The columns of the sales cube, each with the one that says whether a row is split by it.
_CUBE = {"year": "by_year", "region_name": "by_region", "product_category": "by_category", "is_promo": "by_promo"}


def _cells(combinations: Column) -> Column:
    """The distinct cells of the sales cube that an array of value combinations falls into."""

    def cell(split: tuple[bool, ...]) -> Column:
        flags = [F.lit(s).alias(by) for s, by in zip(split, _CUBE.values(), strict=True)]
        return F.array_distinct(
            F.transform(combinations, lambda c: F.struct(*flags, *[F.when(F.lit(s), c[v]).alias(v) for s, v in zip(split, _CUBE, strict=True)]))
        )

    return F.flatten(F.array(*[cell(split) for split in product((False, True), repeat=len(_CUBE))]))


def sales_cube(fact: DataFrame, product_dim: DataFrame, state_dim: DataFrame, flags_dim: DataFrame) -> DataFrame:
    """Sales by year, region, product category and promotion, with the subtotals of every subset of the four.

    A column that a row is not split by is NULL and its ``by_`` column false; a
    NULL value of a column that it is split by is a value of its own.  An order
    counts once in every row that any of its lines falls into.  Amounts are
    summed per combination before they meet the subsets, and each order takes
    only its distinct combinations to the one shuffle on its number.
    """
    rows = fact.withColumn("year", F.floor(F.col("order_date_key") / 10000).cast("int"))
    rows = lookup_key(rows, product_dim, ["product_key"], ["product_key"], "product_category")
    rows = lookup_key(rows, state_dim, ["state_key"], ["state_key"], "region_name")
    rows = lookup_key(rows, flags_dim, ["flags_key"], ["flags_key"], "is_promo")
    sums = rows.groupBy(*_CUBE).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_total"),
        F.sum("net_amount").cast("decimal(38,2)").alias("net_total"),
    )
    measures = ("line_count", "units", "gross_total", "net_total")
    sums = sums.select(F.explode(_cells(F.array(F.struct(*_CUBE)))).alias("cell"), *measures)
    orders = rows.where("order_number is not null").groupBy("order_number").agg(F.collect_set(F.struct(*_CUBE)).alias("held"))
    orders = orders.select(F.explode(_cells(F.col("held"))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("order_count"))
    cells = sums.unionByName(orders, allowMissingColumns=True).groupBy("cell").agg(
        F.sum("line_count").alias("line_count"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("gross_total").cast("decimal(38,2)").alias("gross_total"),
        F.sum("net_total").cast("decimal(38,2)").alias("net_total"),
    )
    return cells.select(*[f"cell.{c}" for c in (*_CUBE.values(), *_CUBE)], "line_count", "order_count", "units", "gross_total", "net_total")


def sales_by_price_version(fact: DataFrame, product_history: DataFrame) -> DataFrame:
    """Sales of every product during each of its list prices, also of prices without sales.

    ``fact`` points to the product versions of ``product_history`` that held at
    each sale.  Successive versions of equal price are one period; a price that
    returns later starts a new one.  The fact is summed per version first, so only
    these sums meet the dimension.
    """
    versions = Window.partitionBy("product_id_nk").orderBy("start_date")
    changed = ~F.col("retail_price").eqNullSafe(F.lag("retail_price").over(versions))
    periods = product_history.withColumn("_sw_changed", changed.cast("int")).withColumn("_sw_period", F.sum("_sw_changed").over(versions))
    sums = fact.groupBy("product_key").agg(F.count("*").alias("lines"), F.sum("quantity").alias("sold"), F.sum("net_amount").alias("net"))
    return (
        periods.join(sums, "product_key", "left")
        .groupBy("product_id_nk", "_sw_period")
        .agg(
            F.min("start_date").alias("period_start"),
            F.max("end_date").alias("period_end"),
            F.min("retail_price").alias("retail_price"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            F.sum("sold").alias("units"),
            F.sum("net").cast("decimal(38,2)").alias("net_total"),
        )
        .drop("_sw_period")
    )


def daily_sales_outliers(fact: DataFrame, weeks: int = 13, factor: int = 8) -> DataFrame:
    """Days whose net sales are further from those of the same weekday before than ``factor`` times what is usual.

    ``expected`` is the median of the ``weeks`` (an odd number) same weekdays
    before, and ``spread`` the median of their distances from it, so single
    unusual days don't count.  A day without sales has 0, and days with fewer
    weeks before them are not judged.  Only daily totals leave the fact.
    """
    if weeks % 2 == 0:
        raise ValueError("the median needs an odd number of weeks")
    date = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    totals = fact.groupBy(date.alias("date")).agg(F.sum("net_amount").cast("decimal(38,2)").alias("net_total")).where("date is not null")
    days = totals.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date")).join(totals, "date", "left")
    days = days.withColumn("net_total", F.coalesce("net_total", F.lit(0).cast("decimal(38,2)")))
    before = Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    judged = days.withColumn("_sw_before", F.collect_list("net_total").over(before)).where(F.size("_sw_before") == weeks)
    judged = judged.withColumn("expected", F.array_sort("_sw_before")[weeks // 2])
    distances = F.transform("_sw_before", lambda total: F.abs(total - F.col("expected")))
    judged = judged.withColumn("spread", F.array_sort(distances)[weeks // 2].cast("decimal(38,2)"))
    return judged.where(F.abs(F.col("net_total") - F.col("expected")) > factor * F.col("spread")).drop("_sw_before")


def order_months(fact: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One mergeable summary (a HyperLogLog sketch) of the orders placed or shipped in each month from ``start`` to ``end``."""

    def month(key: str) -> Column:
        return F.make_date(F.floor(F.col(key) / 10000).cast("int"), F.floor(F.col(key) / 100).cast("int") % 100, F.lit(1))

    months = fact.select("order_number", F.explode(F.array_distinct(F.array(month("order_date_key"), month("ship_date_key")))).alias("month"))
    within = F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return months.where(within).groupBy("month").agg(F.hll_sketch_agg("order_number", F.lit(_SKETCH_BITS)).alias("orders"))


def orders_in_any_period(summaries: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """``(first_month, last_month, order_count)`` of every span of months, from the ``summaries`` of single months.

    The spans that begin with the same month are answered in one pass, each from
    the summary of the one before and one month more.
    """
    spark = summaries.sparkSession
    months = F.sequence(F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month"), F.expr("interval 1 month"))
    spans = spark.range(1).select(F.explode(months).alias("first_month"), months.alias("months"))
    spans = spans.select("first_month", F.explode(F.filter("months", lambda m: m >= F.col("first_month"))).alias("last_month"))
    months, _ = checked_broadcast(summaries.withColumnRenamed("month", "last_month"), 1000)
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    merged = F.hll_sketch_estimate(F.hll_union_agg("orders").over(so_far))
    found = spans.join(months, "last_month", "left").withColumn("order_count", merged)
    return found.select("first_month", "last_month", F.coalesce(F.col("order_count").cast("double"), F.lit(0.0)).alias("order_count"))
