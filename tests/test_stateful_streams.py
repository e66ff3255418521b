"""Streams that keep a state per order: corrected lines and overdue orders."""

import collections
import os
import random

import duckdb
from helpers import LINE_SCHEMA, bag, ts

from starweave.plans import duckdb_sql as sql
from starweave.sources.store import TableStore
from starweave.streaming.orders import apply_orders_batch, stored_orders, stored_sums
from starweave.streaming.overdue import OVERDUE_SCHEMA, overdue_orders, start_overdue_stream


def stated(statement, order_lines):
    """Result of a statement over order lines held by pandas."""
    con = duckdb.connect()
    con.register("order_lines", order_lines)
    return collections.Counter(con.sql(statement).fetchall())


def land(spark, lines, landing, name):
    spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def test_orders_are_reported_once_when_their_time_has_passed(spark, scratch):
    def line(order, loaded, ordered, shipped):
        return (order, ordered and ts(ordered).date(), shipped and ts(shipped).date(), *[None] * 6, ts(loaded))

    batches = [
        [line("waits", "2020-01-02", "2020-01-01", None), line("ships", "2020-01-02", "2020-01-01", "2020-01-31"),
         line("late", "2020-01-02", "2020-01-01", "2020-02-01"), line("undated", "2020-01-03", None, None)],
        [line("other", "2020-02-05", "2020-02-05", "2020-02-06"), line("waits", "2020-02-05", "2020-01-01", None)],
        [line("old", "2020-03-01 10:00:00", "2019-01-01", None), line("old", "2020-03-01 10:00:00", "2018-12-31", None),
         line("ships", "2020-03-02", "2020-01-01", None), line("last", "2020-04-01", "2020-03-01", None), line("x", "2020-04-01", None, None)],
    ]
    landing, sink = os.path.join(scratch, "landing"), os.path.join(scratch, "sink")
    for number, batch in enumerate(batches):
        land(spark, batch, landing, f"part={number}")
        start_overdue_stream(spark, landing + "/*", sink, os.path.join(scratch, "checkpoint")).awaitTermination()
    found = spark.read.schema(OVERDUE_SCHEMA).parquet(sink)
    arrived = spark.createDataFrame([line for batch in batches for line in batch], LINE_SCHEMA).toArrow()
    assert bag(found) == stated(sql.ORDERS_OVERDUE_SQL, arrived)
    times = {r["order_number"]: (str(r["reported_at"]), r["open_lines"]) for r in found.collect()}
    assert times == {
        "waits": ("2020-02-01 00:00:00", 1),
        "late": ("2020-02-01 00:00:00", 1),
        "old": ("2020-03-01 10:00:00", 2),
        "ships": ("2020-03-02 00:00:00", 1),
        "last": ("2020-04-01 00:00:00", 1),
    }


def test_overdue_orders_follow_dates_that_become_known_later(spark):
    draw = random.Random(7)

    def day(first, last):
        return None if draw.random() < 0.2 else ts(f"2020-{draw.randint(first, last):02d}-{draw.randint(1, 28):02d}").date()

    lines = [(f"o{draw.randint(1, 60)}", day(1, 5), day(2, 8), *[None] * 6, ts(f"2020-{draw.randint(1, 8):02d}-{draw.randint(1, 28):02d}")) for _ in range(300)]
    lines = spark.createDataFrame(lines, LINE_SCHEMA)
    assert bag(overdue_orders(lines)) == stated(sql.ORDERS_OVERDUE_SQL, lines.toArrow())


def test_many_stored_orders_are_merged_in_more_tasks(spark, scratch):
    store = TableStore(spark, scratch)
    lines = [(f"o{n % 40}", ts("2020-01-01").date(), ts("2020-01-03").date(), *[None] * 6, ts("2020-01-04")) for n in range(100)]
    for number in range(2):
        apply_orders_batch(store, spark.createDataFrame(lines, LINE_SCHEMA), number)
    assert stored_sums(store).rdd.getNumPartitions() <= 8
    assert stored_sums(store, task_rows=5).rdd.getNumPartitions() == 17
    assert {(r["line_count"], r["days_to_complete"]) for r in stored_orders(store).collect()} == {(6, 2), (4, 2)}
