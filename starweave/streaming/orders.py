"""Order fulfilment kept up to date from order lines landing as Parquet files.

Each micro-batch adds the sums of its orders as a version of its own, so its
cost follows the lines that arrived, not all orders.  From time to time the
sums are merged into one row per order.  A batch repeated after a failure finds
its version and is skipped; no line is too late to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starweave.plans.orders import ORDER_SUMS_SCHEMA, merge_order_sums, order_fulfilment, order_sums
from starweave.sources.store import TableStore
from starweave.streaming.facts import read_landing

ORDERS = "orders"
ORDER_BATCHES = "order_batches"
_TASK_ROWS = 1_000_000


def stored_sums(store: TableStore, task_rows: int = _TASK_ROWS) -> DataFrame:
    """All stored sums; when they are many, dealt by order so that a task merges about ``task_rows`` of them."""
    merged = store.version(ORDERS) or 0
    sums = store.read(ORDERS, ORDER_SUMS_SCHEMA).unionByName(store.read_all(ORDER_BATCHES, ORDER_SUMS_SCHEMA, after=merged))
    tasks = sums.count() // task_rows + 1
    usual = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    return sums.repartition(tasks, "order_number") if tasks > usual else sums


def stored_orders(store: TableStore) -> DataFrame:
    """Every order of the lines that have arrived so far."""
    return order_fulfilment(stored_sums(store))


def apply_orders_batch(store: TableStore, batch: DataFrame, batch_id: int, merge_every: int = 100) -> None:
    """Add the lines of one batch to the stored orders; every ``merge_every`` batches the orders are rewritten."""
    version = batch_id + 1
    if (store.version(ORDER_BATCHES) or 0) < version:
        store.write(order_sums(batch), ORDER_BATCHES, version)
    if version % merge_every == 0 and (store.version(ORDERS) or 0) < version:
        store.write(merge_order_sums(stored_sums(store)), ORDERS, version)


def start_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    merge_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``store``'s orders up to date from the lines landing in ``landing_dir``."""
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: apply_orders_batch(store, batch, batch_id, merge_every))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
