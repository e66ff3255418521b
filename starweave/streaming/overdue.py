"""Orders that are not completely shipped 30 days after their date, reported once as time passes.

``loaded_at`` is the clock of the stream.  When it passes the midnight after an
order's last day, the order is reported although none of its lines arrived.  A line
can also make an order overdue at once, for example when it arrives late.

Each micro-batch stores its lines and looks for orders that became overdue among all
stored ones.  Few orders have a line that is open after their last day, and only the
lines of these are followed through time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starweave.sources.store import TableStore
from starweave.streaming.facts import read_landing

OVERDUE_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("open_lines", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)
KNOWN_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
DAYS_TO_SHIP = 30
KNOWN_LINES = "known_lines"
REPORTS = "reports"


def _with_open_lines(lines: DataFrame) -> DataFrame:
    """The lines of orders that have a line open after their last day; no other order was ever overdue.

    An order's date only gets earlier as lines arrive, so what was open after a former last day still is.
    """
    shipped = F.max(F.coalesce("ship_date", F.lit("9999-12-31").cast("date")))
    orders = lines.groupBy("order_number").agg(F.min("order_date").alias("ordered"), shipped.alias("shipped"))
    late = orders.where(F.col("shipped") > F.date_add("ordered", DAYS_TO_SHIP)).select("order_number")
    return lines.join(late, "order_number", "left_semi")


def overdue_orders(lines: DataFrame) -> DataFrame:
    """One report per order that was overdue at any time up to the latest ``loaded_at`` of ``lines``."""
    clock = lines.agg(F.max("loaded_at").alias("clock"))
    lines = _with_open_lines(lines.select(*KNOWN_SCHEMA.fieldNames()))
    # The order date as known since each line arrived, and the time during which it was the known one.
    so_far = F.min("order_date").over(Window.partitionBy("order_number").orderBy("loaded_at"))
    dates = lines.select("order_number", "loaded_at", so_far.alias("order_date")).where("order_date is not null")
    dates = dates.groupBy("order_number", "order_date").agg(F.min("loaded_at").alias("since"))
    dates = dates.withColumn("until", F.lead("since").over(Window.partitionBy("order_number").orderBy("since")))
    dates = dates.withColumn("due_date", F.date_add("order_date", DAYS_TO_SHIP))

    still_open = lines.drop("order_date").join(dates, "order_number").where("ship_date is null or ship_date > due_date")
    first_open = F.min("loaded_at").over(Window.partitionBy("order_number", "order_date"))
    passed = F.date_add("due_date", 1).cast("timestamp_ntz")
    still_open = still_open.withColumn("reported_at", F.greatest("since", first_open, passed)).where("loaded_at <= reported_at")
    still_open = still_open.where("until is null or reported_at < until").join(F.broadcast(clock), F.col("reported_at") <= F.col("clock"))
    reports = still_open.groupBy("order_number", "order_date", "due_date", "reported_at").agg(F.count("*").alias("open_lines"))
    first = F.row_number().over(Window.partitionBy("order_number").orderBy("reported_at"))
    return reports.withColumn("place", first).where("place = 1").select(*OVERDUE_SCHEMA.fieldNames())


def apply_overdue_batch(store: TableStore, sink_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Store the lines of one batch and add the orders that are overdue since to ``sink_dir``, once."""
    version = batch_id + 1
    if (store.version(KNOWN_LINES) or 0) < version:
        store.write(batch.select(*KNOWN_SCHEMA.fieldNames()), KNOWN_LINES, version)
    if (store.version(REPORTS) or 0) < version:
        reported = store.read_folder(sink_dir, OVERDUE_SCHEMA).select("order_number")
        overdue = overdue_orders(store.read_all(KNOWN_LINES, KNOWN_SCHEMA, until=version))
        store.write(overdue.join(reported, "order_number", "left_anti"), REPORTS, version)
    store.move_files(REPORTS, version, sink_dir)


def start_overdue_stream(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start appending reports on the orders landing in ``landing_dir`` to ``sink_dir``, which never gets one twice.

    The known lines are kept beside the checkpoint and belong to it.
    """
    store = TableStore(spark, f"{checkpoint_dir.rstrip('/')}-orders")
    writer = read_landing(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, batch_id: apply_overdue_batch(store, sink_dir, batch, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
