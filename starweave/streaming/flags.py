"""Junk flags dimension kept up to date from order lines landing as Parquet files.

Each micro-batch forms its flag combinations and appends those the
dimension does not hold yet.  The dimension lives in a TableStore whose
version number is the batch id plus one: a batch reads the newest version
below its own and writes exactly its own version.  When a batch is
repeated after a failure, an already committed version means the batch
was applied and it is skipped, and an uncommitted attempt is invisible, so
no combination is ever appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.plans.flags import FLAGS_DIM_SCHEMA, load_flags_dim
from starweave.sources.store import TableStore
from starweave.streaming.facts import read_landing

FLAGS_TABLE = "dim_sales_flags"


def apply_flags_batch(store: TableStore, batch: DataFrame, batch_id: int, table: str = FLAGS_TABLE) -> None:
    """Append the unseen combinations of one batch as version ``batch_id + 1`` of ``table``; without any, no version is written."""
    version = batch_id + 1
    if any(v == version for v, _ in store.committed(table)):
        return
    as_of = batch.agg(F.max("loaded_at")).first()[0]
    base = store.read(table, FLAGS_DIM_SCHEMA, version=batch_id)
    merged = load_flags_dim(base, batch, as_of)
    if merged.count() > base.count():
        store.write(merged, table, version=version)


def start_flags_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``store``'s flags dimension up to date from the lines landing in ``landing_dir``."""
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: apply_flags_batch(store, batch, batch_id))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
