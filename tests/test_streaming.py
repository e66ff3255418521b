import os

from helpers import bag
from pyspark.sql import functions as F
from starweave.plans.flags import FLAGS_DIM_SCHEMA, flag_combinations
from starweave.sources.extracts import read_source
from starweave.sources.store import TableStore
from starweave.streaming import start_flags_stream
from starweave.streaming.flags import FLAGS_TABLE, apply_flags_batch


def land(lines, folder, parts):
    """Write ``lines`` into ``folder`` as ``parts`` separate files, one write each."""
    bucket = F.abs(F.hash("order_number", "loaded_at")) % parts
    for p in range(parts):
        lines.where(bucket == p).coalesce(1).write.parquet(os.path.join(folder, f"part={p}"))


def test_flags_stream_appends_each_combination_once(spark, sf_small, scratch):
    lines = read_source(spark, sf_small, "order_lines")
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    store = TableStore(spark, os.path.join(scratch, "store"))
    land(lines.where(F.year("loaded_at") < 2019), landing + "/batch=a", 2)
    start_flags_stream(spark, landing, store, checkpoint).awaitTermination()
    land(lines.where(F.year("loaded_at") >= 2019), landing + "/batch=b", 3)
    start_flags_stream(spark, landing, store, checkpoint).awaitTermination()
    dim = store.read(FLAGS_TABLE, FLAGS_DIM_SCHEMA)
    rows = dim.collect()
    assert len({r.flags_key for r in rows}) == len(rows) and min(r.flags_key for r in rows) > 0
    combos = {(r.promotion_code.rstrip(" ").lower() if r.promotion_code is not None else None, r.has_discount, r.is_promo)
              for r in flag_combinations(lines).collect()}
    stored = [(r.promotion_code.rstrip(" ").lower() if r.promotion_code is not None else None, r.has_discount, r.is_promo)
              for r in rows]
    assert len(stored) == len(set(stored)) and set(stored) == combos


def test_replayed_batch_is_applied_once(spark, sf_small, scratch):
    lines = read_source(spark, sf_small, "order_lines")
    store = TableStore(spark, scratch)
    apply_flags_batch(store, lines, 0)
    before = bag(store.read(FLAGS_TABLE, FLAGS_DIM_SCHEMA))
    apply_flags_batch(store, lines, 0)
    apply_flags_batch(store, lines, 1)
    assert bag(store.read(FLAGS_TABLE, FLAGS_DIM_SCHEMA)) == before
    assert store.version(FLAGS_TABLE) == 1
