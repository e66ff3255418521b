"""Loads and streams that stop half way and go on."""

import glob
import os

import pytest
from helpers import LINE_SCHEMA, bag, ts
from pyspark.sql import functions as F

from starweave.plans.flags import observed_flags, smallest_spellings
from starweave.plans.incremental import (
    appended_fact,
    arriving_lines,
    loaded_spans,
    rejected_lines,
    run_incremental_loads,
    summaries_by_load,
    waiting_lines,
)
from starweave.plans.load_metrics import column_profile, profile_of
from starweave.plans.orders import order_fulfilment, order_sums
from starweave.plans.releases import RELEASES, last_release, released_tables
from starweave.plans.warehouse import APPENDED_LINES, DIM_PRODUCT, FACT_SALES, Warehouse
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore
from starweave.streaming.orders import apply_orders_batch, stored_orders


class Failing(TableStore):
    """Fails once, at the write of one version of one table."""

    at = None

    def write(self, df, name, version=None, **kw):
        if (name, version) == self.at:
            self.at = None
            raise OSError("storage is gone")
        return super().write(df, name, version, **kw)


def latest_sources(spark, folder):
    sources = Sources.from_folder(spark, folder)
    late = F.col("extracted_at") >= F.lit("2020-07-01").cast("timestamp_ntz")
    return Sources(
        sources.product_extract.where(late), sources.state_extract.where(late), sources.region_extract.where(late), sources.order_lines
    )


def test_a_stopped_load_is_finished_without_lost_or_doubled_lines(spark, sf_small, scratch):
    sources = latest_sources(spark, sf_small)
    stopped, whole = Warehouse(Failing(spark, scratch + "/stopped")), Warehouse(TableStore(spark, scratch + "/whole"))
    run_incremental_loads(whole, sources)
    for at in ((APPENDED_LINES, 2), (RELEASES, 3)):
        stopped.store.at = at
        before = {name: bag(table) for name, table in released_tables(stopped).items()}
        with pytest.raises(OSError, match="storage is gone"):
            run_incremental_loads(stopped, sources)
        # Readers stay on the last complete release, although newer dimensions are stored.
        assert last_release(stopped) == at[1] - 1
        if at[1] == 3:
            assert bag(appended_fact(stopped)) != bag(released_tables(stopped)[FACT_SALES])
        else:
            assert before[DIM_PRODUCT] == {} and released_tables(stopped)[DIM_PRODUCT].count() > 0
    run_incremental_loads(stopped, sources)
    assert bag(appended_fact(stopped)) == bag(appended_fact(whole)) == bag(released_tables(stopped)[FACT_SALES])
    left = waiting_lines(whole).count() + rejected_lines(whole).count()
    assert appended_fact(whole).count() + left == sources.order_lines.count()
    done = last_release(whole)
    run_incremental_loads(whole, sources)
    assert last_release(whole) == last_release(stopped) == done


def test_one_pass_over_the_lines_gives_what_each_load_would_find(spark, sf_small):
    sources = Sources.from_folder(spark, sf_small)
    times = [None, *(ts(t) for t in ("2018-03-01", "2019-01-01", "2019-01-01", "2030-01-01"))]
    loads = [(n, None, *times[n - 1 : n + 1]) for n in range(1, 5)]
    for due in (loads, loads[1:]):
        flags, profiles = summaries_by_load(sources, due, with_metrics=True)
        for number, _, after, until in due:
            lines = arriving_lines(sources, after, until)
            assert bag(smallest_spellings(flags.where(F.col("_sw_load") == number))) == bag(observed_flags(lines))
            assert bag(profile_of(profiles, "_sw_load", number, lines.schema)) == bag(column_profile(lines))


def test_a_load_reads_only_files_that_can_hold_its_lines(spark, sf_small, scratch):
    folder = scratch + "/order lines 100%"
    source = Sources.from_folder(spark, sf_small)
    early = F.col("loaded_at") <= F.lit("2019-01-01").cast("timestamp_ntz")
    for name, part in (("early", source.order_lines.where(early)), ("late", source.order_lines.where(~early))):
        part.coalesce(1).write.parquet(f"{folder}/part={name}")
    read = spark.read.schema(LINE_SCHEMA).parquet(folder).drop("part")
    sources = Sources(source.product_extract, source.state_extract, source.region_extract, read)
    spans = loaded_spans(read)
    times = [None, *(ts(t) for t in ("2018-03-01", "2019-01-01", "2019-06-01", "2030-01-01"))]
    for after, until in zip(times, times[1:]):
        assert bag(arriving_lines(sources, after, until, spans)) == bag(arriving_lines(source, after, until))
    # A file that is gone can't be read.
    os.remove(glob.glob(f"{folder}/part=early/*.parquet")[0])
    assert bag(arriving_lines(sources, times[2], times[4], spans)) == bag(arriving_lines(source, times[2], times[4]))


def test_lines_that_are_not_read_from_files_have_one_span(spark):
    rows = [("A", None, None, None, None, None, None, None, None, ts(t)) for t in ("2020-01-02", "2020-01-01")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert loaded_spans(lines) == [(None, ts("2020-01-01"), ts("2020-01-02"))]
    assert loaded_spans(lines.where("false")) == []
    sources = Sources(None, None, None, lines)
    assert arriving_lines(sources, ts("2020-01-01"), ts("2020-01-03"), loaded_spans(lines)).count() == 1


def test_released_facts_find_their_dimensions_in_the_same_release(spark, sf_small, scratch):
    warehouse = Warehouse(TableStore(spark, scratch))
    run_incremental_loads(warehouse, latest_sources(spark, sf_small))
    for number in range(1, last_release(warehouse) + 1):
        tables = released_tables(warehouse, number)
        for dim, key in (("dim_product", "product_key"), ("dim_state", "state_key"), ("dim_sales_flags", "flags_key")):
            assert tables[FACT_SALES].join(tables[dim], key, "left_anti").count() == 0


def test_orders_are_updated_as_lines_arrive(spark, scratch):
    def lines(*rows):
        rows = [(n, o and ts(o).date(), s and ts(s).date(), None, None, None, None, None, None, None) for n, o, s in rows]
        return spark.createDataFrame(rows, LINE_SCHEMA)

    batches = [
        lines(("A", "2020-01-03", "2020-01-05"), ("A", "2020-01-02", None), ("B", None, "2020-01-01")),
        lines(("C", "2020-02-02", "2020-02-01"), ("C", "2020-02-02", "2020-02-01")),
        lines(("B", "2020-01-01", "2020-01-09"), ("A", None, "2020-01-04")),
    ]
    store = TableStore(spark, scratch)
    for number, batch in enumerate(batches):
        apply_orders_batch(store, batch, number, merge_every=2)
        apply_orders_batch(store, batch, number, merge_every=2)
    found = {r["order_number"]: (r["line_count"], r["open_lines"], r["days_to_complete"]) for r in stored_orders(store).collect()}
    assert found == {"A": (3, 1, None), "B": (2, 0, 8), "C": (2, 0, -1)}
    together = batches[0].union(batches[1]).union(batches[2])
    assert bag(stored_orders(store)) == bag(order_fulfilment(order_sums(together)))
