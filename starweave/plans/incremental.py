"""Regular operation of the warehouse: every load updates the dimensions and appends the newly arrived order lines.

A line whose product or state has no current row yet waits and is tried again in
every later load.  Fact rows once appended never change.

A load is recorded in ``fact_loads`` before it starts, with the range of
``loaded_at`` it takes.  It looks its lines up once and writes all of them, fact
rows, waiting and rejected lines apart, as one table version that carries its
number.  Its release comes last (see :mod:`starweave.plans.releases`).  A load that
stopped half way is finished over the same lines, so no line is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.scd2 import instant
from starweave.plans.facts import lines_by_outcome
from starweave.plans.flags import flag_spellings, smallest_spellings
from starweave.plans.load_metrics import column_profile, profile_of, profiles_by, store_metrics
from starweave.plans.releases import last_release, publish
from starweave.plans.warehouse import (
    APPENDED_LINES,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALES_FLAGS,
    DIM_STATE,
    FACT_SCHEMA,
    LOADED,
    Warehouse,
    extract_instants,
)
from starweave.sources.extracts import ORDER_LINES_SCHEMA, Sources
from starweave.sources.store import shared_folder, small_table

FACT_LOADS = "fact_loads"

FACT_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("after", T.TimestampNTZType()),
        T.StructField("until", T.TimestampNTZType()),
    ]
)


def appended_fact(warehouse: Warehouse) -> DataFrame:
    """The fact rows of all loads so far."""
    return warehouse.store.read_all(APPENDED_LINES, FACT_SCHEMA, part=LOADED)


def waiting_lines(warehouse: Warehouse, load: int | None = None) -> DataFrame:
    """The lines that still waited for their product or state after a load (default: the last)."""
    return warehouse.store.read(APPENDED_LINES, ORDER_LINES_SCHEMA, load, part="outcome=waiting")


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """The lines of all loads so far that no later load can take."""
    return warehouse.store.read_all(APPENDED_LINES, ORDER_LINES_SCHEMA, part="outcome=rejected")


def run_incremental_loads(warehouse: Warehouse, sources: Sources, with_metrics: bool = False) -> None:
    """One load per extract not loaded yet, in order, then one for the lines that arrived after the last extract.

    Call it again whenever extracts or lines have arrived; without any it does nothing.
    ``with_metrics`` also stores a profile of what each load reads, which reads it once more, the lines of all loads together.
    """
    store = warehouse.store
    if not store.exists(DIM_DATE):
        warehouse.load_calendar()
    loads = sorted(tuple(r) for r in store.read(FACT_LOADS, FACT_LOADS_SCHEMA).collect())
    recorded = len(loads)
    due = loads[-1:] if loads and last_release(warehouse) < loads[-1][0] else []
    known = {extracted_at for _, extracted_at, _, _ in loads}
    spans = loaded_spans(sources.order_lines)
    newest = max((last for _, _, last in spans), default=None)
    for extracted_at in [*(e for e in extract_instants(sources) if e not in known), None]:
        after = loads[-1][3] if loads else None
        until = max((t for t in (extracted_at or newest, after) if t is not None), default=None)
        if extracted_at is not None or until != after:
            loads.append((len(loads) + 1, extracted_at, after, until))
            due.append(loads[-1])
    if not due:
        return
    flags, profiles = summaries_by_load(sources, due, with_metrics)
    for load in due:
        if load[0] > recorded:
            store.write(small_table(warehouse.spark, loads[: load[0]], FACT_LOADS_SCHEMA), FACT_LOADS)
        _load(warehouse, sources, *load, flags, profiles, spans)


def loaded_spans(lines: DataFrame) -> list[tuple[str | None, dt.datetime, dt.datetime]]:
    """The earliest and latest ``loaded_at`` in every file of ``lines``; as one span without a file when they aren't read from files."""
    span = [F.min("loaded_at"), F.max("loaded_at")]
    try:
        spans = lines.groupBy("_metadata.file_path").agg(*span)
    except AnalysisException:
        spans = lines.agg(F.lit(None).cast("string"), *span)
    return [tuple(r) for r in spans.collect() if r[1] is not None]


def summaries_by_load(sources: Sources, loads: list[tuple], with_metrics: bool) -> tuple[DataFrame, DataFrame | None]:
    """The spellings of flag combinations and, ``with_metrics``, the column profiles of the lines of every load, by ``_sw_load``.

    They are small, and all loads share one pass over the order lines for each of them.
    """
    shared_folder(sources.order_lines.sparkSession)
    number = F.lit(None).cast("int")
    for load, _, _, until in reversed(loads):
        number = F.when(F.col("loaded_at") <= instant(until), load).otherwise(number)
    lines = arriving_lines(sources, loads[0][2], loads[-1][3]).withColumn("_sw_load", number)
    profiles = profiles_by(lines, "_sw_load").checkpoint() if with_metrics else None
    return flag_spellings(lines, ["_sw_load"]).checkpoint(), profiles


def arriving_lines(
    sources: Sources, after: dt.datetime | None, until: dt.datetime, spans: list[tuple[str | None, dt.datetime, dt.datetime]] | None = None
) -> DataFrame:
    """Order lines with ``after < loaded_at <= until``; with their :func:`loaded_spans` only files that can hold some are read."""
    arrived = sources.order_lines.where(F.col("loaded_at") <= instant(until))
    if after is not None:
        arrived = arrived.where(F.col("loaded_at") > instant(after))
    if not spans or spans[0][0] is None:
        return arrived
    files = [file for file, first, last in spans if first <= until and (after is None or last > after)]
    return arrived.where(F.col("_metadata.file_path").isin(files))


def profiles_read(sources: Sources, number: int, extracted_at: dt.datetime | None, of_lines: DataFrame) -> dict[str, DataFrame]:
    """The column profile of every source table as far as a load reads it."""
    extracts = {name: getattr(sources, name) for name in ("product_extract", "state_extract", "region_extract")}
    read = {name: column_profile(rows.where(F.col("extracted_at") == instant(extracted_at))) for name, rows in extracts.items()}
    return read | {"order_lines": profile_of(of_lines, "_sw_load", number, sources.order_lines.schema)}


def _load(
    warehouse: Warehouse,
    sources: Sources,
    number: int,
    extracted_at: dt.datetime | None,
    after: dt.datetime | None,
    until: dt.datetime,
    flags: DataFrame,
    profiles: DataFrame | None,
    spans: list[tuple[str | None, dt.datetime, dt.datetime]],
) -> None:
    """Load the lines with ``after < loaded_at <= until`` and those left waiting by the load before."""
    store = warehouse.store
    if extracted_at is not None:
        warehouse.load_dimensions_of(sources, extracted_at)
    warehouse.add_flags(smallest_spellings(flags.where(F.col("_sw_load") == number)), until)
    if (store.version(APPENDED_LINES) or 0) < number:
        lines = arriving_lines(sources, after, until, spans).unionByName(waiting_lines(warehouse, number - 1))
        dims = (warehouse.table(name) for name in (DIM_PRODUCT, DIM_STATE, DIM_SALES_FLAGS, DIM_DATE))
        store.write(lines_by_outcome(lines, *dims), APPENDED_LINES, number, split_by="outcome")
    if profiles is not None:
        store_metrics(store, profiles_read(sources, number, extracted_at, profiles), number, extracted_at)
    publish(warehouse, number, extracted_at)
