"""Loading a warehouse: the five tables in dependency order, persisted in a TableStore.

A full load stores the calendar, the product, state and flags dimensions and the
fact one after another, so a failed step leaves all later tables as they were.  Calendar and fact are replaced on every run; the three
dimensions accumulate.  Dimensions are written and read back before the
fact is built, so the fact always carries
the stored surrogate keys.  Every write publishes a new table version only
after it is complete (see :mod:`starweave.sources.store`), so a failed or
stopped load leaves each previous table readable, and a rerun with the
same inputs and ``as_of`` ends with the same tables, keys included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.calendar import DEFAULT_END, DEFAULT_START, calendar
from starweave.operators.scd2 import Scd2Spec, apply_changes, instant, keyed_changes
from starweave.plans.concurrent import run_together
from starweave.plans.facts import sales_fact
from starweave.plans.flags import FLAGS_DIM_SCHEMA, append_flags, observed_flags
from starweave.plans.products import PRODUCT_DIM, PRODUCT_DIM_SCHEMA, latest_extract, product_snapshot
from starweave.plans.states import STATE_DIM, STATE_DIM_SCHEMA, latest_state_extract, state_snapshot
from starweave.sources.extracts import Sources
from starweave.sources.store import TableStore

DIM_DATE = "dim_date"
DIM_PRODUCT = "dim_product"
DIM_STATE = "dim_state"
DIM_SALES_FLAGS = "dim_sales_flags"
FACT_SALES = "fact_sales"
LOAD_LOG = "load_log"
# What incremental loads append: all lines of a load, split by their outcome.
APPENDED_LINES = "order_lines_loaded"
LOADED = "outcome=loaded"

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date_key", T.IntegerType()),
        T.StructField("ship_date_key", T.IntegerType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("state_key", T.LongType()),
        T.StructField("flags_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("discount_amount", T.DecimalType(18, 2)),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("net_amount", T.DecimalType(18, 2)),
    ]
)

LOAD_LOG_SCHEMA = T.StructType([T.StructField("extracted_at", T.TimestampNTZType())])

TABLE_SCHEMAS = {
    DIM_DATE: CALENDAR_SCHEMA,
    DIM_PRODUCT: PRODUCT_DIM_SCHEMA,
    DIM_STATE: STATE_DIM_SCHEMA,
    DIM_SALES_FLAGS: FLAGS_DIM_SCHEMA,
    FACT_SALES: FACT_SCHEMA,
    LOAD_LOG: LOAD_LOG_SCHEMA,
}

ALL_PARTS = frozenset({"calendar", "dimensions", "facts"})
DIMENSIONS = (DIM_PRODUCT, DIM_STATE, DIM_SALES_FLAGS)


def extract_instants(sources: Sources) -> list[dt.datetime]:
    """When the product and state extracts were taken, in order (one value per extract)."""
    taken = sources.product_extract.select("extracted_at").union(sources.state_extract.select("extracted_at"))
    return sorted(r[0] for r in taken.distinct().collect())


class Warehouse:
    """The sales star schema stored in a :class:`TableStore`."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def table(self, name: str) -> DataFrame:
        """The published version of a table; a missing table reads as empty."""
        return self.store.read(name, TABLE_SCHEMAS[name])

    def _write(self, df: DataFrame, name: str) -> None:
        self.store.write(df.select(*TABLE_SCHEMAS[name].fieldNames()), name)

    def load_calendar(self, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> None:
        """Replace ``dim_date`` with the days from ``start`` to ``end``."""
        self._write(calendar(self.spark, start, end), DIM_DATE)

    def load_dimensions(self, sources: Sources, as_of=None, extracted_at: dt.datetime | None = None) -> None:
        """Load product and state from one extract (default: each source's latest) and the flags of all lines.

        ``as_of`` defaults to the latest product extract instant.
        """
        product_at = extracted_at if extracted_at is not None else latest_extract(sources.product_extract)
        if as_of is None:
            as_of = product_at
        state_at = extracted_at if extracted_at is not None else latest_state_extract(sources.state_extract)
        product = product_snapshot(sources.product_extract, product_at)
        self._load_scd2(DIM_PRODUCT, product, PRODUCT_DIM, as_of)
        state = state_snapshot(sources.state_extract, sources.region_extract, state_at)
        self._load_scd2(DIM_STATE, state, STATE_DIM, as_of)
        self.load_flags(sources, as_of)

    def _load_scd2(self, name: str, snapshot: DataFrame, spec: Scd2Spec, as_of) -> None:
        """One SCD2 load of ``snapshot`` into stored dimension ``name``.

        A load opens a version for every key it changes, so when it opens
        none the dimension stays as it is and no new version is written.
        """
        dim = self.table(name)
        changes = keyed_changes(dim, snapshot, spec, as_of)
        if changes.limit(1).count():
            self._write(apply_changes(dim, changes, spec, as_of), name)

    def load_flags(self, sources: Sources, as_of) -> None:
        """Append the unseen flag combinations of all order lines to ``dim_sales_flags``."""
        self.add_flags(observed_flags(sources.order_lines), as_of)

    def add_flags(self, observed: DataFrame, as_of) -> None:
        """Append those of the observed flag combinations that ``dim_sales_flags`` does not hold yet."""
        dim = self.table(DIM_SALES_FLAGS)
        merged = append_flags(dim, observed, as_of)
        if merged.count() > dim.count():
            self._write(merged, DIM_SALES_FLAGS)

    def build_facts(self, sources: Sources, calendar_check: bool = True) -> DataFrame:
        """The fact rebuilt from all order lines against the stored dimensions (and calendar)."""
        return sales_fact(
            sources.order_lines,
            self.table(DIM_PRODUCT),
            self.table(DIM_STATE),
            self.table(DIM_SALES_FLAGS),
            self.table(DIM_DATE) if calendar_check else None,
        )

    def load_facts(self, sources: Sources, calendar_check: bool = True) -> None:
        """Replace ``fact_sales``; the previous fact stays readable until the new one is committed."""
        self._write(self.build_facts(sources, calendar_check), FACT_SALES)

    def load(
        self,
        sources: Sources,
        as_of=None,
        start: str | dt.date = DEFAULT_START,
        end: str | dt.date = DEFAULT_END,
        only: Iterable[str] = ALL_PARTS,
    ) -> None:
        """Full or partial load: any of ``calendar``, ``dimensions`` and ``facts``; the fact comes last."""
        parts = set(only)
        unknown = parts - ALL_PARTS
        if unknown:
            raise ValueError(f"unknown load parts: {sorted(unknown)}")
        # One after another, so that a failed step leaves all later tables as they were.
        if "calendar" in parts:
            self.load_calendar(start, end)
        if "dimensions" in parts:
            self.load_dimensions(sources, as_of)
        if "facts" in parts:
            self.load_facts(sources)

    def loaded_extracts(self) -> set[dt.datetime]:
        """Extract instants whose dimension load has completed (a few rows, one per extract)."""
        return {r[0] for r in self.table(LOAD_LOG).collect()}

    def quarterly_loads(
        self,
        sources: Sources,
        start: str | dt.date = DEFAULT_START,
        end: str | dt.date = DEFAULT_END,
        stop_after: int | None = None,
    ) -> bool:
        """Replay every extract as a stored dimension load, in order, then rebuild the fact.

        An extract whose load is recorded in ``load_log`` is skipped, so a run
        that stopped resumes where it stopped.  A load interrupted before it
        was recorded is repeated, which changes nothing because reloading the
        same snapshot with the same ``as_of`` is a no-op.  ``stop_after``
        stops after that many new loads and returns False (used to exercise
        resumption); True means the warehouse is complete.
        """
        instants = extract_instants(sources)
        done = self.loaded_extracts()
        performed = 0
        for when in instants:
            if when in done:
                continue
            if stop_after is not None and performed >= stop_after:
                return False
            self.load_dimensions_of(sources, when)
            log = self.table(LOAD_LOG).union(self.spark.range(1).select(instant(when).alias("extracted_at")))
            self._write(log, LOAD_LOG)
            performed += 1
        flags_as_of = latest_extract(sources.product_extract) or max(instants, default=None)
        run_together(lambda: self.load_flags(sources, flags_as_of), lambda: self.load_calendar(start, end))
        self.load_facts(sources)
        return True

    def load_dimensions_of(self, sources: Sources, when: dt.datetime) -> None:
        """Load product and state from the extract taken at ``when``, with ``as_of = when``."""
        run_together(
            lambda: self._load_scd2(DIM_PRODUCT, product_snapshot(sources.product_extract, when), PRODUCT_DIM, when),
            lambda: self._load_scd2(
                DIM_STATE, state_snapshot(sources.state_extract, sources.region_extract, when), STATE_DIM, when
            ),
        )

    def dimension_sizes(self, names: Iterable[str] = DIMENSIONS) -> DataFrame:
        """``dim, row_count, current_rows`` of stored dimensions."""
        out = None
        for name in names:
            table = self.table(name)
            one = table.agg(
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.count(F.when(F.col("is_current"), 1))
                .cast("long")
                .alias("current_rows"),
            ).select(F.lit(name).alias("dim"), "row_count", "current_rows")
            out = one if out is None else out.unionByName(one)
        return out
