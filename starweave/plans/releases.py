"""Releases: the five warehouse tables as one load left them, published together.

A release is one small record that names the version of every table.  It is written
last, as a single table version, so readers go from one complete load to the next
and never see a dimension of one load beside the fact of another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.plans.warehouse import APPENDED_LINES, DIM_DATE, DIMENSIONS, FACT_SALES, FACT_SCHEMA, LOADED, TABLE_SCHEMAS, Warehouse
from starweave.sources.store import small_table

RELEASES = "releases"
RELEASED_TABLES = (DIM_DATE, *DIMENSIONS, FACT_SALES)

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_number", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("version", T.IntegerType()),
    ]
)


def last_release(warehouse: Warehouse) -> int:
    """Number of the release that readers see, 0 before the first."""
    return warehouse.store.version(RELEASES) or 0


def publish(warehouse: Warehouse, number: int, as_of: dt.datetime | None) -> None:
    """Make the present versions of all five tables release ``number``, once."""
    store = warehouse.store
    if last_release(warehouse) >= number:
        return
    versions = {name: store.version(APPENDED_LINES if name == FACT_SALES else name) or 0 for name in RELEASED_TABLES}
    rows = [(number, name, as_of, version) for name, version in versions.items()]
    store.write(small_table(warehouse.spark, rows, RELEASES_SCHEMA), RELEASES, number)


def _table(warehouse: Warehouse, name: str, version: int) -> DataFrame:
    if name == FACT_SALES:
        return warehouse.store.read_all(APPENDED_LINES, FACT_SCHEMA, until=version, part=LOADED)
    return warehouse.store.read(name, TABLE_SCHEMAS[name], version)


def released_tables(warehouse: Warehouse, number: int | None = None) -> dict[str, DataFrame]:
    """The five tables by name as release ``number`` (default: the last) holds them; all empty before the first."""
    record = warehouse.store.read(RELEASES, RELEASES_SCHEMA, number).collect()
    versions = {r["table_name"]: r["version"] for r in record}
    return {name: _table(warehouse, name, versions.get(name, 0)) for name in RELEASED_TABLES}


def release_sizes(warehouse: Warehouse) -> DataFrame:
    """``(release_number, table_name, as_of, row_count)`` of every table in every release; each version is counted once."""
    releases = warehouse.store.read_all(RELEASES, RELEASES_SCHEMA)
    sizes = None
    for name, version in sorted(tuple(r) for r in releases.select("table_name", "version").distinct().collect()):
        rows = _table(warehouse, name, version).agg(F.count("*").alias("row_count"))
        one = rows.select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), "row_count")
        sizes = one if sizes is None else sizes.unionByName(one)
    if sizes is None:
        return releases.select("release_number", "table_name", "as_of", F.lit(0).cast("long").alias("row_count"))
    return releases.join(sizes, ["table_name", "version"]).select("release_number", "table_name", "as_of", "row_count")
