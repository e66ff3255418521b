"""What every load reads, column by column, so that a broken delivery shows at once.

The profile is a query of its own rather than a by-product of the load: counters
kept during a write count rows twice when a lost executor makes Spark repeat a stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.scd2 import instant
from starweave.sources.store import TableStore

LOAD_METRICS = "load_metrics"

LOAD_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("load_number", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
    ]
)


_PROFILE = ("column_name", "row_count", "null_count", "min_value", "max_value")


def _struct(*parts: Column) -> Column:
    return F.struct(*[part.alias(name) for part, name in zip(parts, _PROFILE, strict=True)])


def _profiles(schema: T.StructType) -> Column:
    """One struct per column; the range is given as text, and only for numbers and dates."""

    def profile(field: T.StructField) -> Column:
        ranged = isinstance(field.dataType, (T.NumericType, T.DateType))
        ends = [(how(field.name) if ranged else F.lit(None)).cast("string") for how in (F.min, F.max)]
        return _struct(F.lit(field.name), F.count("*"), F.count_if(F.col(field.name).isNull()), *ends)

    return F.array(*map(profile, schema)).alias("columns")


def column_profile(rows: DataFrame) -> DataFrame:
    """``(column_name, row_count, null_count, min_value, max_value)`` per column, in one pass."""
    return rows.agg(_profiles(rows.schema)).select(F.inline("columns"))


def profiles_by(rows: DataFrame, group: str) -> DataFrame:
    """The column profiles of the rows of every value of ``group``, in one pass, for :func:`profile_of`."""
    return rows.groupBy(group).agg(_profiles(T.StructType([f for f in rows.schema if f.name != group])))


def profile_of(profiles: DataFrame, group: str, value: int, schema: T.StructType) -> DataFrame:
    """What :func:`column_profile` gives for the rows of one value of ``group``, also where there are none."""
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    without_rows = F.array(*[_struct(F.lit(name), zero, zero, none, none) for name in schema.fieldNames()])
    found = profiles.where(F.col(group) == value).agg(F.first("columns").alias("columns"))
    return found.select(F.inline(F.coalesce("columns", without_rows)))


def store_metrics(store: TableStore, profiles: Mapping[str, DataFrame], number: int, as_of: dt.datetime | None) -> None:
    """Store the column profiles of the tables that load ``number`` reads, once."""
    if (store.version(LOAD_METRICS) or 0) >= number:
        return
    metrics = None
    for name, profile in profiles.items():
        of_load = {"load_number": F.lit(number), "table_name": F.lit(name), "as_of": instant(as_of)}
        one = profile.withColumns(of_load).select(*LOAD_METRICS_SCHEMA.fieldNames())
        metrics = one if metrics is None else metrics.unionByName(one)
    store.write(metrics, LOAD_METRICS, number)


def load_metrics(store: TableStore) -> DataFrame:
    """The stored profiles of all loads, with the share of NULLs and its change since the load before."""
    share = F.try_divide(F.col("null_count").cast("double"), F.col("row_count"))
    before = F.lag("null_share").over(Window.partitionBy("table_name", "column_name").orderBy("load_number"))
    found = store.read_all(LOAD_METRICS, LOAD_METRICS_SCHEMA).withColumn("null_share", share)
    found = found.withColumn("null_share_change", F.col("null_share") - before)
    first = ["load_number", "table_name", "column_name", "as_of", "row_count", "null_count", "null_share", "null_share_change"]
    return found.select(*first, "min_value", "max_value")
