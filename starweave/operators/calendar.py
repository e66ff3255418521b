"""Calendar dimension: one row per day of an inclusive date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.calendar import date_key, day_name, is_weekend, month_name, week_of_year

DEFAULT_START = dt.date(2018, 1, 1)
DEFAULT_END = dt.date(2022, 12, 31)


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar(
    spark: SparkSession,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with ten calendar columns.

    A start after the end gives no rows.  Days come from ``spark.range`` so the
    work is one set-based projection; ``sequence`` is avoided because it counts
    backwards when the bounds are reversed.
    """
    first, last = _as_date(start), _as_date(end)
    days = max((last - first).days + 1, 0)
    d = F.col("date")
    return (
        spark.range(days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
        .select(
            date_key(d).alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            month_name(d).alias("month_name"),
            day_name(d).alias("day_name"),
            week_of_year(d).alias("week_of_year"),
            is_weekend(d).alias("is_weekend"),
        )
    )
