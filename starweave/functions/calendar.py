"""Calendar attributes of a date column, as built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date; a NULL date gives a NULL key and no range is checked."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_of_year(d: Column) -> Column:
    """Week number in which week 1 holds 1 January and every week starts on Sunday.

    Values run from 1 to 54.  This is not the ISO week that ``weekofyear`` returns:
    the day-of-year is shifted by the weekday of 1 January so that each Sunday
    starts a new week.
    """
    first_weekday = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday ... 7 = Saturday
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, such as ``January`` (``monthname`` would give ``Jan``)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as ``Monday`` (``dayname`` would give ``Mon``)."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday, decided by weekday number rather than by a localised name."""
    return F.dayofweek(d).isin(1, 7)
