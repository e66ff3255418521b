"""Expressions of the sales model: promotion flags and exact line amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def compared_code(code: Column, case_sensitive: bool = False) -> Column:
    """Promotion code as the warehouse compares it.

    Trailing spaces (U+0020 only) never count and, unless ``case_sensitive``,
    neither does letter case; leading and inner spaces do.  NULL stays NULL.
    """
    trimmed = F.rtrim(code)
    return trimmed if case_sensitive else F.lower(trimmed)


def has_discount(discount: Column) -> Column:
    """True when the line discount is positive; NULL, zero and negative give False."""
    return F.coalesce(discount > 0, F.lit(False))


def is_promo(code: Column) -> Column:
    """True when a promotion code is present, even an empty one."""
    return code.isNotNull()


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, computed exactly and rounded once to cents (half away from zero)."""
    return (quantity * unit_price).cast("decimal(18,2)")


def net_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Gross minus the line discount, from the unrounded product; a NULL discount gives NULL.

    The discount is an amount for the whole line, not a rate.
    """
    return (quantity * unit_price - discount).cast("decimal(18,2)")
