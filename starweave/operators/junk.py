"""Junk dimensions: one row per observed combination of low-cardinality attributes.

A junk dimension only grows.  A load appends the combinations it has not
seen before, matched null-safely on the natural key, and never closes or
changes an existing row, so loading the same rows twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.keys import assign_keys, max_key
from starweave.operators.scd2 import instant, open_end


def junk_merge(
    dim: DataFrame,
    combos: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    order_by: Sequence[Column],
    digest: Column,
    as_of,
) -> DataFrame:
    """``dim`` plus one new row per combination of ``combos`` not yet present.

    Both inputs carry the ``natural_key`` columns (compared forms, NULL
    matching NULL).  New rows get ``hash_diff = digest``, open validity from
    ``as_of`` and keys from one above the largest key in ``order_by`` order.
    The result has the columns of ``dim``.
    """
    known = dim.select(*[F.col(c).alias(f"_sw_known_{c}") for c in natural_key])
    cond = None
    for c in natural_key:
        part = combos[c].eqNullSafe(known[f"_sw_known_{c}"])
        cond = part if cond is None else cond & part
    unseen = combos.join(known, cond, "left_anti")
    rows = unseen.select(
        *combos.columns,
        instant(as_of).alias("start_date"),
        open_end().alias("end_date"),
        F.lit(True).alias("is_current"),
        digest.alias("hash_diff"),
    )
    keyed = assign_keys(rows, order_by, key_col, max_key(dim, key_col))
    return dim.unionByName(keyed.select(*dim.columns))
