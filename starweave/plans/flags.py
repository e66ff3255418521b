"""Junk dimension of sales flags: promotion code, discount flag and promotion flag.

Only combinations that occur in the order lines are stored, never the cross
product.  Promotion codes are compared without trailing spaces and, by
default, without letter case; the stored spelling of a group is its
smallest raw spelling in code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.digest import field_digest, flag_text
from starweave.functions.sales import compared_code, has_discount, is_promo
from starweave.operators.junk import junk_merge
from starweave.operators.keys import assign_keys
from starweave.operators.scd2 import open_end

CODE_KEY = "_sw_code_key"
FLAGS_NATURAL_KEY = (CODE_KEY, "has_discount", "is_promo")

FLAGS_DIM_SCHEMA = T.StructType(
    [
        T.StructField("flags_key", T.LongType()),
        T.StructField("promotion_code", T.StringType()),
        T.StructField("has_discount", T.BooleanType()),
        T.StructField("is_promo", T.BooleanType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("hash_diff", T.StringType()),
    ]
)


def flags_digest() -> Column:
    """Digest of ``'|' code '|' has_discount '|' is_promo``: NULL code as ``<NULL>``, flags as 1 or 0."""
    return field_digest(
        [F.col("promotion_code"), flag_text(F.col("has_discount")), flag_text(F.col("is_promo"))],
        null_token="<NULL>",
    )


def natural_key_order() -> list[Column]:
    """NULL code first, then compared codes in code-point order, then False before True."""
    return [F.col(CODE_KEY).asc_nulls_first(), F.col("has_discount").asc(), F.col("is_promo").asc()]


def with_flag_key(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Order lines with the compared code, ``has_discount`` and ``is_promo`` added."""
    code = F.col("promotion_code")
    return lines.withColumns(
        {
            CODE_KEY: compared_code(code, case_sensitive),
            "has_discount": has_discount(F.col("discount_amount")),
            "is_promo": is_promo(code),
        }
    )


def flag_spellings(lines: DataFrame, group: Sequence[str] = (), case_sensitive: bool = False) -> DataFrame:
    """The distinct raw spellings of all combinations, within each value of ``group``, for :func:`smallest_spellings`."""
    return with_flag_key(lines, case_sensitive).select(*group, *FLAGS_NATURAL_KEY, "promotion_code").distinct()


def smallest_spellings(rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per combination, within each value of ``group``: its natural key and smallest raw spelling."""
    return rows.groupBy(*group, *FLAGS_NATURAL_KEY).agg(F.min("promotion_code").alias("promotion_code"))


def observed_flags(lines: DataFrame, group: Sequence[str] = (), case_sensitive: bool = False) -> DataFrame:
    """The combinations of ``lines`` with their smallest raw spelling."""
    return smallest_spellings(with_flag_key(lines, case_sensitive), group)


def flag_combinations(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Distinct observed ``(promotion_code, has_discount, is_promo)``, one per compared code and flags."""
    return observed_flags(lines, case_sensitive=case_sensitive).select("promotion_code", "has_discount", "is_promo")


def flag_row_hashes(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Observed flag combinations with their digest."""
    return flag_combinations(lines, case_sensitive).withColumn("hash_diff", flags_digest())


def load_flags_dim(dim: DataFrame, lines: DataFrame, as_of, case_sensitive: bool = False) -> DataFrame:
    """Append to ``dim`` the flag combinations of ``lines`` it does not hold yet."""
    return append_flags(dim, observed_flags(lines, case_sensitive=case_sensitive), as_of, case_sensitive)


def append_flags(dim: DataFrame, observed: DataFrame, as_of, case_sensitive: bool = False) -> DataFrame:
    """Append to ``dim`` those of the :func:`observed_flags` it does not hold yet."""
    combos = observed.select("promotion_code", "has_discount", "is_promo", CODE_KEY)
    known = dim.withColumn(CODE_KEY, compared_code(F.col("promotion_code"), case_sensitive))
    merged = junk_merge(
        known, combos, "flags_key", FLAGS_NATURAL_KEY, natural_key_order(), flags_digest(), as_of
    )
    return merged.select(*FLAGS_DIM_SCHEMA.fieldNames())


def flags_by_month(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """The flags dimension that monthly loads of ``lines``, by month of ``loaded_at``, would build.

    Each month is a batch whose ``as_of`` is the first instant of the next
    month; a combination is appended by the first batch containing it, with
    that batch's smallest spelling.  Rather than replaying the batches one
    by one, the first batch of every combination is found in one grouping
    (per month and combination, partially aggregated) and one window per
    combination, whose group holds at most one row per month.
    """
    month = F.date_trunc("month", F.col("loaded_at")).cast("timestamp_ntz").alias("_sw_month")
    per_month = observed_flags(lines.withColumn("_sw_month", month), ["_sw_month"], case_sensitive)
    w = Window.partitionBy(*FLAGS_NATURAL_KEY).orderBy("_sw_month")
    first = per_month.withColumn("_sw_rank", F.row_number().over(w)).where(F.col("_sw_rank") == 1)
    rows = first.select(
        "promotion_code",
        "has_discount",
        "is_promo",
        F.add_months(F.col("_sw_month").cast("date"), 1).cast("timestamp_ntz").alias("start_date"),
        open_end().alias("end_date"),
        F.lit(True).alias("is_current"),
        flags_digest().alias("hash_diff"),
        CODE_KEY,
    )
    keyed = assign_keys(rows, [F.col("start_date"), *natural_key_order()], "flags_key")
    return keyed.select(*FLAGS_DIM_SCHEMA.fieldNames())


def spelling_variants(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Every raw promotion code with the stored spelling of its compared code and its line count."""
    raw = (
        lines.where(F.col("promotion_code").isNotNull())
        .groupBy("promotion_code")
        .agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    )
    # A group holds the distinct raw spellings of one compared code: a handful of rows.
    w = Window.partitionBy(compared_code(F.col("promotion_code"), case_sensitive))
    return raw.select("promotion_code", F.min("promotion_code").over(w).alias("stored_spelling"), "line_count")
