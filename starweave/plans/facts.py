"""Sales fact: one row per order line with surrogate keys, date keys and exact amounts.

Every lookup takes the current dimension row and drops lines that find
none; there is no unknown member.  Dimensions proven small are broadcast,
so the order lines are read once and never shuffled: the calendar check,
the three key lookups and the measures run in a single pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.calendar import date_key
from starweave.functions.sales import compared_code, gross_amount, net_amount
from starweave.operators.keys import DEFAULT_BROADCAST_ROWS, checked_broadcast, lookup_key, with_position
from starweave.operators.scd2 import current_rows
from starweave.plans.flags import CODE_KEY, FLAGS_NATURAL_KEY, with_flag_key
from starweave.sources.store import shared_folder

FACT_COLUMNS = [
    "order_number",
    "order_date_key",
    "ship_date_key",
    "product_key",
    "state_key",
    "flags_key",
    "quantity",
    "unit_price",
    "discount_amount",
    "gross_amount",
    "net_amount",
]


def with_date_keys(lines: DataFrame) -> DataFrame:
    """Add ``order_date_key`` and ``ship_date_key`` (``yyyymmdd``; NULL date, NULL key)."""
    return lines.withColumns(
        {"order_date_key": date_key(F.col("order_date")), "ship_date_key": date_key(F.col("ship_date"))}
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add ``gross_amount`` and ``net_amount`` in exact decimal arithmetic."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    return lines.withColumns({"gross_amount": gross_amount(q, p), "net_amount": net_amount(q, p, d)})


def line_date_keys(lines: DataFrame) -> DataFrame:
    return with_date_keys(lines).select("order_number", "order_date", "ship_date", "order_date_key", "ship_date_key")


def line_amounts(lines: DataFrame) -> DataFrame:
    return with_amounts(lines).select(
        "order_number", "quantity", "unit_price", "discount_amount", "gross_amount", "net_amount"
    )


def lookup_product(lines: DataFrame, product_dim: DataFrame, **kw) -> DataFrame:
    """Lines with the key of their current product; lines without one are dropped."""
    return lookup_key(lines, current_rows(product_dim), ["product_id"], ["product_id_nk"], "product_key", **kw)


def lookup_state(lines: DataFrame, state_dim: DataFrame, **kw) -> DataFrame:
    """Lines with the key of their customer's current state; lines without one are dropped."""
    return lookup_key(lines, current_rows(state_dim), ["customer_state_id"], ["state_id_nk"], "state_key", **kw)


def _flags_lookup_side(flags_dim: DataFrame, case_sensitive: bool) -> DataFrame:
    return current_rows(flags_dim).select(
        compared_code(F.col("promotion_code"), case_sensitive).alias(CODE_KEY),
        "has_discount",
        "is_promo",
        "flags_key",
    )


def lookup_flags(lines: DataFrame, flags_dim: DataFrame, case_sensitive: bool = False, **kw) -> DataFrame:
    """Lines with the key of their flag combination, the compared code matching null-safely."""
    keyed_lines = with_flag_key(lines, case_sensitive)
    side = _flags_lookup_side(flags_dim, case_sensitive)
    out = lookup_key(
        keyed_lines, side, list(FLAGS_NATURAL_KEY), list(FLAGS_NATURAL_KEY), "flags_key", null_safe=True, **kw
    )
    return out.drop(CODE_KEY, "has_discount", "is_promo")


def _ordered_in(rows: DataFrame, calendar: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Rows whose order date key is a day of ``calendar``."""
    days = calendar.select(F.col("date_key").alias("order_date_key")).distinct()
    return rows.join(checked_broadcast(days, max_broadcast_rows)[0], "order_date_key", "left_semi")


def sales_fact(
    lines: DataFrame,
    product_dim: DataFrame,
    state_dim: DataFrame,
    flags_dim: DataFrame,
    calendar: DataFrame | None = None,
    case_sensitive: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The sales fact of ``lines`` against the current rows of the three dimensions.

    With a ``calendar`` only lines whose order date key is one of its
    ``date_key`` values are kept (a NULL order date is dropped); without one
    order dates are not checked.  Ship dates are never checked and repeated
    lines give repeated rows.
    """
    rows = with_date_keys(with_position(lines))
    if calendar is not None:
        rows = _ordered_in(rows, calendar, max_broadcast_rows)
    kw = {"max_broadcast_rows": max_broadcast_rows}
    rows = lookup_product(rows, product_dim, **kw)
    rows = lookup_state(rows, state_dim, **kw)
    rows = lookup_flags(rows, flags_dim, case_sensitive, **kw)
    return with_amounts(rows).select(*FACT_COLUMNS)


def _lookup_version(
    rows: DataFrame, history: DataFrame, row_col: str, natural_key: str, key_col: str, max_broadcast_rows: int
) -> DataFrame:
    """``key_col`` of the version that held at the end of the order day, or of the first one for older orders.

    All versions of a member, at most one per load, travel as one array, so
    this is an ordinary key lookup with its hot keys.  The arrays are broadcast
    only when all versions together are few enough.
    """
    if history.count() > max_broadcast_rows:
        max_broadcast_rows = 0
    versions = history.groupBy(natural_key).agg(F.collect_list(F.struct("start_date", key_col)).alias("_sw_versions"))
    found = lookup_key(rows, versions, [row_col], [natural_key], "_sw_versions", max_broadcast_rows=max_broadcast_rows)
    begun = F.filter("_sw_versions", lambda v: v["start_date"].cast("date") <= F.col("order_date"))
    held = F.coalesce(F.array_max(begun), F.array_min("_sw_versions"))
    return found.withColumn(key_col, held[key_col]).drop("_sw_versions")


def point_in_time_fact(
    lines: DataFrame,
    product_history: DataFrame,
    state_history: DataFrame,
    flags_dim: DataFrame,
    calendar: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The calendar-checked fact with the product and state versions that held when each line was ordered.

    A version opened on the order day already holds.  When a line was loaded
    does not matter, so later extracts leave the keys of earlier orders alone.
    """
    rows = _ordered_in(with_date_keys(with_position(lines)), calendar, max_broadcast_rows)
    rows = _lookup_version(rows, product_history, "product_id", "product_id_nk", "product_key", max_broadcast_rows)
    rows = _lookup_version(rows, state_history, "customer_state_id", "state_id_nk", "state_key", max_broadcast_rows)
    rows = lookup_flags(rows, flags_dim, max_broadcast_rows=max_broadcast_rows)
    return with_amounts(rows).select(*FACT_COLUMNS)


def _looked_up(
    lines: DataFrame,
    product_dim: DataFrame,
    state_dim: DataFrame,
    flags_dim: DataFrame,
    calendar: DataFrame,
    case_sensitive: bool,
    max_broadcast_rows: int,
) -> DataFrame:
    """All lines with the keys of their current members and, as ``_sw_day_key``, of their day; NULL where there is none."""
    kw = {"max_broadcast_rows": max_broadcast_rows, "how": "left"}
    rows = with_flag_key(with_date_keys(with_position(lines)), case_sensitive)
    rows = lookup_key(rows, current_rows(product_dim), ["product_id"], ["product_id_nk"], "product_key", **kw)
    rows = lookup_key(rows, current_rows(state_dim), ["customer_state_id"], ["state_id_nk"], "state_key", **kw)
    rows = lookup_key(
        rows,
        _flags_lookup_side(flags_dim, case_sensitive),
        list(FLAGS_NATURAL_KEY),
        list(FLAGS_NATURAL_KEY),
        "flags_key",
        null_safe=True,
        **kw,
    )
    days = calendar.select(F.col("date_key").alias("_sw_day"), F.col("date_key").alias("_sw_day_key")).distinct()
    rows = lookup_key(rows, days, ["order_date_key"], ["_sw_day"], "_sw_day_key", **kw)
    return rows


def lines_by_outcome(
    lines: DataFrame,
    product_dim: DataFrame,
    state_dim: DataFrame,
    flags_dim: DataFrame,
    calendar: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every line once, with its ``outcome`` and the columns of the fact.

    ``loaded``: it is a fact row, as :func:`sales_fact` makes it.  ``waiting``:
    its product or state has no current row yet.  ``rejected``: no later load can
    take it, as it has no product, no state or an order date outside ``calendar``.
    The columns that only an order line has are NULL for fact rows.
    """
    rows = _looked_up(lines, product_dim, state_dim, flags_dim, calendar, False, max_broadcast_rows)
    hopeless = F.col("product_id").isNull() | F.col("customer_state_id").isNull() | F.col("_sw_day_key").isNull()
    unknown = F.col("product_key").isNull() | F.col("state_key").isNull()
    outcome = F.when(hopeless, "rejected").when(unknown, "waiting").otherwise("loaded")
    rows = with_amounts(rows).withColumn("outcome", outcome)
    of_lines = [F.when(F.col("outcome") != "loaded", F.col(c)).alias(c) for c in lines.columns if c not in FACT_COLUMNS]
    return rows.select(*FACT_COLUMNS, *of_lines, "outcome")


def lookup_misses(
    lines: DataFrame,
    product_dim: DataFrame,
    state_dim: DataFrame,
    flags_dim: DataFrame,
    calendar: DataFrame,
    case_sensitive: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """How many lines each check of the calendar-checked fact load rejects.

    Rows ``source``, ``product``, ``state``, ``flags``, ``order_date`` and
    ``loaded``; a line failing several checks counts under each.  Each check
    is a left lookup (broadcast when the side is proven small, hot keys split
    otherwise), so the lines are read once and counted in one aggregation.
    """
    rows = _looked_up(lines, product_dim, state_dim, flags_dim, calendar, case_sensitive, max_broadcast_rows)
    missing = {
        "product": F.col("product_key").isNull(),
        "state": F.col("state_key").isNull(),
        "flags": F.col("flags_key").isNull(),
        "order_date": F.col("_sw_day_key").isNull(),
    }
    any_missing = missing["product"] | missing["state"] | missing["flags"] | missing["order_date"]
    totals = rows.agg(
        F.count(F.lit(1)).alias("source"),
        *[F.count(F.when(m, 1)).alias(name) for name, m in missing.items()],
        F.count(F.when(~any_missing, 1)).alias("loaded"),
    )
    checks = ["source", "product", "state", "flags", "order_date", "loaded"]
    return totals.unpivot([], checks, "check_name", "rows").select("check_name", F.col("rows").cast("long"))


def ship_date_profile(fact: DataFrame, calendar: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Ship-date quality of a fact: NULL ship keys, ship keys outside the calendar, ships before order."""
    days, _ = checked_broadcast(
        calendar.select(F.col("date_key").alias("_sw_day")).distinct().withColumn("_sw_known", F.lit(True)),
        max_broadcast_rows,
    )
    rows = fact.join(days, fact["ship_date_key"] == days["_sw_day"], "left")
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count(F.when(F.col("ship_date_key").isNull(), 1)).cast("long").alias("null_ship_key_rows"),
        F.count(F.when(F.col("ship_date_key").isNotNull() & F.col("_sw_known").isNull(), 1))
        .cast("long")
        .alias("ship_outside_calendar_rows"),
        F.count(F.when(F.col("ship_date_key") < F.col("order_date_key"), 1)).cast("long").alias("ship_before_order_rows"),
    )


def fact_totals(fact: DataFrame) -> DataFrame:
    """Row count, exact gross and net totals, and the number of rows without a net amount."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_total"),
        F.sum("net_amount").cast("decimal(38,2)").alias("net_total"),
        F.count(F.when(F.col("net_amount").isNull(), 1)).cast("long").alias("null_net_rows"),
    )


def sales_by_month(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Exact gross and net totals per order month and product category.

    The fact is first summed per month and product, so only these sums meet
    the product dimension.  NULL amounts are skipped, and a NULL category is a group of its own.
    """
    totals = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("gross_amount", "net_amount")]
    month = F.floor(F.col("order_date_key") / 100).cast("int").alias("order_month")
    sums = fact.groupBy(month, "product_key").agg(*totals)
    year, of_year = F.floor(F.col("order_month") / 100).cast("int"), (F.col("order_month") % 100).cast("int")
    return (
        sums.join(product_dim.select("product_key", "product_category"), "product_key")
        .groupBy(year.alias("year"), of_year.alias("month"), "product_category")
        .agg(
            F.sum("gross_amount").cast("decimal(38,2)").alias("gross_total"),
            F.sum("net_amount").cast("decimal(38,2)").alias("net_total"),
        )
    )


def duplicate_lines(lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines that occur more than once with every column equal (NULL equal to NULL), with ``occurrences``.

    Most lines are unique, so grouping whole rows would shuffle the whole
    table.  Instead a 64-bit hash of every row is grouped first (map-side
    combined, 16 bytes a row cross the network), and only rows whose hash
    repeats are grouped again on all their columns, which keeps the result
    exact whatever the hash collides on.  The repeated hashes are computed
    once, and broadcast when there are few enough of them.
    """
    columns = lines.columns
    shared_folder(lines.sparkSession)
    hashed = lines.withColumn("_sw_row_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_sw_row_hash").count().where(F.col("count") > 1).select("_sw_row_hash").checkpoint()
    repeated, _ = checked_broadcast(repeated, max_broadcast_rows)
    return (
        hashed.join(repeated, "_sw_row_hash", "left_semi")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
