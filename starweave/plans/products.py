"""Product dimension: type-2 history of the product catalogue extracts.

Eight attributes are tracked: sku, name, category, item group, kit type,
channels, demographic and retail price.  Each extract becomes a validated
snapshot (one row per product_id) that is loaded with the generic SCD2
operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.digest import field_digest, money_text
from starweave.operators.late_loads import scd2_late_merge
from starweave.operators.scd2 import (
    Scd2Spec,
    instant,
    current_rows,
    scd2_history,
    scd2_load_summary,
    scd2_merge,
    valid_at,
)
from starweave.operators.snapshot import conflicting_keys, rejected_rows, validated_rows
from starweave.sources.extracts import PRODUCT_EXTRACT_SCHEMA

PRODUCT_ATTRS = (
    "product_sku",
    "product_name",
    "product_category",
    "item_group",
    "kit_type",
    "channels",
    "demographic",
    "retail_price",
)
PRODUCT_DIM = Scd2Spec("product_key", "product_id_nk", PRODUCT_ATTRS)

_TYPES = {f.name: f.dataType for f in PRODUCT_EXTRACT_SCHEMA.fields}
PRODUCT_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("product_id_nk", T.LongType())]
    + [T.StructField(a, _TYPES[a]) for a in PRODUCT_ATTRS]
    + [T.StructField("hash_diff", T.StringType())]
)
PRODUCT_DIM_SCHEMA = PRODUCT_DIM.schema(PRODUCT_SNAPSHOT_SCHEMA)


def product_digest() -> Column:
    """Digest of ``'|' sku '|' name '|' category '|' item_group '|' kit_type '|' channels '|' demographic '|' price``.

    NULL fields count as empty, channels is a plain integer and the price has two decimals.
    """
    return field_digest(
        [
            F.col("product_sku"),
            F.col("product_name"),
            F.col("product_category"),
            F.col("item_group"),
            F.col("kit_type"),
            F.col("channels").cast("string"),
            F.col("demographic"),
            money_text(F.col("retail_price")),
        ]
    )


def latest_extract(extract: DataFrame) -> dt.datetime | None:
    """Latest ``extracted_at`` of an extract table."""
    return extract.agg(F.max("extracted_at")).first()[0]


def product_row_hashes(extract: DataFrame) -> DataFrame:
    """``extracted_at, product_id, hash_diff`` of every extract row with a product_id, repeats kept."""
    return extract.where(F.col("product_id").isNotNull()).select(
        "extracted_at", "product_id", product_digest().alias("hash_diff")
    )


def product_snapshots(extract: DataFrame) -> DataFrame:
    """Validated snapshot of every extract: ``extracted_at``, ``product_id_nk``, attributes, ``hash_diff``.

    NULL product_ids and product_ids with conflicting rows in an extract are left out.
    """
    valid = validated_rows(extract, ["extracted_at", "product_id"], PRODUCT_ATTRS)
    return valid.select(
        "extracted_at",
        F.col("product_id").alias("product_id_nk"),
        *PRODUCT_ATTRS,
        product_digest().alias("hash_diff"),
    )


def product_snapshot(extract: DataFrame, extracted_at: dt.datetime | None = None) -> DataFrame:
    """Validated snapshot of one extract (default: the latest), without ``extracted_at``."""
    when = extracted_at if extracted_at is not None else latest_extract(extract)
    one = extract.where(F.col("extracted_at") == instant(when))
    return product_snapshots(one).drop("extracted_at")


def product_rejects(extract: DataFrame) -> DataFrame:
    """Extract rows that cannot be loaded, with ``reason`` ``null_key`` or ``conflict``."""
    return rejected_rows(extract, "extracted_at", "product_id", PRODUCT_ATTRS)


def product_history(extract: DataFrame) -> DataFrame:
    """Product dimension after loading every extract in order, one load per extract."""
    return scd2_history(product_snapshots(extract), PRODUCT_DIM, "extracted_at")


def version_changes(history: DataFrame) -> DataFrame:
    """Every version of ``history`` with its number and, per tracked attribute, whether it differs from the version before.

    NULL and empty text are equal, as in the digest; a product's first version has NULL flags.
    """
    versions = Window.partitionBy("product_id_nk").orderBy("start_date")
    flags = []
    for attr in PRODUCT_ATTRS:
        value = F.coalesce(F.col(attr).cast("string"), F.lit(""))
        name = attr.removeprefix("product_").removeprefix("retail_")
        flags.append((value != F.lag(value).over(versions)).alias(f"{name}_changed"))
    number = F.row_number().over(versions).alias("version_number")
    return history.select("product_key", "product_id_nk", "start_date", number, *flags)


def load_product_dim(
    dim: DataFrame,
    extract: DataFrame,
    extracted_at: dt.datetime | None = None,
    as_of=None,
) -> DataFrame:
    """One SCD2 load of an extract (default: the latest) into ``dim``; ``as_of`` defaults to the extract instant."""
    when = extracted_at if extracted_at is not None else latest_extract(extract)
    snapshot = product_snapshot(extract, when)
    # The snapshot holds one row per product_id by construction, so it needs no second check.
    return scd2_merge(dim, snapshot, PRODUCT_DIM, as_of if as_of is not None else when, validate=False)


def load_late_extract(dim: DataFrame, extract: DataFrame, extracted_at: dt.datetime) -> DataFrame:
    """``dim`` after loading the extract taken at ``extracted_at``, whether or not newer ones are loaded."""
    newer = product_snapshots(extract.where(F.col("extracted_at") > instant(extracted_at)))
    return scd2_late_merge(dim, product_snapshot(extract, extracted_at), newer, PRODUCT_DIM, extracted_at, "extracted_at")


def product_load_summary(extract: DataFrame) -> DataFrame:
    """Per-extract counts of the history replay, with rejected keys and NULL-key rows."""
    base = scd2_load_summary(
        product_snapshots(extract), PRODUCT_DIM, "extracted_at", extract.select("extracted_at")
    )
    rejected = (
        conflicting_keys(extract, ["extracted_at", "product_id"], PRODUCT_ATTRS)
        .groupBy("extracted_at")
        .agg(F.count(F.lit(1)).cast("long").alias("rejected_keys"))
    )
    null_rows = (
        extract.where(F.col("product_id").isNull())
        .groupBy("extracted_at")
        .agg(F.count(F.lit(1)).cast("long").alias("null_key_rows"))
    )
    return (
        base.join(rejected, "extracted_at", "left")
        .join(null_rows, "extracted_at", "left")
        .fillna(0, ["rejected_keys", "null_key_rows"])
    )


def withdrawn_but_current(history: DataFrame, extract: DataFrame) -> DataFrame:
    """Current products that have no row in the latest extract (deletions are not detected)."""
    latest = latest_extract(extract)
    listed = extract.where(F.col("extracted_at") == instant(latest)).select(
        F.col("product_id").alias("product_id_nk")
    )
    return (
        current_rows(history)
        .join(listed, "product_id_nk", "left_anti")
        .select("product_key", "product_id_nk", "start_date")
    )


def current_products(history: DataFrame) -> DataFrame:
    """Current version of every product ever loaded, without ``is_current`` and ``end_date``."""
    return current_rows(history).drop("is_current", "end_date")


def products_valid_at(history: DataFrame, at) -> DataFrame:
    """Product versions valid at instant ``at``."""
    return valid_at(history, at)
