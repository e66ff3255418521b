"""State dimension: customer states flattened with their sales region, kept as type-2 history.

The state and region extracts are taken at the same instants.  A snapshot
joins the states of an extract to the regions of the same extract, so
renaming a region versions all of its states; a state whose region is
missing from that extract is left out of the snapshot and stays as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.digest import field_digest
from starweave.operators.scd2 import Scd2Spec, instant, scd2_history, scd2_load_summary, scd2_merge
from starweave.operators.snapshot import validated_rows

STATE_ATTRS = ("state_code", "state_name", "time_zone", "region_id", "region_name")
STATE_DIM = Scd2Spec("state_key", "state_id_nk", STATE_ATTRS)

STATE_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("state_id_nk", T.IntegerType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("hash_diff", T.StringType()),
    ]
)
STATE_DIM_SCHEMA = STATE_DIM.schema(STATE_SNAPSHOT_SCHEMA)


def state_digest() -> Column:
    """Digest of ``'|' code '|' name '|' time_zone '|' region_id '|' region_name``, NULL as empty."""
    return field_digest(
        [
            F.col("state_code"),
            F.col("state_name"),
            F.col("time_zone"),
            F.col("region_id").cast("string"),
            F.col("region_name"),
        ]
    )


def _regions(region_extract: DataFrame) -> DataFrame:
    return validated_rows(region_extract, ["extracted_at", "region_id"], ["region_name"])


def state_row_hashes(state_extract: DataFrame, region_extract: DataFrame) -> DataFrame:
    """``extracted_at, state_id, hash_diff`` for every state row whose region exists in the same extract."""
    joined = state_extract.join(_regions(region_extract), ["extracted_at", "region_id"], "inner")
    return joined.select("extracted_at", "state_id", state_digest().alias("hash_diff"))


def state_snapshots(state_extract: DataFrame, region_extract: DataFrame) -> DataFrame:
    """Flattened, validated snapshot of every extract: ``extracted_at``, ``state_id_nk``, attributes, digest."""
    states = validated_rows(
        state_extract, ["extracted_at", "state_id"], ["state_code", "state_name", "time_zone", "region_id"]
    )
    joined = states.join(_regions(region_extract), ["extracted_at", "region_id"], "inner")
    return joined.select(
        "extracted_at",
        F.col("state_id").alias("state_id_nk"),
        *STATE_ATTRS,
        state_digest().alias("hash_diff"),
    )


def latest_state_extract(state_extract: DataFrame) -> dt.datetime | None:
    return state_extract.agg(F.max("extracted_at")).first()[0]


def state_snapshot(
    state_extract: DataFrame,
    region_extract: DataFrame,
    extracted_at: dt.datetime | None = None,
) -> DataFrame:
    """Flattened snapshot of one extract (default: the latest), without ``extracted_at``."""
    when = extracted_at if extracted_at is not None else latest_state_extract(state_extract)
    at = instant(when)
    return state_snapshots(
        state_extract.where(F.col("extracted_at") == at), region_extract.where(F.col("extracted_at") == at)
    ).drop("extracted_at")


def state_history(state_extract: DataFrame, region_extract: DataFrame) -> DataFrame:
    """State dimension after loading every extract in order, one load per extract."""
    return scd2_history(state_snapshots(state_extract, region_extract), STATE_DIM, "extracted_at")


def load_state_dim(
    dim: DataFrame,
    state_extract: DataFrame,
    region_extract: DataFrame,
    extracted_at: dt.datetime | None = None,
    as_of=None,
) -> DataFrame:
    """One SCD2 load of an extract (default: the latest) into ``dim``."""
    when = extracted_at if extracted_at is not None else latest_state_extract(state_extract)
    snapshot = state_snapshot(state_extract, region_extract, when)
    # The snapshot holds one row per state_id by construction, so it needs no second check.
    return scd2_merge(dim, snapshot, STATE_DIM, as_of if as_of is not None else when, validate=False)


def state_load_summary(state_extract: DataFrame, region_extract: DataFrame) -> DataFrame:
    """Per-extract counts of the state history replay."""
    return scd2_load_summary(
        state_snapshots(state_extract, region_extract),
        STATE_DIM,
        "extracted_at",
        state_extract.select("extracted_at"),
    )
