"""The one-pass history replay against a plain-Python replay of the SCD2 rules, on random loads."""

import datetime as dt
import hashlib
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions import field_digest
from starweave.operators import Scd2Spec, scd2_history, scd2_merge

SPEC = Scd2Spec("k", "nk", ("name", "price"))
SNAP = T.StructType(
    [
        T.StructField("load_at", T.TimestampNTZType()),
        T.StructField("nk", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)
OPEN = dt.datetime(9999, 12, 31)


def digest(name, price):
    text = "|" + (name or "") + "|" + ("" if price is None else f"{price:.2f}")
    return hashlib.md5(text.encode("utf-16-le")).hexdigest()


def replay(loads):
    """Apply each load in turn, exactly as the rules read."""
    dim, top = [], 0
    for when, snap in loads:
        for row in dim:
            if row["cur"] and row["nk"] in snap and row["hash"] != digest(*snap[row["nk"]]):
                row["end"], row["cur"] = when, False
        current = {row["nk"] for row in dim if row["cur"]}
        for nk in sorted(snap):
            if nk not in current:
                top += 1
                name, price = snap[nk]
                dim.append(dict(k=top, nk=nk, name=name, price=price, start=when, end=OPEN, cur=True,
                                hash=digest(name, price)))
    return sorted((r["k"], r["nk"], r["name"], r["price"], r["start"], r["end"], r["cur"], r["hash"]) for r in dim)


attrs = st.tuples(st.sampled_from(["a", "b", "B", None]), st.sampled_from([None, Decimal("1.00"), Decimal("2.50")]))
load = st.dictionaries(st.integers(min_value=1, max_value=6), attrs, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(load, min_size=1, max_size=6))
def test_history_matches_the_rules(spark, snapshots):
    loads = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=30 * i), snap) for i, snap in enumerate(snapshots)]
    rows = [(when, nk, name, price) for when, snap in loads for nk, (name, price) in snap.items()]
    frame = spark.createDataFrame(rows, SNAP).withColumn(
        "hash_diff", field_digest([F.col("name"), F.col("price").cast("string")])
    )
    history = scd2_history(frame, SPEC, "load_at")
    got = sorted(tuple(r) for r in history.select(*SPEC.columns).collect())
    assert got == replay(loads)


def test_merges_match_the_rules(spark):
    snapshots = [{1: ("a", Decimal("1.00")), 2: ("b", None)}, {2: ("B", None), 3: ("a", None)}, {},
                 {1: ("a", Decimal("2.50")), 2: ("b", None)}, {1: ("a", Decimal("1.00")), 3: ("a", None)}]
    loads = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=30 * i), snap) for i, snap in enumerate(snapshots)]
    dim = spark.createDataFrame([], SPEC.schema(T.StructType(SNAP.fields + [T.StructField("hash_diff", T.StringType())])))
    for when, snap in loads:
        rows = [(when, nk, name, price) for nk, (name, price) in snap.items()]
        frame = spark.createDataFrame(rows, SNAP).withColumn(
            "hash_diff", field_digest([F.col("name"), F.col("price").cast("string")])
        ).drop("load_at")
        dim = scd2_merge(dim, frame, SPEC, when)
    got = sorted(tuple(r) for r in dim.select(*SPEC.columns).collect())
    assert got == replay(loads)
