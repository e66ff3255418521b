"""Surrogate keys equal a plain ranking, whatever the partitioning of the input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starweave.operators import assign_keys


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text(max_size=3))), unique=True, max_size=60),
    partitions=st.integers(1, 9),
    after=st.integers(0, 1000),
)
def test_keys_equal_a_ranking(spark, keys, partitions, after):
    rows = spark.createDataFrame(keys, "a int, b string").repartition(partitions)
    keyed = assign_keys(rows, [F.col("a"), F.col("b").asc_nulls_first()], "k", after)
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    ranked = sorted(keys, key=lambda t: (t[0], t[1] is not None, (t[1] or "").encode("utf-8")))
    assert got == [(after + i + 1, a, b) for i, (a, b) in enumerate(ranked)]
