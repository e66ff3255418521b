import os

import numpy as np
from pyspark.sql import functions as F

from starweave.llm.jobs import whitened_embeddings
from starweave.llm.whitening import cholesky_factor, rotated_columns, whiten, whole_coordinates

SCHEMA = "vec_id long, vector array<long>, component string"


def reference(vectors):
    """Mean, eigenvalues and components of whole vectors by numpy's own solver."""
    x = np.array(vectors, float)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    return x.mean(0), values[::-1], components[:, ::-1]


def test_components_equal_those_of_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = whitened_embeddings(spark, folder).toPandas()
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    x = np.floor(1024 * np.array(table["embedding"].tolist(), float)).astype(int) + 100_000
    mean, values, components = reference(x)
    assert len(rows) == 8 * len(x)
    wide = rows.pivot(index="vec_id", columns="component", values="whitened").loc[table["vec_id"]].to_numpy()
    expected = (x - mean) @ components[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-8)
    assert np.allclose(np.cov(wide.T, bias=True), np.eye(8), atol=1e-9)
    shares = rows.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[:8] / values.sum(), rtol=1e-10)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"][0] < 1e-9
    exact = dict(zip(table["vec_id"], ((len(x) * x - x.sum(0)) ** 2).sum(1), strict=True))
    assert all(exact[i] == d for i, d in zip(rows["vec_id"], rows["deviation"], strict=True))


def test_vectors_that_take_no_part(spark):
    rows = [(1, [1, 5], "x"), (2, [4, 1], "x"), (None, [3, 3], None), (3, [3, 3], "x"), (3, [3, 3], "x")]
    left_out = [(4, None, "x"), (5, [1, None], "x"), (6, [], "x"), (7, [1, 2, 3], "x")]
    whole, some = (whiten(spark.createDataFrame(r, SCHEMA)).collect() for r in (rows + left_out, rows))
    one, other = (sorted((str(r["vec_id"]), r["component"], r["deviation"], round(r["whitened"], 9)) for r in rs) for rs in (whole, some))
    assert one == other
    assert len(some) == 10 and {r["n"] for r in some} == {5}


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([(1, [2, 2], "x"), (2, [2, 2], "x")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [i, 2 * i, 7], "x") for i in range(5)], SCHEMA))
    assert {r["component"] for r in line.collect()} == {1}


def test_far_coordinates_stay_exact(spark):
    far = 2**50
    rows = whiten(spark.createDataFrame([(1, [far, 0], "x"), (2, [-far + 1, 3], "x"), (3, [0, 0], "x")], SCHEMA)).collect()
    expected = {1: (3 * far - 1) ** 2 + 9, 2: (-3 * far + 2) ** 2 + 36, 3: 10}
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == expected


def test_coordinates_that_are_no_numbers(spark):
    df = spark.createDataFrame([([1.5, float("nan"), float("inf"), None, 1e300, -0.001],)], "v array<double>")
    assert df.select(whole_coordinates(F.col("v"), 1024, 100)).first()[0] == [1636, None, None, None, None, 98]


def test_factor_and_rotation():
    points = np.random.default_rng(5).normal(size=(50, 7)) @ np.diag([9, 5, 5, 1, 0.001, 0, 0])
    scatter = points.T @ points
    factor = cholesky_factor(scatter)
    assert factor.shape == (7, 5) and np.allclose(factor @ factor.T, scatter)
    columns = rotated_columns(factor)
    assert np.allclose((columns**2).sum(0), np.linalg.eigvalsh(scatter)[::-1][:5])
    assert np.allclose(columns @ columns.T, scatter)
