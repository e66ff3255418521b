"""Whitening of embeddings: uncorrelated components with variance 1, the widest direction first.

Coordinates are whole numbers, so the mean and every vector's distance from it
are exact.  The covariance is summed from centred coordinates, in one small
matrix per task.  Its pivoted Cholesky factor has the square roots of the
eigenvalues as singular values, so one-sided Jacobi rotations of the factor's
columns give both: the length of a rotated column is the root of an eigenvalue,
and its direction is the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = 2.0**52
_EXACT = pa.decimal128(38, 0)


def whole_coordinates(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * c) + shift`` of every coordinate as a long; NULL for one that is missing, not finite or beyond 2 ** 52."""

    def whole(c: Column) -> Column:
        scaled = c.cast("double") * scale
        return F.when(F.abs(scaled) < _WHOLE, F.floor(scaled) + shift)

    return F.transform(vector, whole)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _exact(whole: np.ndarray) -> np.ndarray:
    """The same numbers, as Python's unbounded integers where squares and sums could exceed 64 bits."""
    return whole if np.abs(whole).max(initial=0) < 1 << 24 else whole.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors of each length, and the sum of each of their coordinates."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        for size in np.unique(sizes[sizes > 0]).tolist():
            found = _exact(_matrix(batch.column(0).filter(pa.array(sizes == size)), size))
            n, total = totals.get(size, (0, np.zeros(size, object)))
            totals[size] = n + len(found), total + found.sum(0).astype(object)
    for size, (n, total) in totals.items():
        places = range(size)
        columns = [[size] * size, list(places), [n] * size, pa.array([Decimal(int(t)) for t in total], _EXACT)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "n", "total"])


def _products(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum, over all vectors, of the products of every two of their ``width`` centred values."""
    above = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = centred(_matrix(batch.column(0), size))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*above, total[above])], names=["a", "b", "product"])

    parts = vectors.mapInArrow(multiply, "a long, b long, product double")
    sums = parts.groupBy("a", "b").agg(F.sum("product").alias("product")).toArrow()
    a, b, product = (sums.column(name).to_numpy() for name in ("a", "b", "product"))
    out = np.zeros((width, width))
    out[a, b] = out[b, a] = product
    return out


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, taking the largest remaining diagonal value first.

    It has one column for each dimension that is more than rounding error.
    """
    left = np.diag(scatter).copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    factor = np.zeros((len(left), 0))
    while factor.shape[1] < len(left) and left.max() > least:
        pivot = int(np.argmax(left))
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` rotated in pairs until all are orthogonal, the longest first."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    half = len(order) // 2
    for _ in range(60):
        turned = False
        # Every two columns meet once, half of all columns at a time.
        for _ in order[1:]:
            one, other = order[:half], order[half:][::-1]
            x, y = columns[:, one], columns[:, other]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > 1e-15 * len(columns) * np.sqrt(xx * yy)
            turned |= bool(skew.any())
            ratio = (yy - xx) / np.where(skew, 2 * xy, 1)
            tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(ratio, 1)), 0)
            cosine = 1 / np.hypot(tangent, 1)
            columns[:, one], columns[:, other] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    lengths = np.linalg.norm(columns, axis=0)
    return columns[:, np.argsort(-lengths, kind="stable")[: factor.shape[1]]]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 8) -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)`` for every vector and component.

    ``vector_col`` holds arrays of longs.  ``n`` is the number of vectors,
    ``deviation`` the exact sum of ``(n * x - total) ** 2`` over a vector's
    coordinates, ``explained`` the component's share of the whole variance, and
    ``identity_error`` how far the covariance of the result is from the identity.
    Vectors that are NULL or empty, hold a NULL, or differ in length from most
    (of equally frequent lengths, from the longest) take no part.  Repeated rows
    count as often as they occur.  Directions in which the vectors don't vary
    have no component, so equal vectors, or a single one, give no rows.
    """
    rows = vectors.select(F.col(id_col), F.col(vector_col).alias("_vector"))
    rows = rows.where(F.col("_vector").isNotNull() & ~F.exists("_vector", lambda c: c.isNull()))
    sums = rows.select("_vector").mapInArrow(_sums, "size long, place long, n long, total decimal(38,0)")
    sums = sums.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
    fit = sums.orderBy(F.desc("n"), F.desc("size")).first()
    size, n = (fit["size"], fit["n"]) if fit else (1, 1)
    totals = [int(t["total"]) for t in fit["totals"]] if fit else [0]
    rows = rows.where(F.size("_vector") == size)

    # Whole numbers near the mean, and what is left to it as a part of n.
    near = np.array([t // n for t in totals])
    rest = np.array([t % n for t in totals])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near) - rest / n

    scatter = _products(rows.select("_vector"), size, centred, size)
    columns = rotated_columns(cholesky_factor(scatter))[:, :components]
    lengths = np.linalg.norm(columns, axis=0)
    width = len(lengths)
    explained = lengths**2 / max(np.trace(scatter), np.finfo(float).tiny)
    projection = columns / lengths**2 * np.sqrt(n)
    products = _products(rows.select("_vector"), size, lambda x: centred(x) @ projection, width)
    error = float(np.abs(products / n - np.eye(width)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            away = _exact(x - near)
            squares, along = (away * away).sum(1), (away * _exact(rest)).sum(1)
            exact = [pa.array([Decimal(v) for v in np.repeat(part, width).tolist()], _EXACT) for part in (squares, along)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), width)))
            numbers = pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)))
            values = [ids, numbers, *exact, pa.array((centred(x) @ projection).ravel()), pa.array(np.tile(explained, len(x)))]
            yield pa.RecordBatch.from_arrays(values, names=[id_col, "component", "squares", "along", "whitened", "explained"])

    results = T.StructType.fromDDL("component int, squares decimal(38,0), along decimal(38,0), whitened double, explained double")
    # (n * x - total) is n times the distance from the near number, less the rest.
    whole, left = F.lit(n).cast("decimal(19,0)"), F.lit(Decimal(sum(int(r) ** 2 for r in rest)))
    deviation = (whole * (whole * F.col("squares") - 2 * F.col("along")).cast("decimal(38,0)")).cast("decimal(38,0)") + left
    return rows.mapInArrow(project, T.StructType([rows.schema[id_col], *results])).select(
        id_col,
        "component",
        F.lit(n).cast("long").alias("n"),
        deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
