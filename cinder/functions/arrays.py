"""Array-column arithmetic kept inside Spark's expression engine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def outer_product(a, b=None) -> Column:
    """Flattened a * b^T, row by row: element i * len(b) + j is a[i] * b[j]."""
    a = _c(a)
    b = a if b is None else _c(b)
    return F.flatten(F.transform(a, lambda u: F.transform(b, lambda v: u * v)))


def linear_map(col, matrix: Sequence[Sequence[float]]) -> Column:
    """y = M x for a fixed small matrix, unrolled into literal dot products."""
    x = _c(col)
    rows = []
    for row in matrix:
        terms = [F.lit(float(w)) * x[j] for j, w in enumerate(row)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        rows.append(total)
    return F.array(*rows)


def gaussian_g(col) -> Column:
    """Element-wise g(y) = y * exp(-y^2 / 2), the FastICA contrast."""
    return F.transform(_c(col), lambda y: y * F.exp(-(y * y) / 2.0))


def gaussian_g_prime(col) -> Column:
    """Element-wise g'(y) = (1 - y^2) * exp(-y^2 / 2)."""
    return F.transform(_c(col), lambda y: (F.lit(1.0) - y * y) * F.exp(-(y * y) / 2.0))


def subtract(a, b) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x - y)


def scale(a, factor) -> Column:
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.transform(_c(a), lambda x: x * f)


def matvec(matrix_col, vec_col, d) -> Column:
    """Row-major flattened d x d matrix column times a vector column."""
    m, v = _c(matrix_col), _c(vec_col)
    return F.transform(
        F.sequence(F.lit(0), d - 1),
        lambda i: F.aggregate(
            F.sequence(F.lit(0), d - 1), F.lit(0.0), lambda acc, j: acc + m[i * d + j] * v[j]
        ),
    )


def all_finite(col) -> Column:
    """True when every element is non-null and neither NaN nor infinite."""
    return F.forall(
        _c(col),
        lambda x: x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
    )
