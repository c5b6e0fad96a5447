"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns, kept inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a, b) -> Column:
    """Unnormalised dot product of two equal-length arrays."""
    a, b = _c(a), _c(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def dot_fixed(a, b, width: int) -> Column:
    """Dot product for arrays of a known width, as plain arithmetic inside generated code.

    Terms are added left to right like ``dot``, so both give the same double.
    """
    a, b = _c(a), _c(b)
    total = a[0] * b[0]
    for k in range(1, width):
        total = total + a[k] * b[k]
    return total


def norm(a) -> Column:
    """Euclidean length."""
    a = _c(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a, b) -> Column:
    """Cosine similarity; 0 when either vector is all zeros."""
    a, b = _c(a), _c(b)
    denom = norm(a) * norm(b)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b) / denom)


def angular_distance(cos: Column) -> Column:
    """Distance between unit vectors with this cosine: sqrt(2 - 2 cos), floored at 0."""
    return F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) - F.lit(2.0) * cos))


def normalize(a) -> Column:
    """Unit-length copy; an all-zero vector stays all zeros."""
    a = _c(a)
    n = norm(a)
    return F.when(n == 0, a).otherwise(F.transform(a, lambda x: x / n))


def sigmoid(z) -> Column:
    z = _c(z)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss_from_logit(z, y) -> Column:
    """Binary cross-entropy of sigmoid(z) against label y, computed without overflow."""
    z, y = _c(z), _c(y)
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def scale(a, s) -> Column:
    return F.transform(_c(a), lambda x: x * _c(s))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
