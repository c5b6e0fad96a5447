"""Reproducible randomness as column expressions.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a different
cluster draws different values.  Every random choice here is instead a pure
function of a purpose tag, a seed and the row's keys: the first 60 bits of an
MD5 digest of ``tag|seed|key1|key2...``.  The same expression is easy to state
in other SQL engines, e.g. ``('0x' || substr(md5(k), 1, 15))::BIGINT``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPAN = float(1 << HASH_BITS)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def hash_key(tag: str, seed, *keys) -> Column:
    """The text that is hashed: ``tag|seed|keys...`` (null keys are skipped)."""
    parts = [F.lit(tag), _as_col(seed).cast("string")]
    parts += [_as_col(k).cast("string") for k in keys]
    return F.concat_ws("|", *parts)


def keyed_hash(tag: str, seed, *keys) -> Column:
    """A 60-bit non-negative BIGINT, uniform over [0, 2^60)."""
    digest = F.md5(hash_key(tag, seed, *keys))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform(tag: str, seed, *keys) -> Column:
    """A double uniform in the open interval (0, 1)."""
    return (keyed_hash(tag, seed, *keys).cast("double") + F.lit(0.5)) / F.lit(HASH_SPAN)


def uniform_int(tag: str, seed, n, *keys) -> Column:
    """An integer uniform in [0, n) for a positive BIGINT ``n`` (bias below 2^-40 for n < 2^20)."""
    return F.pmod(keyed_hash(tag, seed, *keys), _as_col(n).cast("bigint"))


def standard_normal(tag: str, seed, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform over two keyed uniforms."""
    u1 = uniform(tag, seed, *keys, F.lit("a"))
    u2 = uniform(tag, seed, *keys, F.lit("b"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def normal_vector(tag: str, seed, width: int, stddev: float, *keys) -> Column:
    """An array of ``width`` independent N(0, stddev^2) draws keyed on ``keys``.

    Element ``j`` is keyed on ``(keys..., j)``, so the vector is the same
    whatever partition the row lives in.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: standard_normal(tag, seed, *keys, j) * F.lit(float(stddev)),
    )


def sql_keyed_hash(tag: str, seed, *key_sql: str) -> str:
    """The same hash as SQL text for DuckDB, used by reference queries in tests."""
    parts = [f"'{tag}'", f"CAST({seed} AS VARCHAR)"] + [f"CAST({k} AS VARCHAR)" for k in key_sql]
    return f"('0x' || substr(md5(concat_ws('|', {', '.join(parts)})), 1, 15))::BIGINT"
