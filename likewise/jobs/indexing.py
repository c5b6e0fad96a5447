"""Jobs that number users and businesses, split and batch users, and look up baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import indexing as I
from . import common
from .baskets import INTERACTIONS_SQL

USER_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx, user_id
FROM (SELECT DISTINCT user_id FROM ({INTERACTIONS_SQL}) WHERE user_id IS NOT NULL)
"""

ITEM_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY business_id) - 1 AS BIGINT) AS business_idx, business_id
FROM (SELECT DISTINCT business_id FROM ({INTERACTIONS_SQL}))
"""

_BOUNDS_SQL = f"""
SELECT u, CAST(floor(u * CAST(0.7 AS DOUBLE)) AS BIGINT) AS t
FROM (SELECT count(*) AS u FROM ({USER_INDEX_SQL}))
"""

USER_SPLIT_SQL = f"""
SELECT i.user_idx, i.user_id,
       CASE WHEN i.user_idx < b.t THEN 'train'
            WHEN i.user_idx >= b.t + 1 AND i.user_idx < b.u - 1 THEN 'validation'
            ELSE 'unused' END AS split
FROM ({USER_INDEX_SQL}) i, ({_BOUNDS_SQL}) b
"""


def user_batches_sql(batch_size: int = I.BATCH_SIZE) -> str:
    return f"""
SELECT split, batch_id, user_idx, user_id FROM (
  SELECT 'train' AS split, CAST(floor(i.user_idx / {batch_size}) AS BIGINT) AS batch_id,
         i.user_idx, i.user_id, floor(b.t / {batch_size}) AS n
  FROM ({USER_INDEX_SQL}) i, ({_BOUNDS_SQL}) b WHERE i.user_idx < b.t
  UNION ALL
  SELECT 'validation', CAST(floor((i.user_idx - b.t - 1) / {batch_size}) AS BIGINT),
         i.user_idx, i.user_id, floor((b.u - 1 - b.t - 1) / {batch_size})
  FROM ({USER_INDEX_SQL}) i, ({_BOUNDS_SQL}) b
  WHERE i.user_idx >= b.t + 1 AND i.user_idx < b.u - 1)
WHERE batch_id < n
"""


USER_BATCHES_SQL = user_batches_sql()

USER_RANGE_SQL = f"""
SELECT i.user_idx, i.user_id FROM ({USER_INDEX_SQL}) i, ({_BOUNDS_SQL}) b
WHERE i.user_idx >= 0 AND i.user_idx < b.t
"""


def batch_baskets_sql(batch_size: int = I.BATCH_SIZE) -> str:
    return f"""
SELECT b.split, b.batch_id, b.user_id, e.business_id
FROM ({user_batches_sql(batch_size)}) b JOIN ({INTERACTIONS_SQL}) e ON b.user_id = e.user_id
"""


BATCH_BASKETS_SQL = batch_baskets_sql()

ENCODE_INTERACTIONS_SQL = f"""
SELECT u.user_idx, i.business_idx
FROM ({INTERACTIONS_SQL}) e JOIN ({USER_INDEX_SQL}) u ON e.user_id = u.user_id
JOIN ({ITEM_INDEX_SQL}) i ON e.business_id = i.business_id
"""

DECODE_ORDINALS_SQL = f"SELECT user_id, business_id FROM ({INTERACTIONS_SQL}) WHERE user_id IS NOT NULL"

USER_ITEMS_SQL = f"""
SELECT e.user_id, e.business_id FROM ({INTERACTIONS_SQL}) e
WHERE e.user_id IN (SELECT user_id FROM ({USER_RANGE_SQL}))
"""


def user_index(spark: SparkSession, root: str) -> DataFrame:
    """Retained reviewers numbered 0..U-1 by ascending id."""
    edges = common.interactions(spark, root)
    return I.user_index(edges).frame


def item_index(spark: SparkSession, root: str) -> DataFrame:
    """The business vocabulary numbered 0..B-1 by ascending id."""
    edges = common.interactions(spark, root)
    return I.item_index(edges).frame


def _users(spark: SparkSession, root: str):
    edges = common.interactions(spark, root)
    users = I.user_index(edges)
    return edges, users, I.split_bounds(users.size)


def user_split(spark: SparkSession, root: str) -> DataFrame:
    """Each indexed reviewer labelled train, validation or unused."""
    _, users, split = _users(spark, root)
    return I.user_split(users.frame, split)


def user_batches(spark: SparkSession, root: str, batch_size: int = I.BATCH_SIZE) -> DataFrame:
    """Full batches of consecutive users within each split."""
    _, users, split = _users(spark, root)
    return I.user_batches(users.frame, split, batch_size)


def user_range(spark: SparkSession, root: str, start: int = 0, end: int | None = None) -> DataFrame:
    """Users with ordinal in [start, end); the training range by default."""
    _, users, split = _users(spark, root)
    return I.user_range(users.frame, start, split.train_end if end is None else end)


def batch_baskets(spark: SparkSession, root: str, batch_size: int = I.BATCH_SIZE) -> DataFrame:
    """Liked businesses of every batched user."""
    edges, users, split = _users(spark, root)
    return I.batch_baskets(I.user_batches(users.frame, split, batch_size), edges)


def encode_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions as (user ordinal, business ordinal)."""
    edges, users, items = common.indexed(spark, root)
    return I.encode_interactions(edges, users.frame, items.frame)


def decode_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Encoded interactions turned back into ids: a lossless round trip."""
    edges, users, items = common.indexed(spark, root)
    encoded = I.encode_interactions(edges, users.frame, items.frame)
    return I.decode_ordinals(encoded, users.frame, items.frame)


def user_items(spark: SparkSession, root: str, user_ids: list | None = None) -> DataFrame:
    """Interactions of chosen users; by default the users of the training range."""
    edges, users, split = _users(spark, root)
    if user_ids is None:
        requested = I.user_range(users.frame, 0, split.train_end).select("user_id")
    else:
        requested = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return I.user_items(edges, requested.select(F.col("user_id")))
