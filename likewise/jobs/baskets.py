"""Jobs over reviews: likes, baskets, interactions, dimensions and dataset sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets as B
from . import common

POSITIVE_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, "date", text FROM reviews WHERE stars > 4
"""

USER_REVIEW_COUNTS_SQL = """
SELECT user_id, count(business_id) AS length FROM reviews WHERE stars > 4 GROUP BY user_id
"""

def user_baskets_sql(source: str = "reviews") -> str:
    return f"""
SELECT user_id, count(business_id) AS length,
       coalesce(list_sort(list(DISTINCT business_id) FILTER (WHERE business_id IS NOT NULL)), [])
         AS business_ids_list
FROM {source} WHERE stars > 4 GROUP BY user_id
"""


def active_baskets_sql(source: str = "reviews") -> str:
    return f"SELECT * FROM ({user_baskets_sql(source)}) WHERE length > 5"


def interactions_sql(source: str = "reviews") -> str:
    return f"SELECT user_id, unnest(business_ids_list) AS business_id FROM ({active_baskets_sql(source)})"


USER_BASKETS_SQL = user_baskets_sql()
ACTIVE_BASKETS_SQL = active_baskets_sql()
INTERACTIONS_SQL = interactions_sql()

DISTINCT_USERS_SQL = f"SELECT DISTINCT user_id FROM ({INTERACTIONS_SQL})"

DISTINCT_ITEMS_SQL = f"SELECT DISTINCT business_id FROM ({INTERACTIONS_SQL})"

DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({USER_BASKETS_SQL})) AS grouped_users,
       (SELECT count(*) FROM ({INTERACTIONS_SQL})) AS interactions,
       (SELECT count(*) FROM ({DISTINCT_USERS_SQL})) AS users,
       (SELECT count(*) FROM ({DISTINCT_ITEMS_SQL})) AS businesses
"""

DIMENSION_PREVIEW_SQL = f"""
SELECT dimension, CAST(rank AS INTEGER) AS rank, id FROM (
  SELECT dimension, id, row_number() OVER (PARTITION BY dimension ORDER BY id ASC NULLS LAST) AS rank
  FROM (SELECT 'users' AS dimension, user_id AS id FROM ({DISTINCT_USERS_SQL})
        UNION ALL
        SELECT 'business_ids' AS dimension, business_id AS id FROM ({DISTINCT_ITEMS_SQL})))
WHERE rank <= 20
"""


def _likes(spark: SparkSession, root: str) -> DataFrame:
    return B.positive_reviews(common.reviews(spark, root))


def positive_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Five-star reviews: the likes."""
    return _likes(spark, root)


def user_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's number of likes with a business id, repeats included."""
    return B.user_review_counts(_likes(spark, root))


def user_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's like count and sorted set of liked businesses."""
    return B.user_baskets(_likes(spark, root))


def active_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Baskets of reviewers with more than five likes."""
    return B.active_baskets(B.user_baskets(_likes(spark, root)))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per active reviewer and liked business."""
    return common.interactions(spark, root)


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension."""
    return B.distinct_users(common.interactions(spark, root))


def distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """The business dimension."""
    return B.distinct_items(common.interactions(spark, root))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Grouped users, interactions, retained users and businesses, exactly."""
    return B.dataset_counts(common.reviews(spark, root))


def approx_dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same sizes with the business count estimated by a mergeable sketch."""
    return B.approx_dataset_counts(common.reviews(spark, root))


def dimension_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty ids of each dimension."""
    edges = common.interactions(spark, root)
    return B.dimension_preview(B.distinct_users(edges), B.distinct_items(edges))
