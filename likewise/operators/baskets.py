"""Baskets: from reviews to the liked-business sets of enthusiastic reviewers.

A review is a *like* when its stars exceed a threshold (default 4, so only
five-star reviews).  Likes are grouped by the exact ``user_id`` (all null
user ids form one group).  A group's ``length`` counts its likes with a
business id, repeats included, and its basket is the sorted set of distinct
businesses.  Groups with ``length`` above a threshold (default 5) are active;
their baskets, unnested, are the interactions the model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

LIKE_THRESHOLD = 4
ACTIVITY_THRESHOLD = 5


def positive_reviews(reviews: DataFrame, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    """Reviews whose stars are strictly above ``threshold``; null stars are not likes."""
    return reviews.where(F.col("stars") > threshold)


def user_review_counts(likes: DataFrame) -> DataFrame:
    """Per user: the number of likes with a non-null business id, repeats included."""
    return likes.groupBy("user_id").agg(F.count("business_id").alias("length"))


def user_baskets(likes: DataFrame) -> DataFrame:
    """Per user: like count and the sorted distinct set of liked businesses.

    Count and set come from one aggregation, so there is one shuffle; both are
    combined map-side before it, which keeps a prolific user from swamping one
    task with raw rows.
    """
    return likes.groupBy("user_id").agg(
        F.count("business_id").alias("length"),
        F.array_sort(F.collect_set("business_id")).alias("business_ids_list"),
    )


def active_baskets(baskets: DataFrame, threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """Baskets whose like count (not set size) is strictly above ``threshold``."""
    return baskets.where(F.col("length") > threshold)


def interactions(active: DataFrame) -> DataFrame:
    """One row per active user and liked business."""
    return active.select("user_id", F.explode("business_ids_list").alias("business_id"))


def distinct_users(edges: DataFrame) -> DataFrame:
    return edges.select("user_id").distinct()


def distinct_items(edges: DataFrame) -> DataFrame:
    return edges.select("business_id").distinct()


def build_interactions(reviews: DataFrame, like_threshold: int = LIKE_THRESHOLD,
                       activity_threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """Reviews to interactions: the distinct liked pairs of users with enough likes.

    The rows equal those of unnested active baskets, but no basket is built, so
    a user with a large part of all likes never fills one task.
    """
    return _active_pairs(_liked_pairs(reviews, like_threshold), activity_threshold)


def _liked_pairs(reviews: DataFrame, like_threshold: int) -> DataFrame:
    """Distinct (user, business) likes with their number; a prolific user is spread over many tasks."""
    likes = positive_reviews(reviews, like_threshold)
    return likes.groupBy("user_id", "business_id").agg(F.count("business_id").alias("n"))


def _user_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id").agg(F.sum("n").alias("length"), F.count("business_id").alias("distinct_items"))


def _active_pairs(pairs: DataFrame, activity_threshold: int) -> DataFrame:
    """Pairs of active users, by a semi-join that counts null as a user and can split a skewed one."""
    active = (_user_totals(pairs).where(F.col("length") > activity_threshold)
              .select(F.col("user_id").alias("_active")))
    return (pairs.where(F.col("business_id").isNotNull())
            .join(active, F.col("user_id").eqNullSafe(F.col("_active")), "left_semi")
            .select("user_id", "business_id"))


def _user_stats(pairs: DataFrame, activity_threshold: int) -> DataFrame:
    active = F.col("length") > activity_threshold
    return _user_totals(pairs).agg(
        F.count(F.lit(1)).alias("grouped_users"),
        F.coalesce(F.sum(F.when(active, F.col("distinct_items"))), F.lit(0)).cast("bigint").alias("interactions"),
        F.count_if(active).alias("users"),
    )


def dataset_counts(reviews: DataFrame, like_threshold: int = LIKE_THRESHOLD,
                   activity_threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """One row: grouped users, interactions, active users and liked businesses, exactly."""
    pairs = _liked_pairs(reviews, like_threshold)
    liked = _active_pairs(pairs, activity_threshold)
    businesses = liked.select("business_id").distinct().agg(F.count(F.lit(1)).alias("businesses"))
    return _one_row(_user_stats(pairs, activity_threshold), businesses)


def approx_dataset_counts(reviews: DataFrame, like_threshold: int = LIKE_THRESHOLD,
                          activity_threshold: int = ACTIVITY_THRESHOLD,
                          relative_error: float = 0.01) -> DataFrame:
    """The same four sizes with the business count estimated by HyperLogLog++.

    The user counts are exact and cheap (counters combined map-side).  The
    distinct business count, which would need one more shuffle of all liked
    pairs, is a sketch per task merged into one; its relative standard error is
    ``relative_error``.  An empty input gives 0.
    """
    pairs = _liked_pairs(reviews, like_threshold)
    businesses = _active_pairs(pairs, activity_threshold).agg(F.approx_count_distinct("business_id", relative_error).alias("businesses"))
    return _one_row(_user_stats(pairs, activity_threshold), businesses)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two single-row aggregates into one row (a keyed join on a constant)."""
    cols = left.columns + right.columns
    return (left.withColumn("_k", F.lit(1))
            .join(F.broadcast(right.withColumn("_k", F.lit(1))), "_k")
            .select(*[F.col(c).cast("bigint").alias(c) for c in cols]))


def dimension_preview(users: DataFrame, businesses: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` ids of each dimension in code point order, a null id last, ranked from 1.

    The rank filter becomes a per-partition group limit before the shuffle, so
    each task sends at most ``n`` ids per dimension.
    """
    both = (users.select(F.lit("users").alias("dimension"), F.col("user_id").alias("id"))
            .unionByName(businesses.select(F.lit("business_ids").alias("dimension"),
                                           F.col("business_id").alias("id"))))
    w = Window.partitionBy("dimension").orderBy(F.col("id").asc_nulls_last())
    return (both.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("dimension", F.col("rank").cast("int").alias("rank"), "id"))
