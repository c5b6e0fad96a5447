"""How published neighbour lists serve people: demand they miss, likes they foresee, suggestions they give.

Ids match exactly everywhere: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .baskets import build_interactions, distinct_items, positive_reviews
from .lookup import parse_requests


def unserved_demand(requests: DataFrame, neighbor_lists: DataFrame, reviews: DataFrame) -> DataFrame:
    """Requested businesses that get no recommendations, with the number and latest time of their requests.

    ``listed`` tells that the business has a list, which is then empty, and
    ``trainable`` that the reviews know it, so that a model trained now would
    cover it.  Requests without an id form one row with a null id.  They are
    counted per business before any join, so a popular id is one row there.
    """
    asked = (parse_requests(requests).where("valid").groupBy("business_id")
             .agg(F.count("*").alias("requests"), F.max("received_at").alias("last_received_at")))
    lists = neighbor_lists.groupBy(F.col("business_id").alias("_listed")).agg(
        F.max(F.coalesce(F.size("recommended_business_ids") > 0, F.lit(False))).alias("_served"))
    known = distinct_items(build_interactions(reviews)).withColumnRenamed("business_id", "_known")
    return (asked.join(lists, F.col("business_id") == F.col("_listed"), "left")
            .where(~F.coalesce("_served", F.lit(False)))
            .join(known, F.col("business_id") == F.col("_known"), "left")
            .select("business_id", "requests", "last_received_at", F.col("_listed").isNotNull().alias("listed"),
                    F.col("_known").isNotNull().alias("trainable")))


def list_backtest(reviews: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Per listed business, how often its list names what its reviewers like next.

    A user's likes are ordered by the date of the first positive review of each
    business, then by id; likes without a date are left out.  Equal steps from
    one business to another are counted before they meet the lists.
    """
    first = (positive_reviews(reviews).where("user_id is not null and business_id is not null and date is not null")
             .groupBy("user_id", "business_id").agg(F.min("date").alias("liked_at")))
    likes = build_interactions(reviews).join(first, ["user_id", "business_id"])
    later = F.lead("business_id").over(Window.partitionBy("user_id").orderBy("liked_at", "business_id"))
    steps = (likes.select("business_id", later.alias("next")).where("next is not null")
             .groupBy("business_id", "next").agg(F.count("*").alias("n")))
    named = F.coalesce(F.array_contains("recommended_business_ids", F.col("next")), F.lit(False))
    return (steps.join(neighbor_lists.select("business_id", "recommended_business_ids"), "business_id")
            .groupBy("business_id")
            .agg(F.sum("n").alias("transitions"), F.sum(F.when(named, F.col("n")).otherwise(0)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("transitions")))


def user_recommendations(reviews: DataFrame, neighbor_lists: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` businesses for each active user, by votes of the lists of those they like.

    Businesses that the user has reviewed, at whatever stars, are left out.
    Ties go to the smaller id.
    """
    likes = build_interactions(reviews).where("user_id is not null")
    named = neighbor_lists.select("business_id", F.explode(F.array_distinct("recommended_business_ids")).alias("_named"))
    votes = (likes.join(named.where("_named is not null and _named <> business_id"), "business_id")
             .groupBy("user_id", F.col("_named").alias("business_id")).agg(F.count("*").alias("votes")))
    fresh = votes.join(reviews.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("votes"), "business_id")
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", "votes"))


def category_agreement(ranked: DataFrame, businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: its businesses, their neighbours of known category, and those of the same one.

    ``ranked`` holds ``business_id, neighbor_id`` and ``businesses`` the ids searched.  Null categories count as unknown.
    """
    known = categories.where(F.col("category").isNotNull()).select("business_id", "category")
    own = businesses.select("business_id").distinct().join(known, "business_id")
    other = known.select(F.col("business_id").alias("neighbor_id"), F.col("category").alias("_other"))
    found = ranked.select("business_id", "neighbor_id").join(other, "neighbor_id")
    return own.join(found, "business_id", "left").groupBy("category").agg(
        F.count_distinct("business_id").alias("businesses"), F.count("_other").alias("neighbors"),
        F.count_if(F.col("_other") == F.col("category")).alias("same_category"))
