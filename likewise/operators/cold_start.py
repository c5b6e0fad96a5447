"""Neighbours for businesses that the saved model does not know, from what their likers also like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .neighbors import build_index, nearest, neighbor_lists, place


def profiles(edges: DataFrame, targets: DataFrame, width: int) -> DataFrame:
    """``business_id, profile`` of every business in ``edges`` without a vector in ``targets``.

    Each user's known likes are added up first, so a join row stands for a like
    and never for a pair of likes, however large a basket is.  Businesses whose
    likers like no known one are left out.
    """
    likes = edges.where(F.col("user_id").isNotNull()).select("user_id", "business_id")
    parts = [f"_v{i}" for i in range(width)]
    vectors = targets.select("business_id", *[F.col("embedding")[i].alias(p) for i, p in enumerate(parts)])
    tastes = likes.join(vectors, "business_id").groupBy("user_id").agg(*[F.sum(p).alias(p) for p in parts])
    unknown = likes.join(targets.select("business_id"), "business_id", "left_anti")
    return (unknown.join(tastes, "user_id").groupBy("business_id").agg(*[F.sum(p).alias(p) for p in parts])
            .select("business_id", F.array(*parts).alias("profile")))


def cold_start_lists(edges: DataFrame, targets: DataFrame, k: int = 5, cells: int | None = None,
                     probes: int | None = None) -> DataFrame:
    """``business_id, recommended_business_ids`` for every liked business without a target vector.

    The list holds the ``k`` known businesses of highest cosine with the
    business's profile, ties to nine decimals by the smaller id.  It is empty
    where there is no profile or only zeros.  The search is exact: an index of the known
    vectors leaves out only cells that cannot hold a better neighbour.
    """
    first = targets.select(F.size("embedding").alias("width")).first()
    unknown = (edges.where(F.col("business_id").isNotNull()).select("business_id").distinct()
               .join(targets.select("business_id"), "business_id", "left_anti"))
    if first is None:
        return unknown.withColumn("recommended_business_ids", F.array().cast("array<string>"))
    asked = profiles(edges, targets, first["width"]).where(F.exists("profile", lambda x: x != 0))
    index = build_index(targets, k, cells)
    placed = cut_lineage(place(asked.withColumnRenamed("profile", "embedding"), index))
    return neighbor_lists(nearest(placed, index, probes), unknown)
