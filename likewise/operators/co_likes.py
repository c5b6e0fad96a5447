"""Businesses liked by the same people: the cosine of two businesses' sets of likers.

The counts are a sparse product of the like table with itself.  A user's basket is
cut into blocks of bounded size, and each pair of blocks is a join key of its own,
so a user who likes everything is spread over many tasks.  Pairs are counted where they arise,
before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .indexing import item_index

BASKET_BLOCK = 128
#: So many pairs of liked businesses are counted by one task, which holds them in memory.
TASK_PAIRS = 500_000


def _pair_tasks(sizes: DataFrame) -> int:
    """Tasks for the pairs of all baskets.  Their number follows the pairs: a basket's grow with the square of its size."""
    pairs = sizes.agg(F.sum(F.col("_size") * (F.col("_size") - 1) / 2)).first()[0]
    return max(1, math.ceil((pairs or 0) / TASK_PAIRS))


def _shared_likes(likes: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """``a, b, shared`` for every two ordinals a < b with a liker in common, and the product of their ``likes``."""
    blocks = sizes.select("user_id", F.ceil(F.col("_size") / block).cast("int").alias("_blocks"))
    placed = likes.join(blocks, "user_id").withColumn(
        "_own", F.pmod(F.xxhash64("business_idx"), F.col("_blocks")).cast("int"))
    keys, tasks = ["_user", "user_id", "_p", "_q"], _pair_tasks(sizes)

    def side(name: str, first: str, second: str, others) -> DataFrame:
        return placed.select(F.xxhash64("user_id").alias("_user"), "user_id", F.col("business_idx").alias(name),
                             F.col("likes").alias(f"{name}_likes"), F.col("_own").alias(first),
                             F.explode(others).alias(second)).repartition(tasks, *keys)

    left = side("a", "_p", "_q", F.sequence("_own", F.col("_blocks") - 1))
    right = side("b", "_q", "_p", F.sequence(F.lit(0), F.col("_own")))
    pairs = left.join(right, keys).where((F.col("_p") != F.col("_q")) | (F.col("a") < F.col("b")))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                         (F.col("a_likes") * F.col("b_likes")).alias("likes_product"))
            .groupBy("a", "b", "likes_product").agg(F.count("*").alias("shared")))


def co_liked_neighbors(edges: DataFrame, k: int = 5, block: int = BASKET_BLOCK) -> DataFrame:
    """For each business the ``k`` others whose likers overlap most with its own.

    ``edges`` are different ``user_id, business_id`` pairs; those without a user are left out.  Returns
    ``business_id, rank, neighbor_id, shared, cosine`` with cosine = shared / sqrt(likes * likes).
    Ties to nine decimals go to the smaller id.  A business without a common liker has no rows.
    """
    edges = edges.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    items = item_index(edges).frame  # ordinals follow the ids' order, so ties compare the same
    totals = cut_lineage(edges.groupBy("business_id").agg(F.count("*").alias("likes")).join(items, "business_id"))
    likes = edges.join(totals, "business_id").select("user_id", "business_idx", "likes")
    sizes = cut_lineage(edges.groupBy("user_id").agg(F.count("*").alias("_size")))
    cosine = F.col("shared") / F.sqrt(F.col("likes_product").cast("double"))
    # rounded once for each pair, before it becomes two rows
    shared = _shared_likes(likes, sizes, block).select("a", "b", "shared", cosine.alias("cosine")).withColumn(
        "_rounded", F.round("cosine", 9))
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                           F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("_pair"),
                         "shared", "cosine", "_rounded").select("_pair.*", "shared", "cosine", "_rounded")
    best = Window.partitionBy("own").orderBy(F.desc("_rounded"), "other")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (ranked.join(items.select(F.col("business_idx").alias("own"), "business_id"), "own")
            .join(items.select(F.col("business_idx").alias("other"), F.col("business_id").alias("neighbor_id")), "other")
            .select("business_id", "rank", "neighbor_id", "shared", "cosine"))
