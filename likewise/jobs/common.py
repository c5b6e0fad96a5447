"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets as B
from ..operators import indexing as I
from ..operators import model as M
from ..operators.selection import best_epoch
from ..session import cut_lineage
from ..sources.reviews import conform_reviews
from ..sources.tables import read_table


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return conform_reviews(read_table(spark, root, "reviews"))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return B.build_interactions(reviews(spark, root))


def indexed(spark: SparkSession, root: str):
    """Checkpointed interactions with the user and business indexes."""
    edges = cut_lineage(interactions(spark, root))
    return edges, I.user_index(edges), I.item_index(edges)


def saved_run(spark: SparkSession, root: str, width: int = M.DEFAULT_WIDTH):
    """The model_vectors table and the id of its run with ``width``-element vectors."""
    vectors = read_table(spark, root, "model_vectors")
    return vectors, M.resolve_run(vectors, width)


def best_head(spark: SparkSession, root: str, run_id: int) -> M.Head:
    """Head weight and bias of a run's best epoch in train_checkpoints."""
    log = read_table(spark, root, "train_checkpoints").where(F.col("run_id") == F.lit(run_id))
    best = best_epoch(log).first()
    if best is None or best["best_epoch"] is None:
        raise ValueError(f"run {run_id} has no epoch with a validation loss")
    row = (log.where(F.col("epoch") == best["best_epoch"])
           .select("weight", "bias").orderBy("saved_at").first())
    return M.Head(weight=float(row["weight"]), bias=float(row["bias"]))


