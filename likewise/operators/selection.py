"""Model selection over per-epoch training logs: best epoch and early stopping.

Both read a log with one row per (run_id, epoch) and a nullable ``val_loss``.
Identical repeated rows count once.  A value improves on the best so far only
when it is neither null nor NaN and strictly lower, so the earliest epoch wins
a tie.  Windows are partitioned by run, so the work spreads over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_PATIENCE = 50


def _valid(col: str = "val_loss"):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def best_epoch(log: DataFrame) -> DataFrame:
    """Per run: the epoch with the lowest valid ``val_loss`` (earliest on ties), or nulls."""
    best = F.min(F.when(_valid(), F.struct(F.col("val_loss").alias("l"), F.col("epoch").alias("e"))))
    return (log.select("run_id", "epoch", "val_loss").distinct()
            .groupBy("run_id").agg(best.alias("_b"))
            .select("run_id", F.col("_b.e").cast("int").alias("best_epoch"),
                    F.col("_b.l").cast("double").alias("best_val_loss")))


def early_stop(log: DataFrame, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run: the epoch after which training stops, whether it stopped, and the best epoch.

    An improving epoch resets the wait; a non-improving epoch with a value or
    NaN adds one; a null loss leaves the wait unchanged.  Training stops after
    the first epoch whose wait reaches ``patience``.
    """
    rows = log.select("run_id", "epoch", "val_loss").distinct()
    by_run = Window.partitionBy("run_id").orderBy("epoch")
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    prior_best = F.min(F.when(_valid(), F.col("val_loss"))).over(before)
    improves = _valid() & (prior_best.isNull() | (F.col("val_loss") < prior_best))
    marked = rows.withColumn("_improves", improves)
    marked = marked.withColumn(
        "_segment", F.sum(F.col("_improves").cast("int")).over(
            by_run.rowsBetween(Window.unboundedPreceding, 0)))
    counts = (~F.col("_improves") & F.col("val_loss").isNotNull()).cast("int")
    by_segment = Window.partitionBy("run_id", "_segment").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = marked.withColumn("_wait", F.sum(counts).over(by_segment))
    whole_run = Window.partitionBy("run_id")
    marked = (marked
              .withColumn("_stop", F.min(F.when(F.col("_wait") >= patience, F.col("epoch"))).over(whole_run))
              .withColumn("_last", F.max("epoch").over(whole_run)))
    last = F.coalesce(F.col("_stop"), F.col("_last"))
    return marked.groupBy("run_id").agg(
        F.first(last).alias("last_epoch"),
        F.first(F.col("_stop").isNotNull()).alias("stopped"),
        F.max(F.when(F.col("_improves") & (F.col("epoch") <= last), F.col("epoch"))).alias("best_epoch"),
    ).select("run_id", F.col("last_epoch").cast("int"), F.col("stopped").cast("boolean"),
             F.col("best_epoch").cast("int"))


def stop_epoch(val_losses: list, patience: int = DEFAULT_PATIENCE) -> tuple[int | None, int | None]:
    """The same rule over one run's losses in epoch order, for a training loop.

    Returns (epoch to stop after or None, best epoch so far or None).
    """
    best, best_epoch_, wait = None, None, 0
    for epoch, loss in enumerate(val_losses):
        valid = loss is not None and loss == loss
        if valid and (best is None or loss < best):
            best, best_epoch_, wait = loss, epoch, 0
        elif loss is not None:
            wait += 1
        if wait >= patience:
            return epoch, best_epoch_
    return None, best_epoch_
