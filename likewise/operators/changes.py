"""What changed between two versions of a table of different rows, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows found in only one version, with ``change`` = 'added' or 'removed'; nulls count as equal.

    Both versions are combined in one aggregation, so rows are shuffled once.
    Rows that repeat within a version count once.
    """
    both = old.select(*new.columns, F.lit(False).alias("_new")).union(new.withColumn("_new", F.lit(True)))
    return (both.groupBy(*new.columns).agg(F.min("_new").alias("_low"), F.max("_new").alias("_high"))
            .where("_low = _high")
            .select(*new.columns, F.when(F.col("_low"), "added").otherwise("removed").alias("change")))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The old rows, less the removed ones, plus the added ones."""
    removed, match = changes.where("change = 'removed'").alias("r"), F.lit(True)
    for name in old.columns:
        match = match & F.col(f"o.{name}").eqNullSafe(F.col(f"r.{name}"))
    added = changes.where("change = 'added'").select(*old.columns)
    return old.alias("o").join(removed, match, "left_anti").union(added)
