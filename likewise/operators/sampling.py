"""Training examples: positive pairs, batch labels and negative samples.

Each batched user yields one example per epoch.  A whole batch is either
positive (probability 2/3) or negative.  A positive example is an ordered pair
of two different businesses from the user's basket, drawn uniformly; a
negative keeps the input and draws the target uniformly from the vocabulary.
Every draw is a keyed hash of (seed, epoch, keys), so reruns and repartitioning
give the same examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.hashing import keyed_hash, uniform_int

DEFAULT_SEED = 42
DEFAULT_EPOCHS = 2
POSITIVE_BATCH_ODDS = 3  # a batch is positive unless its draw is 0 modulo 3: probability 2/3


def with_epochs(df: DataFrame, epochs: int, first_epoch: int = 0) -> DataFrame:
    """Repeat each row once per epoch ``first_epoch .. first_epoch+epochs-1``."""
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    seq = F.sequence(F.lit(int(first_epoch)), F.lit(int(first_epoch + epochs - 1)))
    return df.withColumn("epoch", F.explode(seq))


def positive_pairs(baskets: DataFrame, items: DataFrame | None, epochs: int = DEFAULT_EPOCHS,
                   seed: int = DEFAULT_SEED, first_epoch: int = 0, strict: bool = False) -> DataFrame:
    """One ordered pair of distinct basket members per user and epoch.

    ``baskets`` holds ``split, batch_id, user_id, business_id`` rows, already
    carrying ``business_idx`` or joined here to the vocabulary ``items``.  Each
    member gets a keyed random key; the two smallest keys are a uniformly
    random ordered pair.  The top-2 filter runs per partition before the
    shuffle, so a huge basket sends only two rows per map task.  Users with a
    single business get no row; in ``strict`` mode they fail the job instead.
    """
    encoded = baskets if "business_idx" in baskets.columns else baskets.join(items, "business_id", "inner")
    draws = with_epochs(encoded, epochs, first_epoch).withColumn(
        "_key", keyed_hash("pair", seed, F.col("epoch"), F.col("user_id"), F.col("business_id")))
    w = Window.partitionBy("epoch", "user_id").orderBy("_key", "business_idx")
    top2 = draws.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    pairs = top2.groupBy("epoch", "split", "batch_id", "user_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("business_idx"))).alias("business_input"),
        F.max(F.when(F.col("_rank") == 2, F.col("business_idx"))).alias("business_target"),
    )
    if strict:
        pairs = pairs.withColumn("business_target", F.when(
            F.col("business_target").isNull(),
            F.raise_error(F.concat(F.lit("basket with a single business: "),
                                   F.coalesce(F.col("user_id"), F.lit("None"))))
        ).otherwise(F.col("business_target")))
    return (pairs.where(F.col("business_target").isNotNull())
            .select(F.col("epoch").cast("int"), "split", F.col("batch_id").cast("bigint"), "user_id",
                    F.col("business_input").cast("bigint"), F.col("business_target").cast("bigint")))


def batch_label(seed: int = DEFAULT_SEED, epoch="epoch", split="split", batch_id="batch_id"):
    """1.0 for a positive batch (probability 2/3), else 0.0, keyed on epoch, split and batch."""
    draw = keyed_hash("label", seed, _c(epoch), _c(split), _c(batch_id))
    return F.when(F.pmod(draw, F.lit(POSITIVE_BATCH_ODDS)) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def batch_labels(batches: DataFrame, epochs: int = DEFAULT_EPOCHS, seed: int = DEFAULT_SEED,
                 first_epoch: int = 0) -> DataFrame:
    """One label per epoch and distinct batch."""
    keys = batches.select("split", "batch_id").distinct()
    return (with_epochs(keys, epochs, first_epoch)
            .select(F.col("epoch").cast("int"), "split", F.col("batch_id").cast("bigint"),
                    batch_label(seed).alias("label")))


def negative_target(vocabulary_size: int, seed: int = DEFAULT_SEED):
    """A uniformly random ordinal in [0, B), keyed on epoch and user."""
    return uniform_int("negative", seed, F.lit(vocabulary_size), F.col("epoch"), F.col("user_id"))


def negative_samples(pairs: DataFrame, vocabulary_size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each pair's input; replace its target by a random business; label 0."""
    return pairs.select("epoch", "split", "batch_id", "user_id", "business_input",
                        negative_target(vocabulary_size, seed).alias("business_target"),
                        F.lit(0.0).alias("label"))


def training_examples(pairs: DataFrame, vocabulary_size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per batch and epoch: the positive pairs (label 1) or their negatives (label 0).

    The batch label is a pure function of the batch's keys, so it is a column
    expression rather than a join with a label table.
    """
    label = batch_label(seed)
    return pairs.select(
        "epoch", "split", "batch_id", "user_id", "business_input",
        F.when(label == 1.0, F.col("business_target"))
         .otherwise(negative_target(vocabulary_size, seed)).alias("business_target"),
        label.alias("label"))


def pair_check(pairs: DataFrame, strict: bool = False) -> DataFrame:
    """One row: number of pairs and number with equal sides; strict mode fails on any."""
    out = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                    F.count_if(F.col("business_input") == F.col("business_target")).alias("same_side"))
    if strict:
        out = out.withColumn("same_side", F.when(
            F.col("same_side") > 0,
            F.raise_error(F.concat(F.lit("positive pairs with equal sides: "),
                                   F.col("same_side").cast("string")))
        ).otherwise(F.col("same_side")).cast("bigint"))
    return out.select(F.col("pairs").cast("bigint"), F.col("same_side").cast("bigint"))


def _c(x):
    return F.col(x) if isinstance(x, str) else x
