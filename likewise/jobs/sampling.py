"""Jobs that draw training examples: positive pairs, batch labels, negatives, their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.hashing import sql_keyed_hash
from ..operators import indexing as I
from ..operators import sampling as S
from ..plans import training as T
from . import common
from .indexing import ITEM_INDEX_SQL, batch_baskets_sql, user_batches_sql


def positive_pairs_sql(epochs: int = S.DEFAULT_EPOCHS, batch_size: int = I.BATCH_SIZE,
                       seed: int = S.DEFAULT_SEED) -> str:
    key = sql_keyed_hash("pair", seed, "e.epoch", "b.user_id", "b.business_id")
    return f"""
WITH draws AS (
  SELECT CAST(e.epoch AS INTEGER) AS epoch, b.split, b.batch_id, b.user_id, i.business_idx,
         row_number() OVER (PARTITION BY e.epoch, b.user_id ORDER BY {key}, i.business_idx) AS r
  FROM ({batch_baskets_sql(batch_size)}) b
  JOIN ({ITEM_INDEX_SQL}) i ON b.business_id = i.business_id
  CROSS JOIN (SELECT range AS epoch FROM range(0, {epochs})) e)
SELECT epoch, split, batch_id, user_id,
       max(CASE WHEN r = 1 THEN business_idx END) AS business_input,
       max(CASE WHEN r = 2 THEN business_idx END) AS business_target
FROM draws WHERE r <= 2 GROUP BY epoch, split, batch_id, user_id
HAVING max(CASE WHEN r = 2 THEN business_idx END) IS NOT NULL
"""


def batch_labels_sql(epochs: int = S.DEFAULT_EPOCHS, batch_size: int = I.BATCH_SIZE,
                     seed: int = S.DEFAULT_SEED) -> str:
    key = sql_keyed_hash("label", seed, "e.epoch", "b.split", "b.batch_id")
    return f"""
SELECT CAST(e.epoch AS INTEGER) AS epoch, b.split, b.batch_id,
       CASE WHEN {key} % 3 > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label
FROM (SELECT DISTINCT split, batch_id FROM ({user_batches_sql(batch_size)})) b
CROSS JOIN (SELECT range AS epoch FROM range(0, {epochs})) e
"""


def negative_samples_sql(epochs: int = S.DEFAULT_EPOCHS, batch_size: int = I.BATCH_SIZE,
                         seed: int = S.DEFAULT_SEED) -> str:
    key = sql_keyed_hash("negative", seed, "p.epoch", "p.user_id")
    return f"""
SELECT p.epoch, p.split, p.batch_id, p.user_id, p.business_input,
       CAST({key} % v.b AS BIGINT) AS business_target, 0.0::DOUBLE AS label
FROM ({positive_pairs_sql(epochs, batch_size, seed)}) p,
     (SELECT count(*) AS b FROM ({ITEM_INDEX_SQL})) v
"""


def training_examples_sql(epochs: int = S.DEFAULT_EPOCHS, batch_size: int = I.BATCH_SIZE,
                          seed: int = S.DEFAULT_SEED) -> str:
    label = sql_keyed_hash("label", seed, "p.epoch", "p.split", "p.batch_id")
    negative = sql_keyed_hash("negative", seed, "p.epoch", "p.user_id")
    return f"""
SELECT p.epoch, p.split, p.batch_id, p.user_id, p.business_input,
       CASE WHEN {label} % 3 > 0 THEN p.business_target ELSE CAST({negative} % v.b AS BIGINT) END
         AS business_target,
       CASE WHEN {label} % 3 > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label
FROM ({positive_pairs_sql(epochs, batch_size, seed)}) p,
     (SELECT count(*) AS b FROM ({ITEM_INDEX_SQL})) v
"""


POSITIVE_PAIRS_SQL = positive_pairs_sql()
BATCH_LABELS_SQL = batch_labels_sql()
NEGATIVE_SAMPLES_SQL = negative_samples_sql()
TRAINING_EXAMPLES_SQL = training_examples_sql()
PAIR_CHECK_SQL = f"""
SELECT count(*) AS pairs, count(*) FILTER (WHERE business_input = business_target) AS same_side
FROM ({POSITIVE_PAIRS_SQL})
"""


def _data(spark: SparkSession, root: str, batch_size: int) -> T.TrainingData:
    return T.prepare(common.reviews(spark, root), batch_size)


def positive_pairs(spark: SparkSession, root: str, epochs: int = S.DEFAULT_EPOCHS,
                   batch_size: int = I.BATCH_SIZE, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """One uniformly drawn ordered pair of distinct liked businesses per batched user and epoch."""
    data = _data(spark, root, batch_size)
    return S.positive_pairs(data.baskets, None, epochs, seed)


def batch_labels(spark: SparkSession, root: str, epochs: int = S.DEFAULT_EPOCHS,
                 batch_size: int = I.BATCH_SIZE, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Positive (1.0) or negative (0.0) per batch and epoch."""
    data = _data(spark, root, batch_size)
    return S.batch_labels(data.batches, epochs, seed)


def negative_samples(spark: SparkSession, root: str, epochs: int = S.DEFAULT_EPOCHS,
                     batch_size: int = I.BATCH_SIZE, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Each positive pair with its target replaced by a uniformly random business."""
    data = _data(spark, root, batch_size)
    pairs = S.positive_pairs(data.baskets, None, epochs, seed)
    return S.negative_samples(pairs, data.items.size, seed)


def training_examples(spark: SparkSession, root: str, epochs: int = S.DEFAULT_EPOCHS,
                      batch_size: int = I.BATCH_SIZE, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Per epoch: input, target and label for every batched user with a pair."""
    data = _data(spark, root, batch_size)
    return T.examples(data, epochs, seed)


def pair_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Counts positive pairs and those with equal sides; strict mode fails on any."""
    data = _data(spark, root, I.BATCH_SIZE)
    return S.pair_check(S.positive_pairs(data.baskets, None), strict)
