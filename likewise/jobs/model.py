"""Jobs over the embedding model: initialise, score, evaluate, train, select, restore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import sql_keyed_hash
from ..functions.vectors import angular_distance, cosine, dot
from ..operators import indexing as I
from ..operators import model as M
from ..operators import sampling as S
from ..operators.selection import DEFAULT_PATIENCE
from ..operators.selection import best_epoch as best_epoch_op
from ..operators.selection import early_stop as early_stop_op
from ..plans import training as T
from ..session import cut_lineage, scratch_path
from ..sources import model_store
from ..sources.reviews import conform_reviews
from ..sources.tables import read_table
from . import common
from .indexing import ITEM_INDEX_SQL
from .sampling import training_examples_sql

RUN_SQL = "(SELECT max(run_id) FROM model_vectors WHERE len(vector) = 5)"


def _normal_sql(seed: int, width: int, side: str, business_id: str, j: str) -> str:
    u1 = f"(({sql_keyed_hash('init', seed, side, business_id, j, chr(39) + 'a' + chr(39))}) + 0.5) / 1152921504606846976.0"
    u2 = f"(({sql_keyed_hash('init', seed, side, business_id, j, chr(39) + 'b' + chr(39))}) + 0.5) / 1152921504606846976.0"
    return f"sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}) * {1.0 / width!r}"


def init_vectors_sql(width: int = M.DEFAULT_WIDTH, seed: int = 42) -> str:
    value = _normal_sql(seed, width, "s.side", "i.business_id", "j.j")
    return f"""
SELECT side, business_idx, business_id, list(v ORDER BY j) AS vector FROM (
  SELECT s.side, i.business_idx, i.business_id, j.j, {value} AS v
  FROM ({ITEM_INDEX_SQL}) i
  CROSS JOIN (SELECT unnest(['input', 'target']) AS side) s
  CROSS JOIN (SELECT range AS j FROM range(0, {width})) j)
GROUP BY side, business_idx, business_id
"""


INIT_VECTORS_SQL = init_vectors_sql()

_PAIRS_SQL = """
SELECT business_id, CAST(p.position AS INTEGER) AS position, p.neighbor_id
FROM (SELECT business_id, unnest(recommended_business_ids) AS neighbor_id,
             unnest(range(1, len(recommended_business_ids) + 1)) AS position FROM neighbor_index) p
"""

GATHER_VECTORS_SQL = f"""
SELECT p.business_id, p.position, p.neighbor_id, i.vector AS input_vector, t.vector AS target_vector
FROM ({_PAIRS_SQL}) p
JOIN model_vectors i ON i.run_id = {RUN_SQL} AND i.side = 'input' AND i.business_id = p.business_id
JOIN model_vectors t ON t.run_id = {RUN_SQL} AND t.side = 'target' AND t.business_id = p.neighbor_id
"""

PAIR_DOT_SQL = f"""
SELECT business_id, position, neighbor_id, list_dot_product(input_vector, target_vector) AS dot
FROM ({GATHER_VECTORS_SQL})
"""

PAIR_ANGULAR_SQL = f"""
WITH v AS (
  SELECT p.business_id, p.position, p.neighbor_id, a.vector AS a, b.vector AS b
  FROM ({_PAIRS_SQL}) p
  JOIN model_vectors a ON a.run_id = {RUN_SQL} AND a.side = 'target' AND a.business_id = p.business_id
  JOIN model_vectors b ON b.run_id = {RUN_SQL} AND b.side = 'target' AND b.business_id = p.neighbor_id),
c AS (
  SELECT business_id, position, neighbor_id,
         CASE WHEN list_dot_product(a, a) = 0 OR list_dot_product(b, b) = 0 THEN 0.0
              ELSE list_dot_product(a, b) / (sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)))
         END AS cosine
  FROM v)
SELECT business_id, position, neighbor_id, cosine, sqrt(greatest(0.0, 2.0 - 2.0 * cosine)) AS distance FROM c
"""

BEST_EPOCH_SQL = """
WITH r AS (SELECT DISTINCT run_id, epoch, val_loss FROM train_checkpoints),
c AS (SELECT run_id, epoch, val_loss,
             row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) AS k
      FROM r WHERE val_loss IS NOT NULL AND NOT isnan(val_loss))
SELECT runs.run_id, CAST(c.epoch AS INTEGER) AS best_epoch, c.val_loss AS best_val_loss
FROM (SELECT DISTINCT run_id FROM train_checkpoints) runs
LEFT JOIN c ON c.run_id = runs.run_id AND c.k = 1
"""

EARLY_STOP_SQL = """
WITH r AS (SELECT DISTINCT run_id, epoch, val_loss FROM train_checkpoints),
m AS (SELECT *, coalesce(val_loss IS NOT NULL AND NOT isnan(val_loss), false) AS valid FROM r),
p AS (SELECT *, min(CASE WHEN valid THEN val_loss END) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM m),
i AS (SELECT *, valid AND (prior IS NULL OR val_loss < prior) AS improves FROM p),
s AS (SELECT *, sum(CAST(improves AS INTEGER)) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS seg FROM i),
w AS (SELECT *, sum(CASE WHEN NOT improves AND val_loss IS NOT NULL THEN 1 ELSE 0 END) OVER (
        PARTITION BY run_id, seg ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS wait FROM s),
x AS (SELECT *, min(CASE WHEN wait >= 50 THEN epoch END) OVER (PARTITION BY run_id) AS stop_at,
             max(epoch) OVER (PARTITION BY run_id) AS last_at FROM w)
SELECT run_id, CAST(coalesce(min(stop_at), min(last_at)) AS INTEGER) AS last_epoch,
       min(stop_at) IS NOT NULL AS stopped,
       CAST(max(CASE WHEN improves AND epoch <= coalesce(stop_at, last_at) THEN epoch END) AS INTEGER)
         AS best_epoch
FROM x GROUP BY run_id
"""

_HEAD_SQL = f"""
SELECT t.weight, t.bias FROM train_checkpoints t
JOIN ({BEST_EPOCH_SQL}) b ON t.run_id = b.run_id AND t.epoch = b.best_epoch
WHERE t.run_id = {RUN_SQL} ORDER BY t.saved_at LIMIT 1
"""

SCORE_PAIRS_SQL = f"""
SELECT d.business_id, d.position, d.neighbor_id, d.dot,
       1.0 / (1.0 + exp(-(h.weight * d.dot + h.bias))) AS probability
FROM ({PAIR_DOT_SQL}) d, ({_HEAD_SQL}) h
"""


def evaluate_model_sql(batch_size: int = I.BATCH_SIZE, seed: int = S.DEFAULT_SEED) -> str:
    return f"""
WITH ex AS (
  SELECT e.split, e.label, ii.business_id AS input_id, it.business_id AS target_id
  FROM ({training_examples_sql(1, batch_size, seed)}) e
  JOIN ({ITEM_INDEX_SQL}) ii ON ii.business_idx = e.business_input
  JOIN ({ITEM_INDEX_SQL}) it ON it.business_idx = e.business_target),
z AS (
  SELECT ex.split, ex.label, h.weight * list_dot_product(a.vector, b.vector) + h.bias AS z
  FROM ex
  JOIN model_vectors a ON a.run_id = {RUN_SQL} AND a.side = 'input' AND a.business_id = ex.input_id
  JOIN model_vectors b ON b.run_id = {RUN_SQL} AND b.side = 'target' AND b.business_id = ex.target_id,
  ({_HEAD_SQL}) h)
SELECT split, count(*) AS examples,
       avg(-(label * ln(1.0 / (1.0 + exp(-z))) + (1 - label) * ln(1.0 - 1.0 / (1.0 + exp(-z))))) AS loss,
       avg(CASE WHEN (1.0 / (1.0 + exp(-z)) > 0.5) = (label = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM z GROUP BY split
"""


EVALUATE_MODEL_SQL = evaluate_model_sql()

TARGET_VECTORS_SQL = f"""
SELECT business_id, vector AS embedding FROM model_vectors WHERE run_id = {RUN_SQL} AND side = 'target'
"""

CHECKPOINT_ROUNDTRIP_SQL = f"""
SELECT run_id, side, business_id, vector FROM model_vectors WHERE run_id = {RUN_SQL}
"""


def warm_start_sql(width: int = M.DEFAULT_WIDTH, seed: int = 42) -> str:
    fresh = init_vectors_sql(width, seed)
    return f"""
SELECT f.side, f.business_idx, f.business_id, s.vector IS NOT NULL AS restored,
       coalesce(s.vector, f.vector) AS vector
FROM ({fresh}) f
LEFT JOIN model_vectors s ON s.run_id = {RUN_SQL} AND s.side = f.side AND s.business_id = f.business_id
"""


WARM_START_SQL = warm_start_sql()


def init_vectors(spark: SparkSession, root: str, width: int = M.DEFAULT_WIDTH, seed: int = 42) -> DataFrame:
    """Fresh input and target vectors, N(0, (1/d)^2), for every business of the vocabulary."""
    items = I.item_index(common.interactions(spark, root))
    vectors, _head = M.init_model(items.frame, width, seed)
    return vectors.select("side", "business_idx", "business_id", "vector")


def _pairs_with_run(spark: SparkSession, root: str):
    vectors, run = common.saved_run(spark, root)
    pairs = M.listed_pairs(read_table(spark, root, "neighbor_index"))
    return pairs, vectors, run


def gather_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each listed pair with the input vector of the business and the target vector of the neighbour."""
    pairs, vectors, run = _pairs_with_run(spark, root)
    return M.gather_vectors(pairs, M.run_vectors(vectors, run, "input"), M.run_vectors(vectors, run, "target"))


def pair_dot(spark: SparkSession, root: str) -> DataFrame:
    """The model's raw score of each listed pair."""
    g = gather_vectors(spark, root)
    return g.select("business_id", "position", "neighbor_id", dot("input_vector", "target_vector").alias("dot"))


def pair_angular(spark: SparkSession, root: str) -> DataFrame:
    """Cosine and angular distance between the target vectors of each listed pair."""
    pairs, vectors, run = _pairs_with_run(spark, root)
    targets = M.run_vectors(vectors, run, "target")
    g = M.gather_vectors(pairs, targets, targets)
    c = cosine("input_vector", "target_vector")
    return g.select("business_id", "position", "neighbor_id", c.alias("cosine"),
                    angular_distance(c).alias("distance"))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The saved model's probability that each listed pair comes from one basket."""
    _, run = common.saved_run(spark, root)
    head = common.best_head(spark, root, run)
    d = pair_dot(spark, root)
    return d.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-(
        F.lit(head.weight) * F.col("dot") + F.lit(head.bias)))))


def evaluate_model(spark: SparkSession, root: str, batch_size: int = I.BATCH_SIZE,
                   seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Log loss and accuracy of the saved run on one epoch of generated examples."""
    vectors, run = common.saved_run(spark, root)
    head = common.best_head(spark, root, run)
    data = T.prepare(common.reviews(spark, root), batch_size)
    ex = T.examples(data, 1, seed)
    names = data.items.frame
    ex = (ex.join(names.select(F.col("business_idx").alias("business_input"),
                               F.col("business_id").alias("input_id")), "business_input")
          .join(names.select(F.col("business_idx").alias("business_target"),
                             F.col("business_id").alias("target_id")), "business_target"))
    params = M.run_vectors(vectors, run).select("side", "business_id", "vector")
    return M.evaluate(ex, params, head, by="business_id", input_key="input_id", target_key="target_id") \
        .select("split", F.col("examples").cast("bigint"), "loss", "accuracy")


def train_step(spark: SparkSession, root: str, width: int = M.DEFAULT_WIDTH, seed: int = 42,
               batch_size: int = I.BATCH_SIZE, learning_rate: float = M.LEARNING_RATE) -> DataFrame:
    """One Adam update from fresh parameters with the first epoch's training examples."""
    data = T.prepare(common.reviews(spark, root), batch_size)
    params, head = T.fresh_model(data, width, seed)
    ex = T.examples(data, 1, seed).where(F.col("split") == "train")
    new_params, _ = M.train_step(cut_lineage(params), ex, head, width, learning_rate)
    return new_params.select("side", "business_idx", "vector", "m", "v")


def fit_model(spark: SparkSession, root: str, epochs: int = 2, batch_size: int = 10,
              steps_per_epoch: int | None = None, width: int = M.DEFAULT_WIDTH, seed: int = 42) -> DataFrame:
    """Train both tables and the head, validating after each epoch; returns the epoch metrics."""
    data = T.prepare(common.reviews(spark, root), batch_size)
    params, head = T.fresh_model(data, width, seed)
    result = T.fit(data, params, head, width, epochs, steps_per_epoch, seed=seed)
    return result.metrics


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per training run, the epoch with the lowest validation loss."""
    return best_epoch_op(read_table(spark, root, "train_checkpoints"))


def early_stop(spark: SparkSession, root: str, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run, where training stops after ``patience`` epochs without improvement."""
    return early_stop_op(read_table(spark, root, "train_checkpoints"), patience)


def _warm(spark: SparkSession, root: str, width: int, seed: int, run_id: int | None = None):
    vectors, default_run = common.saved_run(spark, root)
    run = default_run if run_id is None else run_id
    saved = M.run_vectors(vectors, run)
    widths = saved.select(F.size("vector").alias("w")).distinct().collect()
    if not widths:
        raise ValueError(f"saved run {run} has no vectors")
    saved_width = int(widths[0]["w"])
    items = I.item_index(common.interactions(spark, root))
    head = common.best_head(spark, root, run)
    return M.warm_start(items.frame, saved, saved_width, width, seed), head, items


def warm_start(spark: SparkSession, root: str, width: int = M.DEFAULT_WIDTH, seed: int = 42,
               run_id: int | None = None) -> DataFrame:
    """A saved run's vectors for known businesses, fresh draws for new ones."""
    params, _, _ = _warm(spark, root, width, seed, run_id)
    return params


def warm_start_fit(spark: SparkSession, root: str, epochs: int = 2, batch_size: int = 10,
                   width: int = M.DEFAULT_WIDTH, seed: int = 42, state_dir: str | None = None) -> DataFrame:
    """Continue training from the saved run on the current data; resumable from ``state_dir``."""
    data = T.prepare(common.reviews(spark, root), batch_size)
    warm, head, _ = _warm(spark, root, width, seed)
    params = M.with_moments(warm.drop("restored"), width)
    state = state_dir or scratch_path(spark, "warm-start-fit")
    return T.fit(data, params, head, width, epochs, seed=seed, state_dir=state).metrics


def target_vectors(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The target table of a saved run keyed by business id."""
    vectors, default_run = common.saved_run(spark, root)
    return M.target_vectors(vectors, default_run if run_id is None else run_id)


def checkpoint_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the saved run with its ids and best-epoch head, restore it, and return the vectors."""
    vectors, run = common.saved_run(spark, root)
    head = common.best_head(spark, root, run)
    params = M.run_vectors(vectors, run).select("side", "business_id", "vector")
    target = path or scratch_path(spark, "model")
    model_store.save_model(params, head, target, run)
    restored, restored_head, restored_run = model_store.load_model(spark, target)
    if (restored_head.weight, restored_head.bias) != (head.weight, head.bias):
        raise RuntimeError("restored head differs from the saved one")
    return restored.select(F.lit(restored_run).cast("bigint").alias("run_id"), "side", "business_id", "vector")


def embedding_training(spark: SparkSession, root: str, epochs: int = 2, batch_size: int = 10,
                       steps_per_epoch: int | None = None, width: int = M.DEFAULT_WIDTH,
                       seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train from the reviews, keep the best epoch, export target vectors, publish neighbour lists.

    Writes ``<out>/model`` (the best model), ``<out>/embeddings`` and
    ``<out>/neighbors`` (JSON artifacts) and returns the published lists.
    """
    from ..plans.publish import publish_neighbors
    from ..sources.artifacts import export_embeddings

    out = out_dir or scratch_path(spark, "embedding-training")
    data = T.prepare(common.reviews(spark, root), batch_size)
    params, head = T.fresh_model(data, width, seed)
    result = T.fit(data, params, head, width, epochs, steps_per_epoch, seed=seed)
    model_store.save_model(result.params, result.head, f"{out}/model")
    embeddings = T.published_vectors(result.params)
    export_embeddings(embeddings, f"{out}/embeddings")
    return publish_neighbors(embeddings, f"{out}/neighbors")


def training_quality(spark: SparkSession, root: str, epochs: int = 8, batch_size: int = 10,
                     width: int = M.DEFAULT_WIDTH, seed: int = 42) -> DataFrame:
    """How often the learned neighbours of a city's businesses share their category, which training never sees."""
    from ..operators.neighbors import knn_exact
    from ..operators.usage import category_agreement

    data = T.prepare(conform_reviews(read_table(spark, root, "city_reviews")), batch_size)
    params, head = T.fresh_model(data, width, seed)
    vectors = cut_lineage(T.published_vectors(T.fit(data, params, head, width, epochs, seed=seed).params))
    return category_agreement(knn_exact(vectors), vectors, read_table(spark, root, "city_businesses"))
