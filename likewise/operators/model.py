"""The embedding model as DataFrames.

Two tables, ``input`` and ``target``, hold one vector per business ordinal.
For an example (input i, target j, label y) the score is s = In[i]·Tgt[j],
the logit z = w·s + b and the probability sigmoid(z); training minimises mean
binary cross-entropy with Adam.  Parameters are rows
``side, business_idx, business_id, vector, m, v`` (``m`` and ``v`` are the Adam
moments); the head (w, b and their moments) is a handful of numbers kept on the
driver.  Gradients are summed per parameter row with ordinary aggregations, so
an update is a join and a group-by however large the vocabulary is.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import normal_vector
from ..functions.vectors import dot, log_loss_from_logit, sigmoid

SIDES = ("input", "target")
DEFAULT_WIDTH = 5
LEARNING_RATE = 0.1
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7


@dataclass
class Head:
    """The logistic head and its Adam state; ``t`` counts the updates applied."""

    weight: float
    bias: float = 0.0
    m_weight: float = 0.0
    v_weight: float = 0.0
    m_bias: float = 0.0
    v_bias: float = 0.0
    t: int = 0


def init_head(seed: int) -> Head:
    """Weight uniform in [-sqrt(3), sqrt(3)], bias 0."""
    u = _py_uniform("head", seed)
    return Head(weight=(2.0 * u - 1.0) * math.sqrt(3.0), bias=0.0)


def _py_uniform(tag: str, seed: int) -> float:
    """The keyed uniform of ``functions.hashing`` for a key with no row, computed locally."""
    digest = hashlib.md5(f"{tag}|{seed}".encode()).hexdigest()
    return (int(digest[:15], 16) + 0.5) / float(1 << 60)


def zeros(width: int):
    return F.array_repeat(F.lit(0.0), width)


def fresh_vector(seed: int, width: int, side, business_id):
    """d draws from N(0, (1/d)^2), keyed on side and business id."""
    return normal_vector("init", seed, width, 1.0 / width, side, business_id)


def init_vectors(items: DataFrame, width: int = DEFAULT_WIDTH, seed: int = 42) -> DataFrame:
    """Fresh ``input`` and ``target`` tables for the vocabulary, with zero Adam moments."""
    sides = F.explode(F.array(*[F.lit(s) for s in SIDES]))
    rows = items.select(sides.alias("side"), "business_idx", "business_id")
    return rows.select(
        "side", F.col("business_idx").cast("bigint"), "business_id",
        fresh_vector(seed, width, F.col("side"), F.col("business_id")).alias("vector"),
        zeros(width).alias("m"), zeros(width).alias("v"))


def init_model(items: DataFrame, width: int = DEFAULT_WIDTH, seed: int = 42) -> tuple[DataFrame, Head]:
    """Fresh vector tables and a fresh head, from one seed."""
    return init_vectors(items, width, seed), init_head(seed)


def score(examples: DataFrame, params: DataFrame, head: Head,
          input_key: str = "business_input", target_key: str = "business_target",
          by: str = "business_idx") -> DataFrame:
    """Attach ``dot``, ``logit`` and ``probability`` to examples that have both vectors."""
    inp = params.where(F.col("side") == "input").select(
        F.col(by).alias(input_key), F.col("vector").alias("_in"))
    tgt = params.where(F.col("side") == "target").select(
        F.col(by).alias(target_key), F.col("vector").alias("_tgt"))
    joined = examples.join(inp, input_key, "inner").join(tgt, target_key, "inner")
    s = dot("_in", "_tgt")
    return (joined.withColumn("dot", s)
            .withColumn("logit", F.lit(head.weight) * F.col("dot") + F.lit(head.bias))
            .withColumn("probability", sigmoid(F.col("logit"))))


def evaluate(examples: DataFrame, params: DataFrame, head: Head, by: str = "business_idx",
             input_key: str = "business_input", target_key: str = "business_target") -> DataFrame:
    """Per split: examples scored, mean log loss and accuracy (p > 0.5 against label 1)."""
    scored = score(examples, params, head, input_key, target_key, by)
    correct = ((F.col("probability") > 0.5) == (F.col("label") == 1.0)).cast("double")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(log_loss_from_logit(F.col("logit"), F.col("label"))).alias("loss"),
        F.avg(correct).alias("accuracy"))


def gradients(examples: DataFrame, params: DataFrame, head: Head, width: int) -> DataFrame:
    """Summed, unscaled gradients per parameter row, plus one ``head`` row.

    With e = p - y, an example adds e·w·Tgt[j] to In[i] and e·w·In[i] to
    Tgt[j]; the head row sums (e·s, e, 1).  Dividing by the example count (the
    head row's last element) gives the gradient of the mean loss.  Sums are
    unrolled per element so they combine map-side like any numeric sum.
    """
    scored = score(examples, params, head)
    e = F.col("probability") - F.col("label")
    ew = e * F.lit(head.weight)

    def row(side: str, key, values):
        return F.struct(F.lit(side).alias("side"), key.cast("bigint").alias("business_idx"), values.alias("g"))

    rows = scored.select(F.inline(F.array(
        row("input", F.col("business_input"), F.transform("_tgt", lambda x: x * ew)),
        row("target", F.col("business_target"), F.transform("_in", lambda x: x * ew)),
        row("head", F.lit(-1), F.array(e * F.col("dot"), e, F.lit(1.0))))))
    n = max(width, 3)
    return rows.groupBy("side", "business_idx").agg(
        F.array(*[F.sum(F.try_element_at("g", F.lit(k + 1))) for k in range(n)]).alias("g"))


def adam_update(params: DataFrame, grads: DataFrame, count: float, t: int, width: int,
                learning_rate: float = LEARNING_RATE) -> DataFrame:
    """Apply one Adam step; rows without examples get gradient 0 and still move by momentum."""
    step = learning_rate * math.sqrt(1.0 - BETA2 ** t) / (1.0 - BETA1 ** t)
    g = grads.where(F.col("side") != "head").select(
        "side", "business_idx",
        F.slice(F.transform("g", lambda x: x / F.lit(count)), 1, width).alias("_g"))
    joined = params.join(g, ["side", "business_idx"], "left")
    gcol = F.coalesce(F.col("_g"), zeros(width))
    m = F.zip_with("m", gcol, lambda a, b: F.lit(BETA1) * a + F.lit(1.0 - BETA1) * b)
    v = F.zip_with("v", gcol, lambda a, b: F.lit(BETA2) * a + F.lit(1.0 - BETA2) * b * b)
    updated = joined.withColumn("m", m).withColumn("v", v)
    ratio = F.zip_with("m", "v", lambda a, b: a / (F.sqrt(b) + F.lit(EPSILON)))
    return updated.select(
        "side", "business_idx", "business_id",
        F.zip_with("vector", ratio, lambda x, r: x - F.lit(step) * r).alias("vector"), "m", "v")


def adam_scalar(value: float, m: float, v: float, g: float, t: int,
                learning_rate: float = LEARNING_RATE) -> tuple[float, float, float]:
    m = BETA1 * m + (1.0 - BETA1) * g
    v = BETA2 * v + (1.0 - BETA2) * g * g
    step = learning_rate * math.sqrt(1.0 - BETA2 ** t) / (1.0 - BETA1 ** t)
    return value - step * m / (math.sqrt(v) + EPSILON), m, v


def head_update(head: Head, grad_weight: float, grad_bias: float,
                learning_rate: float = LEARNING_RATE) -> Head:
    t = head.t + 1
    w, mw, vw = adam_scalar(head.weight, head.m_weight, head.v_weight, grad_weight, t, learning_rate)
    b, mb, vb = adam_scalar(head.bias, head.m_bias, head.v_bias, grad_bias, t, learning_rate)
    return replace(head, weight=w, bias=b, m_weight=mw, v_weight=vw, m_bias=mb, v_bias=vb, t=t)


def train_step(params: DataFrame, examples: DataFrame, head: Head, width: int,
               learning_rate: float = LEARNING_RATE) -> tuple[DataFrame, Head]:
    """One synchronous Adam update of both tables and the head from ``examples``.

    The summed gradients are kept (memory, then disk) while the head row is
    read and the tables are updated, and released once the caller has
    materialised the new parameters; if they are lost they are recomputed
    from ``params`` and ``examples``.  With no examples nothing changes.
    """
    grads = gradients(examples, params, head, width).persist(StorageLevel.MEMORY_AND_DISK)
    head_row = grads.where(F.col("side") == "head").select("g").first()
    if head_row is None or not head_row["g"][2]:
        grads.unpersist()
        return params, head
    gw, gb, n = head_row["g"][0], head_row["g"][1], head_row["g"][2]
    t = head.t + 1
    new_params = adam_update(params, grads, n, t, width, learning_rate)
    new_head = head_update(head, gw / n, gb / n, learning_rate)
    new_params.grads = grads
    return new_params, new_head


def release(params: DataFrame) -> None:
    """Drop the gradients a ``train_step`` result still holds, once it is materialised."""
    grads = getattr(params, "grads", None)
    if grads is not None:
        grads.unpersist()


def resolve_run(model_vectors: DataFrame, width: int = DEFAULT_WIDTH) -> int:
    """The saved run whose vectors have ``width`` elements (the latest if several)."""
    row = model_vectors.where(F.size("vector") == width).agg(F.max("run_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError(f"no saved run with {width}-element vectors")
    return int(row["r"])


def run_vectors(model_vectors: DataFrame, run_id: int, side: str | None = None) -> DataFrame:
    """Vectors of one saved run (optionally one side); (run, side, business_id) is the table's key."""
    rows = model_vectors.where(F.col("run_id") == F.lit(run_id))
    if side is not None:
        rows = rows.where(F.col("side") == side)
    return rows


def target_vectors(model_vectors: DataFrame, run_id: int) -> DataFrame:
    """The target table of a run keyed by business id, unnormalised; fails when empty."""
    rows = run_vectors(model_vectors, run_id, "target").select(
        "business_id", F.col("vector").cast("array<double>").alias("embedding"))
    if rows.isEmpty():
        raise ValueError(f"saved run {run_id} has no target vectors")
    return rows


def gather_vectors(pairs: DataFrame, inputs: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach the input vector of ``business_id`` and the target vector of ``neighbor_id``."""
    inp = inputs.select("business_id", F.col("vector").alias("input_vector"))
    tgt = targets.select(F.col("business_id").alias("neighbor_id"), F.col("vector").alias("target_vector"))
    return (pairs.join(inp, "business_id", "inner").join(tgt, "neighbor_id", "inner")
            .select("business_id", "position", "neighbor_id", "input_vector", "target_vector"))


def listed_pairs(neighbor_lists: DataFrame) -> DataFrame:
    """Each listed neighbour with its 1-based position."""
    return neighbor_lists.select(
        "business_id", F.posexplode("recommended_business_ids").alias("_pos", "neighbor_id")
    ).select("business_id", (F.col("_pos") + 1).cast("int").alias("position"), "neighbor_id")


def warm_start(items: DataFrame, saved: DataFrame, saved_width: int, width: int = DEFAULT_WIDTH,
               seed: int = 42) -> DataFrame:
    """Reuse a saved run's vectors for known businesses and draw fresh ones for new ones.

    ``saved`` holds ``side, business_id, vector`` of one run.  Businesses only
    in the saved run are dropped; ordinals come from the current vocabulary.
    """
    if saved_width != width:
        raise ValueError(
            f"saved model has width {saved_width} but width {width} was requested")
    sides = F.explode(F.array(*[F.lit(s) for s in SIDES]))
    rows = items.select(sides.alias("side"), "business_idx", "business_id")
    old = saved.select("side", "business_id", F.col("vector").cast("array<double>").alias("_old"))
    joined = rows.join(old, ["side", "business_id"], "left")
    restored = F.col("_old").isNotNull()
    return joined.select(
        "side", F.col("business_idx").cast("bigint"), "business_id", restored.alias("restored"),
        F.when(restored, F.col("_old"))
         .otherwise(fresh_vector(seed, width, F.col("side"), F.col("business_id"))).alias("vector"))


def with_moments(params: DataFrame, width: int) -> DataFrame:
    return params.select("side", "business_idx", "business_id", "vector",
                         zeros(width).alias("m"), zeros(width).alias("v"))
