"""Training the embedding model end to end, with validation, model selection and resume.

An Adam update is made for every batch of examples, so the updates grow with the
table.  Tasks make them side by side on disjoint blocks of both vector tables, in
as many rounds as there are blocks (``operators.block_training``).  With ``steps_per_epoch`` the
batches are dealt to that many synchronous updates of the whole model instead, by ``batch_id``
modulo the step count.  Parameters are written to the shared folder after every
round or step, so a lost executor never forces a replay of earlier ones.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import block_training as K
from ..operators import indexing as I
from ..operators import model as M
from ..operators import sampling as S
from ..operators.baskets import build_interactions
from ..operators.selection import DEFAULT_PATIENCE
from ..session import cut_lineage, drop_scratch
from ..sources import model_store
from ..sources.reviews import conform_reviews
from ..sources.tables import path_exists, read_text_file, write_text_file


@dataclass
class TrainingData:
    """Everything examples are drawn from: interactions, both indexes, split and batches."""

    edges: DataFrame
    users: I.DenseIndex
    items: I.DenseIndex
    split: I.Split
    batches: DataFrame
    baskets: DataFrame
    batch_size: int


def prepare(reviews: DataFrame, batch_size: int = I.BATCH_SIZE) -> TrainingData:
    """Interactions, dense indexes, split, batches and the encoded baskets of batched users."""
    edges = cut_lineage(build_interactions(conform_reviews(reviews)))
    return prepare_tables(edges, edges, edges, batch_size)


def prepare_tables(edges: DataFrame, user_ids: DataFrame, business_ids: DataFrame,
                   batch_size: int = I.BATCH_SIZE) -> TrainingData:
    """The same from the three tables that the ETL publishes; interactions without a user are not trained on."""
    users = I.user_index(user_ids)
    items = I.item_index(business_ids)
    split = I.split_bounds(users.size)
    batches = I.user_batches(users.frame, split, batch_size)
    baskets = I.batch_baskets(batches, edges).join(items.frame, "business_id", "inner")
    baskets = cut_lineage(baskets)
    return TrainingData(edges, users, items, split, batches, baskets, batch_size)


def examples(data: TrainingData, epochs: int = 1, seed: int = S.DEFAULT_SEED,
             first_epoch: int = 0) -> DataFrame:
    pairs = S.positive_pairs(data.baskets, None, epochs, seed, first_epoch)
    return S.training_examples(pairs, data.items.size, seed)


@dataclass
class FitResult:
    params: DataFrame
    head: M.Head
    metrics: DataFrame
    best_epoch: int | None
    last_epoch: int
    stopped: bool


def _state_path(state_dir: str, epoch: int) -> str:
    return f"{state_dir}/epoch={epoch:05d}"


def _latest_state(spark, state_dir: str | None, epochs_limit: int):
    """The last epoch whose state was fully saved, scanning upwards from 0."""
    if not state_dir:
        return None
    found = None
    for epoch in range(epochs_limit):
        if path_exists(spark, f"{_state_path(state_dir, epoch)}/metrics.json"):
            found = epoch
        else:
            break
    return found


def fit(data: TrainingData, params: DataFrame, head: M.Head, width: int, epochs: int = 2,
        steps_per_epoch: int | None = None, learning_rate: float = M.LEARNING_RATE,
        seed: int = S.DEFAULT_SEED, patience: int = DEFAULT_PATIENCE,
        state_dir: str | None = None, blocks: int | None = None) -> FitResult:
    """Train for ``epochs`` epochs, validating after each, keeping the best by validation loss.

    With ``state_dir`` every finished epoch is saved there (parameters, head,
    metrics so far), and a rerun resumes after the last saved epoch.  Each
    attempt to save has a folder of its own, named in the epoch's metrics file,
    so what a stopped save leaves behind is never read and never in the way.
    """
    spark = params.sparkSession
    n_train = data.split.batches("train", data.batch_size)
    if n_train == 0:
        raise ValueError(
            f"no complete training batch: {data.split.train_end} training users, "
            f"batch size {data.batch_size}")
    if data.split.batches("validation", data.batch_size) == 0:
        raise ValueError(
            f"no complete validation batch: "
            f"{data.split.validation_end - data.split.validation_start} validation users, "
            f"batch size {data.batch_size}")
    steps = max(1, min(steps_per_epoch or n_train, n_train))
    blocks = blocks or K.block_count(data.items.size)
    history: list[dict] = []
    best_params, best_head, best_epoch, best_loss, best_model = params, head, None, None, None
    best_written = last_written = None
    wait, start = 0, 0
    resumed = _latest_state(spark, state_dir, epochs)
    if resumed is not None:
        saved = json.loads(read_text_file(spark, f"{_state_path(state_dir, resumed)}/metrics.json"))
        history, best_epoch, best_loss, wait = saved["history"], saved["best_epoch"], saved["best_loss"], saved["wait"]
        params, head, _ = model_store.load_model(spark, f"{state_dir}/{saved['model']}")
        if best_epoch is not None:
            best_model = saved["best_model"]
            best_params, best_head, _ = model_store.load_model(spark, f"{state_dir}/{best_model}")
        start = resumed + 1
        if saved.get("stopped"):
            start = epochs
    params = cut_lineage(params)
    stopped = bool(history and history[-1].get("stopped"))
    for epoch in range(start, epochs):
        ex = cut_lineage(examples(data, 1, seed, epoch))
        train_ex = ex.where(F.col("split") == "train")
        if steps_per_epoch is None:
            cells = K.write_cells(train_ex, blocks)
            params, head, written = K.train_epoch(params, cells, head, blocks, data.batch_size, width, learning_rate)
            drop_scratch(spark, cells)
        else:
            written = None
            for step in range(steps):
                own = train_ex.where(F.pmod(F.col("batch_id"), F.lit(steps)) == step)
                updated, head = M.train_step(params, own, head, width, learning_rate)
                params = cut_lineage(updated)
                M.release(updated)
        rows = {r["split"]: r for r in M.evaluate(ex, params, head).collect()}
        train_row, val_row = rows.get("train"), rows.get("validation")
        val_loss = val_row["loss"] if val_row else None
        record = {
            "epoch": epoch,
            "loss": train_row["loss"] if train_row else None,
            "accuracy": train_row["accuracy"] if train_row else None,
            "val_loss": val_loss, "val_accuracy": val_row["accuracy"] if val_row else None,
            "weight": head.weight, "bias": head.bias,
        }
        improved = val_loss is not None and val_loss == val_loss and (best_loss is None or val_loss < best_loss)
        replaced, last_written = [last_written], written
        if improved:
            replaced, best_written = [*replaced, best_written], written
            best_params, best_head, best_epoch, best_loss, wait = params, head, epoch, val_loss, 0
        elif val_loss is not None:
            wait += 1
        stopped = wait >= patience
        record["stopped"] = stopped
        history.append(record)
        if state_dir:
            model = f"models/{epoch:05d}-{uuid.uuid4().hex[:8]}"
            model_store.save_model(params, head, f"{state_dir}/{model}")
            best_model = model if improved else best_model
            write_text_file(spark, f"{_state_path(state_dir, epoch)}/metrics.json", json.dumps(
                {"history": history, "best_epoch": best_epoch, "best_loss": best_loss, "best_model": best_model,
                 "model": model, "wait": wait, "stopped": stopped}))
        for path in {*replaced} - {None, written, best_written}:
            drop_scratch(spark, path)
        if stopped:
            break
    metrics = spark.createDataFrame(
        [(h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], h["weight"], h["bias"])
         for h in history],
        "epoch int, loss double, accuracy double, val_loss double, val_accuracy double, "
        "weight double, bias double")
    last = history[-1]["epoch"] if history else -1
    return FitResult(best_params, best_head, metrics, best_epoch, last, stopped)


def fresh_model(data: TrainingData, width: int = M.DEFAULT_WIDTH, seed: int = S.DEFAULT_SEED):
    return M.init_model(data.items.frame, width, seed)


def published_vectors(params: DataFrame) -> DataFrame:
    """The target table keyed by business id: what neighbour search uses."""
    return params.where(F.col("side") == "target").select(
        "business_id", F.col("vector").alias("embedding"))
