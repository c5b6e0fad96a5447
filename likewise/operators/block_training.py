"""Training both vector tables in blocks, so that many tasks update the model at once.

Businesses are dealt to P blocks by ordinal.  An example belongs to the cell of
its input's and its target's block.  In each of an epoch's P rounds every
input block meets one target block, so no two tasks touch the same vector.  A task
makes an Adam update for the P-th part of a batch of examples, which gives each
vector as many updates as whole batches would.

Only vectors that a round's examples use travel to it.  A round writes them with the
number of the next round that needs them, which finds them by that number.  What the rounds
between would have done to a vector is made up for there.  All vectors meet in the first
and in the last round, so an epoch writes the vocabulary twice, and further two vectors
for each example at most, however many blocks there are.

A cell with very many examples is trained in shares that start from the same
vectors; their results are averaged, weighted by the examples that moved them.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import drop_scratch, scratch_path, write_scratch
from .model import BETA1, BETA2, EPSILON, LEARNING_RATE, Head

BLOCK_ITEMS = 1_000
LARGEST_BLOCK = 500_000
PARALLEL_BLOCKS = 64
SHARE_EXAMPLES = 500_000
_PARAMS = ("side", "business_idx", "business_id", "vector", "m", "v")
_SCHEMA = ("side string, business_idx bigint, business_id string, vector array<double>, m array<double>, "
           "v array<double>, turns array<int>, seen bigint")
_WRITTEN = f"{_SCHEMA}, turn int, next int"


def block_count(items: int) -> int:
    """A block for every 1,000 businesses up to 64 blocks, and more where one would exceed 500,000."""
    return max(1, min(PARALLEL_BLOCKS, -(-items // BLOCK_ITEMS)), -(-items // LARGEST_BLOCK))


def write_cells(examples: DataFrame, blocks: int) -> str:
    """Write examples into one folder per round, so that a round reads only its own; returns the path."""
    own, other = (F.pmod(c, F.lit(blocks)) for c in ("business_input", "business_target"))
    path = scratch_path(examples.sparkSession, "cells")
    cells = examples.withColumns({"_cell": own, "_round": F.pmod(other - own, F.lit(blocks)).cast("int")})
    write_scratch(cells.repartition("_round", "_cell"), path, partition_by=("_round",))
    return path


def _step_size(t: int, learning_rate: float) -> float:
    return learning_rate * math.sqrt(1 - BETA2 ** t) / (1 - BETA1 ** t)


class _Side:
    """One block's vectors and Adam moments.

    Adam also moves vectors without examples, by their moments.  Such moves form a
    geometric series, added up when a vector is next needed.  ``rounds`` holds the updates and
    the last step size of each round so far; a vector catches up with those after its ``turn``.
    """

    def __init__(self, rows: pa.Table, rounds: list[tuple[int, float]]):
        self.rows = rows.sort_by("business_idx")
        self.ids = self.rows["business_idx"].to_numpy()
        self.state = [np.array(self.rows[c].combine_chunks().flatten()).reshape(len(self.ids), -1).copy()
                      for c in ("vector", "m", "v")]
        self.seen, self.moved = np.zeros((2, len(self.ids)), np.int64)
        turn = self.rows["turn"].to_numpy()
        for number, (updates, step) in enumerate(rounds):
            late = np.flatnonzero(turn < number)
            self._coast(late, np.full((len(late), 1), updates), step)

    def _coast(self, rows: np.ndarray, idle: np.ndarray, step: float) -> None:
        """Move vectors by their moments alone, each for so many updates."""
        vector, m, v = self.state
        ratio = BETA1 / math.sqrt(BETA2)
        vector[rows] -= step * m[rows] / (np.sqrt(v[rows]) + EPSILON) * ratio * (1 - ratio ** idle) / (1 - ratio)
        m[rows] *= BETA1 ** idle
        v[rows] *= BETA2 ** idle

    def vectors(self, places: np.ndarray, updates: int, step: float) -> np.ndarray:
        """The vectors as they are after so many updates of the block."""
        rows = np.unique(places)
        self._coast(rows, (updates - self.moved[rows])[:, None], step)
        self.moved[rows] = updates
        return self.state[0][places]

    def update(self, places: np.ndarray, gradient: np.ndarray, step: float) -> None:
        rows, at = np.unique(places, return_inverse=True)
        summed = np.zeros((len(rows), gradient.shape[1]))
        np.add.at(summed, at, gradient)
        vector, m, v = self.state
        m[rows] = BETA1 * m[rows] + (1 - BETA1) * summed
        v[rows] = BETA2 * v[rows] + (1 - BETA2) * summed ** 2
        vector[rows] -= step * m[rows] / (np.sqrt(v[rows]) + EPSILON)
        self.seen[rows] += np.bincount(at)
        self.moved[rows] += 1

    def table(self) -> list[pa.Array]:
        ends = np.arange(len(self.ids) + 1, dtype=np.int32) * self.state[0].shape[1]
        return [*(self.rows[c].combine_chunks() for c in ("side", "business_idx", "business_id")),
                *(pa.ListArray.from_arrays(ends, m.ravel()) for m in self.state),
                self.rows["turns"].combine_chunks(), pa.array(self.seen)]


def train_cell(params: pa.Table, examples: pa.Table, head: Head, batch_size: int, learning_rate: float,
               rounds: tuple[list, list]) -> pa.Table:
    """Train one input block and one target block on the examples between them.

    ``rounds`` holds what each side's block did in the rounds before, see ``_Side``.
    The result's extra row of side ``head`` holds the weight and bias with their moments, and the
    number of updates in ``business_idx``.
    """
    names = [*_PARAMS, "turns", "seen"]
    sides = [_Side(params.filter(pc.equal(params["side"], side)), past) for side, past in zip(("input", "target"), rounds)]
    examples = examples.sort_by([("batch_id", "ascending"), ("user_id", "ascending")])
    i, j = (np.searchsorted(side.ids, examples[c].to_numpy())
            for side, c in zip(sides, ("business_input", "business_target")))
    label = examples["label"].to_numpy()
    line, m, v = (np.array(x) for x in ((head.weight, head.bias), (head.m_weight, head.m_bias), (head.v_weight, head.v_bias)))
    t, step = head.t, 0.0
    for start in range(0, len(label), batch_size):
        batch = slice(start, start + batch_size)
        left, right = (side.vectors(places[batch], t - head.t, step) for side, places in zip(sides, (i, j)))
        dot = (left * right).sum(1)
        error = (1 / (1 + np.exp(-np.clip(line[0] * dot + line[1], -700, 700))) - label[batch]) / len(dot)
        t += 1
        step = _step_size(t, learning_rate)
        pull = (error * line[0])[:, None]
        sides[0].update(i[batch], pull * right, step)
        sides[1].update(j[batch], pull * left, step)
        gradient = np.array((error @ dot, error.sum()))
        m, v = BETA1 * m + (1 - BETA1) * gradient, BETA2 * v + (1 - BETA2) * gradient ** 2
        line = line - step * m / (np.sqrt(v) + EPSILON)
    for side in sides:
        side.vectors(np.arange(len(side.ids)), t - head.t, step)
    state = [pa.array([x.tolist()], pa.list_(pa.float64())) for x in (line, m, v)]
    last = [pa.array(["head"]), pa.array([t - head.t]), pa.array([None], pa.string()), *state,
            pa.array([None], pa.list_(pa.int32())), pa.array([len(label)])]
    return pa.concat_tables([pa.Table.from_arrays(columns, names=names) for columns in (*(s.table() for s in sides), last)])


def _merge_heads(rows: list, head: Head) -> Head:
    """The mean of the tasks' heads, weighted by their examples; the longest task sets the number of updates."""
    seen = [r for r in sorted(rows, key=lambda r: r["vector"]) if r["seen"]]
    if not seen:
        return head
    weights = np.array([r["seen"] for r in seen], float)
    (w, b), (mw, mb), (vw, vb) = (np.average([r[c] for r in seen], axis=0, weights=weights).tolist()
                                  for c in ("vector", "m", "v"))
    return Head(w, b, mw, vw, mb, vb, head.t + max(r["business_idx"] for r in seen))


def _averaged(trained: DataFrame, width: int) -> DataFrame:
    """One row per vector again, where several shares of a cell trained copies of it."""
    weight = F.col("seen") + F.lit(1e-9)
    means = [F.array(*[F.sum(F.get(c, F.lit(k)) * weight) / F.sum(weight) for k in range(width)]).alias(c)
             for c in ("vector", "m", "v")]
    return trained.groupBy("side", "business_idx", "business_id", "turns", "turn", "next").agg(
        *means, F.sum("seen").alias("seen"))


def _with_turns(params: DataFrame, examples: DataFrame, shares: list[list[int]]) -> DataFrame:
    """Add the rounds that each vector takes part in: those with examples of it, and the last.

    A cell that is trained in shares needs its whole blocks, since the shares' results are averaged.
    """
    blocks = len(shares)
    ends = [F.struct(F.lit(side).alias("side"), F.col(f"business_{side}").alias("business_idx")) for side in ("input", "target")]
    used = (examples.select("_round", F.explode(F.array(*ends)).alias("_end"))
            .groupBy("_end.side", "_end.business_idx").agg(F.collect_set("_round").alias("_used")))
    always = [[[turn for turn in range(blocks) if turn == blocks - 1 or shares[turn][(block - turn * moving) % blocks] > 1]
               for block in range(blocks)] for moving in (0, 1)]
    of_side = F.get(F.from_json(F.lit(json.dumps(always)), "array<array<array<int>>>"), (F.col("side") == "target").cast("int"))
    fixed = F.get(of_side, F.pmod("business_idx", F.lit(blocks)).cast("int"))
    return params.select(*_PARAMS).join(used, ["side", "business_idx"], "left").select(
        *_PARAMS, F.array_union(fixed, F.coalesce("_used", F.array().cast("array<int>"))).alias("turns"), F.lit(-1).alias("turn"))


def train_epoch(params: DataFrame, cells: str, head: Head, blocks: int, batch_size: int, width: int,
                learning_rate: float = LEARNING_RATE, share: int = SHARE_EXAMPLES) -> tuple[DataFrame, Head, str]:
    """One pass over the examples that ``write_cells`` wrote; returns parameters, head and the table's path.

    The tables of the rounds before the last are removed at the end.
    """
    spark = params.sparkSession
    examples = spark.read.parquet(cells)
    sizes = {tuple(r)[:2]: r["count"] for r in examples.groupBy("_round", "_cell").count().collect()}  # at most P * P rows
    shares = [[-(-sizes.get((turn, cell), 1) // share) for cell in range(blocks)] for turn in range(blocks)]
    batch = max(1, batch_size // blocks)
    coming, paths, done = _with_turns(params, examples, shares), [], []
    for turn in range(blocks):
        of_cell = F.array(*map(F.lit, shares[turn]))
        cell = F.pmod(F.when(F.col("side") == "input", F.col("business_idx")).otherwise(F.col("business_idx") - turn),
                      F.lit(blocks)).cast("int")
        if paths:
            coming = spark.read.schema(_WRITTEN).parquet(*paths).where(F.col("next") == turn)
        copies = coming.select(*_PARAMS, "turns", "turn", cell.alias("_block")).withColumn(
            "_share", F.explode(F.sequence(F.lit(0), F.get(of_cell, F.col("_block")) - 1)))
        own = examples.where(F.col("_round") == turn).withColumn(
            "_part", F.pmod(F.xxhash64("user_id"), F.get(of_cell, F.col("_cell").cast("int"))).cast("int"))

        def train(key: tuple, block: pa.Table, part: pa.Table) -> pa.Table:
            at = key[0].as_py()
            past = [d[at] for d in done], [d[(at + turn - i) % blocks] for i, d in enumerate(done)]
            return train_cell(block, part, head, batch, learning_rate, past)

        # a given number, since adaptive execution would train these few rows in one task
        tasks = min(sum(shares[turn]), spark.sparkContext.defaultParallelism)
        own = own.withColumn("_cell", F.col("_cell").cast("int")).repartition(tasks, "_cell", "_part")
        trained = (copies.repartition(tasks, "_block", "_share").groupBy("_block", "_share")
                   .cogroup(own.groupBy("_cell", "_part"))
                   .applyInArrow(train, _SCHEMA)
                   .withColumns({"turn": F.lit(turn), "next": F.array_min(F.filter("turns", lambda t: t > turn))}))
        path = scratch_path(spark, "trained")
        table = write_scratch(trained.sortWithinPartitions("next"), path)
        updates = [-(-sizes.get((turn, cell), 0) // batch) for cell in range(blocks)]
        done = [*done, [(n, _step_size(head.t + n, learning_rate) if n else 0.0) for n in updates]]
        head = _merge_heads(table.where("side = 'head'").collect(), head)
        rows = table.where("side != 'head'")
        if max(shares[turn]) > 1:
            raw, path = path, scratch_path(spark, "trained")
            rows = write_scratch(_averaged(rows, width), path)
            drop_scratch(spark, raw)
        paths.append(path)
    for old in paths[:-1]:
        drop_scratch(spark, old)
    return rows.select(*_PARAMS), head, path
