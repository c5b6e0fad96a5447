"""Packing documents into sequences of bounded size, without cutting those that fit.

Each sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Lengths are placed in falling order, each into the open
sequence that fits best: the one with the largest weighted product of the
length's demand and what is used, or the smallest norm of what would remain.

Pieces of equal length are interchangeable, so only the number of pieces of each
length matters.  The plan keeps sequences of equal contents as one layer, and a length
splits at most one layer: the plan is bounded by the sequence length,
not by the data.  Pieces find their place in it by their number within their length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ..session import cut_lineage
from .bpe import token_bytes
from .text import built_once, slices, small_batches

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLACE = np.dtype([("first", "i8"), ("sequence", "i8"), ("offset", "i8"), ("copies", "i8")])


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; None sets no limit beyond that on tokens."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    by: str = "product"  # or "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


@dataclass
class Plan:
    """For each length, where its pieces go: runs of piece numbers, by the first number of each."""

    sequences: int = 0
    places: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)


def plan_packing(counts: dict[int, int], capacity: Capacity = Capacity()) -> Plan:
    """Place ``counts[length]`` pieces of each length by vector best-fit, longest first.

    Fails for a length that no empty sequence holds.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    plan = Plan()
    left = np.empty((64, 3), np.int64)  # what each layer's sequences have left
    begins, many, open_layers = np.empty(64, np.int64), np.empty(64, np.int64), 0

    def layer(begin: int, count: int, rest: np.ndarray) -> None:
        nonlocal left, begins, many, open_layers
        if not count or rest[0] <= 0 or rest[1] <= 0 or rest[2] <= 0:
            return
        if open_layers == len(many):
            left, begins, many = (np.concatenate((a, np.empty_like(a))) for a in (left, begins, many))
        left[open_layers], begins[open_layers], many[open_layers] = rest, begin, count
        open_layers += 1

    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        demand = np.array([length, 1, length ** 2], np.int64)
        if (demand > limits).any():
            raise ValueError(f"no sequence holds a piece of {length} tokens")
        waiting, number, places = counts[length], 0, plan.places.setdefault(length, [])
        while waiting:
            fits = np.flatnonzero((left[:open_layers] >= demand).all(1))
            if len(fits):
                shares = left[fits] / limits
                if capacity.by == "product":
                    score = (weights * (demand / limits) * (1 - shares)).sum(1)
                else:
                    score = -(weights * (shares - demand / limits) ** 2).sum(1)
                best = int(fits[score.argmax()])
                begin, count, rest = int(begins[best]), int(many[best]), left[best].copy()
                open_layers -= 1
                left[best], begins[best], many[best] = left[open_layers], begins[open_layers], many[open_layers]
            else:
                rest = limits
                begin, count = plan.sequences, -(-waiting // int((rest // demand).min()))
                plan.sequences += count
            each = int((rest // demand).min())  # a sequence in use only fits better with each copy
            full, more = min(count, waiting // each), 0
            offset = int(limits[0] - rest[0])
            if full:
                places.append((number, begin, offset, each))
                layer(begin, full, rest - each * demand)
            if full < count:
                more = waiting - full * each
                if more:
                    places.append((number + full * each, begin + full, offset, more))
                    layer(begin + full, 1, rest - more * demand)
                layer(begin + full + bool(more), count - full - bool(more), rest)
            number, waiting = number + full * each + more, waiting - full * each - more
    return plan


class Encoder:
    """Ids as the ``tokenizers`` library gives them, by a faster coder with the same vocabulary."""

    def __init__(self, vocabulary: str):
        special = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", ())}
        ranks = {held: i for i, held in token_bytes(vocabulary).items() if i not in special.values()}
        self.fast = tiktoken.Encoding("packing", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text; without ``special``, the names of special tokens in it are plain text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=()).astype("<u4")
        except ValueError:  # very long white space exceeds its matcher's stack
            library = Tokenizer.from_str(self.vocabulary)
            library.encode_special_tokens = not special
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4")


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a byte-level BPE file, which has a fixed size; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def cut_documents(documents: DataFrame, vocabulary, text_column: str = "text", size: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """Encode each text, end it with ``end_id`` and give a row for each piece of at most ``size`` tokens.

    Adds ``piece`` (from 0), ``start``, ``length`` and ``ids`` (packed
    little-endian unsigned 32-bit integers).  Only longer texts are cut: all pieces
    but the first are full.  Null and empty texts are the end id alone.
    """
    @arrow_udf("array<binary>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for _, rows in slices(texts):
            encoder, cut = built_once(vocabulary, Encoder), []
            for row in rows:
                ids = np.append(encoder.encode(row.decode()), np.uint32(end_id)).astype("<u4").tobytes()
                first = (len(ids) // 4 - 1) % size + 1
                cut.append([ids[:4 * first], *(ids[i:i + 4 * size] for i in range(4 * first, len(ids), 4 * size))])
            parts.append(pa.array(cut, pa.list_(pa.binary())))
        return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.binary()))])

    others = documents.drop(text_column, "piece", "start", "length", "ids").columns
    pieces = small_batches(documents).withColumn("_pieces", encode.asNondeterministic()(F.col(text_column)))
    length = (F.octet_length("ids") / 4).cast("bigint")
    first = (F.octet_length(F.get("_pieces", F.lit(0))) / 4).cast("bigint")
    return (pieces.select(*[f"`{c}`" for c in others], "_pieces", F.posexplode("_pieces").alias("piece", "ids"))
            .withColumns({"start": F.when(F.col("piece") == 0, F.lit(0).cast("bigint"))
                          .otherwise(first + (F.col("piece") - 1) * size), "length": length}).drop("_pieces"))


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 within a task, as ``_task`` and ``_number``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            numbers = []
            for length in batch.column("length").to_pylist():
                numbers.append(seen.get(length, 0))
                seen[length] = numbers[-1] + 1
            task = pa.array(np.full(batch.num_rows, TaskContext.get().partitionId(), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, task, pa.array(numbers, pa.int64())],
                                             names=[*batch.schema.names, "_task", "_number"])

    return pieces.mapInArrow(run, f"{schema}, _task bigint, _number bigint")


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add the sequence of each piece and its offset there, for as few sequences as best-fit finds.

    ``pieces`` needs a ``length`` of at least 1, no longer than a sequence; rows
    may repeat.  Sequences have no gaps and are numbered from 0.  The pieces are written once; one count for
    each length reaches the driver, and the plan that goes back is bounded by the sequence length.
    """
    kept = cut_lineage(_numbered(pieces.drop("_task", "_number", "sequence_id", "offset")))
    in_task = kept.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    counts = {row["length"]: row["n"] for row in in_task.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    places = {n: np.array(sorted(p), _PLACE) for n, p in plan.places.items()}
    planned = kept.sparkSession.sparkContext.broadcast(places)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def find(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        sequence, offset = np.empty((2, len(length)), np.int64)
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            place = planned.value[int(n)]
            at = place[np.searchsorted(place["first"], number[rows], "right") - 1]
            nth, copy = np.divmod(number[rows] - at["first"], at["copies"])
            sequence[rows], offset[rows] = at["sequence"] + nth, at["offset"] + copy * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    found = kept.join(before, ["length", "_task"]).withColumn("_at", find("length", F.col("_before") + F.col("_number")))
    return found.select(*[f"`{c}`" for c in kept.columns if c not in ("_task", "_number")], "_at.sequence_id", "_at.offset")
