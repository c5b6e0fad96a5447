"""Dense ordinals, the user split and batching.

Users and businesses are numbered 0..N-1 by ascending id (Unicode code point
order, which is Spark's binary string order).  A global ``row_number`` would
send every id to one task, so the numbering is built from a range-partitioned
sort instead: each partition numbers its own rows, and a prefix sum of the
partition sizes (one small number per partition) offsets them.  The sorted,
numbered rows are written to the shared folder first so that a recomputation after an executor
loss cannot renumber them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

TRAIN_SHARE = 0.7
BATCH_SIZE = 100

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


@dataclass
class DenseIndex:
    """A dense numbering of distinct ids and its size."""

    frame: DataFrame
    size: int


def dense_index(ids: DataFrame, id_col: str, idx_col: str) -> DenseIndex:
    """Number the distinct non-null values of ``id_col`` 0..N-1 in ascending order.

    Returns ``idx_col BIGINT, id_col`` and N.  The result does not depend on
    how the input is partitioned.
    """
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    sorted_ids = distinct.orderBy(id_col).select(
        id_col, F.monotonically_increasing_id().alias("_mid"))
    sorted_ids = cut_lineage(sorted_ids)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    sizes = sorted_ids.groupBy(part.alias("p")).count().collect()
    offsets, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["p"]):
        offsets[int(row["p"])] = total
        total += int(row["count"])
    if offsets:
        offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
        idx = (F.element_at(offset_map, part) + local).cast("bigint")
    else:
        idx = F.lit(None).cast("bigint")
    frame = sorted_ids.select(idx.alias(idx_col), F.col(id_col))
    return DenseIndex(frame, total)


def user_index(edges: DataFrame) -> DenseIndex:
    """Non-null users of the interactions, numbered by ascending id."""
    return dense_index(edges, "user_id", "user_idx")


def item_index(edges: DataFrame) -> DenseIndex:
    """Businesses of the interactions, numbered by ascending id (the vocabulary)."""
    return dense_index(edges, "business_id", "business_idx")


@dataclass(frozen=True)
class Split:
    """Ordinal bounds of the training and validation users (end exclusive)."""

    users: int
    train_end: int
    validation_start: int
    validation_end: int

    @property
    def train_start(self) -> int:
        return 0

    def batches(self, split: str, batch_size: int) -> int:
        start, end = self.bounds(split)
        return max(0, (end - start) // batch_size)

    def bounds(self, split: str) -> tuple[int, int]:
        if split == "train":
            return 0, self.train_end
        return self.validation_start, self.validation_end


def split_bounds(users: int, train_share: float = TRAIN_SHARE) -> Split:
    """T = floor(U * share) in binary double arithmetic (U = 90 gives 62).

    Training is [0, T); validation is [T+1, U-1); ordinals T and U-1 are in neither.
    """
    t = int(math.floor(float(users) * float(train_share)))
    return Split(users, t, t + 1, users - 1)


def user_split(index: DataFrame, split: Split) -> DataFrame:
    """Label each indexed user ``train``, ``validation`` or ``unused``."""
    idx = F.col("user_idx")
    label = (F.when((idx >= 0) & (idx < split.train_end), "train")
             .when((idx >= split.validation_start) & (idx < split.validation_end), "validation")
             .otherwise("unused"))
    return index.select("user_idx", "user_id", label.alias("split"))


def user_batches(index: DataFrame, split: Split, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut each split into batches of ``batch_size`` consecutive ordinals; drop the remainder."""
    idx = F.col("user_idx")
    parts = []
    for name in ("train", "validation"):
        start, end = split.bounds(name)
        n = split.batches(name, batch_size)
        batch = F.floor((idx - F.lit(start)) / F.lit(batch_size)).cast("bigint")
        parts.append(index.where((idx >= start) & (idx < end))
                     .select(F.lit(name).alias("split"), batch.alias("batch_id"), "user_idx", "user_id")
                     .where(F.col("batch_id") < n))
    return parts[0].unionByName(parts[1])


def user_range(index: DataFrame, start: int, end: int) -> DataFrame:
    """Users with ``start <= user_idx < end``."""
    return index.where((F.col("user_idx") >= start) & (F.col("user_idx") < end))


def batch_baskets(batches: DataFrame, edges: DataFrame) -> DataFrame:
    """The liked businesses of every batched user, in one join instead of a query per user."""
    return (batches.join(edges.where(F.col("user_id").isNotNull()), "user_id", "inner")
            .select("split", "batch_id", "user_id", "business_id"))


def encode_interactions(edges: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace both ids of each interaction by their ordinals (null users are left out)."""
    return (edges.where(F.col("user_id").isNotNull())
            .join(users, "user_id", "inner")
            .join(items, "business_id", "inner")
            .select("user_idx", "business_idx"))


def decode_ordinals(encoded: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Turn ordinals back into ids; an ordinal outside the index gives no row."""
    return (encoded.join(users, "user_idx", "inner")
            .join(items, "business_idx", "inner")
            .select("user_id", "business_id"))


def user_items(edges: DataFrame, requested: DataFrame) -> DataFrame:
    """Interactions of the requested user ids, matched exactly; a null id matches nothing."""
    wanted = requested.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return edges.join(wanted, "user_id", "left_semi").select("user_id", "business_id")
