"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

_LINK = "a bigint, b bigint"


class Forest:
    """Union-find over integers; the root of a tree is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent, top = self.parent, x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        return [(x, root) for x in list(self.parent) if (root := self.root(x)) != x]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by one link from every node to its tree's root."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
        found = forest.links()
        yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()),
                                          "b": pa.array([r for _, r in found], pa.int64())})


def _lowest(links: DataFrame) -> DataFrame:
    return cut_lineage(links.groupBy("a").agg(F.min("b").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every linked node; the component is its smallest node.

    ``links`` has two bigint columns; their direction does not matter, and
    nulls and links of a node with itself are ignored.  Every round hooks each
    node's larger neighbours, then its smaller ones, to the smallest of them
    (the alternating star algorithm), which takes about log(n) rounds.  Rounds
    are written tables, and no step gathers one node's links in a task.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links, state = cut_lineage(links.mapInArrow(_contract, _LINK).distinct()), None
    while True:
        both = links.union(links.select("b", "a"))
        low = _lowest(both)
        large = cut_lineage(both.where("b > a").join(low, "a").select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = _lowest(large)
        links = cut_lineage(large.where("b <> a").join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
