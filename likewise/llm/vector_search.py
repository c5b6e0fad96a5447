"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a few dozen pivots are cheap to keep.  For a
query q and a candidate x, the triangle inequality makes the largest
``|d(q, p) - d(x, p)|`` over all pivots p a lower bound of their distance, and
with both norms an upper bound of their inner product.  Candidates are scored
in the order of that bound until it falls below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
PIVOT_SAMPLE = 2_000
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 8_192
_TOP = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Vectors as integers floor(scale * x), without null ids and null or non-finite components."""
    values = F.col(vector_column).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(id_column).isNotNull() & (F.size(values) > 0) & usable)
            .select(F.col(id_column).cast("bigint").alias("id"),
                    F.transform(values, lambda x: F.floor(x * F.lit(scale))).alias("v")))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> dict[int, np.ndarray]:
    """For each width, vectors far from each other, out of at most ``sample`` rows.

    Any pivots give exact results; distant ones give tighter bounds.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").collect()
    chosen = {}
    for width in {len(r["v"]) for r in rows}:
        x = np.array([r["v"] for r in rows if len(r["v"]) == width], float).reshape(-1, width)
        nearest, picked = np.full(len(x), np.inf), [0]
        while len(picked) < min(pivots, len(x)):
            nearest = np.minimum(nearest, ((x - x[picked[-1]]) ** 2).sum(1))
            picked.append(int(nearest.argmax()))
        chosen[width] = x[picked]
    return chosen


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best of one block of candidates, ties to smaller ids."""
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    exact = float(largest) ** 2 * max(1, vectors.shape[1]) < 2 ** 52
    x, q = vectors.astype(float), queries.astype(float)

    def to_pivots(m: np.ndarray) -> np.ndarray:
        squares = (m ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * m @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    table, norms = np.ascontiguousarray(to_pivots(x).T), (x ** 2).sum(1)
    scored = x if exact else vectors
    for i, row in enumerate(to_pivots(q)):
        bound = np.abs(table[0] - row[0])
        for line, distance in zip(table[1:], row[1:]):
            np.maximum(bound, np.abs(line - distance), out=bound)
        most = (norms + q[i] @ q[i] - bound ** 2) / 2
        most += 1e-9 * (norms + q[i] @ q[i]) + 1e-6
        order = np.argsort(-most)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, 16 * k
        while at < len(order) and (len(best) < k or most[order[at]] >= best[-1]):
            chunk = order[at:at + step]
            chunk = chunk[ids[chunk] != query_ids[i]]
            scores = (scored[chunk] @ (q[i] if exact else queries[i])).astype(np.int64)
            best_ids, best = np.concatenate((best_ids, ids[chunk])), np.concatenate((best, scores))
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            at, step = at + step, step * 2
        yield int(query_ids[i]), best_ids, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The k largest integer inner products of each query with all other vectors.

    Queries and candidates are cut into blocks of bounded size.  Every pair of
    blocks is searched in one task, and the blocks' best are merged.  Returns
    query_id, rank (from 1), vec_id and score; ties go to smaller ids.

    Vectors that are null or empty or hold null or non-finite components take
    no part, nor do rows without an id.  Vectors of different widths are not compared.
    Repeated rows are candidates of their own, except that a query never meets
    its own id.  Scores must fit 64 bits.
    """
    usable = whole_vectors(vectors, id_column, vector_column, scale)
    asking = whole_vectors(vectors.where(is_query), id_column, vector_column, scale).distinct()
    pivots = choose_pivots(usable)
    blocks = max(1, -(-usable.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-asking.count() // QUERY_BLOCK))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("id", "v", F.size("v").alias("width"),
                         F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            q, x = _matrix(left["v"]), _matrix(right["v"])
            near = pivots.get(q.shape[1], x[:1].astype(float))
            found = list(search_block(left["id"].to_numpy(), q, right["id"].to_numpy(), x, near, k))
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
            "vec_id": pa.array(np.concatenate([f[1] for f in found] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([f[2] for f in found] or [[]]), pa.int64())})

    keys = ("width", "query_block", "block")
    found = (spread(asking, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(spread(usable, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(search, _TOP))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
