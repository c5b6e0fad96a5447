"""Nearest neighbours by angle: an inverted-file index with exact and approximate search.

Comparing every business with every other is quadratic, so vectors are first
grouped into cells around cosine k-means centroids (an inverted file).  Every
query is compared with its own cell, and then with further cells that may
still hold a better or tied neighbour:

* ``knn_approx`` looks only among the ``probes`` cells whose centroids are nearest.
* ``knn_exact`` looks among all.

Two bounds leave cells out without loss.  A cell's members lie on its side of
the plane halfway between its centroid and the query's own, so none is nearer
to the query than this plane; and none is farther from the centroid than the
cell's radius.

A task compares one cell's members with all queries that visit the cell and
returns only each query's best, so pairs are never shuffled.  Large cells are
cut into shares, a task for each.

All-zero vectors have cosine 0 with everything, so they sit outside the cells:
a query only ever needs the k+1 smallest such ids, and a zero query only the
k+1 smallest ids overall.  Those short id lists are the only things brought
to the driver, together with the centroids, cell sizes and radii.

Ranking: cosine rounded to 9 decimals descending, then neighbour id
ascending; a business never lists itself.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.functions import arrow_udf

from ..functions.vectors import norm, normalize
from ..session import cut_lineage

DEFAULT_K = 5
ROUND_DIGITS = 9
ANGLE_SLACK = 1e-6
COSINE_SLACK = 2e-9
TRAINED_PER_CELL = 64
SHARE_MEMBERS = 8_192
BLOCK_VALUES = 1 << 20
UNFILLED = -2.0


@dataclass
class CellIndex:
    """Cell assignment of every business plus the per-cell geometry."""

    members: DataFrame          # business_id, unit, cell, centroid_cosine (nonzero vectors)
    zeros: DataFrame            # business_id of all-zero vectors
    zero_ids: list              # k+1 smallest ids of all-zero vectors
    first_ids: list             # k+1 smallest ids overall
    centroids: list             # unit centroid per cell
    radii: list                 # largest member angle per cell, radians
    businesses: int
    k: int
    shares: list = field(default_factory=list)  # tasks that each cell's members are dealt to

    @property
    def cells(self) -> int:
        return len(self.centroids)


def _array_literal(values) -> F.Column:
    """A constant nested array, parsed once at planning time from JSON text."""
    depth = 1
    probe = values
    while probe and isinstance(probe[0], list):
        depth += 1
        probe = probe[0]
    typ = "double"
    for _ in range(depth):
        typ = f"array<{typ}>"
    return F.from_json(F.lit(json.dumps(values)), typ)


def _string_array(values) -> F.Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _rounded(col) -> F.Column:
    return F.round(col, ROUND_DIGITS)


def build_index(vectors: DataFrame, k: int = DEFAULT_K, cells: int | None = None,
                seed: int = 42, max_iter: int = 5) -> CellIndex:
    """Assign every nonzero vector to its nearest cosine k-means cell.

    ``vectors`` holds ``business_id, embedding``.  The centroids are fitted
    with MLlib from random starting points and a few iterations: the cells only
    steer the search, so rough cells cost some speed, never exactness.  The cell
    count defaults to about the square root of the number of vectors.  Fitting
    takes about ``TRAINED_PER_CELL`` vectors for each cell, so it grows with
    the data; every vector is then indexed.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    items = vectors.select("business_id", F.col("embedding").cast("array<double>").alias("embedding"))
    items = items.withColumn("_norm", norm("embedding"))
    nonzero = items.where(F.col("_norm") > 0).select(
        "business_id", normalize("embedding").alias("unit"))
    nonzero = cut_lineage(nonzero)
    sizes = items.agg(F.count_if(F.col("_norm") > 0).alias("nonzero"),
                      F.count(F.lit(1)).alias("all")).first()
    n_nonzero, businesses = int(sizes["nonzero"]), int(sizes["all"])
    zeros = items.where(F.col("_norm") == 0)
    zero_ids = [r[0] for r in zeros.select("business_id").orderBy("business_id").limit(k + 1).collect()]
    first_ids = [r[0] for r in items.select("business_id").orderBy("business_id").limit(k + 1).collect()]
    if n_nonzero == 0:
        empty = nonzero.select("business_id", "unit", F.lit(0).alias("cell"), F.lit(0.0).alias("centroid_cosine"))
        return CellIndex(empty, zeros.select("business_id"), zero_ids, first_ids, [], [], businesses, k)
    n_cells = cells or max(1, int(round(math.sqrt(n_nonzero))))
    n_cells = max(1, min(n_cells, n_nonzero))
    if n_cells == 1:
        centroids = [_mean_direction(nonzero)]
    else:
        train = nonzero
        if n_nonzero > 2 * TRAINED_PER_CELL * n_cells:
            train = nonzero.sample(False, TRAINED_PER_CELL * n_cells / n_nonzero, seed)
        model = KMeans(k=n_cells, seed=seed, maxIter=max_iter, distanceMeasure="cosine",
                       initMode="random", featuresCol="features").fit(train.select(array_to_vector("unit").alias("features")))
        centroids = []
        for c in model.clusterCenters():
            length = math.sqrt(float(sum(x * x for x in c)))
            if length > 0:
                centroids.append([float(x) / length for x in c])
    members = cut_lineage(nonzero.withColumn("_near", _nearest_cell(centroids)("unit")).select(
        "business_id", "unit", "_near.cell", F.col("_near.cosine").alias("centroid_cosine")))
    radii, shares = [0.0] * len(centroids), [1] * len(centroids)
    for row in members.groupBy("cell").agg(F.max(_angle(F.col("centroid_cosine"))).alias("r"),
                                           F.count(F.lit(1)).alias("n")).collect():
        radii[row["cell"]], shares[row["cell"]] = float(row["r"]), -(-row["n"] // SHARE_MEMBERS)
    return CellIndex(members, zeros.select("business_id"), zero_ids, first_ids, centroids, radii,
                     businesses, k, shares)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=float).reshape(-1, width)


def _blocks(rows: int, columns: int):
    """Slices of the rows, so that a block of rows times columns stays small."""
    step = max(1, BLOCK_VALUES // max(1, columns))
    return [slice(start, start + step) for start in range(0, rows, step)]


def _nearest_cell(centroids: list):
    """A function of a unit vector: its nearest cell and the cosine to that centroid."""
    centres = np.array(centroids)

    @arrow_udf("struct<cell: int, cosine: double>")
    def nearest(units: pa.Array) -> pa.Array:
        rows = _matrix(units, centres.shape[1])
        cells, cosines = np.zeros(len(rows), np.int32), np.zeros(len(rows))
        for block in _blocks(len(rows), len(centres)):
            near = rows[block] @ centres.T
            cells[block], cosines[block] = near.argmax(1), near.max(1)
        return pa.StructArray.from_arrays([pa.array(cells), pa.array(cosines)], ["cell", "cosine"])

    return nearest


def _further_cells(index: CellIndex, probes: int, exact: bool):
    """A function of a unit vector, its cell and its k-th best cosine: the other cells to visit.

    Unless ``exact``, these are among the ``probes`` nearest, except for queries that have no k neighbours yet.
    """
    centres, radii = np.array(index.centroids), np.array(index.radii) + ANGLE_SLACK

    @arrow_udf("array<int>")
    def further(units: pa.Array, cells: pa.Array, kth: pa.Array) -> pa.Array:
        rows, own, least = _matrix(units, centres.shape[1]), np.asarray(cells), np.asarray(kth)
        found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for block in _blocks(len(rows), len(centres)):
            home, bar, near = own[block], least[block][:, None], rows[block] @ centres.T
            gap = np.sqrt(np.maximum(0, 2 - 2 * (centres[home] @ centres.T)))
            lead = near[np.arange(len(near)), home][:, None] - near
            height = np.clip(np.divide(lead, gap, out=np.zeros_like(gap), where=gap > 1e-4), 0, 1)
            visit = np.sqrt(1 - height ** 2) + COSINE_SLACK >= bar
            if not exact and probes < len(centres):
                visit &= (near >= np.partition(near, -probes, axis=1)[:, -probes][:, None]) | (bar <= UNFILLED)
            visit[np.arange(len(near)), home] = False
            row, cell = np.nonzero(visit)
            angle = np.arccos(np.clip(near[row, cell], -1, 1)) - radii[cell]
            reached = np.cos(np.maximum(0, angle)) + COSINE_SLACK >= bar[row, 0]
            found.append(cell[reached].astype(np.int32))
            counts.append(np.bincount(row[reached], minlength=len(near)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(found)))

    return further


def _angle(cosine: F.Column) -> F.Column:
    return F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine)))


def _mean_direction(unit_vectors: DataFrame) -> list:
    """The normalised sum of unit vectors (a single cell's centroid)."""
    width = len(unit_vectors.select("unit").first()["unit"])
    sums = unit_vectors.agg(*[F.sum(F.col("unit")[k]) for k in range(width)]).first()
    values = [float(x or 0.0) for x in sums]
    length = math.sqrt(sum(x * x for x in values))
    if length == 0:
        return [1.0] + [0.0] * (width - 1)
    return [x / length for x in values]


def index_table(index: CellIndex) -> DataFrame:
    """The index as a table: each business's cell, its cosine to the centroid and the cell radius."""
    radii = _array_literal(index.radii) if index.radii else F.array().cast("array<double>")
    return index.members.select(
        "business_id", "cell", "centroid_cosine",
        F.element_at(radii, F.col("cell") + 1).alias("cell_radius"))


def _best_members(asked: pa.Table, members: pa.Table, k: int, width: int) -> pa.Table:
    """Each query's ``k`` best among some members, without those below its bar."""
    members = members.sort_by("neighbor_id")
    names, n = members["neighbor_id"].combine_chunks(), members.num_rows
    known = names.dictionary_encode()
    codes = np.asarray(known.indices)
    own = np.asarray(pc.fill_null(pc.index_in(asked["_asked"].combine_chunks(), known.dictionary), -1))
    rows, columns = (_matrix(vectors.combine_chunks(), width) for vectors in (asked["_q"], members["_b"]))
    bar = np.rint(np.asarray(asked["_bar"]) * 10 ** ROUND_DIGITS).astype(np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for block in _blocks(len(rows), n) if n else ():
        cosine = rows[block] @ columns.T
        # one number orders by rounded cosine, then by the smaller id
        order = np.rint(cosine * 10 ** ROUND_DIGITS).astype(np.int64) * n + np.arange(n)[::-1]
        order[own[block][:, None] == codes] = np.iinfo(np.int64).min
        best = np.partition(order, n - k, axis=1)[:, n - k:] if n > k else order
        row, at = np.nonzero(best >= (bar[block] * n)[:, None])
        place = n - 1 - best[row, at] % n
        found.append((row + block.start, place, cosine[row, place]))
    row, place, cosine = map(np.concatenate, zip(*found))
    return pa.table({"business_id": asked["_asked"].combine_chunks().take(pa.array(row)),
                     "neighbor_id": names.take(pa.array(place)), "cosine": cosine})


def _compare(queries: DataFrame, index: CellIndex) -> DataFrame:
    """The best of each visited cell: ``queries`` holds ``business_id, unit, _bar, _cell``."""
    k, width = index.k, len(index.centroids[0])
    shares = F.element_at(_array_literal(index.shares), F.col("_cell") + 1).cast("int")
    asked = queries.where(F.col("business_id").isNotNull()).select(
        F.col("business_id").alias("_asked"), F.col("unit").alias("_q"), "_bar", "_cell",
        F.explode(F.sequence(F.lit(0), shares - 1)).alias("_share"))
    members = (index.members.where(F.col("business_id").isNotNull())
               .select(F.col("business_id").alias("neighbor_id"), F.col("unit").alias("_b"), F.col("cell").alias("_cell"))
               .withColumn("_share", F.pmod(F.xxhash64("neighbor_id"), shares).cast("int")))
    return asked.groupBy("_cell", "_share").cogroup(members.groupBy("_cell", "_share")).applyInArrow(
        lambda a, b: _best_members(a, b, k, width), "business_id string, neighbor_id string, cosine double")


def _constant_candidates(queries: DataFrame, ids: list) -> DataFrame:
    """Candidates with cosine 0 from a short constant id list (never the query itself)."""
    if not ids:
        return None
    return (queries.select("business_id", F.explode(_string_array(ids)).alias("neighbor_id"))
            .where(F.col("business_id") != F.col("neighbor_id"))
            .select("business_id", "neighbor_id", F.lit(0.0).alias("cosine")))


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("business_id").orderBy(
        _rounded(F.col("cosine")).desc(), F.col("neighbor_id").asc())
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("business_id", F.col("rank").cast("int"), "neighbor_id", "cosine"))


def _union_all(frames):
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def nearest(queries: DataFrame, index: CellIndex, probes: int | None = None, exact: bool = True) -> DataFrame | None:
    """The k nearest indexed businesses of nonzero vectors ``business_id, unit, cell``, indexed or not.

    ``cell`` is each vector's nearest cell.  An exact search visits every cell that may hold a better
    neighbour; otherwise only queries that find fewer than k look beyond their ``probes`` nearest cells.
    None where nothing is indexed.
    """
    k, constant = index.k, _constant_candidates(queries, index.zero_ids)
    if not index.cells:
        return None if constant is None else _top_k(constant, k)
    first = queries.select("business_id", "unit", F.lit(UNFILLED).alias("_bar"), F.col("cell").alias("_cell"))
    found = _top_k(_union_all([_compare(first, index), constant]), k)
    probes = probes or default_probes(index.cells)
    if index.cells == 1:
        return found
    found = cut_lineage(found)
    kth = found.groupBy("business_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min(_rounded(F.col("cosine")))).alias("_kth"))
    searching = queries.join(kth, "business_id", "left").withColumn("_bar", F.coalesce("_kth", F.lit(UNFILLED)))
    rest = searching.select("business_id", "unit", "_bar", F.explode(
        _further_cells(index, min(probes, index.cells), exact)("unit", "cell", "_bar")).alias("_cell"))
    return _top_k(found.select("business_id", "neighbor_id", "cosine").unionByName(_compare(rest, index)), k)


def place(vectors: DataFrame, index: CellIndex) -> DataFrame:
    """Nonzero vectors ``business_id, embedding`` as ``nearest`` takes them, each with its nearest cell."""
    units = vectors.select("business_id", normalize("embedding").alias("unit"))
    cell = _nearest_cell(index.centroids)("unit")["cell"] if index.cells else F.lit(0)
    return units.withColumn("cell", cell)


def search(index: CellIndex, probes: int, exact: bool) -> DataFrame:
    """k nearest neighbours of every indexed business: ``business_id, rank, neighbor_id, cosine``."""
    frames = [nearest(index.members, index, max(1, probes), exact)]
    if index.businesses > 1 and index.first_ids:
        frames.append(_top_k(_constant_candidates(index.zeros, index.first_ids), index.k))
    if not any(f is not None for f in frames):
        return index.members.sparkSession.createDataFrame(
            [], "business_id string, rank int, neighbor_id string, cosine double")
    return _union_all(frames)


def knn_exact(vectors: DataFrame, k: int = DEFAULT_K, cells: int | None = None, probes: int = 3,
              seed: int = 42) -> DataFrame:
    """Exact top-k by cosine for every business (pruned search, no all-pairs comparison)."""
    index = build_index(vectors, k, cells, seed)
    return search(index, probes, exact=True)


def knn_approx(vectors: DataFrame, k: int = DEFAULT_K, cells: int | None = None,
               probes: int | None = None, seed: int = 42, index: CellIndex | None = None) -> DataFrame:
    """Approximate top-k: only cells among the ``probes`` nearest are compared."""
    index = index or build_index(vectors, k, cells, seed)
    return search(index, probes or default_probes(index.cells), exact=False)


def default_probes(cells: int) -> int:
    """About twice the square root of the cell count, at least four.

    With about sqrt(n) cells a query then compares at most about 2·n^0.75 vectors
    instead of n, and recall at 5 stays above 0.95 on low-width vectors.
    """
    return max(4, int(math.ceil(2.0 * math.sqrt(cells))))


def neighbor_lists(ranked: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each business's neighbours nearest first; a business without neighbours gets []."""
    lists = ranked.groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbor_id"))).alias("_ranked"))
    return (businesses.select("business_id").join(lists, "business_id", "left")
            .select("business_id", F.coalesce(F.transform("_ranked", lambda x: x["neighbor_id"]),
                                              F.array().cast("array<string>"))
                    .alias("recommended_business_ids")))


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per business: share of exact neighbour ids the approximate list recovers.

    An exact id that is missing but tied, after rounding, with a listed id
    counts as found.
    """
    listed = approx.groupBy("business_id").agg(
        F.collect_set("neighbor_id").alias("_ids"),
        F.collect_set(_rounded(F.col("cosine"))).alias("_cos"))
    joined = exact.join(listed, "business_id", "left")
    found = (F.coalesce(F.array_contains("_ids", F.col("neighbor_id")), F.lit(False))
             | F.coalesce(F.array_contains("_cos", _rounded(F.col("cosine"))), F.lit(False)))
    return joined.groupBy("business_id").agg(F.avg(found.cast("double")).alias("recall"))
