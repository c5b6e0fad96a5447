"""Group near-copies: documents linked by the Jaccard similarity of their word n-grams.

The overlap of all documents is a sparse matrix product: the incidence of
documents and n-grams with its own transpose.  Three steps keep it small and
lose no link:

* Documents with equal n-gram sets become one class.
* N-grams are put in one order, common ones last.  Two linked classes must
  share one of the first ``n - ceil(t * n) + 1`` n-grams of each, so only these
  columns are multiplied first.  A pair's count there bounds its whole overlap,
  and pairs below the overlap that their sizes ask for are dropped.
* What remains falls into small clusters.  Each is multiplied over all its
  n-grams in blocks of bounded size, one task for each pair of blocks.

An n-gram that more than ``PAIRED`` classes start with (a shared passage, or a
large family of near-copies) is not counted pair by pair.  Its classes are split
into blocks by size, and each pair of blocks is compared in one task by sketches:
bit maps whose differing bits never outnumber the n-grams that two sets do not
share.  Only classes that the sketches leave possibly similar are linked, each
once, so unrelated texts around a common passage stay in clusters of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import Forest, components
from .text import BLANKS, forget_built, shingle_hashes, slices, small_batches, word_hashes

COMMON = 1 << 16
PAIRED = 128
BLOCK = 1024
SKETCH_BYTES = 8 << 20
BROADCAST_ROWS = 4_000_000
_COLUMNS = 2048
_VALUES = 1 << 19


def _grams(rows: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(rows, BLANKS), k)


def common_grams(documents: DataFrame, text_column: str, k: int, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all documents with their counts, sorted by hash.

    Each batch of texts reports the n-grams that it holds at least four times,
    so anything truly common is seen.  The list only orders n-grams; results do
    not depend on it, and its length is fixed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_built()
        for batch in batches:
            grams = np.concatenate([np.empty(0, np.uint64)] + [_grams(rows, k)[0] for _, rows in slices(batch.column(0))])
            grams.sort()  # in place, as a batch holds millions
            edges = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1], [True]))[:len(grams) + 1])
            counts = np.diff(edges)
            kept = counts >= 4
            yield pa.RecordBatch.from_pydict({"gram": grams[edges[:-1][kept]].view(np.int64), "n": counts[kept]})

    found = (documents.select(text_column).mapInArrow(count, "gram bigint, n bigint").groupBy("gram")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(most).toPandas())
    values, counts = found["gram"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(values)
    return values[order], counts[order]


def first_grams(rows: list[bytes], k: int, share: tuple[int, int], common: tuple[np.ndarray, np.ndarray]):
    """Per text: set size, two sums that identify the set, the n-grams that a linked text must meet, and a sketch."""
    grams, offsets = _grams(rows, k)
    row = np.repeat(np.arange(len(rows)), np.diff(offsets))
    rank = np.zeros(len(grams), np.int64)
    if len(common[0]) and len(grams):
        at = np.minimum(np.searchsorted(common[0], grams), len(common[0]) - 1)
        rank = np.where(common[0][at] == grams, common[1][at], 0)
    order = np.lexsort((grams, rank, row))
    grams, row = grams[order], row[order]
    new = np.concatenate(([True], (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])))[:len(grams)]
    grams, row = grams[new], row[new]
    ends = np.searchsorted(row, np.arange(len(rows) + 1))
    sizes = np.diff(ends)
    sums = [np.concatenate(([np.uint64(0)], np.cumsum(x))) for x in (grams, grams * grams ^ grams >> np.uint64(7))]
    kept = np.where(sizes > 0, sizes + (-sizes * share[0] // share[1]) + 1, 0)
    keys = grams[np.arange(len(grams)) - ends[row] < kept[row]]
    identity = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
    return sizes, identity, keys.view(np.int64), kept, sketches(grams, row, sizes)


def sketches(grams: np.ndarray, row: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Bit maps of sets, each bit telling whether an odd number of n-grams falls on it.

    An n-gram that only one of two sets holds changes one bit, so the number of
    differing bits is at most that of n-grams not shared.  A map has two to four
    bits for each n-gram, a power of two and at least 64; a wider map is folded
    by combining its halves.
    """
    bits = np.left_shift(1, np.maximum(np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64), 6))
    ends = np.concatenate(([0], np.cumsum(bits)))
    place = ends[row] + (grams & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(place, minlength=ends[-1]) & 1).astype(np.uint8)).tobytes()
    return [odd[a:b] for a, b in zip((ends[:-1] // 8).tolist(), (ends[1:] // 8).tolist())]


def _sets(documents: DataFrame, id_column: str, text_column: str, k: int, share: tuple[int, int],
          common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in slices(batch.column(1)):
                sizes, (one, two), keys, kept, maps = first_grams(rows, k, share, shared.value)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(kept))), pa.int32()), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(rows)), pa.array(sizes), pa.array(one), pa.array(two), lists,
                     pa.array(maps, pa.binary())],
                    names=["id", "n", "one", "two", "keys", "sketch"])

    return documents.select(F.col(id_column).cast("bigint").alias("id"), text_column).mapInArrow(
        run, "id bigint, n bigint, one bigint, two bigint, keys array<bigint>, sketch binary")


def _enough(overlap: Column, a: Column, b: Column, share: tuple[int, int]) -> Column:
    """Whether an overlap makes two sets of sizes a and b similar enough."""
    return share[1] * overlap >= share[0] * (a + b - overlap)


def _candidates(classes: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links between classes that may be similar, whose components hold every similar pair."""
    held = classes.select("id", "n", F.size("keys").alias("kept"), F.explode("keys").alias("key"))
    met = cut_lineage(held.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"))
    member = cut_lineage(held.join(met, "key"))
    row = F.struct("id", "n", F.col("kept").cast("bigint").alias("kept"))
    lists = member.where(F.col("met") <= PAIRED).groupBy("key").agg(F.collect_list(row).alias("rows"))
    pairs = (lists.select(F.explode("rows").alias("a"), "rows")
             .select("a", F.explode(F.filter("rows", lambda b: (b["id"] > F.col("a.id")) & _enough(
                 F.least("a.n", b["n"]), F.col("a.n"), b["n"], share))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("shared")))
    most = F.col("shared") + F.greatest(F.col("a.n") - F.col("a.kept"), F.col("b.n") - F.col("b.kept"))
    likely = pairs.where(_enough(most, F.col("a.n"), F.col("b.n"), share))
    common = member.where(F.col("met") > PAIRED).select("key", "id").join(classes.select("id", "n", "sketch"), "id")
    return likely.select("a.id", F.col("b.id").alias("other")).union(_possible(common, share))


def _possible(common: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links between classes of a common n-gram that their sketches leave possibly similar.

    A set meets only sets whose sketch is as wide as its own, or wider by the
    factor that the allowed difference in size gives.
    """
    steps = ((share[1] - 1) // share[0]).bit_length()
    width = F.octet_length("sketch")
    banded = common.withColumn("band", F.explode(F.array(*(width * (1 << s) for s in range(steps + 1)))))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(width) / SKETCH_BYTES)).cast("int")
    banded = cut_lineage(banded)
    counted = cut_lineage(banded.groupBy("key", "band").agg(blocks.alias("blocks")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    placed = (banded.join(counted, ["key", "band"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(others))
              .select("key", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "n",
                      "sketch"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        ids, sizes = table.column("id").to_numpy(), table.column("n").to_numpy()
        band = table.column("band")[0].as_py()
        maps = table.column("sketch").to_pylist()
        own = np.array([len(m) == band for m in maps])
        first = possible_links(sizes, np.stack([folded(m, max(band >> steps, 8)) for m in maps]), own, share)
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return placed.groupBy("key", "band", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def folded(sketch: bytes, width: int) -> np.ndarray:
    """A sketch as 64-bit numbers, narrowed to ``width`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width // 8), 0)


def possible_links(sizes: np.ndarray, maps: np.ndarray, own: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Per set, in order of size, the first set that links reach; one set of each pair must be an ``own`` one."""
    label = np.arange(len(sizes))
    stops = np.searchsorted(sizes, sizes * share[1] // share[0], "right")
    for i, stop in enumerate(stops.tolist()):
        later = np.flatnonzero((label[i + 1:stop] != label[i]) & (own[i + 1:stop] | own[i])) + i + 1
        if not len(later):
            continue
        apart = np.bitwise_count(maps[later] ^ maps[i]).sum(1, dtype=np.int64)
        both = sizes[later] + sizes[i]
        near = later[share[1] * (both - apart) >= share[0] * (both + apart)]
        if len(near):
            joined = np.union1d(label[near], label[i])
            label[np.isin(label, joined)] = joined[0]
    return label


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of two blocks of sorted sets, as products of their incidence matrices.

    Columns are taken by ranges of hashes, so that memory does not follow the
    length of the texts.
    """
    sets = [*a, *b]
    ranges = sum(map(len, sets)) // _VALUES + 1
    bounds = np.array([(i << 64) // ranges - (1 << 63) for i in range(1, ranges)], np.int64)
    cuts = [[0, *np.searchsorted(s, bounds).tolist(), len(s)] for s in sets]
    total = np.zeros((len(a), len(b)), np.float32)
    for i in range(ranges):
        _add_overlaps(total, [s[cut[i]:cut[i + 1]] for s, cut in zip(sets, cuts)])
    return total.astype(np.int64)


def _add_overlaps(total: np.ndarray, sets: list[np.ndarray]) -> None:
    names, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)
    column = place[column]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column, width = row[order], column[order], int(shared.sum())
    for start in range(0, width, _COLUMNS):
        low, high = np.searchsorted(column, (start, start + _COLUMNS))
        incidence = np.zeros((len(sets), min(_COLUMNS, width - start)), np.float32)
        incidence[row[low:high], column[low:high] - start] = 1
        total += incidence[:len(total)] @ incidence[len(total):].T


def _linked(rows: list[tuple], share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join what one pair of blocks holds, none of them superfluous."""
    left = [(i, s) for i, part, s in rows if part == 0]
    right = [(i, s) for i, part, s in rows if part == 1] or left
    forest = Forest()
    counts = overlaps([s for _, s in left], [s for _, s in right])
    sizes = [np.array([len(s) for _, s in side]) for side in (left, right)]
    similar = share[1] * counts >= share[0] * (sizes[0][:, None] + sizes[1] - counts)
    for (i, _), line in zip(left, similar):
        for j in np.flatnonzero(line).tolist():
            forest.join(i, right[j][0])
    return forest.links()


def _verified(documents: DataFrame, clusters: DataFrame, id_column: str, text_column: str, k: int,
              share: tuple[int, int]) -> DataFrame:
    """Exact links within each cluster."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    member = cut_lineage(clusters.join(cut_lineage(sizes), "component"))
    chosen = F.broadcast(member) if member.count() <= BROADCAST_ROWS else member

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_built()
        for batch in batches:
            for start, rows in slices(batch.column("text")):
                values, offsets = _grams(rows, k)
                lists = pa.array([np.unique(values[a:b].view(np.int64)) for a, b in zip(offsets, offsets[1:])],
                                 pa.list_(pa.int64()))
                kept = [batch.column(c).slice(start, len(rows)) for c in ("id", "component", "blocks")]
                yield pa.RecordBatch.from_arrays([*kept, lists], names=["id", "component", "blocks", "grams"])

    sets = (documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text_column).alias("text"))
            .join(chosen, "node").select(F.col("node").alias("id"), "component", "blocks", "text")
            .mapInArrow(grams, "id bigint, component bigint, blocks int, grams array<bigint>"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id",
                      (F.col("own") > F.col("other")).cast("int").alias("part"), "grams"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_built()
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() if c < 5 else _arrays(batch.column(c))
                                                      for c in range(6))))
        found = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            found += _linked([r[3:] for r in group], share)
            if len(found) > 10_000:
                yield _links(found)
                found = []
        yield _links(found)

    return (placed.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
            .mapInArrow(multiply, "a bigint, b bigint"))


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()),
                                       "b": pa.array([b for _, b in found], pa.int64())})


def group_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", k: int = 5,
                      share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Return (id, n_shingles, component_id): the groups that links between near-copies form.

    Two documents link when the overlap of their sets of ``k`` consecutive
    words is at least ``share`` (a fraction of integers) of their union.  A text
    of fewer words is one n-gram; one without words, or null, links with
    nothing and is its own component.  ``component_id`` is the smallest id that
    links reach.  Rows that repeat an id count as one document, and all are
    returned; rows with a null id are returned with a null component.
    """
    common = common_grams(small_batches(documents), text_column, k)
    sets = cut_lineage(_sets(documents, id_column, text_column, k, share, common))
    whole = ("n", "one", "two")
    classes = cut_lineage(sets.where("n > 0 and id is not null").groupBy(*whole).agg(
        F.min("id").alias("id"), F.min_by(F.struct("keys", "sketch"), "id").alias("own")).select(*whole, "id", "own.*"))
    clusters = components(_candidates(classes, share))
    links = components(_verified(documents, clusters, id_column, text_column, k, share))
    named = cut_lineage(classes.join(links, F.col("id") == F.col("node"), "left").select(
        *whole, F.coalesce("component", "id").alias("component_id")))
    out = sets.join(named, list(whole), "left")
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                      F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
