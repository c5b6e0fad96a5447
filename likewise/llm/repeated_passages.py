"""Find passages that repeat across documents, exactly or with a few changes.

A passage repeats when at least ``WORDS`` of its words stand in another document
with a Jaccard similarity of ``share`` between their n-grams.

* Every run of ``REACH`` consecutive n-grams (24 words) is a paragraph, so it does not
  matter where lines end.  Its MinHash signature has ``BANDS`` bands of one value: the
  n-gram with the smallest hash, each band with a hash of its own.  Paragraphs that
  overlap mostly have the same smallest n-gram, which is kept once with its place.
  Equal paragraphs collide in every band, those of similarity s in at least one of two
  with a chance of 1 - (1 - s)**2; a longer passage has many paragraphs to be found by.
* Of the places that collide, each run of ``THIN`` words keeps the one with the smallest
  value.  Copies keep the same ones, since text around them that is not shared has none.
* Places with the same value and the same text around them are one class, however
  many documents hold them.  Only one place of each class is looked at again.
* Classes that collide are compared over the text around them, and each passage is
  extended as far as it stays similar.  Values with many classes are compared in blocks
  of bounded size, one task for each pair of blocks.
* Connected components of similar classes tell which document had a passage first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import Forest, components
from .text import BLANKS, mix, running_hashes, shingle_hashes, slices, small_batches, word_hashes

WORDS = 32
GRAM = 5
REACH = 20
BANDS = 2
THIN = 28
AROUND = 56
BLOCK = 4096
PLACES = 4096
RARE = 16
BROADCAST_ROWS = 2_000_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_MIX = np.random.default_rng(0).integers(1 << 63, size=2 * AROUND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by joining runs of doubled length."""
    out, have = np.concatenate((values, np.full(width, fill))), 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out[:len(values)]


def colliding(rows: list[bytes]) -> tuple[np.ndarray, ...]:
    """Row, n-gram number, band value and a hash of the text around it, for the smallest n-grams of all paragraphs."""
    grams, offsets = shingle_hashes(*word_hashes(rows, BLANKS), GRAM)
    row = np.repeat(np.arange(len(rows)), np.diff(offsets))
    fits = (np.diff(offsets) >= WORDS - GRAM + 1)[row]
    whole = offsets[1:][row] - np.arange(len(grams)) >= REACH
    found = []
    for band in range(BANDS):
        values = mix(grams + np.uint64(band))
        lowest = np.where(whole, _sliding(values, REACH, np.minimum, _NONE), np.uint64(0))
        before = np.concatenate((np.zeros(REACH - 1, np.uint64), lowest))
        chosen = np.flatnonzero(fits & (_sliding(before, REACH, np.maximum, np.uint64(0))[:len(values)] == values))
        found.append((chosen, values[chosen]))
    at, keys = (np.concatenate(part) for part in zip(*found))
    low, high = np.maximum(offsets[row[at]], at - AROUND), np.minimum(offsets[row[at] + 1], at + AROUND)
    around = mix(running_hashes(grams, low, high) + (at - low).astype(np.uint64))
    return row[at], at - offsets[row[at]], keys.view(np.int64), around.view(np.int64)


def _places(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, rows in slices(batch.column(1)):
                row, at, keys, around = colliding(rows)
                yield pa.RecordBatch.from_pydict({"id": ids[start + row], "at": at, "key": keys, "around": around})

    return documents.mapInArrow(run, "id bigint, at bigint, key bigint, around bigint")


def thinned(ids: np.ndarray, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places with the smallest key of any ``THIN`` words from a place on; places are sorted by id and word."""
    lowest, ahead = np.arange(len(ids)), np.arange(len(ids))
    step = 1
    while len(ahead := ahead[ahead < len(ids) - step]):
        ahead = ahead[(ids[ahead + step] == ids[ahead]) & (at[ahead + step] - at[ahead] < THIN)]
        lower = ahead[keys[ahead + step] < keys[lowest[ahead]]]
        lowest[lower] = lower + step
        step += 1
    return np.unique(lowest)


def _thinned(places: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(thinned(*(batch.column(c).to_numpy() for c in ("id", "at", "key")))))

    return places.repartition("id").sortWithinPartitions("id", "at", "key").mapInArrow(run, places.schema)


def _surroundings(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The n-grams around chosen places, as 32-bit hashes, from a second look at their documents; 0 is beyond the text."""
    held = cut_lineage(places.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("at", "key", "around", "several", "blocks"))).alias("places")))
    chosen = F.broadcast(held) if places.count() <= BROADCAST_ROWS else held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("places")
            for start, rows in slices(batch.column("text")):
                grams, offsets = shingle_hashes(*word_hashes(rows, BLANKS), GRAM)
                short = (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for i in range(len(rows)):
                    own = lists[start + i].values
                    own = own.filter(pc.less(own.field(0), int(offsets[i + 1] - offsets[i])))  # others: a longer text of this id
                    at = own.field(0).to_numpy()
                    padded = np.pad(short[offsets[i]:offsets[i + 1]], AROUND)
                    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * AROUND)[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), ids[start + i])), *own.flatten(),
                         pa.array([g.tobytes() for g in near], pa.binary())],
                        names=["id", "at", "key", "around", "several", "blocks", "grams"])

    return (documents.join(chosen, "id").select("id", "text", "places")
            .mapInArrow(run, "id bigint, at bigint, key bigint, around bigint, several boolean, blocks int, grams binary"))


def extents(hits: np.ndarray, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, per line of ``hits``, of the longest similar run of n-grams across its middle.

    Two runs of n n-grams with h in common have similarity h / (2n - h), so each
    hit adds to a score that must not fall below 0, and each miss takes from it.
    """
    half = hits.shape[1] // 2
    hits = np.ascontiguousarray(hits.T)
    score = np.zeros((len(hits) + 1, hits.shape[1]), np.int32)
    np.cumsum(np.where(hits, np.int32(share[1] - share[0]), np.int32(-2 * share[0])), 0, out=score[1:])
    last = np.where(hits[half:], score[half + 1:], np.iinfo(np.int32).min)
    best = np.maximum.accumulate(last[::-1])[::-1]
    # best never rises, so those at or above a score are the first ones
    length = np.array([(best >= own).view(np.uint8).sum(0, np.uint8) for own in score[:half + 1]]).astype(np.int64)
    whole = np.where(hits[:half + 1] & (length > 0), length + half - np.arange(half + 1)[:, None], 0)
    start = whole.argmax(0)
    return start, start + whole.max(0)


def long_enough(hits: np.ndarray, least: int, share: tuple[int, int]) -> np.ndarray:
    """Whether ``extents`` finds a run of ``least`` n-grams, at most half a line, without searching for the longest."""
    half = hits.shape[1] // 2
    score = np.zeros((hits.shape[1] + 1, len(hits)), np.int32)
    np.cumsum(np.where(hits.T, np.int32(share[1] - share[0]), np.int32(-2 * share[0])), 0, out=score[1:])
    ends = np.where(hits.T[half:], score[half + 1:], np.iinfo(np.int32).min)
    best = np.maximum.accumulate(ends[::-1], 0)[::-1]  # from each end beyond the middle on
    first = np.maximum(np.arange(half + 1) + least - half - 1, 0)
    return ((best[first] >= score[:half + 1]) & hits.T[:half + 1]).any(0)


def occurrences(grams: np.ndarray) -> np.ndarray:
    """Tell the repeats of an n-gram in one line apart, so that one occurrence matches one and not a long run; 0 stays."""
    order = np.argsort(grams, 1, kind="stable")
    lined = np.take_along_axis(grams, order, 1)
    place = np.arange(grams.shape[1], dtype=np.uint32)
    new = np.pad(lined[:, 1:] != lined[:, :-1], ((0, 0), (1, 0)), constant_values=True)
    nth = np.empty_like(grams)
    np.put_along_axis(nth, order, place - np.maximum.accumulate(np.where(new, place, 0), 1).astype(np.uint32), 1)
    return np.where(grams != 0, grams + nth * np.uint32(0x9E3779B1), 0)


def equal_lines(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One line of each kind, and the kind of every line; texts around a common passage mostly hit the same places."""
    packed = np.packbits(hits, 1)
    numbers = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    return np.unique((numbers * _MIX[:numbers.shape[1]]).sum(1), return_index=True, return_inverse=True)[1:]


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _by_rare_grams(grams: np.ndarray, sizes: np.ndarray, least: int,
                   share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the lines that only a rare n-gram can link to another, and list them by these.

    N-grams are named apart in each group; a rare one stands in few lines of its group.  A line whose
    other n-grams make no passage is similar only to lines that share a rare one with it.  Gives
    which lines these are, their numbers by rare n-gram, and where those of each n-gram start and end.
    """
    held = np.bincount(grams.ravel(), minlength=1)
    size = np.zeros(len(held), np.int64)
    size[grams] = np.repeat(sizes, sizes)[:, None]
    rare = held * RARE <= size
    rare[0] = False
    weak = np.zeros(len(grams), bool)
    large = np.flatnonzero(np.repeat(sizes >= 2 * RARE, sizes))  # smaller groups have no rare n-gram that two lines share
    weak[large] = ~long_enough((grams[large] != 0) & ~rare[grams[large]], least, share)
    line, place = np.nonzero(rare[grams] & weak[:, None])
    names = grams[line, place]
    order = np.argsort(names, kind="stable")
    ends = np.cumsum(np.bincount(names, minlength=len(held)))
    return weak, line[order], np.stack((np.append(0, ends[:-1]), ends))


def similar_places(group: np.ndarray, ids: np.ndarray, more: np.ndarray, around: np.ndarray,
                   share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places that are similar to one of another id in their group; groups are contiguous.

    ``more`` marks places that stand for equal ones of other ids too.  Gives these places, start and end of their passages, and the first place
    that links reach.  An n-gram that no other place of the group has can match
    nothing.  Places that are equal without such n-grams match the same others,
    so each class of them is compared once, and with itself.  A class whose common
    n-grams make no passage is looked at only by those that share a rarer one with it.
    """
    least = WORDS - GRAM + 1
    keyed = occurrences(around.view(np.uint32)) | (group.astype(np.uint64) << np.uint64(32))[:, None]
    _, names = np.unique(keyed, return_inverse=True)
    names = names.reshape(around.shape)
    counts = np.bincount(names.ravel(), np.repeat(1 + more, around.shape[1]))
    names = np.where((around != 0) & (counts[names] > 1), names + 1, 0)
    held = np.flatnonzero(np.count_nonzero(names, 1) * sum(share) >= 2 * share[0] * least)
    _, tops, kind = np.unique((names[held].astype(np.uint64) * _MIX).sum(1), return_index=True, return_inverse=True)
    order = np.argsort(tops)
    kind, tops = np.argsort(order)[kind], held[tops[order]]
    grams, own = names[tops], ids[tops]
    several = np.bincount(kind, (ids[held] != own[kind]) | more[held], len(tops)) > 0
    known, label = np.zeros(len(counts) + 1, bool), np.arange(len(tops))
    start, end = np.full(len(tops), around.shape[1]), np.zeros(len(tops), np.int64)

    def widen(those: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Widen the passages of those classes whose hits are similar enough, and return these."""
        likely = np.flatnonzero(np.count_nonzero(hits, 1) * sum(share) >= 2 * share[0] * least)
        if not len(likely):
            return those[:0]
        those, hits = those[likely], hits[likely]
        kinds, kind_of = equal_lines(hits)
        kept = long_enough(hits[kinds], least, share)[kind_of]
        those, hits, kind_of = those[kept], hits[kept], kind_of[kept]
        # only hits outside a known passage can widen it
        wider = (hits.argmax(1) < start[those]) | (hits.shape[1] - hits[:, ::-1].argmax(1) > end[those])
        if wider.any():
            _, one, kind_of = np.unique(kind_of[wider], return_index=True, return_inverse=True)
            first, last = extents(hits[wider][one], share)
            start[those[wider]] = np.minimum(start[those[wider]], first[kind_of])
            end[those[wider]] = np.maximum(end[those[wider]], last[kind_of])
        return those

    def compare(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Compare each other class with the one of its own group; n-grams are named apart in each group."""
        known[grams[ones]] = True
        known[0] = False
        hits = known.take(grams.take(others, 0), mode="clip")
        known[grams[ones]] = False
        return widen(others, hits)

    alike = np.flatnonzero(several)
    for i in range(0, len(alike), 1024):
        widen(alike[i:i + 1024], grams[alike[i:i + 1024]] != 0)
    heads = np.flatnonzero(np.diff(group[tops], prepend=-1))
    stops = np.append(heads, len(tops))[1:]
    weak, holders, rare = _by_rare_grams(grams, stops - heads, least, share)
    last_holder = np.where(rare[1] > rare[0], np.append(holders, 0)[rare[1] - 1], 0)
    met_later = (last_holder[grams] > np.arange(len(tops))[:, None]).any(1)
    inside = np.repeat(np.arange(len(heads)), stops - heads)
    ahead, alone = np.bincount(inside[~weak], minlength=len(heads)), np.bincount(label[~weak], minlength=len(tops))
    live = np.arange(len(heads))
    # each step compares the next class of every group with those after it that may be similar
    for step in range(int((stops - heads).max(initial=1)) - 1):
        live = live[stops[live] - heads[live] > step + 1]
        one = heads[live] + step
        ahead[live] -= ~weak[one]
        np.subtract.at(alone, label[one], ~weak[one])
        wide = ahead[live] > alone[label[one]]
        if not (wide | met_later[one]).any():
            continue
        after = _ranges(one[wide] + 1, stops[live[wide]])
        met = holders[_ranges(*rare[:, grams[one[met_later[one]]]].reshape(2, -1))]
        left = np.concatenate((after[~weak[after]], np.unique(met)))
        one = heads[inside[left]] + step
        later = (left > one) & (label[left] != label[one]) & (several[left] | several[one] | (own[left] != own[one]))
        linked = compare(np.unique(one[later]), left[later]) if later.any() else left[:0]
        if len(linked):
            one = heads[inside[linked]] + step
            order = np.lexsort((start[linked] - end[linked], one))
            ones, nearest = np.unique(one[order], return_index=True)
            compare(linked[order][nearest], ones)
            lowest, joined = np.arange(len(tops)), np.arange(len(tops))
            np.minimum.at(lowest, one, np.minimum(label[linked], label[one]))
            joined[label[linked]] = joined[label[one]] = lowest[one]
            label = joined[label]
            alone = np.bincount(label, ~weak & (np.arange(len(tops)) > heads[inside] + step), len(tops)).astype(int)
    found = end[kind] > 0
    kind = kind[found]
    return held[found], start[kind], end[kind], tops[label[kind]]


def _whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Join batches sorted by ``columns`` to tables that cut no group, each with the number of every row's group."""
    def numbered(table: pa.Table) -> np.ndarray:
        keys = [table.column(c).to_numpy() for c in columns]
        return np.cumsum(np.concatenate(([False], np.any([k[1:] != k[:-1] for k in keys], 0))))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= PLACES:
            table = pa.Table.from_batches(waiting)
            group = numbered(table)
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield group[:cut], table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
    if sum(b.num_rows for b in waiting):
        table = pa.Table.from_batches(waiting)
        yield numbered(table), table


def _compared(places: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Similar places of every value; each pair of blocks of a value's places is compared in one group.

    Start and end of a passage are counted from its place.
    """
    own = F.pmod(F.xxhash64("around"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    placed = places.withColumn("own", own).withColumn("other", F.explode(others)).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "at", "around", "several", "grams")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, table in _whole_groups(batches, ["key", "i", "j"]):
            ids, at, key, around, more = (table.column(c).to_numpy() for c in ("id", "at", "key", "around", "several"))
            near = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.int32).reshape(len(ids), -1)
            found, start, end, first = similar_places(group, ids, more, near, share)
            yield pa.RecordBatch.from_pydict({
                "key": key[found], "around": around[found], "id": ids[found], "at": at[found], "start": start - AROUND,
                "end": end - AROUND + GRAM - 1, "first": around[first]})

    return (placed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id", "at")
            .mapInArrow(run, "key bigint, around bigint, id bigint, at bigint, start bigint, end bigint, first bigint"))


def find_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Return the documents that hold a passage found elsewhere too, with these passages.

    One row per document: ``passages`` (first word, end word, ``removed``) and
    ``first_seen_in``, the ids where the passages stand first.  The first
    occurrence, by id, is kept; those in later documents are marked removed.
    Null, empty and short texts hold no passage, and rows with a null id are
    left out.  Rows that repeat an id count as one document, which holds the
    passages of all its texts.
    """
    texts = small_batches(documents).select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text")).where("id is not null and text is not null")
    seen = _places(texts)
    met = cut_lineage(seen.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                      .where("low < high").select("key"))
    places = cut_lineage(_thinned(seen.join(met, "key")))
    classes = cut_lineage(places.groupBy("key", "around").agg(
        F.min(F.struct("id", "at")).alias("top"), (F.min("id") < F.max("id")).alias("several"))
        .select("key", "around", "top.*", "several"))
    blocks = classes.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    similar = cut_lineage(_compared(_surroundings(texts, cut_lineage(classes.join(blocks, "key"))), share))
    # copies need not collide at all the same places; classes with the same passage tie their places together
    node = F.xxhash64("key", "around")
    passage = F.xxhash64("id", F.col("at") + F.col("start"), F.col("at") + F.col("end"))
    clusters = components(similar.select(node.alias("node"), F.explode(F.array(F.xxhash64("key", "first"), passage)).alias("to")))
    reach = similar.groupBy("key", "around").agg(F.min("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"))
    named = cut_lineage(reach.withColumn("node", node).join(clusters, "node"))
    firsts = named.groupBy("component").agg(F.min("id").alias("first"))
    member = places.join(named.join(firsts, "component").drop("id"), ["key", "around"]).select(
        "id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"), "first").distinct()
    span = F.struct("start", "end", (F.col("id") != F.col("first")).alias("removed"))
    found = member.groupBy(F.col("id").alias(id_column)).agg(
        F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set("first")).alias("first_seen_in"))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,removed:boolean>>")

    def merge(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          s["removed"].alias("removed"))
        return F.when(F.coalesce(last["end"] >= s["start"], F.lit(False)), F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    removed = F.aggregate(F.filter("spans", lambda s: s["removed"]), nothing, merge)
    kept = F.aggregate(F.filter("spans", lambda s: ~s["removed"]), nothing, merge)
    return (found.withColumns({"_removed": removed, "_kept": kept}).select(
        id_column, F.array_sort(F.concat("_removed", F.filter("_kept", lambda k: ~F.exists(
            "_removed", lambda r: (r["start"] <= k["start"]) & (r["end"] >= k["end"]))))).alias("passages"), "first_seen_in"))
