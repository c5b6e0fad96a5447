"""Stretches of words that repeat with a fixed period, found with an enhanced suffix array.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that no neighbouring word extends.  The last square of a run
is followed by a word that breaks the period, so its two halves start suffixes
that part right after q common words: they stand on two sides of one boundary
of the LCP array.  Each boundary asks, for the suffixes of its smaller side
only, whether the suffix q words earlier or later stands on the other side, so
all tests together number at most n log n.  Every square found is rotated to the
left as far as its period holds, and equal stretches merge under the smallest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import slices, small_batches

MIN_WORDS = 24
MIN_PERIODS = 3
TESTS_AT_ONCE = 1 << 20
RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _suffix_ranks(words: np.ndarray, text_of: np.ndarray, repeated: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions that remain, and their rank by the next 1, 2, 4 ... words until all ranks differ.

    Ranks order by text first, and equal ranks mean equal words within one
    text.  A text in which no ``repeated`` words stand twice is left out.
    """
    at, step = np.arange(len(words)), 1
    ranks = [_dense(text_of * (int(words.max(initial=0)) + 1) + words)]
    while True:
        last = ranks[-1]
        twice = np.bincount(last)[last] > 1
        if step <= repeated:
            kept = np.bincount(text_of[at[twice]], minlength=int(text_of[-1]) + 1)[text_of[at]] > 0
            at, ranks = at[kept], [rank[kept] for rank in ranks]
            last = ranks[-1]
        elif not twice.any():
            return at, ranks
        if not len(at):
            return at, ranks
        later = np.zeros(len(at), np.int64)
        later[:-step] = last[step:] + 1
        later[:-step][text_of[at[step:]] != text_of[at[:-step]]] = 0
        ranks.append(_dense(last * (int(last.max()) + 2) + later))
        step *= 2


def _sides(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary, the last one before it with a smaller value and the next one with no greater value."""
    before, after, open_ones = [0] * len(lcp), [len(lcp)] * len(lcp), [0]
    for k in range(1, len(lcp)):
        value = lcp[k]
        while open_ones and lcp[open_ones[-1]] >= value:
            after[open_ones.pop()] = k
        before[k] = open_ones[-1] if open_ones else 0
        open_ones.append(k)
    return np.array(before), np.array(after)


def _branching_squares(order: np.ndarray, place: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares whose period breaks with the word after them."""
    before, after = _sides(lcp.tolist())
    cuts = np.flatnonzero(lcp > 0)
    left, right = cuts - before[cuts], after[cuts] - cuts
    smaller = np.minimum(left, right)
    begins = np.where(left <= right, before[cuts], cuts)
    other = np.where(left <= right, cuts, before[cuts]), np.where(left <= right, after[cuts], cuts)
    done = np.concatenate(([0], np.cumsum(smaller)))
    starts, periods, first = [], [], 0
    while first < len(cuts):
        last = max(first + 1, int(np.searchsorted(done, done[first] + TESTS_AT_ONCE, "right")) - 1)
        which = np.repeat(np.arange(first, last), smaller[first:last])
        suffix = order[begins[which] + np.arange(len(which)) - (done[which] - done[first])]
        period = lcp[cuts[which]]
        for shifted, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = (shifted >= 0) & (shifted < len(order))
            rank = place[np.where(inside, shifted, 0)]
            square = inside & (rank >= other[0][which]) & (rank < other[1][which])
            starts.append(start[square])
            periods.append(period[square])
        first = last
    return np.concatenate(starts or [cuts]), np.concatenate(periods or [cuts])


def runs_of(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[np.ndarray]:
    """Rows of (start, length, period) for each text's runs, ordered by start, then period."""
    none = np.empty((0, 3), np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    if not sizes.sum():
        return [none] * len(texts)
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, int(sizes.sum()))
    text_of = np.repeat(np.arange(len(texts)), sizes)
    # a run of q-word periods holds its first (length - q) words twice, the fewest at q = min_words / min_periods
    at, ranks = _suffix_ranks(words, text_of, min_words - min_words // min_periods)
    if not len(at):
        return [none] * len(texts)
    place = ranks[-1]
    order = np.empty_like(place)
    order[place] = np.arange(len(place))
    ranks = [np.append(rank, -1) for rank in ranks]
    one, two, lcp = order[:-1], order[1:], np.zeros(len(order), np.int64)
    for power in reversed(range(len(ranks) - 1)):
        same = ranks[power][one + lcp[1:]] == ranks[power][two + lcp[1:]]
        lcp[1:] += same * (1 << power)
    start, period = _branching_squares(order, place, lcp)
    end = start + 2 * period
    for power in reversed(range(len(ranks) - 1)):
        earlier = start - (1 << power)
        same = (earlier >= 0) & (ranks[power][earlier] == ranks[power][earlier + period])
        start = np.where(same, earlier, start)
    length = end - start
    long = np.flatnonzero((length >= min_words) & (length >= min_periods * period))
    long = long[np.lexsort((period[long], end[long], start[long]))]
    first = np.ones(len(long), bool)
    first[1:] = (np.diff(start[long]) != 0) | (np.diff(end[long]) != 0)
    long = long[first]
    long = long[np.lexsort((period[long], start[long]))]
    owner = text_of[at[start[long]]]
    rows = np.stack((at[start[long]] - (np.cumsum(sizes) - sizes)[owner], length[long], period[long]), 1)
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)])


def find_runs(documents: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs of repeated words, and the text with every run cut to its first period.

    Words are what ASCII white space separates, compared exactly and numbered
    from 0.  A run has at least ``min_words`` words and ``min_periods``
    (2 or more) periods.  ``collapsed`` joins the words that remain by single spaces;
    null and empty texts have no runs and an empty one.  Each text is
    searched whole by one task, in memory that follows its length.  Columns
    named like the outputs are replaced.
    """
    @arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        found, short = [], []
        for _, rows in slices(texts):
            words = [row.split() for row in rows]
            for held, own in zip(words, runs_of(words, min_words, min_periods)):
                found.append(own)
                short.append(_collapsed(held, own))
        table = np.concatenate([np.empty((0, 3), np.int64), *found])
        ends = np.cumsum([0] + [len(own) for own in found])
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(RUN)))
        return pa.StructArray.from_arrays([listed, pa.array(short, pa.binary()).cast(pa.string())],
                                          names=["runs", "collapsed"])

    others = [F.col(f"`{c}`") for c in documents.columns if c not in (runs, collapsed)]
    found = small_batches(documents).select(*others, search.asNondeterministic()(text_column).alias("_found"))
    return found.withColumns({runs: F.col("_found.runs"), collapsed: F.col("_found.collapsed")}).drop("_found")


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; ties go to the smallest start, then period."""
    def better(best: Column, run: Column) -> Column:
        ahead, behind = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (ahead > behind), run).otherwise(best)

    # runs come ordered by start and period, so an equal one never replaces an earlier one
    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
