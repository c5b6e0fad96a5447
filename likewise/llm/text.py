"""Words and word hashes of whole texts, computed inside Arrow tasks.

Two definitions of a word are used: runs of letters, digits and non-ASCII
characters (``LETTERS``), and runs of anything but ASCII white space
(``BLANKS``).  Both lower-case A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 18
_LOWER = bytes(range(256)).lower()
LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in _LOWER)
BLANKS = bytes(0x20 if c in b" \t\n\r\x0b\x0c" else c for c in _LOWER)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}
_built: dict[str, tuple] = {}


def small_batches(documents: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands Python at most ``BATCH_BYTES`` and one row at a time.

    Spark's default of 64 MB is held several times over in each Python worker
    and its executor, which long texts would fill.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def built_once(shared, build: Callable):
    """What ``build`` makes of a broadcast value; each Python worker makes it once and keeps the last."""
    name = build.__qualname__
    if name not in _built or _built[name][0] is not shared.value:
        _built.pop(name, None)  # frees the last one first
        _built[name] = (shared.value, build(shared.value))
    return _built[name][1]


def forget_built() -> None:
    """Free what another operator built or read in this Python worker, which Spark uses again."""
    _built.clear()
    pa.default_memory_pool().release_unused()


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def words(text: bytes, table: bytes = LETTERS) -> list[bytes]:
    return text.translate(table).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        steps = max(size, 2 * SLICE_BYTES)
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        for name, factor in (("up", _MULTIPLIER), ("down", inverse)):
            row = np.full(steps, factor, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


def running_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each given run of values; equal runs have equal hashes wherever they stand."""
    up, down = _power_table(len(values) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * up[:len(values)])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of texts of about ``limit`` bytes, with the first row's number.

    A longer text forms a run of its own, so memory follows the longest text
    and not the batch.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = done = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, utf8(texts.slice(start, end - start))
        start, done = end, int(ends[end - 1])


def word_hashes(rows: list[bytes], table: bytes, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the rows in order, and the rows' offsets into them.

    With ``stems`` there is one line of hashes for the whole words and one for
    their first bytes, for each given number of bytes.

    A word's hash is a polynomial in its bytes, taken as the difference of two
    running sums over the whole buffer, so no step works word by word.
    """
    buffer = np.frombuffer(b" ".join(rows).translate(table) + b" ", np.uint8)
    inside = np.concatenate(([False], buffer != 0x20))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_table(len(buffer))
    sums = np.concatenate(([np.uint64(0)], np.cumsum((buffer + np.uint64(1)) * up[:len(buffer)])))
    cuts = [ends, *(np.minimum(ends, starts + n) for n in stems)]
    hashes = np.array([mix((sums[cut] - sums[starts]) * down[starts]) for cut in cuts])
    begins = np.cumsum([0] + [len(r) + 1 for r in rows])
    return hashes if stems else hashes[0], np.searchsorted(starts, begins)


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` consecutive words within a row, and the rows' offsets.

    A row of fewer words, but not none, gives its whole sequence as one run.
    """
    counts = np.diff(offsets)
    padded = np.concatenate((hashes, np.zeros(k, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    for j in range(k):
        total = np.where(left > j, mix(total + padded[j:j + len(hashes)] + np.uint64(j + 1)), total)
    whole = left >= k
    first = np.zeros(len(hashes), bool)
    first[offsets[:-1][(counts > 0) & (counts < k)]] = True
    kept = whole | first
    return total[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]
