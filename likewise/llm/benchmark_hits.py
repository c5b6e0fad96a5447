"""Find passages of benchmark items in documents with a Wu-Manber multi-pattern search.

A pattern is every run of ``window`` consecutive words of an item; an item of
fewer words is one pattern.  The search looks at the last two words of the
current position: a shift table says how many words can be skipped because no
pattern has these words nearer to its end.  Where nothing can be skipped, the
same two words select the patterns that end in them, and a direct comparison
confirms each.  Patterns of different lengths have tables of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import built_once, utf8, words

WINDOW = 13
BLOCK_CHARS = 8_000_000
FOUND = "struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string()))])
_STATE = "_found_so_far"


class Searcher:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int, patterns: list[tuple[str | None, list[bytes], int]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list] = defaultdict(list)
        for item, item_words, at in patterns:
            for j in range(self.skip):
                block = tuple(item_words[at + j:at + j + self.block])
                self.shift[block] = min(self.shift.get(block, self.skip), self.skip - 1 - j)
            self.buckets[block].append((item, item_words, at))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, str | None]]:
        """Start and item of every occurrence in the text, in order of starts."""
        end, length, block = self.length, self.length, self.block
        shift, skip = self.shift.get, self.skip
        while end <= len(text):
            last = tuple(text[end - block:end])
            step = shift(last, skip)
            if not step:
                start = end - length
                for item, item_words, at in self.buckets[last]:
                    if text[start:end] == item_words[at:at + length]:
                        yield start, item
                step = 1
            end += step


def build_searchers(block: tuple[int, list[tuple[str | None, str | None]]]) -> list[Searcher]:
    """One searcher per pattern length for a window size and items of (id, text)."""
    window, items = block
    by_length = defaultdict(list)
    for item, text in items:
        item_words = words((text or "").encode())
        length = min(window, len(item_words))
        if length:
            by_length[length] += [(item, item_words, at) for at in range(len(item_words) - length + 1)]
    return [Searcher(length, patterns) for length, patterns in sorted(by_length.items())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_blocks(items: DataFrame, id_column: str, text_column: str, chars: int):
    rows, size = [], 0
    for row in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1] or "")
        if size >= chars:
            yield rows
            rows, size = [], 0
    yield rows


def find_items(documents: DataFrame, items: DataFrame, text_column: str = "text",
               id_column: str = "item_id", item_text_column: str = "text",
               window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word spans, end exclusive) and ``items`` (distinct ids) to documents.

    The items are broadcast in blocks of about ``block_chars`` characters,
    each of which scans the documents once, so neither driver nor tasks hold
    more than one block's text, whatever the size of the benchmark.

    A null or empty document has no words and no hits.  Null or empty items
    match nothing; an item with a null id marks words as hit but is not
    listed.  Items with equal text are all listed.  Columns of the documents
    with these three names are replaced.
    """
    spark = documents.sparkSession
    out = documents.withColumn(_STATE, F.lit(None).cast(FOUND))
    for block in _item_blocks(items, id_column, item_text_column, block_chars):
        shared = spark.sparkContext.broadcast((window, block))

        @arrow_udf(FOUND)
        def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
            searchers = built_once(shared, build_searchers)
            rows = []
            for text, known in zip(utf8(texts), before.to_pylist()):
                text_words = words(text)
                spans = [(h["start"], h["end"]) for h in known["hits"]] if known else []
                found = set(known["items"]) if known else set()
                for searcher in searchers:
                    for start, item in searcher.search(text_words):
                        spans.append((start, start + searcher.length))
                        if item is not None:
                            found.add(item)
                rows.append({"n_words": len(text_words), "items": sorted(found),
                             "hits": [{"start": a, "end": b} for a, b in _merged(spans)]})
            return pa.array(rows, _FOUND_ARROW)

        out = out.withColumn(_STATE, scan.asNondeterministic()(F.col(text_column), F.col(_STATE)))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (_STATE, "n_words", "hits", "items")]
    return out.select(*kept, f"{_STATE}.*")


def with_hit_counts(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside any hit) and ``contaminated`` (at least one word in 20 is hit)."""
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
