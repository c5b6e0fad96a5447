"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, so one last token per prefix
describes them all.  An automaton over the vocabulary lists the tokens that end
at each position.  The right one starts where the prefix before it ends in a
token it is compatible with: merging the bytes of both side by side never joins
across their border.  Following the last tokens back from the end gives the
ids that merging in rank order would give.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from .text import built_once, forget_built, slices, small_batches

CACHED_WORDS = 250_000
CACHED_PAIRS = 400_000
_NEVER = 1 << 62
_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def _byte_letters() -> dict[str, str]:
    """The vocabulary file's letter for each byte, mapped to the character of that code."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


def _code_points(category: str, last: int) -> str:
    """A character class body with the code points whose category starts with the given letter."""
    held = (c for c in range(last + 1) if unicodedata.category(chr(c))[0] == category)
    runs = [[c for _, c in run] for _, run in groupby(enumerate(held), lambda x: x[1] - x[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@cache
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Contractions, letters, digits and other signs, each with a space before it, and white space.

    The classes are spelled out up to the code point ``last``.  The standard
    library's matcher turns those below 65,536 into bitmaps, several times as
    fast as named Unicode properties or longer classes.
    """
    letters, digits = _code_points("L", last), _code_points("N", last)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


class Coder(dict):
    """Encodes with one vocabulary; as a mapping it gives a word's packed ids."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        table = str.maketrans(_byte_letters())
        ids = spec["model"]["vocab"]
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.translate(table), (i, len(token)))
        self.automaton.make_automaton()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.made_of = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        if len(self.made_of) != len(pairs):
            raise ValueError("a token is made by more than one merge, so last tokens are not unique")
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one edge while ``token`` is merged, with the rank that ends each."""
        known = self.edges[side].get(token)
        if known is None:
            chain, part, ends = [(token, _NEVER)], token, _NEVER
            while part in self.made_of:
                ends, part = self.rank[self.made_of[part]], self.made_of[part][side]
                chain.append((part, ends))
            known = self.edges[side][token] = chain[::-1]
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together ends in just these two."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joins = self.rank.get((x, y), _NEVER)
            if joins < x_ends and joins <= y_ends:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given as one character per byte."""
        last, starts, pairs = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.pairs
        for at, (token, length) in self.automaton.iter(word):
            at += 1
            if last[at] >= 0:
                continue
            start = at - length
            if start:
                pair = last[start] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(last[start], token)
                if not fits:
                    continue
            last[at], starts[at] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            ids = self.word_ids(word.encode().decode("latin-1"))
            packed = pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        parts = self.special_split.split(text) if self.special else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(self.special[part].to_bytes(4, "little"))
            else:
                split = split_pattern() if _BEYOND.search(part) else split_pattern(0xFFFF)
                packed += map(self.__getitem__, split.findall(part))
        return b"".join(packed)


def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes of every token id, all that decoding needs."""
    spec, table = json.loads(vocabulary), str.maketrans(_byte_letters())
    pieces = {i: token.translate(table).encode("latin-1") for token, i in spec["model"]["vocab"].items()}
    return pieces | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a byte-level BPE file in the ``tokenizers`` JSON form.

    The default is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    The file has a fixed size, so the executors need no copy of their own.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, vocabulary, text_column: str = "text", output: str = "tokens") -> DataFrame:
    """Add the text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Texts of any length are encoded
    whole.  A column named like the output is replaced.
    """
    @arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            coder = built_once(vocabulary, Coder)
            parts = [pa.array([coder.encode(t.decode()) for t in rows], pa.binary()) for _, rows in slices(texts)]
            yield pa.concat_arrays(parts or [pa.array([], pa.binary())])
        coder = None
        forget_built()  # Spark gives this Python worker to other operators next

    return small_batches(documents).withColumn(output, run.asNondeterministic()(text_column))


def decode(documents: DataFrame, vocabulary, tokens_column: str = "tokens", output: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text, unknown ids fail."""
    @arrow_udf("string")
    def run(tokens: pa.Array) -> pa.Array:
        piece = built_once(vocabulary, token_bytes).__getitem__
        parts = [pa.array([b"".join(map(piece, np.frombuffer(t, "<u4").tolist())).decode("utf-8", "replace")
                           for t in rows], pa.string()) for _, rows in slices(tokens)]
        return pa.concat_arrays(parts or [pa.array([], pa.string())])

    return small_batches(documents).withColumn(output, run.asNondeterministic()(tokens_column))
