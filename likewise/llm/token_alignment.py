"""How the tokens of two tokenizers cover the same text, and how often two token ids meet.

One tokenizer is a byte-level BPE of the ``tokenizers`` library, the other a
``sentencepiece`` model with byte fallback.  Both put a space before a text.  Tokens are
placed by the lengths of their decoded bytes, which together are the text, so one that ends
inside a character has its exact place too.

Neither tokenizer joins a character and a single space after it, so a text is the sequence
of its space-separated words.  Each different word is aligned once and kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .bpe import token_bytes
from .packing import Encoder
from .text import built_once, forget_built, slices, small_batches

KEPT_WORDS = 150_000
_WORD_END = re.compile("(?<=[^\\s▁]) (?=\\S)")
_ADDED = ("groups", "n_a", "n_b", "n_groups", "link_block", "link_places", "link_times", "link_pairs")
Word = tuple[str, bytes, int, int]  # its groups, its links (two ids each), and its tokens of both tokenizers


class Aligner(dict):
    """Maps a word to its alignment, or to None where a tokenizer does not give back its bytes."""

    def __init__(self, models: tuple[str, bytes]):
        super().__init__()
        self.a, a_bytes = Encoder(models[0]), token_bytes(models[0])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.whole = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, held))) for held in (self.a_bytes, self.b_bytes)]
        self.numbers = [np.array([f"{i}{sign}" for i in range(len(held))], object)
                        for held, sign in ((self.a_bytes, ","), (self.a_bytes, "|"), (self.b_bytes, ","), (self.b_bytes, ";"))]
        self.older: dict[str, Word | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align words that neither begin nor end with white space, as one text; or a single word of any kind."""
        text = " " + " ".join(words)
        raw = np.frombuffer(text.encode(), np.uint8)
        a, b = self.a.encode(text, special=False), self.b.encode(text[1:].encode(), return_type="numpy")
        if any(b"".join(map(held.__getitem__, ids.tolist())) != raw.tobytes()
               for ids, held in ((a, self.a_bytes), (b, self.b_bytes))):
            if len(words) == 1:
                self[words[0]] = None
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b)))

        # between two neighbouring ends lies the overlap of exactly one pair of tokens
        seen = np.zeros((2, len(raw) + 1), np.int64)
        seen[0, a_ends] = seen[1, b_ends] = 1
        ends, groups = np.flatnonzero(seen.any(0)), np.cumsum(seen.all(0))
        a_before, b_before = np.cumsum(seen, 1) - seen
        links = np.stack((a[a_before[ends]], b[b_before[ends]]), 1).astype("<u4").tobytes()
        a_last, b_last = seen[1, a_ends] == 1, seen[0, b_ends] == 1
        # a group's tokens of the first kind stand before those of the second
        cuts = np.flatnonzero(seen.all(0))
        a_group, b_group = groups[a_ends] - a_last, groups[b_ends] - b_last
        b_earlier = np.concatenate(([0], b_before[cuts] + 1))[a_group]
        a_earlier = (a_before[cuts] + 1)[b_group]
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + b_earlier] = np.where(a_last, self.numbers[1][a], self.numbers[0][a])
        parts[np.arange(len(b)) + a_earlier] = np.where(b_last, self.numbers[3][b], self.numbers[2][b])
        parts = parts.tolist()
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        a_until, b_until, until = (np.searchsorted(e, word_ends, "right").tolist() for e in (a_ends, b_ends, ends))
        i = j = at = 0
        for word, i_end, j_end, at_end in zip(words, a_until, b_until, until):
            self[word] = "".join(parts[i + j:i_end + j_end]), links[8 * at:8 * at_end], i_end - i, j_end - j
            i, j, at = i_end, j_end, at_end

    def align(self, texts: list[str]) -> list[list[Word]]:
        """The aligned words of every text; none for a text that a tokenizer does not give back."""
        if len(self) > KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        split = [[text] if self.whole else _WORD_END.split(text) for text in texts]
        plain = []
        for word in set().union(*split) - self.keys():
            if word in self.older:
                self[word] = self.older[word]
            elif word and not (word[0].isspace() or word[-1].isspace() or "▁" in word or self.whole):
                plain.append(word)
            else:
                self._learn([word])
        for start in range(0, len(plain), 2000):
            self._learn(plain[start:start + 2000])
        found = [list(map(self.__getitem__, text)) if text != [""] else [] for text in split]
        return [[] if None in words else words for words in found]


def load_models(spark: SparkSession, byte_level: str | None = None, pieces: str | None = None):
    """Broadcast both model files, which have a fixed size.

    The defaults are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast((vocabulary, file.read()))


def align(documents: DataFrame, models, text_column: str = "text") -> DataFrame:
    """Add each text's aligned token ids, and its links for ``count_links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers between bytes
    where tokens of both end.  ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups.  Special
    tokens in a text are plain text.  Null and empty texts, and those that
    either tokenizer does not give back byte for byte, have no tokens.  Columns
    named like the outputs are replaced.

    The links of one Arrow batch share a table of different id pairs, held by
    the batch's first row, so a pair counts once a batch and not once a text.
    """
    others = documents.drop(*_ADDED)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            aligner = built_once(models, Aligner)
            groups, counts, different, held, often = [], [], [np.empty(0, np.uint64)], [], []
            for _, rows in slices(batch.column(text_column)):
                linked = []
                for words in aligner.align([row.decode() for row in rows]):
                    text, links, n_a, n_b = zip(*words) if words else ((), (), (), ())
                    groups.append("".join(text)[:-1])
                    linked.append(np.frombuffer(b"".join(links), "<u8"))
                    counts.append((sum(n_a), sum(n_b), len(linked[-1])))
                pairs, place = np.unique(np.concatenate(linked), return_inverse=True)
                place += sum(map(len, different))
                different.append(pairs)
                for own in np.split(place, np.cumsum(list(map(len, linked)))[:-1]):
                    places, times = np.unique(own, return_counts=True)
                    held.append(places)
                    often.append(times.astype("<u4"))
            pairs, place = np.unique(np.concatenate(different), return_inverse=True)
            held = [place[own].astype("<u4") for own in held]
            times = np.bincount(np.concatenate(held), np.concatenate(often), len(pairs)).astype(np.int64)
            table = pa.StructArray.from_arrays(
                [pa.array((pairs & 0xFFFFFFFF).astype("i4")), pa.array((pairs >> 32).astype("i4")), pa.array(times)],
                names=["a", "b", "times"])
            first = pa.ListArray.from_arrays(pa.array([0] + [len(table)] * batch.num_rows, pa.int32()), table)
            n_a, n_b, n_links = np.array(counts, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(groups), pa.array(n_a), pa.array(n_b), pa.array(n_a + n_b - n_links),
                 pa.array(np.full(batch.num_rows, block)), pa.array([own.tobytes() for own in held]),
                 pa.array([own.tobytes() for own in often]), first], names=[*batch.schema.names, *_ADDED])
            block += 1
        aligner = None
        forget_built()  # Spark gives this Python worker to other operators next

    return small_batches(others).mapInArrow(
        run, f"{schema}, groups string, n_a bigint, n_b bigint, n_groups bigint, link_block bigint, link_places binary, "
             "link_times binary, link_pairs array<struct<a:int,b:int,times:bigint>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace the link columns of ``align`` by how common each text's links are in the whole table.

    A link is a pair of overlapping tokens; its count is how often its two ids
    are linked anywhere.  ``n_links`` counts a text's links, ``count_sum`` adds
    their counts up, and ``n_best`` counts those whose count is the highest of
    any link with the same id of the second tokenizer.

    The aligned rows are written once.  Only different pairs of a batch are
    counted and joined; the counts return to the batch they came from.
    """
    kept = cut_lineage(aligned)
    pairs = kept.select(F.col("link_block").alias("block"), F.posexplode("link_pairs").alias("place", "pair")).select(
        "block", "place", "pair.*")
    of_b = Window.partitionBy("b")
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(of_b))
    scores = pairs.join(counts, ["a", "b"]).select("block", "place", "count", "best")
    rows = kept.drop("link_pairs")
    names = [c for c in rows.columns if not c.startswith("link_")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*[f"`{c}`" for c in names]).schema)

    def score(texts: pa.Table, scored: pa.Table) -> pa.Table:
        value = np.zeros((2, scored.num_rows), np.int64)
        value[:, scored["place"].to_numpy()] = scored["count"].to_numpy(), scored["best"].to_numpy()
        totals = []
        for places, times in zip(texts["link_places"].to_pylist(), texts["link_times"].to_pylist()):
            often = np.frombuffer(times, "<u4").astype(np.int64)
            totals.append((int(often.sum()), *(value[:, np.frombuffer(places, "<u4")] @ often).tolist()))
        n_links, count_sum, n_best = map(pa.array, zip(*totals))
        return pa.Table.from_arrays([*texts.select(names).columns, n_links, n_best, count_sum],
                                    names=[*names, "n_links", "n_best", "count_sum"])

    return (rows.groupBy("link_block").cogroup(scores.groupBy("block"))
            .applyInArrow(score, f"{schema}, n_links bigint, n_best bigint, count_sum bigint"))
