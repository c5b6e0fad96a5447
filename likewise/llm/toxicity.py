"""Score texts for toxicity with a small convolutional network, trained here with numpy.

Words and their first letters are hashed into an embedding table; a word's
vector is the sum of both, so that unseen forms of a known stem count.  Filters of several widths slide over
the whole text, each keeps its strongest response, and a logistic layer turns
these into a score.  Every labelled text counts: where there are many, tasks
train on a share each, from the same start, and their networks are averaged.  Every text is
scored whole, with memory bound by a slice of texts.

The decision threshold is calibrated per language: each language's scores are
shifted so that its best threshold on held-back training rows becomes one half.
The language is guessed from the text's own function words, so a score depends
on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import cut_lineage
from .text import LETTERS, slices, small_batches, word_hashes

SHARE_ROWS = 6_000
MERGED_AT_ONCE = 16
BROADCAST_ROWS = 2_000_000
LOGIT_STEPS = 100
BUCKETS = 1 << 16
WIDTH = 8
STEMS = (4, 5)
FILTERS = {1: 12, 2: 6, 3: 6}
UPDATES = 1_200
BATCH = 32
LEAST_TOXIC = 25
#: Common function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as",
    "de": "der die und das den von zu ist nicht mit ein auf",
    "fr": "le les et des du est une dans pour que qui au",
    "es": "el los y del una con por las no se lo como",
}


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Table rows of words and stems, in a part of the table each; row 0 is left for the space between texts."""
    part = (BUCKETS - 1) // len(hashes)
    first = 1 + part * np.arange(len(hashes), dtype=np.uint64)[:, None]
    return (hashes % np.uint64(part) + first).astype(np.uint16)


@dataclass
class Network:
    table: np.ndarray
    kernels: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    out: np.ndarray
    bias: float
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def pooled(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Each text's strongest response per filter, and the places of these.

        ``ids`` has at least two zero rows after every text, so windows that
        begin inside a text never reach the next one.
        """
        x, parts, places = self.table[ids].sum(0), [], {}
        for width, kernel in self.kernels.items():
            response = np.zeros((len(x), kernel.shape[2]), np.float32)
            for j in range(width):
                response[:len(x) - j] += x[j:] @ kernel[j]
            best = np.maximum.reduceat(response, offsets[:-1])
            parts.append(np.maximum(best + self.biases[width], 0))
            places[width] = (response, best)
        return np.concatenate(parts, 1), places

    def logits(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.pooled(ids, offsets)[0] @ self.out + self.bias


def _padded(buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of several texts with three zeros after each, and the texts' offsets."""
    counts = np.diff(offsets)
    begins = np.concatenate(([0], np.cumsum(counts + 3)))
    ids = np.zeros((len(buckets), begins[-1]), np.int64)
    ids[:, np.arange(buckets.shape[1]) + np.repeat(3 * np.arange(len(counts)), counts)] = buckets
    return ids, begins


def _languages(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The language whose function words fill most of each text; the last number where none occur."""
    counts = []
    for line in FUNCTION_WORDS.values():
        wanted = word_hashes([line.encode()], LETTERS)[0]
        counts.append(np.diff(np.concatenate(([0], np.cumsum(np.isin(hashes[0], wanted))))[offsets]))
    totals = np.array(counts)
    return np.where(totals.max(0) > 0, totals.argmax(0), len(FUNCTION_WORDS))


def _new_network(rng: np.random.Generator) -> Network:
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    table[0] = 0
    kernels = {w: rng.normal(0, 0.5 / w ** 0.5, (w, WIDTH, n)).astype(np.float32) for w, n in FILTERS.items()}
    size = sum(FILTERS.values())
    return Network(table, kernels, {w: np.zeros(n, np.float32) for w, n in FILTERS.items()},
                   rng.normal(0, 0.3, size).astype(np.float32), 0.0)


def _count_texts(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How many texts of either label hold the words and stems of each table row."""
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(rows, labels.astype(int)):
        counts[label, np.unique(buckets)] += 1
    return counts


def _start_from_counts(net: Network, counts: np.ndarray, totals: np.ndarray) -> None:
    """Set the first dimension to how clearly a word or stem marks toxic texts, and one filter to look at it.

    The measure is the standard score of the difference between the shares of
    toxic and other texts that hold the word.  With few labels it finds the
    marking words that gradients alone would miss among thousands of rare ones.
    """
    shares, overall = counts / totals[:, None], counts.sum(0) / totals.sum()
    spread = np.sqrt(overall * (1 - overall) * (1 / totals).sum()) + 1e-3
    net.table[:, 0] = np.clip(((shares[1] - shares[0]) / spread - 3) / 4, 0, 2)
    net.kernels[1][0, :, 0] = 0
    net.kernels[1][0, 0, 0], net.out[0], net.bias = 2, 2, -2.0


def _step(net: Network, ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weights: np.ndarray,
          memory: dict, rate: float) -> None:
    """One AdaGrad update; only the strongest window of each filter passes a gradient on."""
    pooled, places = net.pooled(ids, offsets)
    error = (1 / (1 + np.exp(-(pooled @ net.out + net.bias))) - labels) * weights / len(labels)

    def update(name, value: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        past = memory.setdefault(name, np.full(value.shape, 1e-8, np.float32))
        past[rows] += gradient ** 2
        value[rows] -= rate * gradient / np.sqrt(past[rows])

    back = (error[:, None] * net.out) * (pooled > 0)
    touched, table_gradients = [], []
    at = 0
    row_of = np.repeat(np.arange(len(labels)), np.diff(offsets))
    for width, kernel in net.kernels.items():
        response, best = places[width]
        n = kernel.shape[2]
        gradient = back[:, at:at + n]
        at += n
        kernel_gradient = np.zeros_like(kernel)
        for f in range(n):
            hits = np.flatnonzero(response[:, f] == best[row_of, f])
            rows, first = np.unique(row_of[hits], return_index=True)
            places_f, g = hits[first], gradient[rows, f]
            live = g != 0
            places_f, g = places_f[live], g[live]
            for j in range(width):
                words = ids[:, np.minimum(places_f + j, ids.shape[1] - 1)]
                kernel_gradient[j, :, f] = g @ net.table[words].sum(0)
                touched.append(words.ravel())
                table_gradients += [g[:, None] * kernel[j, :, f]] * len(words)
        update(("kernel", width), kernel, kernel_gradient)
        update(("bias", width), net.biases[width], gradient.sum(0))
    rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
    summed = np.zeros((len(rows), WIDTH), np.float32)
    np.add.at(summed, inverse, np.concatenate(table_gradients))
    summed[rows == 0] = 0
    update("table", net.table, summed, rows)
    update("out", net.out, pooled.T @ error + 1e-4 * net.out)
    past = memory["intercept"] = memory.get("intercept", 1e-8) + error.sum() ** 2
    net.bias -= rate * error.sum() / past ** 0.5


def _constant(toxic: bool) -> Network:
    """A network that gives every text the same label."""
    net = _new_network(np.random.default_rng(1))
    net.out[:] = 0
    net.bias = 4.0 if toxic else -4.0
    return net


def _logits(net: Network, rows: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([net.logits(*_joined(rows[i:i + 64])) for i in range(0, len(rows), 64)] or [[]])


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [buckets.shape[1] for buckets in rows]
    return _padded(np.concatenate(rows, 1), np.concatenate(([0], np.cumsum(sizes))))


def _learn(rows: list[np.ndarray], labels: np.ndarray, updates: int, seed: int,
           known: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[Network, dict, np.ndarray]:
    """Fit the network with about so many updates; also returns the sums of its squared gradients and the rows' order.

    A fifth of the rows only picks the best epoch.  ``known`` holds the counts of more texts than these to start from.
    """
    rng = np.random.default_rng(seed)
    net, memory = _new_network(rng), {}
    order = rng.permutation(len(rows))
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    if known is None and len(set(labels[fitted].tolist())) == 2:
        known = (_count_texts([rows[i] for i in fitted], labels[fitted]),
                 np.array([(labels[fitted] == 0).sum(), (labels[fitted] == 1).sum()]))
    if known is not None:
        _start_from_counts(net, *known)
    if len(set(labels.tolist())) < 2:
        return net, memory, order
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    best, best_loss = None, np.inf
    steps = max(1, len(fitted) // BATCH)
    epochs = -(-updates // steps)
    for epoch in range(epochs + 1):
        for chosen in np.array_split(rng.permutation(fitted), steps) if epoch else ():
            _step(net, *_joined([rows[i] for i in chosen]), labels[chosen], weights[chosen], memory,
                  0.1 / (1 + 2 * epoch / epochs))
        if len(held):
            signed = np.where(labels[held] == 1, 1, -1) * _logits(net, [rows[i] for i in held])
            loss = (np.logaddexp(0, -signed) * weights[held]).mean()
            if loss < best_loss:
                best_loss = loss
                best = Network(net.table.copy(), {w: k.copy() for w, k in net.kernels.items()},
                               {w: b.copy() for w, b in net.biases.items()}, net.out.copy(), net.bias)
    return best or net, memory, order


def _set_shifts(net: Network, spoken: np.ndarray, scores: np.ndarray, truth: np.ndarray, times: np.ndarray) -> None:
    """Each language's threshold; one with fewer than ``LEAST_TOXIC`` rows of either label shares that of all."""
    for language in range(len(net.shifts)):
        own = spoken == language
        if min(times[own & (truth == 1)].sum(), times[own & (truth == 0)].sum()) < LEAST_TOXIC:
            own[:] = True
        net.shifts[language] = _threshold(scores[own], truth[own], times[own])


def train(texts: list[bytes], labels: np.ndarray, updates: int = UPDATES, seed: int = 1) -> Network:
    """Fit the network and its thresholds to rows that one process holds."""
    if len(set(labels.tolist())) < 2:
        return _constant(bool(len(labels) and labels[0]))
    rows, spoken = zip(*map(_with_language, texts))
    net, _, order = _learn(rows, labels, updates, seed)
    rows, spoken, labels = [rows[i] for i in order], np.array(spoken)[order], labels[order]
    _set_shifts(net, spoken, _logits(net, rows), labels, np.ones(len(rows), int))
    return net


def _threshold(scores: np.ndarray, truth: np.ndarray, times: np.ndarray) -> float:
    """The logit that separates the labels with the fewest errors, midway between its neighbours.

    ``times`` says how many texts a score and its label stand for.
    """
    if len(set(truth.tolist())) < 2:
        return 0.0
    order = np.argsort(scores)
    scores, toxic, clean = scores[order], (times * (truth == 1))[order], (times * (truth == 0))[order]
    below = np.concatenate(([0], np.cumsum(toxic + clean)))
    errors = np.concatenate(([0], np.cumsum(toxic))) + clean.sum() - np.concatenate(([0], np.cumsum(clean)))
    best = np.flatnonzero(errors == errors.min())
    cut = int(best[np.abs(below[best] - clean.sum()).argmin()])
    low, high = scores[max(0, cut - 1)], scores[min(len(scores) - 1, cut)]
    return float((low + high) / 2)


def _looked_up(text: bytes) -> np.ndarray:
    """The table rows of a text's words and stems, a quarter as large as their hashes."""
    return _bucket(word_hashes([text], LETTERS, STEMS)[0])


def _with_language(text: bytes) -> tuple[np.ndarray, int]:
    hashes, offsets = word_hashes([text], LETTERS, STEMS)
    return _bucket(hashes), int(_languages(hashes, offsets)[0])


def _chunks(batches: Iterator[pa.RecordBatch], size: int, look: Callable = _looked_up) -> Iterator[tuple[list, np.ndarray]]:
    """What ``look`` makes of texts, and labels, of so many rows at a time; a small rest joins the rows before it."""
    rows, labels = [], []
    for batch in batches:
        for _, texts in slices(batch.column("_text")):
            rows += map(look, texts)
        labels += batch.column("_label").to_pylist()
        if len(rows) >= 2 * size:
            yield rows[:size], np.array(labels[:size], np.float32)
            rows, labels = rows[size:], labels[size:]
    if rows:
        yield rows, np.array(labels, np.float32)


def _flat(net: Network) -> np.ndarray:
    return np.concatenate([net.table.ravel(), *(k.ravel() for k in net.kernels.values()), *net.biases.values(),
                           net.out, [net.bias]]).astype(np.float32)


def _weights(net: Network, memory: dict) -> np.ndarray:
    """How much each number was trained: its squared gradients, in the order of ``_flat``."""
    parts = [("table", net.table), *((("kernel", w), k) for w, k in net.kernels.items()),
             *((("bias", w), b) for w, b in net.biases.items()), ("out", net.out), ("intercept", np.zeros(1))]
    return np.concatenate([np.broadcast_to(memory.get(name, 1e-8), value.shape).ravel() for name, value in parts]).astype(np.float32)


def _unflat(values: np.ndarray) -> Network:
    net, at = _new_network(np.random.default_rng(1)), 0
    for part in (net.table, *net.kernels.values(), *net.biases.values(), net.out):
        part[...] = values[at:at + part.size].reshape(part.shape)
        at += part.size
    net.bias = float(values[at])
    return net


def _merged(sums: list[bytes], weights: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.sum([np.frombuffer(x, np.float32) for x in parts], 0, dtype=np.float32) for parts in (sums, weights))


def _all_counts(labelled: DataFrame) -> np.ndarray:
    """Texts by label and table row; row 0, which no word has, counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS))
        for rows, labels in _chunks(batches, 500):
            counts += _count_texts(rows, labels)
            counts[:, 0] += (labels == 0).sum(), (labels == 1).sum()
        held = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], names=["place", "clean", "toxic"])

    counts = np.zeros((2, BUCKETS))
    for row in labelled.mapInArrow(count, "place bigint, clean double, toxic double").groupBy("place").agg(
            F.sum("clean"), F.sum("toxic")).collect():
        counts[:, row[0]] = row[1:]
    return counts


def _train_shares(labelled: DataFrame, shares: int) -> Network:
    """Networks trained on a share of the rows each and averaged, each number by how much it was trained."""
    counts = _all_counts(labelled)
    totals = counts[:, 0].copy()
    if not totals.all():
        return _constant(bool(totals[1]))
    counts[:, 0] = 0
    start = labelled.sparkSession.sparkContext.broadcast((counts, totals))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, labels in _chunks(batches, SHARE_ROWS):
            net, memory, _ = _learn(rows, labels, max(1, UPDATES * len(rows) // SHARE_ROWS), 1, start.value)
            weights = _weights(net, memory)
            yield pa.RecordBatch.from_arrays([pa.array([(_flat(net) * weights).tobytes()]), pa.array([weights.tobytes()])],
                                             names=["sums", "weights"])

    def merge(parts: pa.Table) -> pa.Table:
        return pa.table({name: [x.tobytes()] for name, x in zip(("sums", "weights"), _merged(
            parts["sums"].to_pylist(), parts["weights"].to_pylist()))})

    schema = "sums binary, weights binary"
    networks = cut_lineage(labelled.coalesce(shares).mapInArrow(learn, schema))
    while shares > 1:  # the driver gets one network, however many were trained
        shares = -(-shares // MERGED_AT_ONCE)
        group = F.pmod(F.xxhash64("sums"), F.lit(shares))
        networks = networks.groupBy(group.alias("_group")).applyInArrow(merge, schema)
    sums, weights = _merged(*zip(*networks.collect()))
    net = _unflat(sums / weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, labels in _chunks(batches, 500, _with_language):
            steps = np.rint(np.clip(_logits(net, [buckets for buckets, _ in rows]), -30, 30) * LOGIT_STEPS).astype(np.int64)
            spoken = np.array([language for _, language in rows], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(spoken), pa.array(steps), pa.array(labels.astype(np.int64))],
                                             names=["spoken", "step", "label"])

    judged = labelled.mapInArrow(judge, "spoken bigint, step bigint, label bigint").groupBy("spoken", "step", "label").count()
    spoken, steps, truth, times = np.array([tuple(r) for r in judged.collect()]).T
    _set_shifts(net, spoken, steps / LOGIT_STEPS, truth, times)
    return net


def _labelled(documents: DataFrame, known: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts with their labels, spread over tasks by id.

    Labels go to the texts while they are few enough to send everywhere, so that only
    texts with a label are moved.
    """
    few = known.count() <= BROADCAST_ROWS
    joined = documents.join(F.broadcast(known) if few else known, F.col(id_column) == F.col("_id")).select(
        "_id", F.col(text_column).alias("_text"), "_label")
    return joined.repartition("_id") if few else joined


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> Network:
    """Train on all labelled documents; up to ``SHARE_ROWS`` of them are trained on in one piece.

    Rows with a null id or label are left out; without two different labels
    the network gives every text the one it knows, or 0.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).where(
        "_id is not null and _label is not null")
    labelled = cut_lineage(_labelled(small_batches(documents), known, id_column, text_column))
    shares = -(-labelled.count() // SHARE_ROWS)
    if shares > 1:
        return _train_shares(labelled.select("_text", "_label"), shares)
    rows = sorted(labelled.collect(), key=lambda r: (r["_id"], r["_text"] or ""))
    return train([(r["_text"] or "").encode() for r in rows], np.array([r["_label"] for r in rows], np.float32))


def score(documents: DataFrame, network: Network, text_column: str = "text",
          output: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for every text; 0.5 is the threshold in any language.

    Null and empty texts are scored as texts without words.  A column named
    like the output is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        net, scores = shared.value, [np.empty(0)]
        for _, rows in slices(texts):
            hashes, offsets = word_hashes(rows, LETTERS, STEMS)
            shifted = net.logits(*_padded(_bucket(hashes), offsets)) - net.shifts[_languages(hashes, offsets)]
            scores.append(1 / (1 + np.exp(-np.clip(shifted.astype(float), -30, 30))))
        return pa.array(np.concatenate(scores), pa.float64())

    return small_batches(documents).withColumn(output, run.asNondeterministic()(text_column))
