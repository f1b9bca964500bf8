"""Hashed features of whole texts, and linear models over them.

A word gives four features: itself, its first four and five bytes (which find
inflected forms) and its shape (the character classes at both ends). Models are
fitted on the driver from a bounded sample of labelled documents and keep a
bounded number of features, so they are small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import _BYTE, _tables, map_batches, mix, seeds, slices, word_spans

BUCKETS = 1 << 22
#: Labelled documents that a model is fitted on.
SAMPLE_ROWS = 8000
#: z-score from which a feature counts; among 100,000 features, chance yields a few.
SURE = 4
_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASS = np.arange(256, dtype=np.uint8)
for _first, _last, _as in ((48, 57, "0"), (65, 90, "A"), (97, 122, "a"), (128, 255, "a")):
    _CLASS[_first:_last + 1] = ord(_as)


def bucket(word: str) -> int:
    """The feature of one whole word in lower case."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_features(np.array([0, len(data)]), data)[1][0, 0])


def word_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of every word, its four features) for a slice of texts."""
    rows, start, end = word_spans(offsets, data)
    up, down = _tables(len(data) + 1)
    sums = [np.concatenate((np.zeros(1, _U), np.cumsum(_BYTE[table[data]] * up[:len(data)], dtype=_U)))
            for table in (_LOWER, _CLASS)]
    part = lambda s, a, b: (s[b] - s[a]) * down[a]
    kinds = seeds(5, 7)
    ends = part(sums[1], start, np.minimum(start + 2, end)) * kinds[3] + \
        part(sums[1], np.maximum(end - 2, start), end) * kinds[4]
    hashes = [part(sums[0], start, end) * kinds[0], part(sums[0], start, np.minimum(start + 4, end)) * kinds[1],
              part(sums[0], start, np.minimum(start + 5, end)) * kinds[2], ends]
    return rows, np.stack([(mix(h) % _U(BUCKETS)).astype(np.int64) for h in hashes], axis=1)


@dataclass
class Counts:
    """A sparse table of counts: one entry per document and feature it has."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    words: np.ndarray  # per document

    def __len__(self) -> int:
        return len(self.words)

    def presence(self) -> np.ndarray:
        return np.ones(len(self.row))

    def share(self) -> np.ndarray:
        """Square root of the percentage of the words that have the feature."""
        return np.sqrt(100 * (self.count / self.words[self.row]))


def counts(texts: pa.Array, chosen: np.ndarray | None = None) -> Iterator[Counts]:
    """Features of consecutive slices of ``texts``; with ``chosen``, only those,
    numbered by their place in it."""
    column = None if chosen is None else columns(chosen)
    for _, offsets, data in slices(texts):
        rows, found = word_features(offsets, data)
        words = np.bincount(rows, minlength=len(offsets) - 1)
        rows, found = np.repeat(rows, found.shape[1]), found.reshape(-1)
        if column is not None:
            found = column[found]
            rows, found = rows[found >= 0], found[found >= 0]
        key, count = np.unique(rows * BUCKETS + found.astype(np.int64), return_counts=True)
        yield Counts(key // BUCKETS, key % BUCKETS, count, words)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[Counts, np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents, those whose
    ids have the smallest hashes. ``labels`` has doc_id and label; null labels
    and ids don't count, and an id labelled twice counts once."""
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        feature, count, words = [], [], []
        for c in counts(batch.column("text")):
            cuts = np.searchsorted(c.row, np.arange(1, len(c)))
            feature += np.split(c.feature.astype(np.int32), cuts)
            count += np.split(np.minimum(c.count, 32767).astype(np.int16), cuts)
            words += c.words.tolist()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(feature, pa.list_(pa.int32())),
             pa.array(count, pa.list_(pa.int16())), pa.array(words, pa.int64())],
            ["doc_id", "label", "feature", "count", "words"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    got = map_batches(texts, step, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, "
                                   "feature array<int>, count array<short>, words long").toArrow()
    got = got.sort_by("doc_id").combine_chunks()
    flat = lambda name: got.column(name).combine_chunks()
    if not len(got):
        none = np.zeros(0, np.int64)
        return Counts(none, none, none, none), none
    lengths = flat("feature").value_lengths().to_numpy(zero_copy_only=False)
    return Counts(np.repeat(np.arange(len(got), dtype=np.int32), lengths), flat("feature").flatten().to_numpy(),
                  flat("count").flatten().to_numpy(),
                  got.column("words").to_numpy()), got.column("label").to_numpy()


def associated(sample: Counts, target: np.ndarray, most: int, least_rows: int = 3) -> np.ndarray:
    """At most ``most`` features whose presence goes most surely with ``target``
    (high or low), by the z-score of its mean over the documents that have them."""
    rows = np.bincount(sample.feature, minlength=BUCKETS)
    common = np.flatnonzero(rows >= least_rows)
    rows = rows[common]
    total = np.bincount(sample.feature, weights=target[sample.row], minlength=BUCKETS)[common]
    z = np.abs(total - rows * target.mean()) / ((target.std() or 1.0) * np.sqrt(rows))
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(common[best[z[best] > SURE]])


def columns(features: np.ndarray) -> np.ndarray:
    """Map from every feature to its place in ``features``, or -1."""
    table = np.full(BUCKETS, -1, np.int16)
    table[features] = np.arange(len(features))
    return table


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 400,
            rate: float = 0.1) -> np.ndarray:
    """Minimise a smooth function by Adam with a falling rate; deterministic."""
    x, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for i in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x = x - rate * (1 - i / (steps + 1)) * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
