"""Words, shingles and their hashes over Arrow batches of text.

Words are runs of characters other than the space and the five ASCII controls
from tab to carriage return. All functions take whole texts; they work through
a batch in slices of about ``SLICE`` bytes so that memory stays bounded by the
longest text, not by the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE = 1 << 18
WORD = r"[^\x20\x09-\x0D]+"
BREAKS = r"[\x20\x09-\x0D]+"
_IS_BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_U = np.uint64


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers drawn from ``seed``."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


_BYTE = seeds(256, 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=_U)
    return _powers[0], _powers[1]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row offsets, bytes) of consecutive slices of a string array."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE, "right")) - 1)
        hi = min(hi, len(texts))
        yield lo, offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
        lo = hi


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first byte, byte after the last) of every word of a slice, in text order."""
    inside = ~_IS_BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(data) else inside
    start = np.flatnonzero(inside & ~before)
    return np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(inside & ~after) + 1


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of every word of a slice, in text order."""
    rows, start, end = word_spans(offsets, data)
    up, down = _tables(len(data) + 1)
    total = np.concatenate((np.zeros(1, _U), np.cumsum(_BYTE[data] * up[:len(data)], dtype=_U)))
    return rows, mix((total[end] - total[start]) * down[start])


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, its sorted distinct shingles of ``length`` words as 64-bit
    hashes. A-Z count as a-z. A text with fewer words has its whole word
    sequence as one shingle; a text without words has none."""
    weights = seeds(length, 2)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for _, offsets, data in slices(texts):
        rows, hashes = word_hashes(offsets, lower[data])
        per_row = np.bincount(rows, minlength=len(offsets) - 1)
        ends = np.cumsum(per_row)
        if len(hashes) >= length:
            n = len(hashes) - length + 1
            rolled = hashes[:n] * weights[0]
            for k in range(1, length):
                rolled += hashes[k:n + k] * weights[k]
            rolled = mix(rolled)
        else:
            rolled = hashes
        for count, end in zip(per_row.tolist(), ends.tolist()):
            if count >= length:
                one = np.sort(rolled[end - count:end - length + 1])
                yield one[np.concatenate(([True], one[1:] != one[:-1]))]
            elif count:
                yield mix((hashes[end - count:end] * weights[:count]).sum(keepdims=True) + _U(count))
            else:
                yield np.zeros(0, _U)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType) -> DataFrame:
    """``df`` with ``step`` applied to its Arrow batches, row by row independent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (out := step(batch)) is not None:
                yield out
        pa.default_memory_pool().release_unused()  # the worker lives on beside other tasks
    return df.mapInArrow(run, schema)
