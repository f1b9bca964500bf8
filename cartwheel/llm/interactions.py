"""How five quality filters interact: what each removes in every order of them.

Which of the filters a document fails makes a mask of five bits, and the mask
alone decides what happens to it at each of the 5 steps of each of the 120
orders. So every mask has one big integer of 600 fields, with a 1 in each field
whose step removes such a document. These integers are added up per part; a
field is 64 bits wide and holds any count without running into the next one.
The sums tell everything: what is removed, and by way of it what is kept, what a
filter would have removed had it come first, and what only it removes, when last.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import map_batches, slices, word_hashes
from cartwheel.session import shared_root

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS, FIELD = len(FILTERS), 8
COPY = 1 << FILTERS.index("E")


def _outcomes(mask: int) -> int:
    """The integer of a mask: its field 5 * order + step is 1 if that step
    removes a document that fails the filters of ``mask``."""
    fields = np.zeros((len(ORDERS), STEPS), np.uint64)
    for i, order in enumerate(ORDERS):
        failed = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        if failed:
            fields[i, failed[0]] = 1
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def _unpack(total: int) -> np.ndarray:
    """The fields of a sum of integers, one row per order and one column per step."""
    return np.frombuffer(total.to_bytes(len(ORDERS) * STEPS * FIELD, "little"), "<i8").reshape(-1, STEPS)


def _masks(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """For each text the filters A to D that it fails, and its digest."""
    masks, symbols = np.zeros(len(texts), np.int32), np.isin(np.arange(256), list(b"#$%&*|"))
    capitals = (np.arange(256) >= 65) & (np.arange(256) <= 90)
    for first, offsets, data in slices(texts):
        rows = len(offsets) - 1
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        count = lambda which: np.bincount(owner[which], minlength=rows)
        row, hashes = word_hashes(offsets, data)
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        words, distinct = (np.bincount(r, minlength=rows) for r in (row, row[new]))
        length = count(data & 0xC0 != 0x80)  # bytes that begin a character
        failed = (words < 200, 100 * distinct < 50 * words, 100 * count(capitals[data]) > 2 * length, count(symbols[data]) > 0)
        masks[first:first + rows] = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
    whole = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    return masks, [hashlib.sha256(memoryview(t.as_buffer())).digest() for t in whole]


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, good, toxic and n: the documents of each source by the filters
    that they fail and by their labels, counted."""
    shared_root(docs.sparkSession)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        masks, digests = _masks(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(masks), pa.array(digests, pa.binary())],
            ["doc_id", "part", "mask", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = map_batches(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")), step,
                           f"doc_id {kind}, part string, mask int, digest binary")
    rated = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = (measured.join(rated, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "digest", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"),
                    F.coalesce("toxic", F.lit(False)).alias("toxic")).checkpoint())
    # All rows count as copies first; then the first row of each text is put right.
    group = ["part", "mask", "good", "toxic"]
    copies = rows.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", F.lit(1).alias("n"))
    firsts = rows.groupBy("digest").agg(F.min_by(F.struct(*group), F.col("doc_id")).alias("r"), F.min(F.struct(*group)).alias("any")) \
        .select(F.coalesce("r", "any").alias("r")).select("r.*")
    return (copies.union(firsts.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", F.lit(-1)))
            .union(firsts.withColumn("n", F.lit(1)))
            .groupBy(*group).agg(F.sum("n").alias("n")).where("n > 0"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove in each of their 120 orders, per source.

    A document fails A with under 200 words; B if under half of its words are
    distinct; C if over 2 % of its characters are A-Z; D if it holds any of
    #$%&*|; E if its text equals that of a document with a smaller doc_id.
    Returns one row per part (the source; null as the empty string), filter_order
    and step: the documents kept after the step, removed by it, redundant (they
    fail its filter but went before), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed here with quality or toxic 1 in ``labels``)
    and shapley (removed by this filter, summed over all orders).

    A null text is empty. Of rows that repeat both id and text, one counts as
    the first; labels that repeat an id count if any of them is 1. Other columns
    are ignored. Without documents there are no rows.
    """
    numbers = {mask: _outcomes(mask) for mask in range(1 << len(FILTERS))}
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    first, last = ([next(i for i, o in enumerate(ORDERS) if o[at] == name) for name in FILTERS] for at in (0, -1))

    def unpack(rows: pa.Table) -> pa.Table:
        total = good = toxic = n = 0
        for mask, is_good, is_toxic, count in zip(*(rows.column(c).to_pylist() for c in ("mask", "good", "toxic", "n"))):
            number = count * numbers[mask]
            total, n = total + number, n + count
            good += number * is_good
            toxic += number * is_toxic
        removed = _unpack(total)
        fails, only = removed[first, 0], removed[last, STEPS - 1]
        shapley = np.array([removed[filters == f].sum() for f in range(STEPS)])
        columns = {"kept": n - np.cumsum(removed, axis=1), "removed": removed, "redundant": fails[filters] - removed,
                   "unique_fails": only[filters], "good_lost": _unpack(good), "toxic_lost": _unpack(toxic),
                   "shapley": shapley[filters]}
        return pa.table({"part": [rows.column("part")[0].as_py()] * filters.size,
                         "filter_order": np.repeat(ORDERS, STEPS).tolist(),
                         "step": np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS)),
                         **{name: values.ravel() for name, values in columns.items()}})

    return failed_filters(docs, labels).groupBy("part").applyInArrow(
        unpack, "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")
