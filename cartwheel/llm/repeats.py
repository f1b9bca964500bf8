"""Passages that repeat across documents, found by hashing their sentences.

Every line is cut after its sentences, and a long sentence also at words that
the words around them choose, so that a passage is cut alike wherever it lies,
inside other sentences too. A unit's digest covers its words in lower case, so
white space and case do not count. Digests are grouped over the corpus; the
occurrence that ranks first, by doc_id and position, stays. Further occurrences
are repeats where they make a passage: neighbouring repeated units of
``min_words`` words or more in all, those of one to three words not counting.
Short stock phrases stay, and so do single words that happen to recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import _BYTE, _tables, map_batches, mix, seeds, slices, word_spans
from cartwheel.session import shared_root

#: Words on either side that a cut inside a sentence depends on.
AROUND = 4
#: A digest found in more than one of so many repeated units has its occurrences spread.
HOT = 2000
_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _cuts(hashes: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """``stop``, true at the last word of each sentence, and true also at words
    whose hash is the least of all within ``AROUND`` words, unless that would
    leave a piece of fewer words at an end of the sentence."""
    n = len(hashes)
    ends = np.flatnonzero(stop)
    sentence = np.searchsorted(ends, np.arange(n))
    first = np.concatenate(([0], ends[:-1] + 1))[sentence]
    word = np.arange(n)
    least = (word - first + 1 >= AROUND) & (ends[sentence] - word >= AROUND)
    for k in range(1, AROUND + 1):
        least[k:] &= hashes[k:] < hashes[:-k]
        least[:-k] &= hashes[:-k] <= hashes[k:]
    return stop | least


def units(docs: DataFrame) -> DataFrame:
    """doc_id, n (its number in the text), start and end (in characters), words,
    and the 128-bit digest (low, high) of every sentence or piece of one."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts: list[list[np.ndarray]] = []
        for first_row, offsets, data in slices(batch.column("text")):
            rows, start, end = word_spans(offsets, data)
            if not len(rows):
                continue
            up, down = _tables(len(data) + 1)
            sums = np.concatenate((np.zeros(1, _U), np.cumsum(_BYTE[_LOWER[data]] * up[:len(data)], dtype=_U)))
            hashes = mix((sums[end] - sums[start]) * down[start])
            lines = np.concatenate(([0], np.cumsum(data == 10)))
            following = np.append(start[1:], len(data))
            stop = np.isin(data[end - 1], [33, 46, 63]) | (lines[following] > lines[end])
            stop |= np.append(rows[1:] != rows[:-1], True)
            last = np.flatnonzero(_cuts(hashes, stop))
            first = np.concatenate(([0], last[:-1] + 1))
            up, down = _tables(len(hashes) + 1)
            digest = []
            for salt in seeds(2, 8):
                run = np.concatenate((np.zeros(1, _U), np.cumsum(mix(hashes ^ salt) * up[:len(hashes)], dtype=_U)))
                digest.append(mix((run[last + 1] - run[first]) * down[first]).view(np.int64))
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            owner = rows[first]
            before = characters[offsets[owner]]
            number = np.arange(len(first)) - np.searchsorted(owner, owner)
            parts.append([owner + first_row, number, characters[start[first]] - before,
                          characters[end[last]] - before, last - first + 1, *digest])
        row, *rest = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 7
        kinds = [pa.int32()] * 4 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays(
            [pc.take(batch.column("doc_id"), pa.array(row)), *(pa.array(c, pa.int64()).cast(k) for c, k in zip(rest, kinds))],
            ["doc_id", "n", "start", "end", "words", "low", "high"])

    return map_batches(docs.select("doc_id", "text"), step,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n int, start int, end int, "
                       "words int, low long, high long")


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Every passage that an earlier document, or an earlier part of the same
    one, has already: doc_id, start, end (in characters, end exclusive), words,
    and first_doc_id and first_start, where its first unit of more than three
    words ranks first.

    Where a passage starts or ends inside a sentence, a few words at that end
    may stay out of it. Documents without repeats have no row; null and empty
    texts have none, and whole texts count, however long. Of rows that repeat a
    doc_id, equal units at one place count as the first occurrence. Other
    columns are ignored.
    """
    shared_root(docs.sparkSession)
    found = units(docs)
    place = F.struct("doc_id", "start")
    known = (found.groupBy("low", "high").agg(F.count("*").alias("times"), F.min(place).alias("first"))
             .where("times > 1").checkpoint())
    # Occurrences of a hot digest are dealt out to slices; fewer than HOT digests can be hot.
    slice_rows = max(1, (known.agg(F.sum("times")).first()[0] or 0) // HOT)
    parts = F.ceil(F.col("times") / slice_rows)
    hot = known.where(F.col("times") > slice_rows).select("low", "high", parts.alias("slices"))
    dealt = (found.join(F.broadcast(hot), ["low", "high"], "left")
             .withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("slices", F.lit(1)))).drop("slices"))
    spread = known.select("low", "high", "first", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("slice"))
    again = dealt.join(spread, ["low", "high", "slice"]).where(place != F.col("first"))
    by_place = Window.partitionBy("doc_id").orderBy("n")
    runs = again.withColumn("run", F.col("n") - F.dense_rank().over(by_place))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.sum(F.when(F.col("words") > 3, F.col("words"))).alias("telling"),
                 F.min(F.when(F.col("words") > 3, F.struct("n", "first"))).alias("from"))
            .where(F.col("telling") >= min_words)
            .select("doc_id", "start", "end", "words", F.col("from.first.doc_id").alias("first_doc_id"),
                    F.col("from.first.start").alias("first_start")))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages (doc_id, start, end) cut out of the texts."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end")), asc=False).alias("_cuts"))
    cut = F.aggregate(F.coalesce("_cuts", F.array().cast("array<struct<start:int,end:int>>")), F.col("text"),
                      lambda text, c: F.concat(F.left(text, c["start"]), F.substr(text, c["end"] + 1)))
    return docs.join(cuts, "doc_id", "left").withColumn("text", cut).select(*docs.columns)
