"""Groups of spelling variants, found through pairs of trie nodes.

The beginnings of all words are the nodes of a trie, their ends those of a trie
read backwards. A node's number follows from its parent's number, its depth and
its letter, so every task numbers the nodes of its own words alike. A word is
entered under (beginning, end) pairs: with one letter skipped between the two,
and with nothing between them. Words that meet under a pair where both skip a
letter differ in that letter; if only one skips it, the other lacks it. So all
words with one letter replaced, inserted or deleted meet, each two of them once,
and a pair holds no more words than there are letters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import map_batches, mix, seeds, slices
from cartwheel.session import shared_root

#: Rows of the pair dictionary that are matched in one group.
MATCHED = 1_000_000
WHOLE, SKIPPED, SKIPPED_FIRST = range(3)
_BASE = seeds(1, 7)


def letter_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a slice of texts with a-z for A-Z, and the first byte and the
    byte after the last of every run of the letters a-z and U+00C0 to U+00FF."""
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    # The letters from U+00C0 on are those of two bytes that begin with 0xC3.
    inside = (data >= 97) & (data <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside))[:-1]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside, [False]))[1:])) + 1
    return data, start, end


def count_letter_runs(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n of all runs of letters with at least ``min_length`` letters and
    ``min_count`` occurrences. A-Z count as a-z; a null text has no words."""
    def runs(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
        data, start, end = letter_spans(offsets, data)
        long = end - start >= min_length
        start, end = start[long], end[long]
        edges = np.zeros(len(data) + 1, np.int8)
        edges[start] += 1
        edges[end] -= 1
        ends = np.concatenate(([0], np.cumsum(end - start)))
        found = pa.LargeStringArray.from_buffers(
            len(start), pa.py_buffer(ends), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8) > 0]))
        return found.filter(pc.greater_equal(pc.utf8_length(found), min_length))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.chunked_array((runs(o, d) for _, o, d in slices(batch.column("text"))), pa.large_string())
        counts = found.value_counts()
        return pa.RecordBatch.from_arrays(
            [counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return (map_batches(docs.select("text"), step, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _entries(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs (head, tail) of node numbers under which each word is entered."""
    words = batch.column("word")
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(size)), size)
    start = np.cumsum(size) - size
    depth = np.arange(len(letters)) - start[word]
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.repeat(_BASE, size.max(initial=0)))), dtype=np.uint64)
    value = mix((letters.astype(np.uint64) + np.uint64(1)) * _BASE)
    zero = np.zeros(1, np.uint64)
    heads = np.concatenate((zero, np.cumsum(value * powers[depth], dtype=np.uint64)))
    tails = np.concatenate((zero, np.cumsum(value * powers[size[word] - 1 - depth], dtype=np.uint64)))
    at = np.arange(len(letters))
    head = lambda i, w: heads[i] - heads[start[w]]
    tail = lambda i, w: tails[start[w] + size[w]] - tails[i]
    doubled = np.zeros(len(letters), bool)  # skipping either of two equal neighbours leaves the same
    doubled[1:] = (letters[1:] == letters[:-1]) & (depth[1:] > 0)
    every = np.arange(len(size))
    ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
    owner = np.concatenate((word, word, every))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (
        np.concatenate((head(at, word), head(at, word), head(start + size, every))).view(np.int64),
        np.concatenate((tail(at + 1, word), tail(at, word), tail(start + size, every))).view(np.int64),
        np.concatenate((np.where(doubled, SKIPPED, SKIPPED_FIRST), np.full(len(word) + len(size), WHOLE))).astype(np.int8),
        ids[owner], n[owner])], ["head", "tail", "kind", "id", "n"])


def _meet(rows: pa.Table) -> pa.Table:
    """For every word that meets others here: how many, and the most frequent of
    them, the first in order among equals."""
    head, tail, kind, ids, n = (rows.column(c).to_numpy() for c in ("head", "tail", "kind", "id", "n"))
    order = np.lexsort((kind, tail, head))
    head, tail, kind, ids, n = head[order], tail[order], kind[order], ids[order], n[order]
    a, pairs = np.arange(len(ids)), []
    for gap in range(1, len(ids)):
        a = a[a + gap < len(ids)]
        a = a[(head[a] == head[a + gap]) & (tail[a] == tail[a + gap])]
        if not len(a):
            break
        # Sorted by kind, a word entered whole comes first.
        near = (kind[a] != WHOLE) | (kind[a + gap] == SKIPPED_FIRST)
        pairs.append((a[near], a[near] + gap))
    u = np.concatenate([np.zeros(0, np.int64), *(x for p in pairs for x in p)]).astype(np.int64)
    v = np.concatenate([np.zeros(0, np.int64), *(x for p in pairs for x in p[::-1])]).astype(np.int64)
    order = np.lexsort((ids[v], -n[v], ids[u]))
    u, v = u[order], v[order]
    first = np.flatnonzero(np.concatenate(([True], ids[u[1:]] != ids[u[:-1]]))) if len(u) else np.zeros(0, np.int64)
    return pa.table({"id": ids[u[first]], "n_near": np.diff(np.append(first, len(u))),
                     "form_n": n[v[first]], "form_id": ids[v[first]]})


def near_words(words: DataFrame) -> DataFrame:
    """id, n_near, form_n and form_id of every word that has near words: their
    number and the most frequent one. ``words`` has id (rising with the word),
    word and n."""
    entries = map_batches(words.select("id", "word", "n"), _entries, "head long, tail long, kind byte, id long, n long")
    rows = words.agg(F.sum(2 * F.length("word") + 1)).first()[0] or 0
    best = F.max(F.struct("form_n", -F.col("form_id")))
    return (entries.withColumn("part", F.pmod(F.xxhash64("head", "tail"), F.lit(max(1, rows // MATCHED))))
            .groupBy("part").applyInArrow(_meet, "id long, n_near long, form_n long, form_id long")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("id", "n_near", F.col("best.form_n").alias("form_n"), (-F.col("best.col2")).alias("form_id")))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word that has one.

    ``words`` has distinct ``word``s and how often each occurs, ``n``. Two words
    are near if they differ by one inserted, deleted or replaced character. A
    word's form is its most frequent near word, the first in code-point order
    among equals, if that occurs at least ``ratio`` times (2 or more) as often.
    Returns word, form (or null), root (the last word that is reached from form
    to form; the word itself without one), n, n_near (its near words) and form_n.

    Null words are left out; the empty word is near every word of one character.
    An empty table gives an empty result; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    shared_root(words.sparkSession)
    words = (words.where("word IS NOT NULL").select("word", "n").orderBy("word")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    near = near_words(words).checkpoint()
    forms = (near.join(words.select("id", "n"), "id").where(F.col("form_n") >= ratio * F.col("n"))
             .select("id", F.col("form_id").alias("root_id")).checkpoint())
    roots = forms
    # Each form is ``ratio`` times as frequent, so no chain is longer than this.
    longest = math.log(max(words.agg(F.max("n")).first()[0] or 1, 1), ratio) + 1
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        roots = roots.join(further, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id"))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    chosen = (forms.withColumnRenamed("root_id", "form_id").join(roots, "id")
              .join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root"))
    return (words.join(near.select("id", "n_near", "form_n"), "id", "left").join(chosen, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")))
