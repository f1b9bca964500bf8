"""Mixing sources to target weights by whole blocks of words.

Sources get equal blocks of words one by one, each block going to the source with
the highest quotient of its target and twice the blocks it has, plus one.

The documents are dealt into shards by a hash of their id. In a shard, each
source's documents form one run of words that is cut into equal blocks. Its quota
is what the words granted to the source have grown by over the run, the words of
all earlier shards included, so that remainders carry over from shard to shard. The
quota is filled with whole copies of the run and then with blocks in a seeded
order, the last of them cut to what is left.
Shards depend on ids alone, so a rerun takes the same words however the table
is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cartwheel.llm.text import count_words, mix, seeds, slices, word_spans
from cartwheel.operators.sizing import sized
from cartwheel.session import shared_root

#: A shard is dealt so many rows or words on average, whichever are fewer.
SHARD_ROWS, SHARD_WORDS = 4000, 1_000_000
ADDED = (StructType().add("source_size", LongType()).add("target", DoubleType()).add("copies", LongType())
         .add("ranges", ArrayType(LongType())).add("taken", LongType()))


def targets(sizes: dict[str | None, int], weights: Sequence[float], total: float,
            most: float) -> dict[str | None, float]:
    """Words to take from each source: ``total`` times all words, shared by
    weight. Weights go to the sources by code point, null last, and repeat. No
    source gives more than ``most`` times its words; what is above is shared
    again by weight until no source is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, open_ = total * sum(sizes.values()), {}, set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def apportion(demand: np.ndarray, seats: int) -> np.ndarray:
    """``seats`` given one by one to the highest quotient demand / (2 * had + 1);
    equal quotients go to the first. Rounded shares are at most half a seat per
    party away from that, so only the difference is given out or taken back."""
    if seats <= 0 or demand.sum() <= 0:
        return np.zeros(len(demand), np.int64)
    had = np.floor(demand * (seats / demand.sum()) + 0.5).astype(np.int64)
    while (missing := seats - int(had.sum())) > 0:
        had[np.argmax(demand / (2 * had + 1))] += 1
    for _ in range(-missing):
        last = np.where(had > 0, demand / np.maximum(2 * had - 1, 1), np.inf)
        had[len(last) - 1 - np.argmin(last[::-1])] -= 1
    return had


def grants(goal: dict[str | None, float], sizes: dict[str | None, int], most: float, block: int) -> dict[str | None, int]:
    """Words that each source gives. A source whose target is all that it may give
    gives that; the others share the rest by whole blocks. What is left of the last
    block goes to the source that is next in turn."""
    full = {s: int(most * sizes[s]) for s in goal if goal[s] >= most * sizes[s]}
    rest = [s for s in goal if s not in full]
    demand = np.array([goal[s] for s in rest], float)
    blocks, left = divmod(round(demand.sum()), block)
    given, following = apportion(demand, blocks), apportion(demand, blocks + 1)
    return full | {s: min(int(n * block + (m - n) * left), int(most * sizes[s])) for s, n, m in zip(rest, given, following)}


def _take(words: int, quota: int, block: int, seed: int) -> tuple[int, np.ndarray]:
    """Whole copies of a run of ``words``, and the [first, end) ranges of it that come once more."""
    copies, rest = divmod(quota, words)
    first = np.arange(0, words, block)
    first = first[np.argsort(mix(np.arange(len(first), dtype=np.uint64) + seeds(1, seed)), kind="stable")]
    size = np.minimum(block, words - first)
    size = np.clip(rest - (np.cumsum(size) - size), 0, size)
    first, size = first[size > 0], size[size > 0]
    order = np.argsort(first)
    first, end = first[order], (first + size)[order]
    new = np.append(True, first[1:] != end[:-1])[:len(first)]
    return copies, np.stack((first[new], end[np.append(new[1:], True)[:len(end)]]), axis=1)


def mixture(docs: DataFrame, weights: Sequence[float], total: float = 1.5, most: float = 2,
            block: int = 64, seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``size``, their words) plus what
    the mix takes of each row.

    Adds source_size and target (of the row's source, in words), copies (how
    often the row is taken whole), ranges (the words taken once more, as [first,
    end) pairs) and taken (the words in all). A row gives at most ``most`` times
    its words, ``most`` being a whole number. The totals of all sources, one row
    each, pass through the driver. Repeated rows count as rows of their own, null
    is a source like any other, and a null size counts as 0. Columns of ``docs``
    that have the added names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop(*ADDED.names).withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")))
    return _deal(docs, weights, total, most, block, seed, StructType([*docs.schema.fields, *ADDED.fields]), None)


def _deal(docs: DataFrame, weights: Sequence[float], total: float, most: float, block: int, seed: int,
          schema: StructType, finish: Callable[[pa.Table], pa.Table] | None) -> DataFrame:
    """``mixture`` with ``finish`` applied to each shard, where its rows are at hand."""
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    goal = targets(sizes, weights, total, most)
    granted = grants(goal, sizes, most, block)
    shards = max(1, -(-sum(r["n"] for r in totals) // SHARD_ROWS), -(-sum(sizes.values()) // SHARD_WORDS))
    rank = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}

    def fill(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        earlier = rows.group_by("source").aggregate([("_earlier", "min")])
        earlier = dict(zip(earlier.column("source").to_pylist(), earlier.column("_earlier_min").to_pylist()))
        rows = rows.drop_columns(["_shard", "_earlier"]).sort_by([("doc_id", "ascending"), ("size", "ascending")])
        size = rows.column("size").to_numpy()
        names = rows.column("source").to_pylist()
        source = np.array([rank[s] for s in names])
        copies, taken = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        ranges: list[list[int]] = [[] for _ in names]
        for name, before in earlier.items():
            s = rank[name]
            mine = np.flatnonzero(source == s)
            ends = np.cumsum(size[mine])
            if not ends[-1]:
                continue
            run = int(ends[-1])
            due = [granted[name] * w // sizes[name] for w in (before, before + run)]
            whole, again = _take(run, min(due[1] - due[0], int(most) * run), block, seed + 1_000_003 * key[0].as_py() + s)
            copies[mine] = np.where(size[mine] > 0, whole, 0)
            taken[mine] = whole * size[mine]
            for a, b in again.tolist():
                for i in range(int(np.searchsorted(ends, a, "right")), int(np.searchsorted(ends, b, "left")) + 1):
                    first = int(ends[i] - size[mine[i]])
                    lo, hi = max(a, first) - first, min(b, int(ends[i])) - first
                    if hi > lo:
                        ranges[mine[i]] += [lo, hi]
                        taken[mine[i]] += hi - lo
        new = {"source_size": [sizes[s] for s in names], "target": [goal[s] for s in names],
               "copies": copies, "ranges": pa.array(ranges, pa.list_(pa.int64())), "taken": taken}
        out = pa.table({n: new[n] if n in new else rows.column(n) for n in [*rows.column_names, *new]})
        return finish(out) if finish else out

    dealt = docs.withColumn("_shard", F.expr(f"pmod(xxhash64(doc_id, size), {shards})"))
    shared_root(docs.sparkSession)
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy(F.col("_shard").alias("_at"), F.col("source").alias("_of")).agg(F.sum("size").alias("_run"))
            .select("_at", "_of", F.coalesce(F.sum("_run").over(before), F.lit(0)).alias("_earlier")).checkpoint())
    dealt = dealt.join(sized(runs), (F.col("_shard") == F.col("_at")) & F.col("source").eqNullSafe(F.col("_of"))) \
        .drop("_at", "_of")
    return dealt.groupBy("_shard").applyInArrow(fill, schema)


def mix_documents(docs: DataFrame, weights: Sequence[float], total: float = 1.5, most: float = 2) -> DataFrame:
    """The mixed corpus, in the columns of ``docs``.

    A document that is taken whole n times gives n rows; the blocks taken once
    more give a further row, with a line break where words between them are
    left out. A column ``n_chars`` is counted anew. Documents without words add
    nothing and are left out.
    """
    extra = {c: f"_own_{c}" for c in ("size", *ADDED.names) if c in docs.columns}
    counted = docs.withColumnsRenamed(extra).withColumn("size", count_words(F.col("text")))
    schema = StructType([f for f in counted.schema.fields if f.name != "size"])

    def cut(rows: pa.Table) -> pa.Table:
        row, texts = [], []
        values = pc.fill_null(rows.column("text").combine_chunks().cast(pa.large_string()), "")
        copies, ranges = (rows.column(c).to_pylist() for c in ("copies", "ranges"))
        for first, offsets, data in slices(values):
            words, start, end = word_spans(offsets, data)
            begin = np.searchsorted(words, np.arange(len(offsets) - 1))
            for i in range(len(offsets) - 1):
                whole = data[offsets[i]:offsets[i + 1]].tobytes()
                out = [whole] * copies[first + i]
                if pairs := ranges[first + i]:
                    at = begin[i]
                    out.append(b"\n".join(data[start[at + a]:end[at + b - 1]].tobytes()
                                          for a, b in zip(pairs[::2], pairs[1::2])))
                row += [first + i] * len(out)
                texts += out
        kept = rows.select(schema.names).take(pa.array(row, pa.int64()))
        return kept.set_column(schema.names.index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))

    out = _deal(counted, weights, total, most, 64, 17, schema, cut)
    out = out.select(*(F.col(extra.get(c, c)).alias(c) for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out
