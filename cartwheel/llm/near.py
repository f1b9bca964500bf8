"""Near duplicates found with an LSH forest and confirmed on full shingle sets.

Every distinct shingle set gets one MinHash signature. Each tree of the forest
reads the signature in an order of its own; sets whose readings begin alike lie
next to each other in that tree. How long the common beginning must be adapts
to the region: a region of few sets at the first depth is compared as it is, a
crowded one is entered deeper. Sets that still crowd together at the last depth
resemble each other in earnest, and all of them are compared, block by block.

A pair of similarity s shares a beginning of d values in one of t trees with
probability 1 - (1 - s**d)**t: at 0.85 and 24 trees, all but 2e-8 of the pairs
at depth 4 and all but 1e-5 at depth 6.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.joins import without
from cartwheel.llm.text import map_batches, mix, seeds, shingle_sets
from cartwheel.operators.graph import connected_components
from cartwheel.operators.sizing import sized
from cartwheel.session import shared_root

TREES, DEPTHS, VALUES = 24, (4, 6), 128
#: Sets of a region that are compared directly; more count as a crowd.
REGION = 16
#: Sets in a block of a crowd, and shingles compared at a time.
BLOCK, COLUMNS = 256, 4096

_LOW, _HIGH = (seeds(VALUES, s).astype(np.uint32) for s in (3, 4))
_ORDERS = np.argsort(mix(np.arange(TREES * VALUES, dtype=np.uint64)).reshape(TREES, VALUES), axis=1)[:, :max(DEPTHS)]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``VALUES`` hash functions."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        low, high = part.astype(np.uint32)[:, None], (part >> np.uint64(32)).astype(np.uint32)[:, None]
        least = np.minimum(least, (low * _LOW + high * _HIGH).min(axis=0))
    return least


def _beginnings(signatures: np.ndarray) -> np.ndarray:
    """Hash of each signature's first values in each tree, per depth."""
    read = signatures[:, _ORDERS].astype(np.uint64) * seeds(max(DEPTHS), 5)
    tree = seeds(TREES, 6)
    return np.stack([mix(read[:, :, :d].sum(axis=2) + tree) for d in DEPTHS], axis=2).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set (low, high) and its
    beginnings: per tree, one hash for each depth."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        count, low, high, least = [], [], [], []
        for s in shingle_sets(batch.column("text"), words):
            count.append(len(s))
            low.append(s.sum())
            high.append(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum())
            least.append(_signature(s))
        flat = pa.array(_beginnings(np.array(least).reshape(-1, VALUES)).reshape(-1))
        nested = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(DEPTHS), dtype=np.int32)), flat)
        nested = pa.ListArray.from_arrays(pa.array(np.arange(0, len(nested) + 1, TREES, dtype=np.int32)), nested)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), nested],
            ["doc_id", "n_shingles", "low", "high", "beginnings"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step,
                       "doc_id long, n_shingles long, low long, high long, beginnings array<array<long>>")


def _alike(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _candidates(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) from regions of few sets, and (u, v) between each set of a
    crowded region and the region's first."""
    left = sets.select("id", "n", F.explode("beginnings").alias("at"))
    pairs = None
    for i in range(len(DEPTHS)):
        left = left.select("id", "n", "at", F.col("at")[i].alias("region"))
        sizes = left.groupBy("region").agg(F.count("*").alias("sets"), F.min("id").alias("first")).where("sets > 1")
        left = left.join(sizes, "region").checkpoint()
        found = (left.where(F.col("sets") <= REGION).groupBy("region")
                 .agg(F.collect_list(F.struct("id", "n")).alias("all"))
                 .select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
                 .where((F.col("a.id") < F.col("b.id")) &
                        (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")))
                 .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
        pairs = found if pairs is None else pairs.union(found)
        left = left.where(F.col("sets") > REGION)
    return pairs.distinct().checkpoint(), left.select(F.col("id").alias("u"), F.col("first").alias("v"))


def _links_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that join all similar sets of each crowd. Every two blocks of
    a crowd meet in a task of their own, which returns each set's link to the
    first of those it is connected with there."""
    blocks = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    units = (crowds.join(blocks, "component")
             .withColumn("mine", F.expr("pmod(xxhash64(vertex), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("component", F.col("vertex").alias("id"), F.least("mine", "other").alias("i"),
                     F.greatest("mine", "other").alias("j"))
             .join(sets, "id"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        ids = rows.column("id").to_numpy()
        lists = rows.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for lo in range(0, int((seen > 1).sum()), COLUMNS):
            a, b = np.searchsorted(column, (lo, lo + COLUMNS))
            has = np.zeros((len(ids), COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - lo] = 1
            common += has @ has.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(alike, True)
        label = np.arange(len(ids))
        while (least := np.where(alike, label[None, :], len(ids)).min(axis=1)).tolist() != label.tolist():
            label = least
        linked = label != np.arange(len(ids))
        return pa.table({"u": ids[linked], "v": ids[label[linked]]})

    return units.groupBy("component", "i", "j").applyInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each row of ``docs`` belongs to.

    A text's set holds its distinct shingles of ``words`` words, A-Z counting as
    a-z; with fewer words, the whole sequence is the one shingle. Texts whose
    sets have at least ``percent`` % of their union in common are linked, and
    linked texts form a group. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (doc_id = component_id), one row per
    input row. Texts that are null or have no words are linked with nothing. A
    row without an id joins a group but never leads one; alone, it has no
    component and is kept. Rows that repeat an id are linked as one document.
    """
    shared_root(docs.sparkSession)
    rows = signatures(docs, words).checkpoint()
    full = rows.where("n_shingles > 0")
    # Equal sets are one from here on, named by their smallest id.
    sets = full.groupBy("low", "high").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("beginnings").alias("beginnings"))
    sets = sets.where("id IS NOT NULL").checkpoint()
    pairs, near_first = _candidates(sets, percent)
    crowds = connected_components(near_first)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")) \
        .union(crowds.select("vertex")).distinct().checkpoint()

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))],
                                          ["id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(sized(wanted), "id", "left_semi")
    full_sets = map_batches(chosen, shingles, "id long, shingles array<long>").checkpoint()
    a, b = (full_sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = (pairs.join(a, "a").join(b, "b")
             .where(_alike(common, F.size("set_a"), F.size("set_b"), percent))
             .select(F.col("a").alias("u"), F.col("b").alias("v"))
             .union(_links_in_crowds(crowds, full_sets, percent)))
    groups = connected_components(links)

    members = (sets.select("low", "high", "id").join(groups, F.col("id") == F.col("vertex"), "left")
               .select("low", "high", F.coalesce("component", "id").alias("group_id")))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("group_id", "doc_id"))
    return (rows.select("doc_id", "n_shingles", "low", "high").join(members, ["low", "high"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return without(docs, near_duplicates(docs, words, percent))
