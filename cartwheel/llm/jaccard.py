"""Jaccard join of n-gram sets by prefixes that must match several times.

All shingles have one global order, rare ones first. If two sets are similar,
the first ``size - least overlap + m`` shingles of each have ``m`` in common, for
any ``m``. Every set chooses its own ``m``: it estimates from the frequencies how
many sets it would meet in a prefix and how many of them could share ``m`` of its
shingles, and takes the length at which meeting and verifying cost least. A pair
is verified if it shares as many prefix shingles as the less demanding of its two
sets asks for.

Shingles that many prefixes hold would bring all pairs of their sets together.
Such sets form a crowd instead: each is compared with the crowd's representative,
and only those that it does not resemble are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import map_batches, mix, shingle_sets
from cartwheel.operators.graph import connected_components
from cartwheel.operators.sizing import sized
from cartwheel.session import shared_root

#: Shingles counted in one group, and sets whose prefixes are chosen together.
COUNTED, CHOSEN = 2_000_000, 1024
#: A shingle in more than one of so many documents is common, and its rows are
#: spread; all in twice as many are sure to be found.
COMMON = 200
#: Most shared prefix shingles asked for; reading a set costs as much as so many meetings.
MATCHES, READ = 8, 16
#: Sets that meet in pairs at one shingle; more form a crowd, compared in blocks.
PAIRED, BLOCK = 16, 256


def _packed(groups: np.ndarray, keys: np.ndarray, **values: np.ndarray) -> dict[str, pa.Array]:
    """One row per group: its distinct keys, how often each follows, and the
    values that belong to them, each kind as the bytes of 64-bit integers. Small
    values are stored with all first bytes first, so that they compress well."""
    order = np.lexsort((keys, groups))
    groups, keys = groups[order], keys[order]
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    runs = np.flatnonzero(np.concatenate(([True], (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1]))))
    at = np.searchsorted(runs, [*starts, len(groups)])
    columns = {"keys": (keys[runs], at), "counts": (np.diff(np.append(runs, len(groups))), at)}
    columns |= {name: (v[order], np.append(starts, len(groups))) for name, v in values.items()}
    return {"part": pa.array(groups[starts].astype(np.int64)), **{
        name: pa.array([np.ascontiguousarray(v[a:b]).view(np.uint8).reshape(-1, 8).T.tobytes()
                        for a, b in zip(cut, cut[1:])], pa.binary()) for name, (v, cut) in columns.items()}}


def _unpacked(rows: pa.Table, *values: str) -> list[np.ndarray]:
    """The keys and values of all rows made by :func:`_packed`, as equally long arrays."""
    column = lambda name: np.concatenate([np.zeros(0, np.uint64), *(
        np.ascontiguousarray(np.frombuffer(v.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)
        for v in rows.column(name))])
    return [np.repeat(column("keys"), column("counts").astype(np.int64)), *map(column, values)]


def _key(shingles: np.ndarray) -> np.uint64:
    return mix(shingles.sum(keepdims=True) ^ mix(np.array([len(shingles)], np.uint64)))[0]


def shingle_keys(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and ``key``, a 64-bit hash of the shingle set; on the
    first row of a batch also its common shingles, with the rows that hold each."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch.column("text"), words))
        found, rows = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        often = (rows > 1) & (rows * COMMON > len(sets))
        common = [[{"token": t, "rows": n} for t, n in zip(found[often].view(np.int64).tolist(), rows[often].tolist())]]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(np.array([_key(s) for s in sets], np.uint64).view(np.int64)),
             pa.array((common + [None] * len(sets))[:len(sets)],
                      pa.list_(pa.struct([("token", pa.int64()), ("rows", pa.int64())])))],
            ["doc_id", "n_shingles", "key", "common"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), step,
                       f"doc_id {kind}, n_shingles long, key long, common array<struct<token:long,rows:long>>")


def shared_shingles(docs: DataFrame, words: int, total: int, common: dict[int, int], parts: int) -> DataFrame:
    """Packed keys, tokens and df (the sets that hold a token) of every shingle
    found in two sets or more, dealt out to ``parts`` by key. ``total`` is the
    number of shingles, ``common`` the frequency of common ones."""
    buckets = max(1, total // COUNTED)
    often = np.array(sorted(common), np.int64).view(np.uint64)
    often.sort()
    often_df = np.array([common[t] for t in often.view(np.int64).tolist()], np.int64)

    def place(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is common, and its place among the common ones."""
        if not len(often):
            return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
        return often[at] == tokens, at

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
            tokens = np.concatenate(list(sets.values()))
            keys = np.repeat(np.fromiter(sets, np.uint64, len(sets)), [len(s) for s in sets.values()])
            spread = np.where(place(tokens)[0], mix(tokens ^ keys), tokens)
            bucket = (spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            return pa.RecordBatch.from_pydict(_packed(bucket, keys, tokens=tokens))

        sets, size = {}, 0
        for batch in batches:
            for s in shingle_sets(batch.column("text"), words):
                if len(s) and (key := int(_key(s))) not in sets:
                    sets[key] = s
                    size += len(s)
                if size > COUNTED:
                    yield packed(sets)
                    sets, size = {}, 0
        if sets:
            yield packed(sets)
        pa.default_memory_pool().release_unused()

    def count(rows: pa.Table) -> pa.Table:
        keys, tokens = _unpacked(rows, "tokens")
        order = np.lexsort((keys, tokens))
        tokens, keys = tokens[order], keys[order]
        new = np.ones(len(tokens), bool)  # copies of a set come from several tasks
        new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
        tokens, keys = tokens[new], keys[new]
        _, which, df = np.unique(tokens, return_inverse=True, return_counts=True)
        df = df[which]
        is_common, at = place(tokens)
        df[is_common] = often_df[at[is_common]]
        kept = df > 1
        keys = keys[kept]
        return pa.table(_packed(keys % np.uint64(parts), keys, tokens=tokens[kept], df=df[kept]))

    packed_rows = "part long, keys binary, counts binary, tokens binary"
    return (docs.select("text").mapInArrow(deal, packed_rows)
            .groupBy("part").applyInArrow(count, packed_rows + ", df binary"))


def _prefix(df: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """How many of a set's shared shingles, rare ones first, are in its prefix,
    and how many of them a similar set must have. ``n`` is the size of the set."""
    least = -(-percent * n // 100)
    matches = np.arange(1, min(MATCHES, least) + 1)
    # Shingles of no other set come first and use up places.
    length = np.clip(n - least + matches - (n - len(df)), 0, len(df))
    met = np.concatenate(([0], np.cumsum(df - 1)))[length]
    best = int(np.argmin(met * (1 + READ / matches)))
    return int(length[best]), int(matches[best])


def prefixes(shared: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """key, n, matches, prefix and shingles (those of other sets too) of every set
    that may resemble another. ``shared`` comes from :func:`shared_shingles`,
    ``sets`` has key and n_shingles."""
    def choose(found: pa.Table, sizes: pa.Table) -> pa.Table:
        size = dict(zip(sizes.column("key").to_pylist(), sizes.column("n").to_pylist()))
        key, token, df = (x.view(np.int64) for x in _unpacked(found, "tokens", "df"))
        order = np.lexsort((token, df, key))
        key, token, df = key[order], token[order], df[order]
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else []
        out = []
        for a, b in zip(starts, [*starts[1:], len(key)]):
            n = size[int(key[a])]
            length, matches = _prefix(df[a:b], n, percent)
            if length:
                out.append((int(key[a]), n, matches, token[a:a + length], token[a:b]))
        columns = list(zip(*out)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)],
                        ["key", "n", "matches", "prefix", "shingles"])

    # The keys are unsigned there, so their remainder is taken in two steps.
    part = F.pmod(F.shiftrightunsigned("key", 1) % parts * 2 + F.col("key").bitwiseAND(F.lit(1)), F.lit(parts))
    sizes = sets.select("key", F.col("n_shingles").alias("n"), part.alias("part")).groupBy("part")
    return shared.groupBy("part").cogroup(sizes).applyInArrow(
        choose, "key long, n long, matches long, prefix array<long>, shingles array<long>")


def _spanning(a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links (from, to) that connect the rows ``a`` and columns ``b`` of
    ``alike`` in the same way as all its true fields."""
    rows, columns = np.where(alike.any(axis=1), alike.argmax(axis=1), -1), np.where(
        alike.any(axis=0), alike.argmax(axis=0), -1)
    first = rows >= 0
    u, v = [a[first]], [b[rows[first]]]
    # Each row's other columns: linked by their own first row, unless that is it.
    label = np.where(columns >= 0, rows[columns], -1)
    u.append(a[columns[columns >= 0]])
    v.append(b[columns >= 0])
    for i in np.flatnonzero(first):
        for other in np.unique(label[alike[i]]):
            if other != rows[i]:
                u.append(a[i:i + 1])
                v.append(b[other:other + 1])
    return np.concatenate(u), np.concatenate(v)


def _crowd_links(crowds: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that join all similar sets of each crowd (vertex, component)."""
    members = crowds.join(records, F.col("vertex") == F.col("key")).select("component", "key", "n", "shingles")
    leader = members.groupBy("component").agg(
        F.max_by(F.struct("key", "n", "shingles"), F.struct("n", "key")).alias("leader"))
    common = F.size(F.array_intersect("shingles", "leader.shingles"))
    met = members.join(leader, "component").select(
        "component", "key", F.col("leader.key").alias("to"),
        (100 * common >= percent * (F.col("n") + F.col("leader.n") - common)).alias("near")).checkpoint()
    # Sets unlike the representative are compared with everyone, block by block.
    sizes = met.groupBy("component").agg(F.ceil(F.count_if(~F.col("near")) / BLOCK).alias("left"),
                                         F.ceil(F.count("*") / BLOCK).alias("all")).where("left > 0")
    placed = met.join(sizes, "component").withColumn("block", F.xxhash64("key"))
    left = placed.where("NOT near").select(
        "component", "key", F.lit(True).alias("mine"), F.expr("pmod(block, left)").alias("i"),
        F.explode(F.expr("sequence(0L, all - 1)")).alias("j"))
    right = placed.select(
        "component", "key", F.lit(False).alias("mine"), F.explode(F.expr("sequence(0L, left - 1)")).alias("i"),
        F.expr("pmod(block, all)").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        keys, n, mine = (rows.column(c).to_numpy() for c in ("key", "n", "mine"))
        lists = rows.column("shingles").combine_chunks()
        owner = np.repeat(np.arange(len(keys)), np.diff(lists.offsets.to_numpy()))
        _, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        a, b = np.flatnonzero(mine), np.flatnonzero(~mine)
        common = np.zeros((len(a), len(b)), np.float32)
        for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            x, y = np.searchsorted(column, (lo, lo + 4096))
            has = np.zeros((len(keys), 4096), np.float32)
            has[owner[x:y], column[x:y] - lo] = 1
            common += has[a] @ has[b].T
        alike = 100 * common >= percent * (n[a][:, None] + n[b][None, :] - common)
        u, v = _spanning(keys[a], keys[b], alike)
        return pa.table({"u": u, "v": v})

    units = left.union(right).join(records.select("key", "n", "shingles"), "key")
    return met.where("near").select(F.col("key").alias("u"), F.col("to").alias("v")).union(
        units.groupBy("component", "i", "j").applyInArrow(compare, "u long, v long"))


def similar_sets(records: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between keys of ``records`` (see :func:`prefixes`) that
    connect all sets of at least ``percent`` % similarity."""
    at = records.select("key", "n", "matches", F.explode("prefix").alias("token"))
    lists = at.groupBy("token").agg(F.count("*").alias("sets"), F.min("key").alias("first")).where("sets > 1")
    at = at.join(lists, "token").checkpoint()
    crowds = connected_components(at.where(F.col("sets") > PAIRED).select(
        F.col("key").alias("u"), F.col("first").alias("v")))
    one = F.struct("key", "n", "matches")
    pairs = (at.where(F.col("sets") <= PAIRED).groupBy("token").agg(F.collect_list(one).alias("all"))
             .select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
             .where((F.col("a.key") < F.col("b.key")) &
                    (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")))
             .groupBy(F.col("a.key").alias("u"), F.col("b.key").alias("v"))
             .agg(F.count("*").alias("shared"), F.first(F.least("a.matches", "b.matches")).alias("asked"))
             .where("shared >= asked"))
    u, v = (records.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}"))
            for x in "uv")
    common = F.size(F.array_intersect("set_u", "set_v"))
    return (pairs.join(u, "u").join(v, "v")
            .where(100 * common >= percent * (F.col("n_u") + F.col("n_v") - common))
            .select("u", "v").union(_crowd_links(crowds, records, percent)))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each row of ``docs`` belongs to.

    A text's set holds its distinct shingles of ``words`` words, A-Z counting as
    a-z; with fewer words, the whole sequence is the one shingle. Documents are
    linked when their sets have ``percent`` % of their union in common, and
    linked ones form a group. Returns doc_id, n_shingles and component_id, the
    smallest doc_id of the group, one row per input row. Texts that are null or
    have no words are linked with nothing: their component_id is their doc_id.
    Rows that repeat an id or a text are rows like any other; a null doc_id joins
    a group but never names it. Ids may have any type that can be ordered; other
    columns are ignored. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    rows = shingle_keys(docs, words).checkpoint()
    total, held = rows.agg(F.sum("n_shingles"), F.count("*")).first()
    # Each is in one of COMMON documents at least, so they are at most COMMON times a document's mean.
    common = (rows.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.rows").alias("df"))
              .where(F.col("df") * COMMON >= held).collect())
    sets = (rows.where("n_shingles > 0").groupBy("key")
            .agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first"), F.count("*").alias("copies"))
            .checkpoint())
    parts = max(1, sets.count() // CHOSEN)
    shared = shared_shingles(docs, words, total or 0, {r.token: r.df for r in common}, parts)
    records = prefixes(shared, sets, percent, parts).checkpoint()
    groups = connected_components(similar_sets(records, percent))

    linked = sets.join(groups, F.col("key") == F.col("vertex"), "left").where("copies > 1 OR component IS NOT NULL") \
        .select("key", F.coalesce("component", "key").alias("component"), "first")
    names = linked.groupBy("component").agg(F.min("first").alias("name"))
    named = linked.join(names, "component").select("key", "name").checkpoint()
    return rows.join(sized(named), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))
