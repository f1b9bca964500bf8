"""Shards of equal size by a k-d tree over the documents' metadata.

All rows form one node. Every level splits each node in two at the weighted
median of its widest dimension, so shards hold documents that resemble each
other in source, language or length. A median is found by counting bytes per
range of the dimension and refining the range that holds it; no task sorts a
node. Equal texts are placed together: a group that weighs a good part of a
shard gets its place first, and the tree then fills the room that is left.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cartwheel.llm.positions import running_totals
from cartwheel.session import shared_root

#: A sort key has three digits of this many bits: half for the value, half for breaking ties.
BITS = 16
#: Equal texts are placed before all others once they weigh more than this part of
#: a shard, so there are at most 16 such groups a shard.
LUMP = 1 / 16


def _coordinates(docs: DataFrame, names: list[str]) -> list[Column]:
    """Per column a number that sorts as it does: for strings, the first seven
    bytes after what all values begin with."""
    text = {n: F.encode(n, "UTF-8") for n in names if docs.schema[n].dataType.typeName() == "string"}
    ends = docs.agg(F.lit(0), *(f(v) for v in text.values() for f in (F.min, F.max))).first()[1:]
    shared = {n: len(os.path.commonprefix([bytes(v or b"") for v in ends[2 * i:2 * i + 2]])) for i, n in enumerate(text)}
    head = {n: F.rpad(F.hex(F.substring(F.coalesce(v, F.lit(b"")), shared[n] + 1, 7)), 14, "0") for n, v in text.items()}
    return [F.conv(head[n], 16, 10).cast("double") if n in text else F.coalesce(F.col(n).cast("double"), F.lit(0.0))
            for n in names]


def place_groups(weights: list[float], shards: int, share: float) -> tuple[list[int | None], list[float]]:
    """A shard for each group, heaviest first into the emptiest shard, None where
    no shard has room for it; and the room left in each shard of size ``share``."""
    places, room = [None] * len(weights), [share] * shards
    for i in sorted(range(len(weights)), key=lambda i: (-weights[i], i)):
        emptiest = max(range(shards), key=lambda s: (room[s], -s))
        if weights[i] <= room[emptiest]:
            places[i] = emptiest
            room[emptiest] -= weights[i]
    return places, room


def _split(units: DataFrame, width: int, spans: list[float], room: list[float]) -> DataFrame:
    """``units`` with each node's number doubled, plus 1 for its upper part. The
    parts weigh as the ``room`` below them, given per node of the next level."""
    dims = [f"d{i}" for i in range(width)]
    stats = units.groupBy("node").agg(F.sum("weight").alias("weight"), *(F.min(d).alias(f"lo_{d}") for d in dims),
                                      *(F.max(d).alias(f"hi_{d}") for d in dims)).collect()
    spark, chosen = units.sparkSession, []
    for r in stats:
        lower, upper = room[2 * r["node"]:2 * r["node"] + 2]
        part = min(lower / ((lower + upper) or 1), 1 - 1e-9)
        widest = max(range(width), key=lambda i: ((r[f"hi_d{i}"] - r[f"lo_d{i}"]) / (spans[i] or 1), -i))
        chosen.append((r["node"], widest, r[f"lo_d{widest}"], (r[f"hi_d{widest}"] - r[f"lo_d{widest}"]) or 1.0,
                       r["weight"] * part))
    plan = F.broadcast(spark.createDataFrame(chosen, "node long, dim int, lo double, span double, below double"))
    value = F.element_at(F.array(*dims), F.col("dim") + 1)
    keyed = units.join(plan, "node").withColumn(
        "key", (F.floor((value - F.col("lo")) / F.col("span") * (2 ** 24 - 1)) * 2 ** 24).cast("long")
        + F.expr(f"pmod(tie, {2 ** 24})"))
    cuts = {r[0]: (0, r[4]) for r in chosen}  # node: prefix of the cut, weight still to go below it
    for digit in (2, 1, 0):
        known = F.broadcast(spark.createDataFrame([(n, p, w) for n, (p, w) in cuts.items()],
                                                  "node long, prefix long, wanted double"))
        running = Window.partitionBy("node").orderBy("part")
        found = (keyed.join(known, "node").where(F.shiftright("key", BITS * (digit + 1)) == F.col("prefix"))
                 .groupBy("node", "wanted", F.shiftright("key", BITS * digit).alias("part"))
                 .agg(F.sum("weight").alias("weight"))
                 .withColumn("upto", F.sum("weight").over(running))
                 .where(F.col("upto") >= F.col("wanted"))
                 .groupBy("node").agg(F.min(F.struct("part", "upto", "weight", "wanted")).alias("at")).collect())
        cuts = {r["node"]: (r["at"]["part"], r["at"]["wanted"] - r["at"]["upto"] + r["at"]["weight"]) for r in found}
        last = {r["node"]: r["at"]["weight"] for r in found}
    # The rows at the cut go to the side that they leave more even.
    ends = [(n, p + (1 if last[n] - w <= w else 0)) for n, (p, w) in cuts.items()]
    cut = F.broadcast(spark.createDataFrame(ends, "node long, cut long"))
    return (keyed.join(cut, "node").withColumn("node", F.col("node") * 2 + (F.col("key") >= F.col("cut")).cast("long"))
            .select("text_key", "weight", "tie", "node", *dims).checkpoint())


def shard(docs: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Place every document in one of ``shards`` shards (a power of two) of
    nearly equal bytes.

    Returns doc_id; size, the text's UTF-8 bytes plus 1 for a separator (a null
    text has none); text_crc32; shard; and slot, the place in the shard, gapless
    from 0. ``dimensions`` are number or string columns; nulls sort first.
    Equal texts share a shard as long as one has room for them, the heaviest
    groups choosing first; only others are spread. A text is never cut, so one
    that is longer than a shard makes its shard larger. An empty table gives an
    empty result. Other columns are ignored.
    """
    levels = round(math.log2(shards))
    if 2 ** levels != shards:
        raise ValueError("shards must be a power of two")
    shared_root(docs.sparkSession)
    dims = [f"d{i}" for i in range(len(dimensions))]
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = docs.select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(F.crc32(text), F.xxhash64(text), F.length(text)).alias("text_key"),
        *(c.alias(d) for c, d in zip(_coordinates(docs, dimensions), dims))).checkpoint()
    whole = rows.agg(F.sum("size").alias("size"), *((F.max(d) - F.min(d)).alias(d) for d in dims)).first()
    share = (whole["size"] or 0) / shards
    lump = max(1.0, share * LUMP)
    groups = (rows.groupBy("text_key").agg(F.sum("size").alias("weight"), F.count("*").alias("copies"),
                                           F.min(F.struct("doc_id", *dims)).alias("first")).checkpoint())
    heavy = groups.where((F.col("weight") > lump) & (F.col("copies") > 1)).select("text_key", "weight") \
        .orderBy(F.desc("weight"), "text_key").collect()
    chosen, room = place_groups([r["weight"] for r in heavy], shards, share)
    known = F.broadcast(docs.sparkSession.createDataFrame(
        [(r["text_key"], s) for r, s in zip(heavy, chosen)], groups.select("text_key").schema.add("place", IntegerType())))
    units = (groups.join(known, "text_key", "left_anti").withColumn("parts", F.lit(1))
             .unionByName(groups.join(known.where("place IS NULL").drop("place"), "text_key", "left_semi")
                          .withColumn("parts", F.least(F.ceil(F.col("weight") / lump), "copies").cast("int")))
             .select("text_key", (F.col("weight") / F.col("parts")).alias("weight"),
                     F.explode(F.sequence(F.lit(1), "parts")).alias("part"), *(f"first.{d}" for d in dims))
             .select("text_key", "weight", F.xxhash64("text_key", "part").alias("tie"),
                     F.lit(0).cast("long").alias("node"), *dims))
    if whole["size"]:
        for level in range(1, levels + 1):
            below = shards >> level
            units = _split(units, len(dims), [whole[d] for d in dims],
                           [sum(room[i:i + below]) for i in range(0, shards, below)])
    places = (units.groupBy("text_key").agg(F.sort_array(F.collect_list("node")).alias("nodes")).unionByName(
        known.where("place IS NOT NULL").select("text_key", F.array(F.col("place").cast("long")).alias("nodes"))))
    placed = (rows.join(places, "text_key")
              .select("doc_id", "size", "text_crc32", F.lit(1).cast("long").alias("_one"),
                      F.expr("nodes[cast(pmod(xxhash64(doc_id), size(nodes)) as int)]").cast("int").alias("shard")))
    return running_totals(placed, "shard", "_one").withColumnRenamed("before", "slot").drop("_one")
