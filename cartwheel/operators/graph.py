"""Connected components of an undirected graph given as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
grouped minimum and a join, so a hub vertex is reduced on the map side; the
number of rounds grows with the logarithm of the vertex count, not with the
graph's diameter as plain label propagation does. Each round is checkpointed
to the session's checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(linked.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and two hash sums of a set of edges: equal for equal sets only, but
    for a chance of about 1 in 10**38."""
    total = lambda *salt: F.sum(F.xxhash64("u", "v", *salt).cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total(), total(F.lit(1))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``vertex`` and ``component`` (the smallest vertex of its component)
    for every vertex on at least one edge. ``edges`` has columns u and v of
    one orderable type; direction and repeats do not matter."""
    current = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .where(F.col("u") != F.col("v")).distinct())
    current = checkpointed(current)
    state = _fingerprint(current)
    for _ in range(max_rounds):
        current = checkpointed(_small_star(_large_star(current)))
        before, state = state, _fingerprint(current)
        if state == before:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # At the fixed point every edge joins a vertex to its component's minimum.
    members = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(centres).distinct()
