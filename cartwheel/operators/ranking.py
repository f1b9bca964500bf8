"""Ordered selection of rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def top_k(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``: a report of bounded size.

    Each task keeps its best ``n`` rows and one final task merges them, so the
    cost is one scan plus ``n`` rows per task.
    """
    return df.orderBy(*order).limit(n)


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` with the column ``name``: each row's place in ``order``, from 1.

    Rows are sorted and counted partition by partition; one count per partition
    reaches the driver, and no task sees more than its own partition."""
    rows = checkpointed(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _LOCAL_BITS)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("c")).orderBy("_part").collect()
    before = accumulate((r["c"] for r in counts), initial=1)
    starts = df.sparkSession.createDataFrame([(r["_part"], b) for r, b in zip(counts, before)], "_part long, _start long")
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(*df.columns, (F.col("_start") + local).alias(name)))


def first_rows(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, for any ``n``.

    A large ``n`` (a tenth of all accounts, say) would overload the single
    merging task of :func:`top_k`, so the rows are range-partitioned and sorted across the cluster, checkpointed (the counts
    and the cut must see the same rows), counted per partition, and every
    partition keeps the rows whose global position is below ``n``. Only one
    count per partition reaches the driver. ``order`` should be a total order
    for the result to be unique.
    """
    if n <= 0:
        return df.limit(0)
    numbered = checkpointed(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted((r["p"], r["c"]) for r in
                    numbered.groupBy(part.alias("p")).agg(F.count("*").alias("c")).collect())
    cut, seen = None, 0
    for p, c in counts:
        if seen + c >= n:
            cut = (p, n - seen)
            break
        seen += c
    if cut is None:
        return numbered.drop("_row_id")
    keep = (part < cut[0]) | ((part == cut[0]) & (local < cut[1]))
    return numbered.where(keep).drop("_row_id")
