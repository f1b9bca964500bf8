"""Exact grouped medians from value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact continuous median of ``value`` per ``key``: the middle value, or
    the mean of the two middle values, of the non-null values.

    Rows are first reduced to one count per (key, distinct value) by a
    two-phase aggregate, so the ordered window that locates the middle ranks
    runs over distinct values, not rows: its size is bounded by the value
    domain (cents of an order total) however many rows there are. Every key
    gets a row; the median is null where a key has no value.

    Returns ``key`` and ``median`` (exact decimal for decimal input).
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count("*").alias("_c")))
    by_key = Window.partitionBy(key)
    upto = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    located = (counts
               .withColumn("_end", F.sum("_c").over(upto))
               .withColumn("_n", F.sum("_c").over(by_key))
               .withColumn("_start", F.col("_end") - F.col("_c")))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def at(pos):
        return F.max(F.when((F.col("_start") <= pos) & (pos < F.col("_end")), F.col(value)))

    mids = (located.groupBy(key)
            .agg(((at(lo) + at(hi)) / 2).alias("median")))
    keys = df.select(key).distinct()
    return (keys.join(mids, keys[key].eqNullSafe(mids[key]), "left")
            .select(keys[key].alias(key), mids["median"]))
