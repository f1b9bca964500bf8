"""The last stored version of rows that share a key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_position(df: DataFrame, name: str = "_position") -> DataFrame:
    """``df`` with a column that orders its rows as they are stored: by file, then
    by row in the file. Rows that come from no file are ordered as they are read."""
    stored = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.select("*", stored.alias(name))
    except AnalysisException:
        return df.withColumn(name, F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")))


def last_stored(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the one stored last. A two-phase aggregate, so a key
    that repeats often is reduced before the shuffle."""
    last = F.max_by(F.struct(*df.columns), F.col("_position"))
    return with_position(df).groupBy(F.col(key).alias("_key")).agg(last.alias("_row")).select("_row.*")
