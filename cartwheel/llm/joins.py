"""Joins of whole documents with ids that were chosen among them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sizing import sized


def without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids that ``decisions`` does not keep."""
    dropped = decisions.where("NOT kept").select(F.col("doc_id").alias("_dropped")).checkpoint()
    return docs.join(sized(dropped), F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti")
