"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the one
before kept, and returns a DataFrame; its result is written as Parquet and read
again as the next stage's documents. ``folder`` holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.exact import drop_exact_duplicates
from cartwheel.llm.grading import select_by_grade
from cartwheel.llm.jobs import documents, ratings, vocabulary
from cartwheel.llm.mixing import mix_documents
from cartwheel.llm.near import drop_near_duplicates
from cartwheel.llm.packing import pack
from cartwheel.session import fresh_folder


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are graded as junk."""
    return select_by_grade(docs, ratings(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mix_documents(docs, weights=(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences of 1024 tokens."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality", select_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; results go to a new folder
    below the session's checkpoint folder."""
    docs, target = documents(spark, folder), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
