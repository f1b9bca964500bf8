"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.exact import exact_duplicates
from cartwheel.llm.grading import grade
from cartwheel.llm.interactions import filter_interactions
from cartwheel.llm.jaccard import jaccard_components
from cartwheel.llm.mixing import mixture
from cartwheel.llm.near import near_duplicates
from cartwheel.llm.packing import pack
from cartwheel.llm.personal import KINDS, personal_data
from cartwheel.llm.repeats import repeated_passages
from cartwheel.llm.rules import quality_rules
from cartwheel.llm.sharding import shard
from cartwheel.llm.text import count_words
from cartwheel.llm.toxicity import score_toxicity
from cartwheel.session import shared_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; of each group the largest doc_id stays."""
    return exact_duplicates(documents(spark, folder), keep="largest")


def vocabulary() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece."""
    return with_checksums(pack(documents(spark, folder), vocabulary()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the length and CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document for 1.5 times the corpus, sources
    weighing 5, 2 and 1 in turn."""
    docs = documents(spark, folder).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    shared_root(spark)
    return mixture(docs.checkpoint(), weights=(5, 2, 1)) \
        .select("doc_id", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard(documents(spark, folder), 8, ["source", "lang", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), words=3, percent=85)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_components(documents(spark, folder), words=4, percent=85)


def quality_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per source, in every order of them."""
    return filter_interactions(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents; those rated good and harmless are trusted."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules(documents(spark, folder), labels.where("quality = 1 AND toxic = 0"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of the rated documents: 0 junk, 1 well formed but toxic, 2 good."""
    return spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", "CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 WHEN toxic = 0 THEN 2 END AS label")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chances of at least grade 1 and 2,
    and whether it is kept: not when it is junk for all that is likely."""
    return grade(documents(spark, folder).select("doc_id", "text"), ratings(spark, folder)).selectExpr(
        "doc_id", "expected_grade", "try_element_at(tails, 1) AS at_least_1",
        "try_element_at(tails, 2) AS at_least_2", "coalesce(try_element_at(tails, 1) >= 0.3, true) AS kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. One rated document in five is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rated = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out) \
        .select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(documents(spark, folder), rated).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 25 words or more that earlier documents have already."""
    return repeated_passages(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind over the pattern
    matches, their digest, all spans, credentials included, and their number."""
    found = personal_data(documents(spark, folder))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("base", 256).alias("base_sha256"), "spans",
                        F.regexp_count("spans", F.lit("[a-z]:")).cast("long").alias("n_spans"))
