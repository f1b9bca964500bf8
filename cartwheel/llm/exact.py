"""Exact duplicates by merging runs of digests in a tree.

Every partition reduces its texts to a run with one row per digest: the row to
keep and the number of copies. Runs then meet ``fan_in`` at a time, level by
level, until one run is left. A level is dealt out by (run, digest range), so
the merging of one run is spread over many tasks, and a text with any number of
copies enters a level with one row per run.

Two texts are equal when SHA-256, length and CRC-32 of their normalised bytes
all agree; every level groups by all of them.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.joins import without
from cartwheel.llm.text import map_batches
from cartwheel.session import shared_root

RANGES = 4096


def _digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.ascii_lower(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
    digests, checks = [], np.empty(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        view = memoryview(text.as_buffer())
        digests.append(hashlib.sha256(view).digest())
        checks[i] = zlib.crc32(view) << 31 | len(view) & 0x7FFFFFFF
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(checks)],
        ["doc_id", "digest", "checksum"])


def merge_runs(digests: DataFrame, runs: int, keep: str, fan_in: int) -> DataFrame:
    """One row per digest: ``keep_id`` and ``group_size``. ``digests`` has
    columns run (0 to ``runs`` - 1), digest, checksum and doc_id."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    level = digests.select("run", (F.col("checksum") % RANGES).alias("range"), "digest", "checksum",
                           F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    while True:
        level = (level.groupBy("run", "range", "digest", "checksum")
                 .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        if runs == 1:
            return level.drop("run", "range")
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in)).repartition("run", "range")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """Which of the equal texts stays, for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text. Returns doc_id, keep_id (the smallest or largest doc_id of the
    group, by ``keep``), group_size, kept and text_sha256, one row per input row.
    ``doc_id`` identifies a document: rows that repeat both id and text are kept
    or dropped together. A null id never stays before one that is set; a group
    with null ids only keeps them all. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    digests = map_batches(docs.select("doc_id", "text"), _digests,
                          f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                          "digest binary, checksum long").checkpoint()
    runs = max(1, digests.rdd.getNumPartitions())
    groups = merge_runs(digests.withColumn("run", F.spark_partition_id()), runs, keep, fan_in)
    copied = groups.where("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(copied, ["digest", "checksum"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` does not keep."""
    return without(docs, exact_duplicates(docs, keep))
