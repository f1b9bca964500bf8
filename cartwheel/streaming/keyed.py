"""Keyed result tables written one micro-batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources.files import Files

BATCH, BASE, UPTO, READERS = "_batch", "_base", "upto=", "_readers"


def landing_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """What lands in ``folder`` as ``<table>*.parquet`` as a stream: files, and folders
    of part files. ``_arrival`` (file time, file path, row position) orders rows as
    they landed. The parts of a folder have no time, since tasks finish in any order;
    they come first, by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = F.col("_metadata.file_path")
    part = path.rlike(rf"/{table}[^/]*\.parquet/")
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet").withColumn(
        "_arrival", F.struct(F.when(~part, F.col("_metadata.file_modification_time")).alias("t"),
                             path.alias("f"), F.col("_metadata.row_index").alias("r")))


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each batch's rows under
    ``<root>/_batch=<id>``, replacing that folder when a batch is replayed."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}")

    return write


def run_to_end(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source allows, and wait for the end."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _complete(files: Files, folder: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix><number>`` whose writing has ended."""
    found = [int(n.removeprefix(prefix)) for n in files.names(folder) if n.startswith(prefix)]
    return sorted(i for i in found if files.exists(f"{folder}/{prefix}{i}/_SUCCESS"))


def stored_parts(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """The last batch that the newest base holds (-1 without one), and the batches
    after it: all that a read has to open."""
    files, root = Files(spark), root.rstrip("/")
    base = max(_complete(files, f"{root}/{BASE}", UPTO), default=-1)
    return base, [i for i in _complete(files, root, f"{BATCH}=") if i > base]


def stored_rows(spark: SparkSession, root: str, parts: tuple[int, list[int]] | None = None) -> DataFrame:
    """The rows of the base and of the batches after it, with their batch."""
    root, (base, batches) = root.rstrip("/"), parts or stored_parts(spark, root)
    rows = [spark.read.parquet(f"{root}/{BASE}/{UPTO}{base}")] if base >= 0 else []
    if batches or not rows:
        rows.append(spark.read.option("basePath", root).parquet(*[f"{root}/{BATCH}={i}" for i in batches] or [root])
                    .withColumn(BATCH, F.col(BATCH).cast("long")))
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def _latest(stored: DataFrame, keys: list[str], values: list[str], order: str | None) -> DataFrame:
    best = F.max_by(F.struct(*values), F.struct(BATCH, order) if order else F.col(BATCH))
    return stored.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_by_key(spark: SparkSession, root: str, keys: list[str], values: list[str],
                  order: str | None = None) -> DataFrame:
    """The stored rows of ``root``, one per key: the row of the latest batch,
    and within a batch the greatest ``order``. A grouped max_by, so a key
    changed in many batches is reduced on the map side."""
    return _latest(stored_rows(spark, root), keys, values, order)


class Compactor:
    """Merges the batches of a keyed table into a base while others read it.

    A base counts from the moment its writing has ended, so a merge that stops
    part-way changes nothing and is done again. Batches and bases that are merged
    stay while a reader may need them; after that they are deleted, if they were
    written during this object's life (``wrote`` is told of every batch).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str | None = None, every: int = 8):
        self.spark, self.root, self.keys, self.order, self.every = spark, root.rstrip("/"), keys, order, every
        self.files, self.batches, self.bases = Files(spark), set(), set()

    def wrote(self, batch_id: int) -> None:
        """Note a new batch, and merge if ``every`` of them have gathered."""
        self.batches.add(batch_id)
        if len(stored_parts(self.spark, self.root)[1]) >= self.every:
            self.compact()

    def compact(self) -> None:
        parts = stored_parts(self.spark, self.root)
        if parts[1]:
            stored, upto = stored_rows(self.spark, self.root, parts), parts[1][-1]
            values = [c for c in stored.columns if c not in self.keys]
            _latest(stored, self.keys, values, self.order).write.mode("overwrite").parquet(f"{self.root}/{BASE}/{UPTO}{upto}")
            self.bases.add(upto)
        self.clean()

    @contextmanager
    def reader(self) -> Iterator[DataFrame]:
        """The stored rows as they are now; their files stay until the block ends."""
        while True:
            parts = stored_parts(self.spark, self.root)
            mark = f"{self.root}/{READERS}/{parts[0]}/{uuid.uuid4().hex}"
            self.files.create(mark)
            if stored_parts(self.spark, self.root)[0] == parts[0]:
                break  # else it was merged meanwhile, and its files may be gone
            self.files.delete(mark)
        try:
            yield stored_rows(self.spark, self.root, parts)
        finally:
            self.files.delete(mark)

    def clean(self) -> None:
        """Delete own batches and bases that neither the newest base nor a reader needs."""
        used = [int(b) for b in self.files.names(f"{self.root}/{READERS}") if self.files.names(f"{self.root}/{READERS}/{b}")]
        oldest = min([stored_parts(self.spark, self.root)[0], *used])
        for own, prefix, gone in ((self.batches, f"{BATCH}=", lambda i: i <= oldest),
                                  (self.bases, f"{BASE}/{UPTO}", lambda i: i < oldest)):
            for i in [i for i in own if gone(i)]:
                self.files.delete(f"{self.root}/{prefix}{i}")
                own.remove(i)
