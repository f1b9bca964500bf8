"""Running totals over a whole table without a global sort or window.

Each partition adds up its own rows as they stream by; one small row per
partition and key then gives every partition the total that lies before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cartwheel.operators.sizing import sized
from cartwheel.session import shared_root


def running_totals(rows: DataFrame, key: str, weight: str,
                   step: tuple[Callable[[pa.RecordBatch], pa.RecordBatch], StructType] | None = None) -> DataFrame:
    """``rows`` with ``before``: the sum of ``weight`` over the earlier rows that
    have the same ``key`` (null is a key of its own).

    The order is that of the partitions and of the rows in them, fixed by a
    checkpoint, so the totals are gapless: each row's range starts where
    another one ends. ``weight`` is a non-negative long without nulls. ``step``,
    a function of a batch and the schema that it returns, is applied first, in
    the same Python worker.
    """
    shared_root(rows.sparkSession)
    prepare, schema = step or (lambda batch: batch, rows.schema)
    schema = StructType([*schema.fields]).add("_part", IntegerType()).add("_before", LongType())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in map(prepare, batches):
            codes = batch.column(key).dictionary_encode(null_encoding="encode")
            index = codes.indices.to_numpy(zero_copy_only=False)
            weights = batch.column(weight).to_numpy(zero_copy_only=False)
            before = np.zeros(len(batch), np.int64)
            for i, value in enumerate(codes.dictionary.to_pylist()):
                mine = index == i
                sums = np.cumsum(weights[mine])
                before[mine] = totals[value] + sums - weights[mine]
                totals[value] += int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(before)],
                [*batch.schema.names, "_part", "_before"])
        pa.default_memory_pool().release_unused()

    local = rows.mapInArrow(add_up, schema).checkpoint()
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(F.col("_part").alias("_at"), F.col(key).alias("_key"))
               .agg(F.sum(weight).alias("_sum"))
               .select("_at", "_key", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
               .checkpoint())
    return (local.join(sized(offsets), (F.col("_part") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("before", F.col("_before") + F.col("_offset"))
            .drop("_part", "_before", "_at", "_key", "_offset"))
