"""Broadcasts and shuffles of tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow table (ids and a few numbers) up to which it is broadcast, about 50 MB.
BROADCAST_ROWS = 2_000_000


def sized(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if they are few enough; counted, so they should
    be stored or cheap. Beyond the bound the join shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


#: Keys that one task holds while it counts or matches them, about 100 MB.
TASK_KEYS = 500_000


def tasks_for(rows: int) -> int:
    """Over how many tasks to deal so many rows by a key, so that a task's share stays
    the same as tables grow. Keys compress so well that partitions sized by their
    bytes would hold tens of millions of them."""
    return 1 + rows // TASK_KEYS
