"""A load that sets bad rows aside instead of rejecting the extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel import schema as S
from cartwheel.operators.sizing import sized, tasks_for
from cartwheel.operators.versions import with_position
from cartwheel.session import checkpointed
from cartwheel.warehouse import store
from cartwheel.warehouse.checks import check_primary_keys, row_counts, unmatched_values

COPY, SUPERSEDED, ORPHAN, NO_KEY = "copy", "superseded", "orphan", "no key"
ASIDE = "_set_aside"


def _repeats(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``df`` with ``reason``: null for the last stored row of each key, ``copy``
    for rows equal to it, ``superseded`` for other versions, ``no key`` without
    one. Only rows whose key is in ``repeated`` are moved and compared. Equal ones
    are counted first, so a row sent over and over is one row in the comparison
    and is written out again from its count."""
    repeated = sized(repeated.select(F.col("key_value").alias(key)))
    single = df.join(repeated, key, "left_anti").select(
        *df.columns, F.when(F.col(key).isNull(), F.lit(NO_KEY)).alias("reason"))
    versions = (with_position(df).join(repeated, key, "left_semi").groupBy(*df.columns)
                .agg(F.count("*").alias("_n"), F.max("_position").alias("_at")))
    newest = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_at"))) == 1
    reason = F.when(~F.col("_newest"), F.lit(SUPERSEDED)).when(F.col("_copy") > 1, F.lit(COPY))
    return single.unionByName(
        versions.withColumn("_newest", newest)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
        .select(*df.columns, reason.alias("reason")))


def _orphans(rows: DataFrame, column: str, parents: DataFrame, key: str, tasks: int) -> DataFrame:
    """``rows`` with reason ``orphan`` where a row that stayed names no parent. The
    values without a parent are found first, over so many ``tasks``; rows stay in place."""
    lost = checkpointed(unmatched_values(rows.where(F.col("reason").isNull()), column, parents, key, tasks)
                        .select(F.col("key_value").alias("_lost")))
    return (rows.join(sized(lost), F.col(column) == F.col("_lost"), "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_lost").isNotNull(), F.lit(ORPHAN))))
            .drop("_lost"))


def load_with_quarantine(shop: Shop, root: str) -> DataFrame:
    """Replace the stored tables under ``root`` with the rows that pass every key
    check and store the others, with their reason, as ``<table>_set_aside``.

    Of rows that share a primary key the last stored one stays. Parents first, a
    row that stayed is then set aside if a foreign key names no row that still
    stays, so the lines of an order without a buyer follow it; an older version
    never takes its place. Every row read is stored once or set aside once, and
    all ten tables are published together. Returns table_name, key_value, reason
    and num_rows of the rows set aside."""
    spark, load_id, stored, counts, aside = shop.spark, store.new_load_id(), {}, {}, []
    given = row_counts(shop)
    repeated = checkpointed(check_primary_keys(shop, given).where("key_value IS NOT NULL"))
    for table in S.TABLES:
        rows = _repeats(shop.table(table), S.PRIMARY_KEYS[table], repeated.where(F.col("table_name") == table))
        for child, column, parent, key in S.FOREIGN_KEYS:
            if child == table:
                rows = _orphans(checkpointed(rows), column, stored[parent], key,
                                tasks_for(max(given[child], given[parent])))
        rows = checkpointed(rows)
        for name, part in ((table, rows.where("reason IS NULL").drop("reason")),
                           (table + ASIDE, rows.where("reason IS NOT NULL"))):
            stored[name] = spark.read.parquet(store.write_unpublished(part, root, name, load_id))
            counts[name] = stored[name].count()
        aside.append(stored[table + ASIDE].select(
            F.lit(table).alias("table_name"), F.col(S.PRIMARY_KEYS[table]).alias("key_value"), "reason"))
    store.publish(spark, root, load_id, counts)
    return reduce(DataFrame.union, aside).groupBy("table_name", "key_value", "reason").agg(
        F.count("*").alias("num_rows"))
