"""Regular loads of new and changed rows into the stored tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel import schema as S
from cartwheel.operators.sizing import sized
from cartwheel.session import checkpointed
from cartwheel.warehouse import store
from cartwheel.warehouse.checks import check_primary_keys, row_counts
from cartwheel.warehouse.load import stored_shop

REPORT_SCHEMA = "table_name string, inserted bigint, updated bigint, unchanged bigint, row_count bigint"


def unmatched_references(extract: Shop, stored: Shop) -> DataFrame:
    """table_name, column_name and key_value of every reference in ``extract``
    whose parent is neither in the extract nor stored."""
    parts = []
    for child, column, parent, key in S.FOREIGN_KEYS:
        values = extract.table(child).where(F.col(column).isNotNull()).select(F.col(column).alias("key_value")).distinct()
        for shop in (extract, stored):
            values = values.join(shop.table(parent).select(F.col(key).alias("key_value")), "key_value", "left_anti")
        parts.append(values.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "key_value"))
    return reduce(DataFrame.unionByName, parts)


def changed_rows(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``new`` that are not stored as they are (null equals null), with
    ``_known``: whether another version of the row is."""
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in new.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in new.columns])
    known = F.col(f"_old_{key}").isNotNull()
    return (new.join(old, F.col(key) == F.col(f"_old_{key}"), "left").where(~(known & same))
            .select(*new.columns, known.alias("_known")))


def apply_changes(extract: Shop, root: str) -> DataFrame:
    """Apply ``extract`` to the stored tables under ``root`` by primary key: new
    keys are added, known keys take the new row, all other stored rows stay.

    Returns one row per table: table_name; inserted, updated and unchanged, the
    rows of the extract by what they did; and row_count, the rows stored
    afterwards. Keys that are null or repeat in the extract, and references to
    rows that neither side has, reject the whole extract with a ValueError and
    leave the stored tables as they are. A table without new or changed rows is
    not written again. The others are published together, so a stop part-way
    changes nothing, and a second run finds every row unchanged.
    """
    spark, stored, counts = extract.spark, stored_shop(extract.spark, root), row_counts(extract)
    problems = (check_primary_keys(extract, counts).select("table_name", F.lit("primary key").alias("problem"))
                .unionByName(unmatched_references(extract, stored).select("table_name", F.col("column_name").alias("problem")))
                .groupBy("table_name", "problem").count().orderBy("table_name", "problem").collect())
    if problems:
        raise ValueError(f"rejected for key problems: {[tuple(p) for p in problems]}")
    before = {t: count for t, (_, count) in store.published(spark, root).items()}
    load_id, report, written = store.new_load_id(), [], {}
    for t in S.TABLES:
        new, old, key = extract.table(t), stored.table(t), S.PRIMARY_KEYS[t]
        changed = checkpointed(changed_rows(new, old, key))
        inserted, updated = changed.agg(F.count_if(~F.col("_known")), F.count_if("_known")).first()
        rows = before[t] + inserted
        if inserted or updated:
            replaced = sized(changed.where("_known").select(key))
            kept = old.join(replaced, key, "left_anti").select(*new.columns)
            store.write_unpublished(kept.unionByName(changed.drop("_known")), root, t, load_id)
            written[t] = rows
        report.append((t, inserted, updated, counts[t] - inserted - updated, rows))
    if written:
        store.publish(spark, root, load_id, written)
    return spark.createDataFrame(report, REPORT_SCHEMA)
