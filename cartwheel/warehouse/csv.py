"""Typed CSV ingest and export in the shop's text form.

Header line, commas, double-quote quoting with inner quotes doubled, null as
an empty field, timestamps as ``yyyy-MM-dd HH:mm:ss``, booleans as True and
False. Surrounding spaces are kept. Fields may hold line breaks, so files are
read whole (one task per file) unless the caller rules line breaks out; exports
write one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _text_columns(df: DataFrame) -> list:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    return cols


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` under ``path`` as headered CSV, replacing earlier output."""
    (df.select(*_text_columns(df)).write.mode("overwrite")
     .options(**_OPTIONS).csv(path))


def csv_read(spark: SparkSession, path: str, schema: T.StructType,
             line_breaks: bool = True) -> DataFrame:
    """Lazy typed read of headered CSV; never infers types. An unparsable
    value fails the action that meets it. Files without ``line_breaks`` inside
    fields are split into many tasks."""
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("multiLine", line_breaks).option("mode", "FAILFAST")
            .option("enforceSchema", "false").csv(path))


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType,
               line_breaks: bool = True) -> DataFrame:
    """Typed read of headered CSV that fails as a whole on any value that does
    not parse as its declared type.

    Spark parses only the CSV columns an action needs, so a validation pass
    counts every column before the rows are handed on; a bad value anywhere
    raises here instead of in a later report."""
    df = csv_read(spark, path, schema, line_breaks)
    df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns)]).collect()
    return df


# The accounts as a typed read of their CSV export returns them: empty text
# comes back as null.
USERS_ROUND_TRIP_SQL = """
SELECT user_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, signup_date, nullif(country, '') AS country,
       nullif(city, '') AS city, marketing_opt_in
FROM shop_users
"""
