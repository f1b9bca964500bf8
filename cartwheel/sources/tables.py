"""The five shop tables as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schema as S


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from ``folder``: ``<folder>/<table>.parquet`` (a file or
    a folder of part files) with its declared column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return df.select(*S.SCHEMAS[table].fieldNames())


@dataclass
class Shop:
    """The five tables an analysis reads.

    Built from a folder with :meth:`read` (each table is opened on first use,
    so an analysis only scans what it touches) or from DataFrames directly.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Shop":
        return cls(spark, folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        """Wrap DataFrames given as users=, products=, orders=, items=, payments=."""
        names = {"users": S.USERS, "products": S.PRODUCTS, "orders": S.ORDERS,
                 "items": S.ORDER_ITEMS, "payments": S.PAYMENTS}
        return cls(spark, None, {names[k]: v for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.folder, name)
        return self.frames[name]

    def rollup(self, name: str, build) -> DataFrame:
        """A derived table several analyses share: the stored copy if one was
        attached under ``name`` (see :meth:`with_tables`), else ``build(self)``."""
        return self.frames[name] if name in self.frames else build(self)

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """The same shop with extra (for example stored, shared) tables attached."""
        return Shop(self.spark, self.folder, {**self.frames, **tables})

    @property
    def users(self) -> DataFrame:
        return self.table(S.USERS)

    @property
    def products(self) -> DataFrame:
        return self.table(S.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(S.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.table(S.ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.table(S.PAYMENTS)
