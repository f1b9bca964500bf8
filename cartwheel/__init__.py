"""cartwheel: e-commerce analytics on Apache Spark.

Five shop tables (accounts, catalogue, orders, order lines, payments) are read
as DataFrames; every analysis is a lazy DataFrame built from built-in Spark
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans two-phase aggregations and shuffles for the cluster it runs on.
"""

from cartwheel.sources.tables import Shop

__all__ = ["Shop"]
