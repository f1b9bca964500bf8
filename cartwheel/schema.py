"""Declared schemas, primary keys and foreign keys of the five shop tables.

Keys are 64-bit: 32-bit ids run out at warehouse scale. Every column but the
key may be null; nothing is enforced by the storage, so the key checks are
jobs of their own (see ``cartwheel.warehouse.checks``).
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = "shop_users"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
PAYMENTS = "shop_payments"

# Parents before children: the order in which a load replaces tables.
TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)

SCHEMAS: dict[str, T.StructType] = {
    USERS: T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
    ]),
    PRODUCTS: T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    ORDERS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_country", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
    ]),
    ORDER_ITEMS: T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
        T.StructField("line_amount", T.DecimalType(12, 2)),
    ]),
    PAYMENTS: T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]),
}

PRIMARY_KEYS: dict[str, str] = {
    USERS: "user_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    ORDER_ITEMS: "order_item_id",
    PAYMENTS: "payment_id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (ORDERS, "user_id", USERS, "user_id"),
    (ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    (ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
    (PAYMENTS, "order_id", ORDERS, "order_id"),
)


def ddl(table: str) -> str:
    """The schema of ``table`` as a Spark DDL string."""
    return SCHEMAS[table].simpleString()[len("struct<"):-1].replace(":", " ")
