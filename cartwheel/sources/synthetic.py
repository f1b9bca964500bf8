"""Seeded synthetic shop tables, generated across the cluster.

Every random choice is a column expression: a 64-bit hash of (seed, field
name, row key) turned into a uniform number. No random state lives in a task,
so the rows do not depend on partitioning, on retries of lost tasks, or on
how many executors run the job; the same seed and sizes always give the same
tables. Row ids come from ``spark.range``, one-to-many expansion from
``explode(sequence(...))``, and order totals from a grouped sum of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.functions import ntz_literal
from cartwheel.operators.ranking import numbered
from cartwheel.operators.versions import last_stored
from cartwheel.plans.lines import line_amount, roll_up_order_totals

DEFAULT_SEED = 42
START = dt.datetime(2022, 1, 1)
END = dt.datetime(2025, 1, 1)

# Payment methods, drawn evenly.
PAYMENT_METHODS = ["card", "upi", "wallet", "cod"]
# Order statuses and their weights in percent.
STATUS_WEIGHTS = [("pending", 10), ("shipped", 20), ("delivered", 60), ("cancelled", 10)]
# Discount percents: 0 for half of the lines, 5, 10 and 15 for a sixth each.
DISCOUNTS = [0, 0, 0, 5, 10, 15]

# Small made-up vocabularies for names.
FIRST_NAMES = ["Asha", "Ben", "Chen", "Dara", "Elif", "Femi", "Gus", "Hana", "Ivo", "Jun",
               "Kofi", "Lena", "Mira", "Nils", "Omar", "Pia", "Quin", "Ravi", "Sara", "Tomas"]
LAST_NAMES = ["Arden", "Brook", "Castell", "Dunmore", "Ellery", "Fenwick", "Garro", "Holt",
              "Ingram", "Jarvis", "Kestrel", "Lowry", "Marsh", "Norwood", "Oakes", "Pryce"]
PRODUCT_WORDS = ["Pro", "Lite", "Max", "Classic", "Plus", "Mini", "Prime", "Eco"]


#: Outer values (countries, categories), each with its inner ones.
Groups = dict[str, list[str]]


def groups(rows: DataFrame, outer: str, inner: str) -> Groups:
    """The values of ``inner`` by those of ``outer`` that occur in ``rows``, such
    as cities by country. Values that differ in case or padding are one, spelt
    as most rows do, and each belongs where most rows put it. There is one entry
    per distinct value, so use this for columns with few."""
    pairs = (rows.where(F.col(outer).isNotNull() & F.col(inner).isNotNull())
             .groupBy(outer, inner).agg(F.count("*").alias("n"))
             .groupBy(F.lower(F.trim(inner)).alias("key"))
             .agg(F.max(F.struct("n", outer, inner)).alias("best")).select("best.*").collect())
    found: Groups = {}
    for r in sorted(pairs, key=lambda r: (r[outer].strip(), r[inner].strip())):
        found.setdefault(r[outer].strip(), []).append(r[inner].strip())
    return found


def uniform(seed: int, name: str, key: Column) -> Column:
    """A number in [0, 1) determined by (seed, name, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), key)
    return F.pmod(h, F.lit(1 << 32)).cast("double") / float(1 << 32)


def pick_index(seed: int, name: str, key: Column, n: int | Column) -> Column:
    """A whole number in [0, n) determined by (seed, name, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), key)
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def _one_based(c: Column | str) -> Column:
    return ((F.col(c) if isinstance(c, str) else c) + 1).cast("int")


def _element(values: list, index: str) -> Column:
    """``values[index]`` for a draw column holding a 0-based index."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), _one_based(index))


def _nested_element(groups: dict, outer: str, inner_draw: str) -> Column:
    """The ``inner_draw``-th (mod size) member of group ``outer`` (0-based)."""
    members = F.array(*[F.array(*[F.lit(x) for x in v]) for v in groups.values()])
    chosen = F.element_at(members, _one_based(outer))
    return F.element_at(chosen, _one_based(F.pmod(F.col(inner_draw), F.size(chosen))))


_SPAN = int((END - START).total_seconds()) + 1


def _draw_seconds(seed: int, name: str, key: Column) -> Column:
    """Uniform whole seconds from START to END inclusive (as an offset)."""
    return pick_index(seed, name, key, _SPAN)


def _at_offset(offset: str) -> Column:
    return ntz_literal(START) + F.make_dt_interval(
        secs=F.col(offset).cast("decimal(18,6)"))


def _draw_cents(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """Uniform amount from low to high cents inclusive (an integer)."""
    return F.lit(low) + pick_index(seed, name, key, high - low + 1)


def _money(cents: str) -> Column:
    return (F.col(cents).cast("decimal(12,0)") / 100).cast("decimal(10,2)")


def gen_users(spark: SparkSession, places: Groups, n: int = 50_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` accounts with ids from 1: names, a unique e-mail (it carries the
    id), uniform signup time, a country of ``places`` then a city in it, half
    opted in.

    Draws are made in one projection and turned into values in the next, which
    keeps each generated method small."""
    k = F.col("id")
    draws = spark.range(1, n + 1).select(
        k.alias("user_id"),
        pick_index(seed, "first_name", k, len(FIRST_NAMES)).alias("_first"),
        pick_index(seed, "last_name", k, len(LAST_NAMES)).alias("_last"),
        _draw_seconds(seed, "signup_date", k).alias("_signup"),
        pick_index(seed, "country", k, len(places)).alias("_country"),
        F.xxhash64(F.lit(seed), F.lit("city"), k).alias("_city"),
        (uniform(seed, "marketing_opt_in", k) < 0.5).alias("marketing_opt_in"))
    return draws.select(
        "user_id", _element(FIRST_NAMES, "_first").alias("first_name"),
        _element(LAST_NAMES, "_last").alias("last_name"),
        F.concat(_element([x.lower() for x in FIRST_NAMES], "_first"), F.lit("."),
                 _element([x.lower() for x in LAST_NAMES], "_last"),
                 F.col("user_id").cast("string"), F.lit("@example.com")).alias("email"),
        _at_offset("_signup").alias("signup_date"),
        _element(list(places), "_country").alias("country"),
        _nested_element(places, "_country", "_city").alias("city"),
        "marketing_opt_in")


def gen_products(spark: SparkSession, categories: Groups, n: int = 50_000,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` catalogue items with ids from 1: one of ``categories``, a subcategory,
    a name from the subcategory, price 5.00 to 500.00, creation time, 75%
    active."""
    k = F.col("id")
    draws = spark.range(1, n + 1).select(
        k.alias("product_id"),
        pick_index(seed, "category", k, len(categories)).alias("_category"),
        F.xxhash64(F.lit(seed), F.lit("subcategory"), k).alias("_sub"),
        pick_index(seed, "product_word", k, len(PRODUCT_WORDS)).alias("_word"),
        _draw_cents(seed, "price", k, 500, 50_000).alias("_price"),
        _draw_seconds(seed, "created_at", k).alias("_created"),
        (uniform(seed, "is_active", k) < 0.75).alias("is_active"))
    placed = draws.select(
        "*", _element(list(categories), "_category").alias("category"),
        _nested_element(categories, "_category", "_sub").alias("subcategory"))
    return placed.select(
        "product_id",
        F.concat_ws(" ", "subcategory", _element(PRODUCT_WORDS, "_word")).alias("product_name"),
        "category", "subcategory", _money("_price").alias("price"),
        _at_offset("_created").alias("created_at"), "is_active")


def gen_order_items(spark: SparkSession, n_orders: int = 100_000, n_products: int = 50_000,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Lines (see :func:`_lines`) for orders 1..``n_orders`` of items 1..``n_products``."""
    return _lines(spark.range(1, n_orders + 1).select(F.col("id").alias("order_id")), n_products, seed)


def gen_lines_for(orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Lines (see :func:`_lines`) for the given orders, of items in the given
    catalogue. A repeated order or item counts once; without items there are no
    lines."""
    catalogue = numbered(products.select("product_id").where("product_id IS NOT NULL").distinct(), "_n", "product_id")
    lines = _lines(orders.select("order_id").where("order_id IS NOT NULL").distinct(), max(1, catalogue.count()), seed)
    return (lines.withColumnRenamed("product_id", "_n").join(catalogue, "_n")
            .select(*S.SCHEMAS[S.ORDER_ITEMS].fieldNames()))


def _lines(orders: DataFrame, n_products: int, seed: int) -> DataFrame:
    """One to five lines for each order_id: uniform item, quantity 1-3, unit
    price 5.00-500.00, a discount of 0 (half), 5, 10 or 15 percent, and the line
    amount priced from them. Line ids are (order_id - 1) x 5 + line number:
    unique, with gaps."""
    lines = (orders.select("order_id", pick_index(seed, "lines", F.col("order_id"), 5).alias("_lines"))
             .select("order_id", F.explode(F.sequence(F.lit(1), _one_based("_lines")))
                     .alias("line")))
    k = F.col("order_item_id")
    draws = lines.select(
        ((F.col("order_id") - 1) * 5 + F.col("line")).alias("order_item_id"), "order_id"
    ).select(
        "order_item_id", "order_id",
        (pick_index(seed, "product_id", k, n_products) + 1).alias("product_id"),
        _one_based(pick_index(seed, "quantity", k, 3)).alias("quantity"),
        _draw_cents(seed, "unit_price", k, 500, 50_000).alias("_price"),
        pick_index(seed, "discount_pct", k, len(DISCOUNTS)).alias("_discount"))
    items = draws.select(
        "order_item_id", "order_id", "product_id", "quantity",
        _money("_price").alias("unit_price"),
        _element(DISCOUNTS, "_discount").cast("decimal(5,2)").alias("discount_pct"))
    return items.withColumn("line_amount", line_amount())


def _status(draw: str) -> Column:
    u = F.col(draw)
    expr, edge = None, 0
    for status, weight in STATUS_WEIGHTS:
        edge += weight
        expr = (F.when(u < edge, F.lit(status)) if expr is None
                else expr.when(u < edge, F.lit(status)))
    return expr


def gen_orders(spark: SparkSession, items: DataFrame, places: Groups, n: int = 100_000, n_users: int = 50_000,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Orders 1..``n``: uniform buyer and time, weighted status, uniform
    payment method and shipping place (independent of the buyer's home), and
    the total of the order's generated ``items``."""
    k = F.col("id")
    draws = spark.range(1, n + 1).select(
        k.alias("order_id"),
        (pick_index(seed, "user_id", k, n_users) + 1).alias("user_id"),
        _draw_seconds(seed, "order_date", k).alias("_date"),
        pick_index(seed, "status", k, 100).alias("_status"),
        pick_index(seed, "payment_method", k, len(PAYMENT_METHODS)).alias("_method"),
        pick_index(seed, "shipping_country", k, len(places)).alias("_country"),
        F.xxhash64(F.lit(seed), F.lit("shipping_city"), k).alias("_city"))
    orders = draws.select(
        "order_id", "user_id", _at_offset("_date").alias("order_date"),
        _status("_status").alias("status"),
        _element(PAYMENT_METHODS, "_method").alias("payment_method"),
        _element(list(places), "_country").alias("shipping_country"),
        _nested_element(places, "_country", "_city").alias("shipping_city"))
    totals = roll_up_order_totals(items).select(
        "order_id", F.col("total_amount").cast("decimal(12,2)").alias("total_amount"))
    return (orders.join(totals, "order_id", "left")
            .select(*S.SCHEMAS[S.ORDERS].fieldNames()))


def derive_payments(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One payment per order. Shipped or delivered orders are paid; the rest
    are paid, refunded or failed evenly. The amount is the order total, or 0
    when failed; the payment comes 0 to 72 whole hours after the order. Of an
    order stored more than once, the last row counts."""
    k = F.col("order_id")
    draws = last_stored(orders, "order_id").select(
        "order_id", "order_date", "status", "total_amount",
        pick_index(seed, "payment_status", k, 3).alias("_outcome"),
        pick_index(seed, "payment_delay", k, 73).cast("int").alias("_hours"))
    settled = F.col("status").isin("shipped", "delivered")
    outcome = F.when(settled, F.lit("paid")).otherwise(
        _element(["paid", "refunded", "failed"], "_outcome"))
    decided = draws.select("*", outcome.alias("payment_status"))
    return decided.select(
        k.alias("payment_id"), k.alias("order_id"),
        (F.col("order_date") + F.make_dt_interval(hours=F.col("_hours"))).alias("payment_date"),
        "payment_status",
        F.when(F.col("payment_status") == "failed", F.lit(0).cast("decimal(12,2)"))
        .otherwise(F.col("total_amount")).alias("amount"))


def generate_shop(spark: SparkSession, places: Groups, categories: Groups,
                  n_users: int = 50_000, n_products: int = 50_000, n_orders: int = 100_000, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The five synthetic tables, keyed by table name."""
    items = gen_order_items(spark, n_orders, n_products, seed)
    orders = gen_orders(spark, items, places, n_orders, n_users, seed)
    return {
        S.USERS: gen_users(spark, places, n_users, seed),
        S.PRODUCTS: gen_products(spark, categories, n_products, seed),
        S.ORDERS: orders,
        S.ORDER_ITEMS: items,
        S.PAYMENTS: derive_payments(orders, seed),
    }
