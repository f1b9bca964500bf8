"""Runnable jobs: each takes a SparkSession and the folder holding the shop
tables (``<folder>/shop_orders.parquet`` and so on) and returns the result
as a lazy DataFrame, with the parameters every report uses by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import Shop
from cartwheel import schema as S
from cartwheel.plans import (
    baskets, cube, customers, forecast, lines, orders, payments, products, recommendations, segments, settlement,
)
from cartwheel.session import fresh_folder
from cartwheel.sources import synthetic
from cartwheel.streaming import orders as stream_orders
from cartwheel.streaming import payments as stream_payments
from cartwheel.streaming import unpaid
from cartwheel.warehouse import checks, csv, load, quarantine, store, suite


def _shop(spark: SparkSession, folder: str) -> Shop:
    return Shop.read(spark, folder)


# Orders
def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_totals(_shop(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orders_by_status(_shop(spark, folder))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return orders.status_funnel(_shop(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.monthly_revenue(_shop(spark, folder))


def monthly_revenue_aov(spark: SparkSession, folder: str) -> DataFrame:
    return orders.monthly_revenue_aov(_shop(spark, folder))


def aov_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return orders.aov_by_payment_method(_shop(spark, folder))


def first_order_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return orders.first_order_per_user(_shop(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.running_revenue(_shop(spark, folder))


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.rolling_revenue(_shop(spark, folder))


def week_over_week_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.week_over_week_revenue(_shop(spark, folder))


def top_shipping_cities(spark: SparkSession, folder: str) -> DataFrame:
    return orders.top_shipping_cities(_shop(spark, folder))


def above_average_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.above_average_orders(_shop(spark, folder))


def median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return orders.median_order_value(_shop(spark, folder))


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return orders.time_to_second_order(_shop(spark, folder))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orders_by_hour(_shop(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return orders.repeat_purchase_rate(_shop(spark, folder))


def order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_frequency(_shop(spark, folder))


# Accounts
def total_users(spark: SparkSession, folder: str) -> DataFrame:
    return customers.total_users(_shop(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.revenue_by_country(_shop(spark, folder))


def country_revenue_aov(spark: SparkSession, folder: str) -> DataFrame:
    return customers.country_revenue_aov(_shop(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_users(_shop(spark, folder))


def top_users_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_users_with_orders(_shop(spark, folder))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.signup_cohorts(_shop(spark, folder))


def cohort_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_orders(_shop(spark, folder))


def opt_in_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.opt_in_by_country(_shop(spark, folder))


def user_recency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.user_recency(_shop(spark, folder))


def spend_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.spend_rank_in_country(_shop(spark, folder))


def frequent_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.frequent_buyers(_shop(spark, folder))


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lifetime_value(_shop(spark, folder))


def users_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.users_without_orders(_shop(spark, folder))


def recently_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return customers.recently_active_users(_shop(spark, folder))


def above_country_average(spark: SparkSession, folder: str) -> DataFrame:
    return customers.above_country_average(_shop(spark, folder))


def spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.spend_segments(_shop(spark, folder))


def top_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_spend_segments(_shop(spark, folder))


def arpu_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.arpu_by_country(_shop(spark, folder))


def top_spend_decile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_spend_decile(_shop(spark, folder))


def country_payment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.country_payment_revenue(_shop(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_shop(spark, folder))


# Lines, items and categories
def top_products_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_delivered(_shop(spark, folder))


def category_share_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_share_delivered(_shop(spark, folder))


def discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.discount_by_category(_shop(spark, folder))


def large_orders(spark: SparkSession, folder: str) -> DataFrame:
    return products.large_orders(_shop(spark, folder))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return products.order_size_distribution(_shop(spark, folder))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_revenue_by_month(_shop(spark, folder))


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_share_by_month(_shop(spark, folder))


def active_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.active_product_revenue(_shop(spark, folder))


def multi_category_users(spark: SparkSession, folder: str) -> DataFrame:
    return products.multi_category_users(_shop(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.unsold_products(_shop(spark, folder))


def discount_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return products.discount_by_user(_shop(spark, folder))


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return products.total_mismatches(_shop(spark, folder))


def top_categories_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_categories_by_country(_shop(spark, folder))


# Payments
def slowest_payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments.slowest_payments(_shop(spark, folder))


def refund_rate_by_method(spark: SparkSession, folder: str) -> DataFrame:
    return payments.refund_rate_by_method(_shop(spark, folder))


def failed_payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments.failed_payments(_shop(spark, folder))


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.reconcile_orders(_shop(spark, folder))


def payment_attempts_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.payment_attempts_per_order(_shop(spark, folder))


def category_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_revenue_yoy(_shop(spark, folder))


def basket_size_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return customers.basket_size_by_segment(_shop(spark, folder))


# Baskets
def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.recommend_items(_shop(spark, folder))


def predict_buyer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each buyer is expected to spend in the second half of 2024."""
    return forecast.predict_buyer_spend(_shop(spark, folder).orders)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(_shop(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(_shop(spark, folder))


def copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.copurchase_components(_shop(spark, folder))


# Derived tables and approximations
def approx_median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_median_order_value(_shop(spark, folder))


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_distinct_buyers_by_month(_shop(spark, folder))


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.price_shop_lines(_shop(spark, folder))


def roll_up_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return lines.roll_up_shop_totals(_shop(spark, folder))


# Warehouse
def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_keys(_shop(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(_shop(spark, folder))


# Jobs that store tables take the folder to store them in, so that later jobs
# find them there and a rerun replaces them. Without one they use a new folder
# under the session's shared root.
def load_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate and load the tables of ``folder`` into the warehouse at ``root``."""
    return load.load_warehouse(load.read_declared(spark, folder),
                               root or fresh_folder(spark, "warehouse"))


def load_with_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the tables of ``folder`` without their bad rows, which are set aside."""
    return quarantine.load_with_quarantine(load.read_declared(spark, folder),
                                           root or fresh_folder(spark, "warehouse"))


def load_csv_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the headered CSV files of ``folder`` into the warehouse as one checked
    load; returns rows and values of every stored column."""
    root = root or fresh_folder(spark, "warehouse")
    rejected = load.load_warehouse(load.read_csv(spark, folder), root).where("NOT loaded").collect()
    if rejected:
        raise ValueError(f"rejected for key problems: {[tuple(r)[:3] for r in rejected if r.key_problems]}")
    return load.value_counts(load.stored_shop(spark, root))


def customer_summary(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and store the account summary table; returns the stored rows."""
    df = customers.customer_summary(_shop(spark, folder))
    return store.store_table(df, root or fresh_folder(spark, "tables"), "customer_summary")[0]


def sales_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and store the cube of sales; returns the stored rows."""
    df = cube.sales_cube(_shop(spark, folder))
    return store.store_table(df, root or fresh_folder(spark, "tables"), "sales_cube")[0]


def enriched_order_lines(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and store the wide sales table; returns the stored rows."""
    df = products.enriched_lines(_shop(spark, folder))
    return store.store_table(df, root or fresh_folder(spark, "tables"), "enriched_order_lines")[0]


def run_report_suite(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run and store every report; returns report and row_count."""
    return suite.run_report_suite(_shop(spark, folder), root or fresh_folder(spark, "reports"))


def csv_export(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the accounts as CSV to a new folder and read them back typed."""
    target = root or fresh_folder(spark, "csv-export")
    csv.csv_export(_shop(spark, folder).users, target)
    return csv.csv_read(spark, target, S.SCHEMAS[S.USERS])


# Streams: the folder is the landing folder; the result table and the
# checkpoint live in a new folder under the session's shared root.
def stream_order_upsert(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or fresh_folder(spark, "stream-orders")
    stream_orders.upsert_orders(spark, folder, f"{work}/table", f"{work}/checkpoint")
    return stream_orders.read_orders_table(spark, f"{work}/table")


def stream_daily_revenue(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or fresh_folder(spark, "stream-daily")
    stream_orders.daily_revenue_stream(spark, folder, f"{work}/table", f"{work}/checkpoint")
    return stream_orders.read_daily_revenue(spark, f"{work}/table")


def stream_payment_outcomes_hourly(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or fresh_folder(spark, "stream-payments")
    stream_payments.hourly_payment_outcomes_stream(spark, folder, f"{work}/table",
                                                   f"{work}/checkpoint")
    return stream_payments.read_hourly_payment_outcomes(spark, f"{work}/table")


def stream_unpaid_orders(
        spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders that were not paid within 72 hours, from both streams."""
    work = root or fresh_folder(spark, "stream-unpaid")
    unpaid.match_payments_stream(spark, folder, f"{work}/table", f"{work}/checkpoint")
    return unpaid.read_unpaid_orders(spark, f"{work}/table")


# Synthetic data, sized like the tables of the folder, with their places and categories.
def _sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    return load.row_counts(_shop(spark, folder))


def _places(spark: SparkSession, folder: str) -> synthetic.Groups:
    return synthetic.groups(_shop(spark, folder).users, "country", "city")


def _categories(spark: SparkSession, folder: str) -> synthetic.Groups:
    return synthetic.groups(_shop(spark, folder).products, "category", "subcategory")


def gen_users(spark: SparkSession, folder: str) -> DataFrame:
    return synthetic.gen_users(spark, _places(spark, folder), _sizes(spark, folder)[S.USERS])


def gen_products(spark: SparkSession, folder: str) -> DataFrame:
    return synthetic.gen_products(spark, _categories(spark, folder), _sizes(spark, folder)[S.PRODUCTS])


def gen_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """New lines for the stored orders, of items in the stored catalogue."""
    shop = _shop(spark, folder)
    return synthetic.gen_lines_for(shop.orders, shop.products)


def gen_orders(spark: SparkSession, folder: str) -> DataFrame:
    n = _sizes(spark, folder)
    items = synthetic.gen_order_items(spark, n[S.ORDERS], n[S.PRODUCTS])
    return synthetic.gen_orders(spark, items, _places(spark, folder), n[S.ORDERS], n[S.USERS])


def derive_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments derived from the stored orders of the folder."""
    return synthetic.derive_payments(_shop(spark, folder).orders)


def generate_shop_data(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a shop the size of the folder's tables and export every table
    as CSV into a new folder; returns table_name and row_count read back."""
    n = _sizes(spark, folder)
    target = fresh_folder(spark, "synthetic-shop")
    tables = synthetic.generate_shop(spark, _places(spark, folder), _categories(spark, folder), n[S.USERS], n[S.PRODUCTS], n[S.ORDERS])
    counts = []
    for t, df in tables.items():
        csv.csv_export(df, f"{target}/{t}.csv")
        counts.append((t, csv.csv_read(spark, f"{target}/{t}.csv", S.SCHEMAS[t]).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rfm_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_customer_clusters(_shop(spark, folder))
