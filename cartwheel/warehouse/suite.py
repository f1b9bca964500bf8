"""The batch run of every business analysis, each stored as its own table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from cartwheel import Shop
from cartwheel.plans import baskets, customers, orders, payments, products, rollups
from cartwheel.warehouse import store

# Report name -> analysis. The batch runs these with their default parameters.
REPORTS: dict[str, Callable[[Shop], DataFrame]] = {
    "total_users": customers.total_users,
    "order_totals": orders.order_totals,
    "orders_by_status": orders.orders_by_status,
    "monthly_revenue": orders.monthly_revenue,
    "revenue_by_country": customers.revenue_by_country,
    "top_users": customers.top_users,
    "top_products_delivered": products.top_products_delivered,
    "aov_by_payment_method": orders.aov_by_payment_method,
    "signup_cohorts": customers.signup_cohorts,
    "opt_in_by_country": customers.opt_in_by_country,
    "discount_by_category": products.discount_by_category,
    "large_orders": products.large_orders,
    "first_order_per_user": orders.first_order_per_user,
    "user_recency": customers.user_recency,
    "running_revenue": orders.running_revenue,
    "spend_rank_in_country": customers.spend_rank_in_country,
    "week_over_week_revenue": orders.week_over_week_revenue,
    "slowest_payments": payments.slowest_payments,
    "top_shipping_cities": orders.top_shipping_cities,
    "frequent_buyers": customers.frequent_buyers,
    "above_average_orders": orders.above_average_orders,
    "category_share_delivered": products.category_share_delivered,
    "lifetime_value": customers.lifetime_value,
    "bought_together": baskets.bought_together,
    "rolling_revenue": orders.rolling_revenue,
    "refund_rate_by_method": payments.refund_rate_by_method,
    "users_without_orders": customers.users_without_orders,
    "recently_active_users": customers.recently_active_users,
    "median_order_value": orders.median_order_value,
    "order_size_distribution": products.order_size_distribution,
    "category_revenue_by_month": products.category_revenue_by_month,
    "above_country_average": customers.above_country_average,
    "time_to_second_order": orders.time_to_second_order,
    "active_product_revenue": products.active_product_revenue,
    "failed_payments": payments.failed_payments,
    "spend_segments": customers.spend_segments,
    "arpu_by_country": customers.arpu_by_country,
    "multi_category_users": products.multi_category_users,
    "unsold_products": products.unsold_products,
    "order_frequency": orders.order_frequency,
    "cohort_orders": customers.cohort_orders,
    "top_spend_decile": customers.top_spend_decile,
    "orders_by_hour": orders.orders_by_hour,
    "category_share_by_month": products.category_share_by_month,
    "repeat_purchase_rate": orders.repeat_purchase_rate,
    "discount_by_user": products.discount_by_user,
    "total_mismatches": products.total_mismatches,
    "status_funnel": orders.status_funnel,
    "country_payment_revenue": customers.country_payment_revenue,
    "top_categories_by_country": products.top_categories_by_country,
    "country_revenue_aov": customers.country_revenue_aov,
    "monthly_revenue_aov": orders.monthly_revenue_aov,
    "top_users_with_orders": customers.top_users_with_orders,
    "top_spend_segments": customers.top_spend_segments,
    "cohort_retention": customers.cohort_retention,
}


#: Reports that run only when they are named.
ON_REQUEST = {"cohort_retention"}


def share_rollups(shop: Shop, root: str) -> Shop:
    """Store the per-buyer, per-order and per-item rollups once under ``root`` and
    return the shop with them attached: the reports that need them then read
    these small tables instead of aggregating the orders and lines again."""
    shared = {
        rollups.BUYERS: rollups.orders_per_user(shop.orders),
        rollups.ORDER_LINES: rollups.line_sums_per_order(shop.items),
        rollups.ITEM_SALES: rollups.revenue_per_item(shop),
    }
    stored = {name: store.store_table(df, root, name)[0] for name, df in shared.items()}
    return shop.with_tables(**stored)


def run_report_suite(shop: Shop, root: str, names: Iterable[str] | None = None,
                     parallel: int = 4) -> DataFrame:
    """Run the named reports (by default all but those in ``ON_REQUEST``) over ``shop`` and store each as
    a table named after it under ``root``. Returns report and row_count; a
    report that fails gets a null count, its error is logged, and the others are
    stored.

    Shared rollups are stored first (:func:`share_rollups`). Reports are
    submitted from ``parallel`` threads, so small reports share the cluster
    instead of waiting for one another.
    """
    chosen = [n for n in REPORTS if n not in ON_REQUEST] if names is None else list(names)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    shop = share_rollups(shop, f"{root.rstrip('/')}/_shared")

    def run(name: str) -> tuple[str, int | None]:
        try:
            return name, store.store_table(REPORTS[name](shop), root, name)[1]
        except Exception:  # one failing report must not stop the batch
            logging.getLogger(__name__).exception("report %s failed", name)
            return name, None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, chosen))
    return shop.spark.createDataFrame(results, "report string, row_count bigint")


def report_counts_sql(statements: dict[str, str]) -> str:
    """DuckDB statement giving report and row_count for the named statements."""
    parts = [f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql.strip()})) AS row_count"
             for name, sql in statements.items()]
    return "\nUNION ALL\n".join(parts)
