"""A monthly overview of the whole shop, as SQL text over the stored tables."""

MONTHLY_OVERVIEW_SQL = """
WITH happened AS (
  SELECT signup_date AS at, 1 AS accounts, 0 AS items, 0 AS orders, 0 AS lines, 0 AS payments FROM shop_users
  UNION ALL SELECT created_at, 0, 1, 0, 0, 0 FROM shop_products
  UNION ALL SELECT order_date, 0, 0, 1, 0, 0 FROM shop_orders
  UNION ALL SELECT o.order_date, 0, 0, 0, 1, 0 FROM shop_order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
  UNION ALL SELECT payment_date, 0, 0, 0, 0, 1 FROM shop_payments)
SELECT to_timestamp_ntz(date_format(at, 'yyyy-MM-01')) AS month, sum(accounts) AS new_accounts, sum(items) AS new_items,
       sum(orders) AS num_orders, sum(lines) AS num_lines, sum(payments) AS num_payments
FROM happened GROUP BY 1
"""
