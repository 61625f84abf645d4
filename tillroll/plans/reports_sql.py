"""Expected results stated as SQL (DuckDB dialect) for the revenue reports, used by the tests."""

from __future__ import annotations

from tillroll.plans.sales_sql import sales_ctes

_MONEY = """CAST(sum(gross) AS DOUBLE) AS gross_revenue_eur, CAST(sum(refunds) AS DOUBLE) AS refunds_eur,
       CAST(sum(gross) + sum(refunds) AS DOUBLE) AS net_revenue_eur"""

CHANNEL_DAILY_REVENUE_SQL = sales_ctes("line") + f"""
SELECT order_date AS date, channel, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers, CAST(sum(items_sold) AS BIGINT) AS items_sold, {_MONEY}
FROM with_refunds GROUP BY order_date, channel
"""

CITY_CHANNEL_MONTH_SUMMARY_SQL = sales_ctes("line") + f"""
SELECT substr(order_date, 1, 7) AS month, city, channel, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers, CAST(sum(items_sold) AS BIGINT) AS items_sold, {_MONEY}
FROM with_refunds GROUP BY ALL
"""

CUSTOMER_MONTH_REVENUE_SQL = sales_ctes("line") + f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(items_sold) AS BIGINT) AS items_sold, {_MONEY}
FROM with_refunds GROUP BY customer_id
"""

REFUND_RATE_BY_CHANNEL_SQL = sales_ctes("line") + """
SELECT channel, CAST(sum(gross) AS DOUBLE) AS gross_revenue_eur, CAST(sum(refunds) AS DOUBLE) AS refunds_eur,
       CASE WHEN sum(gross) <> 0 THEN -CAST(sum(refunds) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS refund_rate
FROM with_refunds GROUP BY channel
"""

TOP_SKUS_BY_UNITS_SQL = sales_ctes("order") + """
, per_sku AS (
    SELECT item_sku AS sku, CAST(sum(item_qty) AS BIGINT) AS units, CAST(sum(item_qty * price) AS DOUBLE) AS revenue
    FROM first_line WHERE order_id IS NOT NULL AND item_sku IS NOT NULL GROUP BY item_sku
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units, revenue
FROM per_sku ORDER BY units DESC, sku LIMIT 20
"""
