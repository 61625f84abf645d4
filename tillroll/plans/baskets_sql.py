"""Expected results stated as SQL (DuckDB dialect) for the order and basket reports, used by the tests."""

from __future__ import annotations

from tillroll.plans.sales_sql import DAILY_CITY_SALES_SQL, created_date_sql, flag_sql, paid_sql, sales_ctes

_BASKETS = sales_ctes("order") + ", chosen AS (SELECT * FROM first_line WHERE order_id IS NOT NULL)"

ALSO_BOUGHT_PRODUCTS_SQL = _BASKETS + """
, items AS (SELECT DISTINCT order_id, item_sku AS sku FROM chosen WHERE item_sku IS NOT NULL),
pairs AS (
    SELECT a.sku, b.sku AS other_sku, count(*) AS n FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY n DESC, other_sku) AS rank FROM pairs)
SELECT sku, CAST(rank AS INTEGER) AS rank, other_sku, n AS baskets_together,
       n / (SELECT count(*) FROM items i WHERE i.sku = ranked.sku) AS share
FROM ranked WHERE rank <= 5
"""

_PAID = ", paid AS (SELECT order_id, max(source_file) AS counted_file, sum(item_qty * price) AS paid FROM chosen GROUP BY order_id)"

OVER_REFUNDED_ORDERS_SQL = _BASKETS + _PAID + """
, copies AS (
    SELECT order_id, count(*) - count(DISTINCT {'amount': amount, 'created_at': created_at}) AS repeated_rows FROM refunds_raw GROUP BY order_id
)
SELECT order_id, CAST(paid AS DOUBLE) AS paid_eur, CAST(refunds AS DOUBLE) AS refunds_eur, CAST(-(paid + refunds) AS DOUBLE) AS excess_eur,
       refund_rows, repeated_rows
FROM paid JOIN refund_sums USING (order_id) JOIN copies USING (order_id) WHERE paid + refunds < 0
"""

REVERSED_PAID_ORDERS_SQL = _BASKETS + _PAID + f"""
, latest AS (SELECT * FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, record_pos DESC) = 1)
SELECT order_id, payment_status AS latest_status, source_file AS latest_file, counted_file, CAST(paid AS DOUBLE) AS paid_eur
FROM paid JOIN latest USING (order_id) WHERE NOT {paid_sql('payment_status')}
"""

REPORT_REVENUE_COVERAGE_SQL = sales_ctes("line") + f"""
, known AS (SELECT customer_id, bool_or({flag_sql('is_active')}) AS active FROM customers_raw GROUP BY customer_id),
outcomes AS (
    SELECT l.*, CASE
        WHEN l.price < 0 THEN 'negative_price'
        WHEN l.source_file <> f.source_file OR l.record_pos <> f.record_pos THEN 'repeated_record'
        WHEN l.item_pos <> f.item_pos THEN 'further_line'
        WHEN k.customer_id IS NULL THEN 'unknown_customer'
        WHEN NOT k.active THEN 'inactive_customer'
        ELSE 'reported' END AS outcome
    FROM paid_lines l LEFT JOIN first_line f ON l.order_id IS NOT DISTINCT FROM f.order_id LEFT JOIN known k ON l.customer_id = k.customer_id
)
SELECT {created_date_sql('created_at')} AS order_date, outcome, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(item_qty * price) AS DOUBLE) AS value_eur
FROM outcomes GROUP BY ALL
"""

_EARLIER = DAILY_CITY_SALES_SQL.replace("FROM orders_raw", "FROM orders_raw WHERE source_file <= 'orders_2025-03-30.json'").replace(
    "FROM customers_raw", "FROM customers_earlier_raw"
)
_FIGURES = ("orders_count", "unique_customers", "items_sold", "gross_revenue_eur", "refunds_eur", "net_revenue_eur")

DAILY_CITY_SALES_CHANGES_SQL = f"""
WITH a AS (SELECT *, 1 AS here FROM ({_EARLIER})), b AS (SELECT *, 1 AS here FROM ({DAILY_CITY_SALES_SQL}))
SELECT coalesce(b.date, a.date) AS date, coalesce(b.city, a.city) AS city, coalesce(b.channel, a.channel) AS channel,
       CASE WHEN a.here IS NULL THEN 'added' WHEN b.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {', '.join(f'a.{f} AS old_{f}, b.{f} AS new_{f}' for f in _FIGURES)}
FROM a FULL JOIN b ON a.date IS NOT DISTINCT FROM b.date AND a.city IS NOT DISTINCT FROM b.city AND a.channel IS NOT DISTINCT FROM b.channel
WHERE a.here IS NULL OR b.here IS NULL OR {' OR '.join(f'abs(a.{f} - b.{f}) > 1e-9 + 1e-6 * abs(b.{f})' for f in _FIGURES)}
"""
