"""Expected results stated as SQL (DuckDB dialect) for the input audits, used by the tests."""

from __future__ import annotations

from tillroll.plans.sales_sql import (
    created_date_sql,
    flag_sql,
    money_sql,
    number_text_sql,
    paid_sql,
    sales_ctes,
)

ORPHAN_REFUNDS_SQL = """
SELECT order_id, amount, created_at FROM refunds_raw r
WHERE r.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = r.order_id)
"""

DUPLICATE_ORDER_RECORDS_SQL = """
SELECT order_id, count(*) AS records, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT {'c': customer_id, 'ch': channel, 't': created_at, 's': payment_status, 'i': items}) AS versions
FROM orders_raw WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

UNKNOWN_CUSTOMER_ORDERS_SQL = f"""
SELECT customer_id, count(*) AS paid_records, count(DISTINCT order_id) AS orders
FROM orders_raw o
WHERE {paid_sql('payment_status')}
  AND (o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = o.customer_id))
GROUP BY customer_id
"""

DUPLICATE_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS rows, CAST(sum(CASE WHEN {flag_sql('is_active')} THEN 1 ELSE 0 END) AS BIGINT) AS active_rows,
       count(DISTINCT city) AS cities,
       count(DISTINCT {{'c': city, 'a': is_active}}) > 1 AS conflicting
FROM customers_raw GROUP BY customer_id HAVING count(*) >= 2
"""

LATE_ORDER_ARRIVALS_SQL = f"""
WITH dated AS (
    SELECT source_file, {created_date_sql('created_at')} AS order_date,
           CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_date
    FROM orders_raw
)
SELECT source_file, order_date, CAST(file_date - CAST(order_date AS DATE) AS INTEGER) AS lag_days, count(*) AS records
FROM dated
WHERE order_date IS NOT NULL AND file_date - CAST(order_date AS DATE) > 0
GROUP BY ALL
"""

ITEM_COERCION_REPORT_SQL = f"""
WITH lines AS (SELECT source_file, unnest(items) AS item FROM orders_raw),
typed AS (
    SELECT source_file,
           TRY_CAST({number_text_sql('item.qty')} AS DOUBLE) AS q,
           TRY_CAST({number_text_sql('item.unit_price')} AS DECIMAL(20,6)) AS p
    FROM lines
)
SELECT source_file, count(*) AS lines,
       CAST(sum(CASE WHEN q IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS qty_zeroed,
       CAST(sum(CASE WHEN q IS NOT NULL AND q <> trunc(q) THEN 1 ELSE 0 END) AS BIGINT) AS qty_truncated,
       CAST(sum(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS price_zeroed,
       CAST(sum(CASE WHEN p < 0 THEN 1 ELSE 0 END) AS BIGINT) AS price_negative
FROM typed GROUP BY source_file
"""

ORDER_DATE_VALIDATION_SQL = sales_ctes("line") + f"""
, blocking AS (
    SELECT DISTINCT f.source_file, f.record_pos FROM first_line f
    WHERE f.customer_id IN (SELECT customer_id FROM customers_raw WHERE {flag_sql('is_active')})
)
SELECT o.order_id, o.customer_id, o.created_at, o.source_file, o.record_pos,
       b.source_file IS NOT NULL AS blocking
FROM orders_raw o LEFT JOIN blocking b ON o.source_file = b.source_file AND o.record_pos = b.record_pos
WHERE {created_date_sql('o.created_at')} IS NULL
"""

NORMALIZE_STATUS_SQL = """
SELECT payment_status,
       CASE WHEN lower(payment_status) IN ('paid', 'p', 'ok', 'yes') THEN 'paid' ELSE 'other' END AS status_norm,
       count(*) AS records
FROM orders_raw GROUP BY payment_status
"""

REQUIRED_ITEM_FIELDS_CHECK_SQL = """
WITH lines AS (SELECT unnest(items) AS item FROM orders_raw),
c AS (SELECT count(*) AS n, count(item.qty) AS q, count(item.unit_price) AS p FROM lines)
SELECT 'qty' AS field, n AS lines, q AS non_null, (n = 0 OR q > 0) AS ok FROM c
UNION ALL
SELECT 'unit_price', n, p, (n = 0 OR p > 0) FROM c
"""

INTERSECT_CUSTOMER_IDS_SQL = """
SELECT DISTINCT customer_id FROM customers_raw WHERE customer_id IS NOT NULL
INTERSECT
SELECT DISTINCT customer_id FROM orders_raw WHERE customer_id IS NOT NULL
"""

UNION_ALL_ORDER_IDS_SQL = """
SELECT order_id, 'orders' AS source FROM orders_raw
UNION ALL
SELECT order_id, 'refunds' AS source FROM refunds_raw
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers_raw' AS table_name, count(*) AS rows FROM customers_raw
UNION ALL SELECT 'orders_raw', count(*) FROM orders_raw
UNION ALL SELECT 'refunds_raw', count(*) FROM refunds_raw
UNION ALL SELECT 'shop_lines', count(*) FROM shop_lines
UNION ALL SELECT 'text_lines', count(*) FROM text_lines
"""

JOIN_VARIANTS_SQL = sales_ctes("line") + f"""
, a AS (SELECT order_id, CAST(gross AS DOUBLE) AS gross_revenue_eur FROM totals),
b AS (SELECT order_id, CAST(sum({money_sql('amount')}) AS DOUBLE) AS refunds_eur FROM refunds_raw GROUP BY order_id)
SELECT 'inner' AS join_type, a.order_id AS a_order_id, a.gross_revenue_eur, b.order_id AS b_order_id, b.refunds_eur
FROM a JOIN b ON a.order_id = b.order_id
UNION ALL
SELECT 'left', a.order_id, a.gross_revenue_eur, b.order_id, b.refunds_eur FROM a LEFT JOIN b ON a.order_id = b.order_id
UNION ALL
SELECT 'right', a.order_id, a.gross_revenue_eur, b.order_id, b.refunds_eur FROM a RIGHT JOIN b ON a.order_id = b.order_id
UNION ALL
SELECT 'full', a.order_id, a.gross_revenue_eur, b.order_id, b.refunds_eur FROM a FULL JOIN b ON a.order_id = b.order_id
"""

UNION_BY_NAME_LINES_SQL = sales_ctes("line") + """
SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos, item_pos,
       item_sku, item_qty, CAST(price AS DOUBLE) AS item_unit_price, NULL::VARCHAR AS reject_reason FROM kept
UNION ALL
SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos, item_pos,
       item_sku, item_qty, CAST(price AS DOUBLE) AS item_unit_price, 'negative_price' AS reject_reason FROM rejected
"""

SALES_ETL_STAGE_COUNTS_SQL = sales_ctes("line") + f"""
, daily AS (SELECT DISTINCT order_date, city, channel FROM clean)
SELECT 'paid' AS stage, (SELECT count(*) FROM orders_raw) AS rows_in,
       (SELECT count(*) FROM orders_raw WHERE {paid_sql('payment_status')}) AS rows_out
UNION ALL SELECT 'explode', (SELECT count(*) FROM orders_raw WHERE {paid_sql('payment_status')}),
       (SELECT count(*) FROM paid_lines)
UNION ALL SELECT 'reject', (SELECT count(*) FROM paid_lines), (SELECT count(*) FROM kept)
UNION ALL SELECT 'dedup', (SELECT count(*) FROM kept), (SELECT count(*) FROM first_line)
UNION ALL SELECT 'active', (SELECT count(*) FROM first_line), (SELECT count(*) FROM clean)
UNION ALL SELECT 'daily', (SELECT count(*) FROM clean), (SELECT count(*) FROM daily)
"""

INLINE_TABLE_SQL = """
WITH kinds(channel, kind) AS (VALUES ('online', 'remote'), ('marketplace', 'remote'), ('phone', 'remote'),
                                     ('store', 'in_person'))
SELECT o.channel, k.kind, count(*) AS records FROM orders_raw o LEFT JOIN kinds k ON o.channel = k.channel
GROUP BY o.channel, k.kind
"""

REJECTED_ITEMS_BY_SKU_SQL = sales_ctes("line") + """
SELECT item_sku, source_file, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(min(price) AS DOUBLE) AS lowest_price
FROM rejected GROUP BY item_sku, source_file
"""

REFUNDS_WITHOUT_PAID_ORDER_SQL = f"""
SELECT r.order_id, r.amount, r.created_at FROM refunds_raw r
WHERE EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = r.order_id)
  AND NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = r.order_id AND {paid_sql('o.payment_status')})
"""
