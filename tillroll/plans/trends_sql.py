"""Expected results stated as SQL (DuckDB dialect) for the trend reports, used by the tests."""

from __future__ import annotations

from tillroll.plans.customers_sql import CITY_NAME_DICTIONARY_SQL
from tillroll.plans.sales_sql import created_date_sql, money_sql, number_text_sql, sales_ctes, strip_sql

_CHOSEN = sales_ctes("order") + f"""
, chosen AS (SELECT *, CAST({created_date_sql('created_at')} AS DATE) AS day FROM first_line WHERE order_id IS NOT NULL)
"""

CITY_SALES_TREND_SQL = sales_ctes("line") + f"""
, names AS ({CITY_NAME_DICTIONARY_SQL}),
net AS (
    SELECT preferred_city AS city, CAST(order_date AS DATE) AS day, sum(gross + refunds) AS net
    FROM with_refunds LEFT JOIN names USING (city) GROUP BY ALL
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM net),
grid AS (
    SELECT c.city, d.day, coalesce(n.net, 0) AS net
    FROM (SELECT DISTINCT city FROM net) c CROSS JOIN days d LEFT JOIN net n ON n.day = d.day AND n.city IS NOT DISTINCT FROM c.city
)
SELECT city, strftime(day, '%Y-%m-%d') AS date, CAST(net AS DOUBLE) AS net_revenue_eur,
       CASE WHEN count(*) OVER latest = 7 THEN CAST(sum(net) OVER latest AS DOUBLE) / 7 END AS avg_7_days_eur,
       CASE WHEN count(*) OVER earlier = 7 THEN CAST(sum(net) OVER earlier AS DOUBLE) / 7 END AS previous_avg_eur
FROM grid
WINDOW latest AS (PARTITION BY city ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY city ORDER BY day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
"""

PRODUCT_SALES_GAPS_SQL = _CHOSEN + """
, sold AS (
    SELECT item_sku, day, sum(item_qty) AS units FROM chosen WHERE item_sku IS NOT NULL AND item_qty > 0 AND day IS NOT NULL GROUP BY ALL
),
products AS (
    SELECT item_sku, min(day) AS first_day, (SELECT max(day) FROM sold) AS last_day, count(*) AS sale_days, CAST(sum(units) AS BIGINT) AS units
    FROM sold GROUP BY item_sku
),
period AS (SELECT item_sku, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM products),
unsold AS (
    SELECT item_sku, day, day - CAST(row_number() OVER (PARTITION BY item_sku ORDER BY day) AS INTEGER) AS run
    FROM period ANTI JOIN sold USING (item_sku, day)
),
gaps AS (SELECT item_sku, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days FROM unsold GROUP BY item_sku, run)
SELECT item_sku, strftime(gap_start, '%Y-%m-%d') AS gap_start, strftime(gap_end, '%Y-%m-%d') AS gap_end, gap_days, sale_days, units
FROM gaps JOIN products USING (item_sku)
QUALIFY row_number() OVER (PARTITION BY item_sku ORDER BY gap_days DESC, gaps.gap_start DESC) = 1
"""

REFUND_DELAY_BY_WEEK_SQL = _CHOSEN + f"""
, paid AS (
    SELECT order_id, date_trunc('week', day) AS week, sum(item_qty * price) AS paid FROM chosen WHERE day IS NOT NULL GROUP BY ALL
),
weeks AS (SELECT week, CAST(sum(paid) AS DOUBLE) AS paid_eur FROM paid GROUP BY week),
given AS (
    SELECT week, CAST(date_diff('day', week, date_trunc('week', CAST({created_date_sql('r.created_at')} AS DATE))) / 7 AS INTEGER) AS weeks_later,
           count(*) AS refund_rows, sum({money_sql('amount')}) AS refunded
    FROM refunds_raw r JOIN paid USING (order_id) GROUP BY ALL
)
SELECT strftime(week, '%Y-%m-%d') AS order_week, weeks_later, refund_rows, CAST(refunded AS DOUBLE) AS refunds_eur, paid_eur,
       CAST(-refunded AS DOUBLE) / nullif(paid_eur, 0) AS refunded_share
FROM given JOIN weeks USING (week)
"""

_READ = f"TRY_CAST({number_text_sql('unit_price')} AS DECIMAL(20,6))"
_COMMA = f"""CASE WHEN length(unit_price) - length(replace(unit_price, ',', '')) = 1
    THEN TRY_CAST({number_text_sql(f"replace({strip_sql('unit_price')}, ',', '.')")} AS DECIMAL(20,6)) END"""

UNREADABLE_PRICE_REPAIRS_SQL = _CHOSEN + f"""
, lines AS (
    SELECT c.*, o.items[c.item_pos + 1].unit_price AS unit_price FROM chosen c JOIN orders_raw o USING (source_file, record_pos)
),
seen AS (SELECT item_sku, {_READ} AS usual_price, count(*) AS n FROM lines WHERE {_READ} > 0 GROUP BY ALL),
usual AS (SELECT item_sku, usual_price FROM seen QUALIFY row_number() OVER (PARTITION BY item_sku ORDER BY n DESC, usual_price) = 1),
unread AS (SELECT *, {_COMMA} AS comma_price FROM lines WHERE {_READ} IS NULL)
SELECT source_file, record_pos, item_pos, order_id, item_sku, item_qty, unit_price,
       CAST(coalesce(comma_price, usual_price) AS DOUBLE) AS repaired_price,
       CASE WHEN comma_price IS NOT NULL THEN 'comma' WHEN usual_price IS NOT NULL THEN 'usual' END AS basis,
       CAST(item_qty * coalesce(comma_price, usual_price) AS DOUBLE) AS missing_eur
FROM unread LEFT JOIN usual USING (item_sku) WHERE comma_price IS NULL OR comma_price >= 0
"""
