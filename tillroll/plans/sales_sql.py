"""Expected results stated as SQL (DuckDB dialect) for the sales job, used by the tests.

Each constant states, independently of the Spark plan, what one query
returns over the raw tables registered as views ``orders_raw``,
``customers_raw`` and ``refunds_raw``. The helpers below spell out the
coercion rules once so every statement applies them identically.
"""

from __future__ import annotations

# Python's str.strip white space: ASCII controls \t\n\v\f\r, U+001C..U+001F,
# space, NEL, no-break space and the Unicode space separators.
_WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SHAPE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def number_text_sql(x: str) -> str:
    s = strip_sql(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN {s} END)"


def qty_sql(x: str) -> str:
    return f"coalesce(TRY_CAST(trunc(TRY_CAST({number_text_sql(x)} AS DOUBLE)) AS INTEGER), 0)"


def money_sql(x: str) -> str:
    return f"coalesce(TRY_CAST({number_text_sql(x)} AS DECIMAL(20,6)), 0::DECIMAL(20,6))"


def flag_sql(x: str) -> str:
    return f"coalesce(lower({strip_sql(x)}) IN ('1', 'true', 'yes', 'y', 't'), false)"


def paid_sql(x: str) -> str:
    return f"coalesce(lower({x}) = 'paid', false)"


def _part(x: str, i: int) -> str:
    return f"regexp_extract({x}, '{_SHAPE}', {i})"


def created_date_sql(x: str) -> str:
    date = f"({_part(x, 1)} || '-' || lpad({_part(x, 2)}, 2, '0') || '-' || lpad({_part(x, 3)}, 2, '0'))"
    has_time = f"({_part(x, 4)} <> '')"
    time_ok = (
        f"(NOT {has_time} OR (TRY_CAST({_part(x, 4)} AS INTEGER) < 24 AND TRY_CAST({_part(x, 5)} AS INTEGER) < 60"
        f" AND TRY_CAST({_part(x, 6)} AS INTEGER) < 60))"
    )
    valid = f"(coalesce(regexp_full_match({x}, '{_SHAPE}'), false) AND try_strptime({date}, '%Y-%m-%d') IS NOT NULL AND {time_ok})"
    return f"(CASE WHEN {valid} THEN {date} END)"


def created_key_sql(x: str) -> str:
    date = created_date_sql(x)
    time = (
        f"(CASE WHEN {_part(x, 4)} <> '' THEN lpad({_part(x, 4)}, 2, '0') || ':' || lpad({_part(x, 5)}, 2, '0')"
        f" || ':' || lpad({_part(x, 6)}, 2, '0') ELSE '00:00:00' END)"
    )
    return f"(CASE WHEN {date} IS NOT NULL THEN {date} || ' ' || {time} END)"


# Common table expressions of the daily job, from raw orders to the
# order-level rows with refunds. ``{dedup}`` picks the surviving lines.
_LINES = f"""
exploded AS (
    SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos,
           unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
    FROM orders_raw
),
all_lines AS (
    SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos, item_pos,
           item.sku AS item_sku, {qty_sql('item.qty')} AS item_qty, {money_sql('item.unit_price')} AS price
    FROM exploded
),
paid_lines AS (
    SELECT * FROM all_lines WHERE {paid_sql('payment_status')}
),
kept AS (SELECT * FROM paid_lines WHERE price >= 0),
rejected AS (SELECT * FROM paid_lines WHERE price < 0)
"""

_FIRST_LINE = f"""
first_line AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {created_key_sql('created_at')} ASC NULLS LAST, source_file, record_pos, item_pos) = 1
)
"""

_FIRST_RECORD = f"""
first_line AS (
    SELECT * FROM kept
    QUALIFY rank() OVER (
        PARTITION BY order_id
        ORDER BY {created_key_sql('created_at')} ASC NULLS LAST, source_file, record_pos) = 1
)
"""

_CLEAN = f"""
totals AS (
    SELECT order_id, customer_id, channel, created_at,
           CAST(sum(item_qty) AS BIGINT) AS items_sold, sum(item_qty * price) AS gross
    FROM first_line GROUP BY ALL
),
active AS (
    SELECT customer_id, city FROM customers_raw WHERE {flag_sql('is_active')}
),
clean AS (
    SELECT t.order_id, t.customer_id, a.city, t.channel, {created_date_sql('t.created_at')} AS order_date,
           t.items_sold, t.gross
    FROM totals t JOIN active a ON t.customer_id = a.customer_id
),
refund_sums AS (
    SELECT order_id, sum({money_sql('amount')}) AS refunds, count(*) AS refund_rows
    FROM refunds_raw GROUP BY order_id
),
with_refunds AS (
    SELECT c.*, coalesce(r.refunds, 0::DECIMAL(20,6)) AS refunds
    FROM clean c LEFT JOIN refund_sums r ON c.order_id = r.order_id
)
"""


def sales_ctes(dedup: str = "line") -> str:
    """``WITH`` clause defining the job's stages for the given dedup mode."""
    first = _FIRST_LINE if dedup == "line" else _FIRST_RECORD
    return "WITH " + ",".join([_LINES, first, _CLEAN])


_LINE_COLUMNS = """order_id, customer_id, channel, created_at, payment_status, source_file, record_pos, item_pos,
       item_sku, item_qty, CAST(price AS DOUBLE) AS item_unit_price"""

_DAILY_SELECT = """
SELECT order_date AS date, city, channel,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(items_sold) AS BIGINT) AS items_sold, CAST(sum(gross) AS DOUBLE) AS gross_revenue_eur,
       CAST(sum(refunds) AS DOUBLE) AS refunds_eur, CAST(sum(gross) + sum(refunds) AS DOUBLE) AS net_revenue_eur
FROM with_refunds GROUP BY order_date, city, channel
"""

DAILY_CITY_SALES_SQL = sales_ctes("line") + _DAILY_SELECT
DAILY_CITY_SALES_ORDER_DEDUP_SQL = sales_ctes("order") + _DAILY_SELECT

ORDERS_CLEAN_SQL = sales_ctes("line") + """
SELECT order_id, customer_id, city, channel, order_date, items_sold, CAST(gross AS DOUBLE) AS gross_revenue_eur
FROM clean
"""

ORDERS_WITH_REFUNDS_SQL = sales_ctes("line") + """
SELECT order_id, customer_id, city, channel, order_date, items_sold, CAST(gross AS DOUBLE) AS gross_revenue_eur,
       CAST(refunds AS DOUBLE) AS refunds_eur, CAST(gross + refunds AS DOUBLE) AS net_revenue_eur
FROM with_refunds
"""

REJECTED_ITEMS_SQL = sales_ctes("line") + f"SELECT {_LINE_COLUMNS} FROM rejected"
KEPT_ITEM_LINES_SQL = sales_ctes("line") + f"SELECT {_LINE_COLUMNS} FROM kept"
ORDER_ITEM_LINES_SQL = sales_ctes("line") + f"SELECT {_LINE_COLUMNS} FROM all_lines"
FIRST_LINE_PER_ORDER_SQL = sales_ctes("line") + f"SELECT {_LINE_COLUMNS} FROM first_line"

ORDER_TOTALS_SQL = sales_ctes("line") + """
SELECT order_id, customer_id, channel, created_at, items_sold, CAST(gross AS DOUBLE) AS gross_revenue_eur FROM totals
"""

PAID_ORDERS_SQL = f"SELECT * FROM orders_raw WHERE {paid_sql('payment_status')}"

CUSTOMERS_CLEAN_SQL = f"SELECT customer_id, city, {flag_sql('is_active')} AS is_active FROM customers_raw"

REFUNDS_CLEAN_SQL = f"SELECT order_id, CAST({money_sql('amount')} AS DOUBLE) AS amount, created_at FROM refunds_raw"

REFUND_TOTALS_SQL = f"""
SELECT order_id, CAST(sum({money_sql('amount')}) AS DOUBLE) AS refunds_eur, count(*) AS refund_rows
FROM refunds_raw GROUP BY order_id
"""
