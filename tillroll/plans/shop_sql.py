"""Expected results stated as SQL (DuckDB dialect) for the sales-line jobs, used by the tests."""

from __future__ import annotations

SHOP_LINE_AMOUNTS_SQL = "SELECT id, CAST(quantity * unit_price AS DOUBLE) AS amount FROM shop_lines"

CITY_REVENUE_SQL = """
SELECT city, sum(quantity * unit_price) AS total_revenue FROM shop_lines GROUP BY city
"""

PRODUCT_QUANTITY_TOTALS_SQL = """
SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM shop_lines GROUP BY product
"""

PRODUCT_QUANTITY_LISTS_SQL = """
SELECT product, coalesce(list_sort(list(quantity) FILTER (WHERE quantity IS NOT NULL)), []) AS quantities
FROM shop_lines GROUP BY product
"""

GROUP_BY_PARITY_SQL = """
SELECT CAST(((quantity % 2) + 2) % 2 AS BIGINT) AS parity, list_sort(list(id)) AS ids
FROM shop_lines GROUP BY 1
"""

DISTINCT_SHOP_LINES_SQL = "SELECT DISTINCT * FROM shop_lines"

TOTAL_QUANTITY_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS line_count FROM shop_lines"

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
    SELECT product, sum(quantity * unit_price) AS revenue FROM shop_lines
    WHERE product IS NOT NULL GROUP BY product HAVING sum(quantity * unit_price) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue
FROM r ORDER BY revenue DESC, product LIMIT 20
"""

LARGE_QUANTITY_LINES_SQL = "SELECT * FROM shop_lines WHERE quantity > 6"

SCAN_PARQUET_TABLE_SQL = "SELECT * FROM shop_lines"
