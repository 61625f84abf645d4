"""Expected results stated as SQL (DuckDB dialect) for the published tables and exports, used by the tests."""

from __future__ import annotations

from tillroll.plans.sales_sql import DAILY_CITY_SALES_SQL, ORDERS_CLEAN_SQL

# Publishing twice leaves what publishing once leaves: the orders_clean rows.
PUBLISH_REPLACE_TABLES_SQL = ORDERS_CLEAN_SQL

# Every field of the report as the CSV export prints it, read back as text.
_TEXT_FIELDS = """coalesce(date, '') AS date, coalesce(city, '') AS city, coalesce(channel, '') AS channel,
       CAST(orders_count AS VARCHAR) AS orders_count, CAST(unique_customers AS VARCHAR) AS unique_customers,
       CAST(items_sold AS VARCHAR) AS items_sold, printf('%.2f', gross_revenue_eur) AS gross_revenue_eur,
       printf('%.2f', refunds_eur) AS refunds_eur, printf('%.2f', net_revenue_eur) AS net_revenue_eur"""

DAILY_SUMMARY_CSV_SQL = f"WITH d AS ({DAILY_CITY_SALES_SQL}) SELECT {_TEXT_FIELDS} FROM d"

DAILY_SUMMARY_BY_DAY_SQL = (
    f"WITH d AS ({DAILY_CITY_SALES_SQL}) SELECT replace(date, '-', '') AS day_token, {_TEXT_FIELDS} "
    "FROM d WHERE date IS NOT NULL"
)
