"""Expected results stated as SQL (DuckDB dialect) for the customer reports, used by the tests."""

from __future__ import annotations

from tillroll.plans.sales_sql import created_date_sql, flag_sql, sales_ctes, strip_sql


def _versions(table: str) -> str:
    return f"SELECT DISTINCT customer_id, city, {flag_sql('is_active')} AS is_active FROM {table}"


CUSTOMER_HISTORY_SQL = f"""
WITH earlier AS ({_versions('customers_earlier_raw')}), later AS ({_versions('customers_raw')})
SELECT *, '2025-03-30' AS valid_from, NULL AS valid_to FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, '2025-03-30', '2025-03-31' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, '2025-03-31', NULL FROM (FROM later EXCEPT FROM earlier)
"""

CITY_NAME_DICTIONARY_SQL = f"""
WITH spellings AS (
    SELECT city, count(*) AS customer_rows, lower({strip_sql('nfc_normalize(city)')}) AS name
    FROM customers_raw WHERE city IS NOT NULL GROUP BY city
)
SELECT city, first_value(city) OVER (PARTITION BY name ORDER BY customer_rows DESC, city) AS preferred_city, customer_rows
FROM spellings WHERE name <> ''
"""

WEEKLY_CUSTOMER_RETENTION_SQL = sales_ctes("line") + f"""
, weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', CAST({created_date_sql('created_at')} AS DATE)) AS week
    FROM first_line WHERE customer_id IS NOT NULL AND {created_date_sql('created_at')} IS NOT NULL
),
cohorts AS (SELECT customer_id, min(week) AS cohort FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, CAST(date_diff('day', cohort, week) / 7 AS INTEGER) AS weeks_later,
       count(*) AS customers, count(*) / size AS retention
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, week, size
"""
