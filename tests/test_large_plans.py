"""The plans a large cluster runs: no broadcast joins, so every join shuffles."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.plans import audits_sql, reports_sql, sales_sql

from stored_tables import as_rows, duck, tables_dir

CASES = {
    "daily_city_sales_report": sales_sql.DAILY_CITY_SALES_SQL,
    "daily_city_sales_order_dedup": sales_sql.DAILY_CITY_SALES_ORDER_DEDUP_SQL,
    "orders_with_refunds": sales_sql.ORDERS_WITH_REFUNDS_SQL,
    "unknown_customer_orders": audits_sql.UNKNOWN_CUSTOMER_ORDERS_SQL,
    "orphan_refunds": audits_sql.ORPHAN_REFUNDS_SQL,
    "order_date_validation": audits_sql.ORDER_DATE_VALIDATION_SQL,
    "customer_month_revenue": reports_sql.CUSTOMER_MONTH_REVENUE_SQL,
}


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_sort_merge_plans_give_the_same_rows(no_broadcast, name):
    df = getattr(jobs, name)(no_broadcast, tables_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert as_rows(df.collect()) == as_rows(duck("sf0.01").execute(CASES[name]).fetchall())
