"""Every query against the SQL that states its expected result, over the stored test tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tillroll import jobs
from tillroll.plans import audits_sql, baskets_sql, customers_sql, daily_job_sql, reports_sql, sales_sql, shop_sql, trends_sql, words_sql

from stored_tables import as_rows, duck, tables_dir

CASES = {
    "paid_orders": sales_sql.PAID_ORDERS_SQL,
    "order_item_lines": sales_sql.ORDER_ITEM_LINES_SQL,
    "kept_item_lines": sales_sql.KEPT_ITEM_LINES_SQL,
    "rejected_items": sales_sql.REJECTED_ITEMS_SQL,
    "first_line_per_order": sales_sql.FIRST_LINE_PER_ORDER_SQL,
    "order_totals": sales_sql.ORDER_TOTALS_SQL,
    "customers_clean": sales_sql.CUSTOMERS_CLEAN_SQL,
    "refunds_clean": sales_sql.REFUNDS_CLEAN_SQL,
    "refund_totals": sales_sql.REFUND_TOTALS_SQL,
    "orders_clean": sales_sql.ORDERS_CLEAN_SQL,
    "orders_with_refunds": sales_sql.ORDERS_WITH_REFUNDS_SQL,
    "daily_city_sales": sales_sql.DAILY_CITY_SALES_SQL,
    "daily_city_sales_order_dedup": sales_sql.DAILY_CITY_SALES_ORDER_DEDUP_SQL,
    "orphan_refunds": audits_sql.ORPHAN_REFUNDS_SQL,
    "duplicate_order_records": audits_sql.DUPLICATE_ORDER_RECORDS_SQL,
    "unknown_customer_orders": audits_sql.UNKNOWN_CUSTOMER_ORDERS_SQL,
    "duplicate_customers": audits_sql.DUPLICATE_CUSTOMERS_SQL,
    "late_order_arrivals": audits_sql.LATE_ORDER_ARRIVALS_SQL,
    "item_coercion_report": audits_sql.ITEM_COERCION_REPORT_SQL,
    "order_date_validation": audits_sql.ORDER_DATE_VALIDATION_SQL,
    "normalize_status": audits_sql.NORMALIZE_STATUS_SQL,
    "required_item_fields_check": audits_sql.REQUIRED_ITEM_FIELDS_CHECK_SQL,
    "intersect_customer_ids": audits_sql.INTERSECT_CUSTOMER_IDS_SQL,
    "union_all_order_ids": audits_sql.UNION_ALL_ORDER_IDS_SQL,
    "table_row_counts": audits_sql.TABLE_ROW_COUNTS_SQL,
    "join_variants": audits_sql.JOIN_VARIANTS_SQL,
    "union_by_name_lines": audits_sql.UNION_BY_NAME_LINES_SQL,
    "sales_etl_stage_counts": audits_sql.SALES_ETL_STAGE_COUNTS_SQL,
    "channel_daily_revenue": reports_sql.CHANNEL_DAILY_REVENUE_SQL,
    "city_channel_month_summary": reports_sql.CITY_CHANNEL_MONTH_SUMMARY_SQL,
    "customer_month_revenue": reports_sql.CUSTOMER_MONTH_REVENUE_SQL,
    "refund_rate_by_channel": reports_sql.REFUND_RATE_BY_CHANNEL_SQL,
    "top_skus_by_units": reports_sql.TOP_SKUS_BY_UNITS_SQL,
    "city_revenue": shop_sql.CITY_REVENUE_SQL,
    "shop_line_amounts": shop_sql.SHOP_LINE_AMOUNTS_SQL,
    "product_quantity_totals": shop_sql.PRODUCT_QUANTITY_TOTALS_SQL,
    "product_quantity_lists": shop_sql.PRODUCT_QUANTITY_LISTS_SQL,
    "group_by_parity": shop_sql.GROUP_BY_PARITY_SQL,
    "distinct_shop_lines": shop_sql.DISTINCT_SHOP_LINES_SQL,
    "total_quantity": shop_sql.TOTAL_QUANTITY_SQL,
    "top_products_by_revenue": shop_sql.TOP_PRODUCTS_BY_REVENUE_SQL,
    "large_quantity_lines": shop_sql.LARGE_QUANTITY_LINES_SQL,
    "scan_parquet_table": shop_sql.SCAN_PARQUET_TABLE_SQL,
    "word_count_normalized": words_sql.WORD_COUNT_NORMALIZED_SQL,
    "word_count_unicode": words_sql.WORD_COUNT_UNICODE_SQL,
    "word_count_raw": words_sql.WORD_COUNT_RAW_SQL,
    "top_words_normalized": words_sql.TOP_WORDS_NORMALIZED_SQL,
    "top_words_raw": words_sql.TOP_WORDS_RAW_SQL,
    "word_count_documents": words_sql.WORD_COUNT_DOCUMENTS_SQL,
    "split_on_space_tokens": words_sql.SPLIT_ON_SPACE_TOKENS_SQL,
    "first_text_lines": words_sql.FIRST_TEXT_LINES_SQL,
    "write_text_lines": words_sql.WRITE_TEXT_LINES_SQL,
    "publish_replace_tables": daily_job_sql.PUBLISH_REPLACE_TABLES_SQL,
    "daily_summary_csv": daily_job_sql.DAILY_SUMMARY_CSV_SQL,
    "daily_summary_by_day": daily_job_sql.DAILY_SUMMARY_BY_DAY_SQL,
    "inline_table": audits_sql.INLINE_TABLE_SQL,
    "rejected_items_by_sku": audits_sql.REJECTED_ITEMS_BY_SKU_SQL,
    "refunds_without_paid_order": audits_sql.REFUNDS_WITHOUT_PAID_ORDER_SQL,
    "customer_history": customers_sql.CUSTOMER_HISTORY_SQL,
    "city_name_dictionary": customers_sql.CITY_NAME_DICTIONARY_SQL,
    "weekly_customer_retention": customers_sql.WEEKLY_CUSTOMER_RETENTION_SQL,
    "also_bought_products": baskets_sql.ALSO_BOUGHT_PRODUCTS_SQL,
    "over_refunded_orders": baskets_sql.OVER_REFUNDED_ORDERS_SQL,
    "reversed_paid_orders": baskets_sql.REVERSED_PAID_ORDERS_SQL,
    "report_revenue_coverage": baskets_sql.REPORT_REVENUE_COVERAGE_SQL,
    "daily_city_sales_changes": baskets_sql.DAILY_CITY_SALES_CHANGES_SQL,
    "city_sales_trend": trends_sql.CITY_SALES_TREND_SQL,
    "product_sales_gaps": trends_sql.PRODUCT_SALES_GAPS_SQL,
    "refund_delay_by_week": trends_sql.REFUND_DELAY_BY_WEEK_SQL,
    "unreadable_price_repairs": trends_sql.UNREADABLE_PRICE_REPAIRS_SQL,
}

# On the odd tables some active customers' surviving records carry an
# unparsable created_at, and the daily job's rule is to fail on them.
FAILS_ON_ODD = {
    "orders_clean",
    "orders_with_refunds",
    "daily_city_sales",
    "daily_city_sales_order_dedup",
    "channel_daily_revenue",
    "city_channel_month_summary",
    "customer_month_revenue",
    "refund_rate_by_channel",
    "publish_replace_tables",
    "daily_summary_csv",
    "daily_summary_by_day",
    "daily_city_sales_changes",
    "city_sales_trend",
}


@pytest.fixture(scope="module")
def oracles():
    return {scale: duck(scale) for scale in ("sf0.01", "odd")}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_sf001(spark, oracles, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.01"))
    assert as_rows(df.collect()) == as_rows(oracles["sf0.01"].execute(CASES[name]).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_odd(spark, oracles, name):
    if name in FAILS_ON_ODD:
        with pytest.raises(PySparkException, match="unparsable created_at"):
            getattr(jobs, name)(spark, tables_dir("odd")).collect()
        return
    df = getattr(jobs, name)(spark, tables_dir("odd"))
    assert as_rows(df.collect()) == as_rows(oracles["odd"].execute(CASES[name]).fetchall())


def test_column_names_follow_the_expected_sql(spark, oracles):
    for name in ("daily_city_sales", "orders_clean", "kept_item_lines", "join_variants", "top_skus_by_units"):
        df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
        cur = oracles["sf0.01"].execute(f"SELECT * FROM ({CASES[name]}) LIMIT 0")
        assert df.columns == [d[0] for d in cur.description], name
