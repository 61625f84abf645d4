"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as ``<name>.parquet`` (``orders_raw``, ``customers_raw``,
``refunds_raw``, ``shop_lines``, ``text_lines``, ``documents``), and
returns a DataFrame. The jobs only wire tables to the plan functions; all
logic lives in :mod:`tillroll.plans`.

Jobs that publish (tables, quarantine, exports) replace what their last run left
in the same place, a folder under the session's output root
(:func:`tillroll.sinks.files.output_root`), and return what they wrote, read back.
They stop before writing anything when the item lines lack a required field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality, relational
from tillroll.plans import audits, baskets, daily_job, reports, sales, shop, trends, words
from tillroll.plans import customers as customer_plans
from tillroll.sinks import delivery
from tillroll.sinks import files as sinks
from tillroll.sources import files
from tillroll.sources.files import TableFolder


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


# --- the daily sales job, stage by stage -------------------------------------------------


def paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.paid_orders(_tables(spark, tables_dir).orders_raw)


def order_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.publish_lines(sales.order_item_lines(_tables(spark, tables_dir).orders_raw))


def kept_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sales.publish_lines(sales.kept_lines(sales.order_item_lines(sales.paid_orders(t.orders_raw))))


def rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces rejects_items.csv (';' separated, header, no array column) and returns it read back."""
    t = _tables(spark, tables_dir)
    daily_job.check_item_fields(t.orders_raw)
    rejects = sales.publish_lines(sales.rejected_lines(sales.order_item_lines(sales.paid_orders(t.orders_raw))))
    folder, run_id = sinks.output_folder(spark, "exports"), sinks.new_run_id()
    delivery.deliver(spark, folder, delivery.stage_rejects(rejects, folder, run_id), delivery.REJECTS_FILE, run_id)
    return sinks.read_rejects(spark, f"{folder}/{delivery.REJECTS_FILE}")


def first_line_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(t.orders_raw)))
    return sales.publish_lines(sales.first_line_per_order(kept))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(t.orders_raw)))
    totals = sales.order_totals(sales.first_line_per_order(kept), one_line_each=True)
    return totals.select(
        "order_id", "customer_id", "channel", "created_at", "items_sold",
        totals[sales.GROSS].cast("double").alias("gross_revenue_eur"),
    )


def customers_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customers_clean(_tables(spark, tables_dir).customers_raw)


def refunds_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.refunds_clean(_tables(spark, tables_dir).refunds_raw)


def refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.refund_totals(_tables(spark, tables_dir).refunds_raw)


def _checked_tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    t = _tables(spark, tables_dir)
    daily_job.check_item_fields(t.orders_raw)
    return t


def orders_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the orders_clean table and returns it read back."""
    t = _checked_tables(spark, tables_dir)
    path = sinks.publish_table(sales.orders_clean(t.orders_raw, t.customers_raw), sinks.output_folder(spark, "tables"), "orders_clean")
    return spark.read.parquet(path)


def publish_replace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes both tables twice into one target; the second write replaces the first."""
    t = _checked_tables(spark, tables_dir)
    target = sinks.output_folder(spark, "tables")
    for _ in range(2):
        path, _ = daily_job.publish_sales_tables(t.orders_raw, t.customers_raw, t.refunds_raw, target)
    return spark.read.parquet(path)


def orders_with_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sales.orders_with_refunds(t.orders_raw, t.customers_raw, t.refunds_raw)


def daily_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the daily_city_sales table and returns it read back."""
    _checked_tables(spark, tables_dir)
    report = daily_city_sales_report(spark, tables_dir)
    return spark.read.parquet(sinks.publish_table(report, sinks.output_folder(spark, "tables"), "daily_city_sales"))


def daily_city_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report computed without publishing it."""
    t = _tables(spark, tables_dir)
    return sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw)


def daily_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces daily_summary_all.csv and returns its data lines as text fields."""
    _checked_tables(spark, tables_dir)
    folder, run_id = sinks.output_folder(spark, "exports"), sinks.new_run_id()
    staged = delivery.stage_summary(daily_city_sales_report(spark, tables_dir), folder, run_id, **daily_job.csv_layout())
    delivery.deliver(spark, folder, staged, delivery.SUMMARY_FILE, run_id)
    return sinks.read_csv_export(spark, f"{folder}/{delivery.SUMMARY_FILE}", sales.DAILY_COLUMNS)


def daily_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the daily_summary_YYYYMMDD.csv files and returns every data line with its file's day token."""
    _checked_tables(spark, tables_dir)
    folder, run_id = sinks.output_folder(spark, "exports"), sinks.new_run_id()
    staged = delivery.stage_days(daily_city_sales_report(spark, tables_dir), folder, run_id, **daily_job.csv_layout())
    delivery.deliver(spark, folder, staged, delivery.DAY_FILE, run_id)
    return sinks.read_csv_by_day(spark, delivery.day_files(spark, folder), sales.DAILY_COLUMNS)


def write_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes text_lines.value as text part files in a new folder and returns the lines read back."""
    folder = f"{sinks.output_folder(spark, 'text_lines')}/{sinks.new_run_id()}"
    sinks.write_text_lines(_tables(spark, tables_dir).text_lines, folder)
    return files.scan_text(spark, folder)


def daily_city_sales_order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw, dedup="order")


def reconcile_dedup_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    a = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw, dedup="line")
    b = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw, dedup="order")
    return quality.reconcile_tables(a, b, sales.DAILY_KEYS)


def sales_etl_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return daily_job.stage_counts(t.orders_raw, t.customers_raw, t.refunds_raw)


def required_item_fields_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of the required item fields; fails when one is missing or never filled."""
    check = audits.required_item_fields(_tables(spark, tables_dir).orders_raw)
    quality.require_ok(check, "item fields")
    return check


# --- audits of the raw inputs ------------------------------------------------------------


def orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.orphan_refunds(t.refunds_raw, t.orders_raw)


def duplicate_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_order_records(_tables(spark, tables_dir).orders_raw)


def unknown_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.unknown_customer_orders(t.orders_raw, t.customers_raw)


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_customers(_tables(spark, tables_dir).customers_raw)


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_order_arrivals(_tables(spark, tables_dir).orders_raw)


def item_coercion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.item_coercion_report(_tables(spark, tables_dir).orders_raw)


def order_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.order_date_validation(t.orders_raw, t.customers_raw)


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.status_values(_tables(spark, tables_dir).orders_raw)


# --- revenue reports ---------------------------------------------------------------------


def channel_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.channel_daily_revenue(t.orders_raw, t.customers_raw, t.refunds_raw)


def city_channel_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.city_channel_month_summary(t.orders_raw, t.customers_raw, t.refunds_raw)


def customer_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.customer_month_revenue(t.orders_raw, t.customers_raw, t.refunds_raw)


def refund_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.refund_rate_by_channel(t.orders_raw, t.customers_raw, t.refunds_raw)


def top_skus_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skus_by_units(_tables(spark, tables_dir).orders_raw)


def approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.approx_daily_unique_customers(t.orders_raw, t.customers_raw)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.approx_order_value_quantiles(t.orders_raw, t.customers_raw)


# Days of the two stored customer exports, and the last order file of the earlier day.
EARLIER_DAY, LATER_DAY = "2025-03-30", "2025-03-31"
EARLIER_LAST_FILE = f"orders_{EARLIER_DAY}.json"


def daily_city_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the daily report since the run of the day before."""
    t = _tables(spark, tables_dir)
    orders_then = t.orders_raw.where(F.col("source_file") <= EARLIER_LAST_FILE)
    earlier = sales.daily_city_sales(orders_then, t.customers_earlier_raw, t.refunds_raw)
    return audits.report_changes(earlier, daily_city_sales_report(spark, tables_dir))


def report_revenue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.revenue_coverage(t.orders_raw, t.customers_raw)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies both customer exports in turn to a new stored history and returns it."""
    t = _tables(spark, tables_dir)
    target = f"{sinks.output_folder(spark, 'histories')}/{sinks.new_run_id()}"
    customer_plans.apply_export(spark, target, t.customers_earlier_raw, EARLIER_DAY)
    return spark.read.parquet(customer_plans.apply_export(spark, target, t.customers_raw, LATER_DAY))


def city_name_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_plans.city_name_dictionary(_tables(spark, tables_dir).customers_raw)


def weekly_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_plans.weekly_retention(_tables(spark, tables_dir).orders_raw)


def also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.also_bought(_tables(spark, tables_dir).orders_raw)


def over_refunded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return baskets.over_refunded_orders(t.orders_raw, t.refunds_raw)


def reversed_paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.reversed_paid_orders(_tables(spark, tables_dir).orders_raw)


def city_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.city_sales_trend(t.orders_raw, t.customers_raw, t.refunds_raw)


def product_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_sales_gaps(_tables(spark, tables_dir).orders_raw)


def refund_delay_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.refund_delay_by_week(t.orders_raw, t.refunds_raw)


def unreadable_price_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.unreadable_price_repairs(_tables(spark, tables_dir).orders_raw)


# --- set operations and joins --------------------------------------------------------------


def join_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(t.orders_raw)))
    a = sales.order_totals(sales.first_line_per_order(kept), one_line_each=True).select(
        "order_id", F.col(sales.GROSS).cast("double").alias("gross_revenue_eur")
    )
    b = sales.refund_totals(t.refunds_raw).select("order_id", "refunds_eur")
    return relational.join_variants(a, b, "order_id", ["gross_revenue_eur"], ["refunds_eur"])


def union_by_name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    lines = sales.order_item_lines(sales.paid_orders(t.orders_raw))
    kept = sales.publish_lines(sales.kept_lines(lines))
    rejected = sales.publish_lines(sales.rejected_lines(lines)).withColumn("reject_reason", F.lit("negative_price"))
    # The quarantine arrives with its columns in another order; matching is by name.
    rejected = rejected.select(*reversed(rejected.columns))
    return relational.union_by_name(kept, rejected)


def union_all_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return relational.union_all(
        t.orders_raw.select("order_id", F.lit("orders").alias("source")),
        t.refunds_raw.select("order_id", F.lit("refunds").alias("source")),
    )


def intersect_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    customers = t.customers_raw.select("customer_id").where(F.col("customer_id").isNotNull())
    ordering = t.orders_raw.select("customer_id").where(F.col("customer_id").isNotNull())
    return relational.intersect_rows(ordering, customers)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    names = ["customers_raw", "orders_raw", "refunds_raw", "shop_lines", "text_lines"]
    counts = [t.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    return relational.union_all(*counts)


# --- typed sales lines -------------------------------------------------------------------


def city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.city_revenue(_tables(spark, tables_dir).shop_lines)


def shop_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.shop_line_amounts(_tables(spark, tables_dir).shop_lines)


def product_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.product_quantity_totals(_tables(spark, tables_dir).shop_lines)


def product_quantity_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.product_quantity_lists(_tables(spark, tables_dir).shop_lines)


def group_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.group_by_parity(_tables(spark, tables_dir).shop_lines)


def distinct_shop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.distinct_shop_lines(_tables(spark, tables_dir).shop_lines)


def total_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.total_quantity(_tables(spark, tables_dir).shop_lines)


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.top_products_by_revenue(_tables(spark, tables_dir).shop_lines)


def large_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.large_quantity_lines(_tables(spark, tables_dir).shop_lines)


def scan_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.scan_parquet_table(spark, _tables(spark, tables_dir).path("shop_lines"))


# --- text --------------------------------------------------------------------------------


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_normalized(_tables(spark, tables_dir).text_lines)


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_unicode(_tables(spark, tables_dir).text_lines)


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_raw(_tables(spark, tables_dir).text_lines)


def top_words_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(words.word_count_normalized(_tables(spark, tables_dir).text_lines))


def top_words_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(words.word_count_raw(_tables(spark, tables_dir).text_lines))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_normalized(_tables(spark, tables_dir).documents, column="text")


def split_on_space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.split_on_space_tokens(_tables(spark, tables_dir).text_lines)


def first_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.first_lines(_tables(spark, tables_dir).text_lines)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.approx_top_words(_tables(spark, tables_dir).text_lines)


def inline_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.channel_kinds(_tables(spark, tables_dir).orders_raw)


def rejected_items_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rejected_items_by_sku(_tables(spark, tables_dir).orders_raw)


def refunds_without_paid_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.refunds_without_paid_order(t.refunds_raw, t.orders_raw)
