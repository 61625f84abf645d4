"""The daily job's rules on small tables built here, with one case per rule."""

from __future__ import annotations

import pytest
import small_month
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.plans import daily_job, sales
from tillroll.sources.files import ORDERS_SCHEMA

CUSTOMERS = "customer_id string, city string, is_active string"
REFUNDS = "order_id string, amount string, created_at string"


def orders_df(spark, records):
    """Records as (order_id, customer_id, channel, created_at, status, items, file, pos)."""
    return spark.createDataFrame(records, ORDERS_SCHEMA)


def item(sku, qty, price):
    return (sku, qty, price)


@pytest.fixture()
def two_days(spark):
    """Orders, customers and refunds of the made-up month."""
    records = [(*order, name, place) for name, orders in small_month.ORDERS.items() for place, order in enumerate(orders)]
    customers = spark.createDataFrame(small_month.CUSTOMERS, CUSTOMERS)
    return orders_df(spark, records), customers, spark.createDataFrame(small_month.REFUNDS, REFUNDS)


def test_rows_left_after_each_stage(two_days):
    orders, _, _ = two_days
    lines = sales.order_item_lines(sales.paid_orders(orders))
    kept, rejected = sales.kept_lines(lines), sales.rejected_lines(lines)
    assert (lines.count(), kept.count()) == (7, 6)
    assert [r.item_sku for r in rejected.collect()] == ["VOID"]
    assert sorted(r.order_id for r in sales.first_line_per_order(kept).collect()) == ["B-201", "B-202", "B-203", "B-204"]


def test_clean_orders_and_report(two_days):
    orders, customers, refunds = two_days
    assert sorted(tuple(r) for r in sales.orders_clean(orders, customers).collect()) == small_month.CLEAN
    report = sales.sort_report(sales.daily_city_sales(orders, customers, refunds))
    assert report.columns == sales.DAILY_COLUMNS
    assert [tuple(r) for r in report.collect()] == small_month.DAILY
    assert {t for name, t in report.dtypes if name in ("orders_count", "items_sold")} == {"bigint"}


def test_orders_with_one_line_are_totalled_without_grouping(two_days):
    orders, customers, _ = two_days
    first = sales.first_line_per_order(sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders))))
    grouped, single = sales.order_totals(first), sales.order_totals(first, one_line_each=True)
    assert single.dtypes == grouped.dtypes
    assert sorted(single.collect()) == sorted(grouped.collect())
    plan = sales.orders_clean(orders, customers)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_order_dedup_keeps_all_lines_of_the_first_record(two_days):
    brest = sales.daily_city_sales(*two_days, dedup="order").where("city = 'Brest'").first()
    assert (brest.items_sold, brest.gross_revenue_eur, brest.net_revenue_eur) == (3, 67.5, 62.5)


def test_tiny_negative_and_very_large_prices(spark):
    items = [item("tiny", "1", "-0.000000000001"), item("large", "2", "90000000000000000")]
    orders = orders_df(spark, [("O", "C", "web", "2025-03-01", "paid", items, "f", 0)])
    lines = sales.order_item_lines(orders)
    assert [r.item_sku for r in sales.rejected_lines(lines).collect()] == ["tiny"]
    customers = spark.createDataFrame([("C", "X", "1")], CUSTOMERS)
    clean = sales.orders_clean(orders, customers)
    assert clean.first().gross_revenue_eur == 1.8e17
    refunds = spark.createDataFrame([], REFUNDS)
    direct = sales.daily_city_sales(orders, customers, refunds).first()
    assert direct == daily_job._daily_from_clean(clean, refunds).first()
    too_large = orders_df(spark, [("O", "C", "web", "2025-03-01", "paid", [item("x", "1", "1e30")], "f", 0)])
    with pytest.raises(PySparkException):
        sales.kept_lines(sales.order_item_lines(too_large)).collect()


def test_stage_counts_of_empty_input_are_zero(spark):
    counts = daily_job.stage_counts(orders_df(spark, []), spark.createDataFrame([], CUSTOMERS)).collect()
    assert {(r.rows_in, r.rows_out) for r in counts} == {(0, 0)}


def test_several_lines_keep_one_or_all(spark):
    customers = spark.createDataFrame([("C", "X", "y")], CUSTOMERS)
    refunds = spark.createDataFrame([], REFUNDS)
    orders = orders_df(
        spark, [("O", "C", "web", "2025-03-01", "paid", [item("a", "2", "10"), item("b", "1", "5")], "f1", 0)]
    )
    line = sales.daily_city_sales(orders, customers, refunds).first()
    order = sales.daily_city_sales(orders, customers, refunds, dedup="order").first()
    assert (line.gross_revenue_eur, order.gross_revenue_eur) == (20.0, 25.0)


def test_ties_broken_by_file_then_position_and_null_time_last(spark):
    customers = spark.createDataFrame([("C", "X", "1")], CUSTOMERS)
    orders = orders_df(
        spark,
        [
            ("O", "C", "web", None, "paid", [item("null-time", "1", "1")], "f0", 0),
            ("O", "C", "web", "2025-03-01 10:00:00", "paid", [item("later-file", "1", "2")], "f2", 0),
            ("O", "C", "web", "2025-03-01 10:00:00", "paid", [item("first", "1", "3")], "f1", 5),
            ("O", "C", "web", "2025-03-01 10:00:00", "paid", [item("second", "1", "4")], "f1", 7),
        ],
    )
    lines = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    assert [r.item_sku for r in sales.first_line_per_order(lines).collect()] == ["first"]
    assert sales.orders_clean(orders, customers).first().gross_revenue_eur == 3.0


def test_null_keys_form_groups(spark):
    customers = spark.createDataFrame([("C", None, "t")], CUSTOMERS)
    orders = orders_df(
        spark,
        [
            (None, "C", None, "2025-03-01", "paid", [item("a", "1", "1")], "f", 0),
            (None, "C", None, "2025-03-02", "paid", [item("b", "1", "2")], "f", 1),
        ],
    )
    rows = sales.daily_city_sales(orders, customers, spark.createDataFrame([], REFUNDS)).collect()
    assert [(r.date, r.city, r.channel, r.orders_count, r.gross_revenue_eur) for r in rows] == [
        ("2025-03-01", None, None, 0, 1.0)
    ]


def test_empty_or_null_items_give_no_order(spark):
    customers = spark.createDataFrame([("C", "X", "1")], CUSTOMERS)
    orders = orders_df(
        spark,
        [("A", "C", "web", "2025-03-01", "paid", [], "f", 0), ("B", "C", "web", "2025-03-01", "paid", None, "f", 1)],
    )
    assert sales.orders_clean(orders, customers).count() == 0


def test_flags_statuses_and_unknown_customers(spark):
    customers = spark.createDataFrame(
        [("A", "X", " Yes "), ("B", "X", "T"), ("C", "X", "2"), ("D", "X", ""), ("E", "X", None)], CUSTOMERS
    )
    recs = [
        (cid, cid, "web", "2025-03-01", status, [item("s", "1", "1")], "f", i)
        for i, (cid, status) in enumerate(
            [("A", "PAID"), ("B", "paid"), ("C", "paid"), ("D", "paid"), ("E", "paid"), ("Z", "paid")]
        )
    ]
    recs.append(("A2", "A", "web", "2025-03-01", " paid", [item("s", "1", "1")], "f", 10))
    recs.append(("A3", "A", "web", "2025-03-01", None, [item("s", "1", "1")], "f", 11))
    got = sorted(r.order_id for r in sales.orders_clean(orders_df(spark, recs), customers).collect())
    assert got == ["A", "B"]


def test_bad_date_fails_only_for_surviving_rows(spark):
    customers = spark.createDataFrame([("ON", "X", "1"), ("OFF", "Y", "0")], CUSTOMERS)
    inactive = orders_df(spark, [("O", "OFF", "web", "2025-02-30", "paid", [item("s", "1", "1")], "f", 0)])
    assert sales.orders_clean(inactive, customers).count() == 0
    # A filter on the date must not evaluate the check on rows the join drops.
    report = sales.daily_city_sales(inactive, customers, spark.createDataFrame([], REFUNDS))
    assert report.where(F.col("date").isNotNull()).count() == 0
    active = orders_df(spark, [("O", "ON", "web", "2025-02-30", "paid", [item("s", "1", "1")], "f", 0)])
    with pytest.raises(PySparkException, match="unparsable created_at"):
        sales.orders_clean(active, customers).collect()
    unpadded = orders_df(spark, [("O", "ON", "web", "2025-3-1", "paid", [item("s", "1", "1")], "f", 0)])
    assert sales.orders_clean(unpadded, customers).first().order_date == "2025-03-01"


def test_refund_rules(spark):
    customers = spark.createDataFrame([("C", "X", "1")], CUSTOMERS)
    orders = orders_df(spark, [("O", "C", "web", "2025-03-01", "paid", [item("s", "1", "10")], "f", 0)])
    refunds = spark.createDataFrame(
        [("O", "-0.1", None), ("O", "-0.2", None), ("O", "1.00", None), ("ORPHAN", "-5", None), (None, "-1", None)],
        REFUNDS,
    )
    row = sales.daily_city_sales(orders, customers, refunds).first()
    assert (row.refunds_eur, row.net_revenue_eur) == (0.7, 10.7)
    header_only = spark.createDataFrame([], REFUNDS)
    assert sales.daily_city_sales(orders, customers, header_only).first().refunds_eur == 0.0


def test_duplicate_active_customer_doubles_sums_not_counts(spark):
    customers = spark.createDataFrame([("C", "X", "1"), ("C", "X", "yes")], CUSTOMERS)
    orders = orders_df(spark, [("O", "C", "web", "2025-03-01", "paid", [item("s", "2", "5")], "f", 0)])
    row = sales.daily_city_sales(orders, customers, spark.createDataFrame([], REFUNDS)).first()
    assert (row.orders_count, row.items_sold, row.gross_revenue_eur) == (1, 4, 20.0)


def test_prices_nan_and_inf_count_as_zero(spark):
    orders = orders_df(
        spark, [("O", "C", "web", "2025-03-01", "paid", [item("a", "1", "NaN"), item("b", "1", "inf")], "f", 0)]
    )
    kept = sales.kept_lines(sales.order_item_lines(orders)).collect()
    assert [float(r.item_price) for r in kept] == [0.0, 0.0]


def test_kept_and_rejected_partition_the_paid_lines(spark):
    orders = orders_df(
        spark,
        [("O", "C", "web", "x", "paid", [item("a", "1", "-1"), item("b", None, None), item("c", "-2", "3")], "f", 0)],
    )
    lines = sales.order_item_lines(sales.paid_orders(orders))
    assert sales.kept_lines(lines).count() + sales.rejected_lines(lines).count() == lines.count() == 3
