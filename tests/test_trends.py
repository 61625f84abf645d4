"""Trend reports on small made-up orders, with results worked out by hand."""

from __future__ import annotations

from itertools import count

from tillroll.plans import trends
from tillroll.sources.files import ORDERS_SCHEMA

PLACES = count()
REFUNDS = "order_id string, amount string, created_at string"
CUSTOMERS = "customer_id string, city string, is_active string"


def order(number, created, *items, customer="K"):
    return (number, customer, "store", created, "paid", list(items), "orders_2025-05-05.json", next(PLACES))


def table(spark, orders):
    return spark.createDataFrame(orders, ORDERS_SCHEMA)


def test_every_city_has_every_day_and_its_spellings_count_together(spark):
    people = [("K", "Sète", "1"), ("L", " SÈTE", "1"), ("M", " ", "1"), ("N", None, "1"), ("O", "Sète", "0")]
    orders = [
        order("O1", "2025-05-01", ("a", "1", "7"), customer="K"),
        order("O2", "2025-05-01", ("a", "2", "7"), customer="L"),
        order("O3", "2025-05-15", ("a", "1", "14"), customer="K"),
        order("O4", "2025-05-03", ("a", "1", "5"), customer="M"),
        order("O5", "2025-05-03", ("a", "1", "6"), customer="N"),
    ]
    refunds = spark.createDataFrame([("O1", "-7", None)], REFUNDS)
    customers = spark.createDataFrame(people, CUSTOMERS)
    found = {(r.city, r.date): tuple(r)[2:] for r in trends.city_sales_trend(table(spark, orders), customers, refunds).collect()}
    assert len(found) == 30 and {city for city, _ in found} == {"Sète", None}
    assert found["Sète", "2025-05-01"] == (14.0, None, None)
    assert found["Sète", "2025-05-07"] == (0.0, 2.0, None)
    assert found["Sète", "2025-05-14"] == (0.0, 0.0, 2.0)
    assert found["Sète", "2025-05-15"] == (14.0, 2.0, 0.0)
    assert found[None, "2025-05-03"][0] == 11.0
    assert trends.city_sales_trend(table(spark, []), customers, refunds).count() == 0


def test_longest_gap_of_each_product(spark):
    orders = [
        order("O1", "2025-05-01", ("a", "1", "1"), ("b", "2", "1"), ("c", "0", "1"), (None, "1", "1")),
        order("O2", "2025-05-04", ("a", "3", "1")),
        order("O3", "2025-05-07", ("a", "1", "1"), ("A", "1", "1")),
        order("O4", "someday", ("b", "1", "1")),
    ]
    assert sorted(map(tuple, trends.product_sales_gaps(table(spark, orders)).collect())) == [
        ("a", "2025-05-05", "2025-05-06", 2, 3, 5),
        ("b", "2025-05-02", "2025-05-07", 6, 1, 2),
    ]


def test_refunds_by_weeks_since_the_order(spark):
    orders = [
        order("O1", "2025-05-05", ("a", "1", "30"), ("b", "1", "10")),
        order("O1", "2025-05-06", ("a", "1", "99")),
        order("O2", "2025-05-11", ("a", "1", "60")),
        order("O3", "2025-05-12", ("a", "1", "0")),
        order("O4", "never", ("a", "1", "5")),
    ]
    given = [("O1", "-10", "2025-05-11"), ("O1", "-5", "2025-05-12"), ("O1", "-5", "2025-05-12"), ("O2", "-20", "2025-05-18"), ("O2", "x", None)]
    given += [("O3", "-1", "2025-05-10"), ("O4", "-1", "2025-05-10"), (None, "-1", "2025-05-10"), ("O9", "-1", "2025-05-10")]
    found = trends.refund_delay_by_week(table(spark, orders), spark.createDataFrame(given, REFUNDS)).collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("2025-05-05", 0, 1, -10.0, 100.0, 0.1),
        ("2025-05-05", 1, 3, -30.0, 100.0, 0.3),
        ("2025-05-05", None, 1, 0.0, 100.0, 0.0),
        ("2025-05-12", -1, 1, -1.0, 0.0, None),
    ]


def test_prices_that_cannot_be_read(spark):
    lines = [("a", "2", "5"), ("a", "1", "5.00"), ("a", "1", "4"), ("b", "1", "3"), ("b", "1", "2")]
    odd = [("a", "2", " 12,50"), ("a", "3", "error"), ("a", "1", "-1,5"), ("b", "1", None), ("c", "1", "1,2,3"), (None, "2", "NaN"), (None, "2", "0,5"), ("a", "1", "0")]
    found = trends.unreadable_price_repairs(table(spark, [order("O1", "2025-05-05", *lines, *odd), order(None, "2025-05-05", *odd)])).collect()
    assert sorted((r.item_pos - len(lines), r.repaired_price, r.basis, r.missing_eur) for r in found) == [
        (0, 12.5, "comma", 25.0),
        (1, 5.0, "usual", 15.0),
        (3, 2.0, "usual", 2.0),
        (4, None, None, None),
        (5, None, None, None),
        (6, 0.5, "comma", 1.0),
    ]
