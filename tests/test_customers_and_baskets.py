"""Customer history, coverage, baskets and retention on small made-up inputs with odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count, permutations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import audits, baskets, customers
from tillroll.sinks import files as sinks
from tillroll.sources.files import ORDERS_SCHEMA

CUSTOMERS = "customer_id string, city string, is_active string"


PLACES = count()


def order(number, items, customer="K", created="2025-03-03", status="paid"):
    """One made-up record of a single daily file, after all records made before it."""
    lines = None if items is None else [(sku, "1", price) for sku, price in items]
    return (number, customer, "store", created, status, lines, "orders_2025-03-03.json", next(PLACES))


def test_history_follows_exports_and_can_be_applied_again(spark, scratch):
    first = [("A", "Lyon", "1"), ("A", "Lyon", "yes"), ("B", None, "0"), ("C", "Metz", "1"), ("C", "Metz ", "1")]
    second = [("A", "Lyon", "true"), ("B", "", "0"), ("C", "Metz", "0"), ("D", None, None)]
    apply = lambda rows, day: customers.apply_export(spark, scratch, spark.createDataFrame(rows, CUSTOMERS), day)
    rows = lambda path: sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    apply(first, "2025-05-01")
    once = rows(apply(second, "2025-05-02"))
    assert once == sorted(
        [
            ("A", "Lyon", True, "2025-05-01", None),
            ("B", None, False, "2025-05-01", "2025-05-02"),
            ("B", "", False, "2025-05-02", None),
            ("C", "Metz", True, "2025-05-01", "2025-05-02"),
            ("C", "Metz ", True, "2025-05-01", "2025-05-02"),
            ("C", "Metz", False, "2025-05-02", None),
            ("D", None, False, "2025-05-02", None),
        ],
        key=repr,
    )
    assert rows(apply(second, "2025-05-02")) == once
    # A corrected export of the same day replaces what the first one did.
    apply(first, "2025-05-02")
    assert rows(apply(second, "2025-05-02")) == once
    third = rows(apply(first, "2025-05-03"))
    assert ("B", None, False, "2025-05-01", "2025-05-02") in third and ("B", None, False, "2025-05-03", None) in third
    with pytest.raises(ValueError, match="too late"):
        apply(first, "2025-05-01")
    held = customers.customers_as_of(sinks.read_table(spark, scratch, customers.HISTORY_TABLE), "2025-05-02").collect()
    assert len(held) == 4 and {row.city for row in held if row.customer_id == "B"} == {""}


def test_spellings_of_a_city_share_one_name(spark):
    names = ["Sète", "Sète", " sète\t", "SÈTE", "Sete", "Sète", " ", "", None, " ", "Ormé", "Orme"]
    found = customers.city_name_dictionary(spark.createDataFrame([("A", name, "1") for name in names], CUSTOMERS)).collect()
    preferred = {row.city: row.preferred_city for row in found}
    assert {preferred[name] for name in ("Sète", "Sète", " sète\t", "SÈTE")} == {"Sète"}
    assert [preferred[name] for name in ("Sete", "Ormé", "Orme")] == ["Sete", "Ormé", "Orme"]
    assert sum(row.customer_rows for row in found) == 8


def test_best_partners_of_each_product_with_a_huge_basket(spark):
    sets = [[f"P{k:04}" for k in range(700)], ["P0001", "P0002", "P0002"], ["P0001", "P0002", "x"], ["X", "x"], ["alone"], [None, "P0003", "x"]]
    orders = [order(f"O{k}", [(sku, "1") for sku in skus]) for k, skus in enumerate(sets)]
    orders += [order("O3", [("X", "1"), ("late copy", "1")], created="2025-03-09"), order(None, [("X", "1"), ("x", "1")]), order("O9", [("X", "1"), ("x", "-1")])]
    together, holding = defaultdict(Counter), Counter()
    for skus in [*sets, ["X"]]:
        basket = set(skus) - {None}
        holding.update(basket)
        for one, two in permutations(basket, 2):
            together[one][two] += 1
    expected = []
    for sku, others in together.items():
        for rank, (other, n) in enumerate(sorted(others.items(), key=lambda pair: (-pair[1], pair[0]))[:5], 1):
            expected.append((sku, rank, other, n, n / holding[sku]))
    found = baskets.also_bought(spark.createDataFrame(orders, ORDERS_SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_every_line_has_one_outcome(spark):
    lines = [("a", "2"), ("b", "-3"), ("c", "4")]
    orders = [
        order("O1", lines, "K"),
        order("O1", lines, "K", created="2025-03-04"),
        order("O2", lines[1:], "OFF"),
        order("O3", lines[:1], "NEW"),
        order("O4", lines[:1], None, created="never"),
        order("O5", lines, "K", status="pending"),
        *[order(None, lines[:1], "K", created="2025-03-05") for _ in range(3)],
        order("O6", None, "K"),
    ]
    people = [("K", "Lyon", "1"), ("K", "Lyon", "0"), ("OFF", None, "0"), ("K", "Metz", "1")]
    coverage = audits.revenue_coverage(spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(people, CUSTOMERS))
    assert sorted(map(tuple, coverage.collect()), key=repr) == sorted(
        [
            ("2025-03-03", "reported", 1, 1, 2.0),
            ("2025-03-03", "negative_price", 2, 2, -6.0),
            ("2025-03-03", "further_line", 1, 1, 4.0),
            ("2025-03-04", "negative_price", 1, 1, -3.0),
            ("2025-03-04", "repeated_record", 2, 1, 6.0),
            ("2025-03-03", "inactive_customer", 1, 1, 4.0),
            ("2025-03-03", "unknown_customer", 1, 1, 2.0),
            (None, "unknown_customer", 1, 1, 2.0),
            ("2025-03-05", "reported", 1, 0, 2.0),
            ("2025-03-05", "repeated_record", 2, 0, 4.0),
        ],
        key=repr,
    )


def test_returning_customers_with_a_busy_guest(spark):
    days = ["2025-03-02", "2025-03-03", "2025-03-09", "2025-03-10", "2025-03-30"]
    visits = [("GUEST", days[k % 5]) for k in range(200)] + [("A", days[1]), ("A", days[4]), ("B", days[2]), ("B", days[1]), (None, days[0]), ("C", "soon")]
    orders = [order(f"O{k}", [("a", "1")], who, created=day) for k, (who, day) in enumerate(visits)]
    found = customers.weekly_retention(spark.createDataFrame(orders, ORDERS_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [
        ("2025-02-24", 0, 1, 1.0),
        ("2025-02-24", 1, 1, 1.0),
        ("2025-02-24", 2, 1, 1.0),
        ("2025-02-24", 4, 1, 1.0),
        ("2025-03-03", 0, 2, 1.0),
        ("2025-03-03", 3, 1, 0.5),
    ]


def test_a_report_compared_with_itself_or_the_other_way_round(spark):
    columns = "date string, city string, channel string, orders_count long, unique_customers long, items_sold long, gross_revenue_eur double, refunds_eur double, net_revenue_eur double"
    old = spark.createDataFrame([(None, "A", None, 1, 1, 1, 2.0, 0.0, 2.0), ("d", "B", "x", 1, 1, 1, 2.0, 0.0, 2.0), ("d", "C", "x", 1, 1, 1, 2.0, 0.0, 2.0)], columns)
    new = old.where("city <> 'B'").withColumn("items_sold", F.when(F.col("city") == "C", 5).otherwise(F.col("items_sold")).cast("long")).union(old.where("city = 'B'").withColumn("city", F.lit("D")))
    assert audits.report_changes(old, old).count() == 0
    changes = lambda a, b: {(row.city, row.change, row.old_items_sold, row.new_items_sold) for row in audits.report_changes(a, b).collect()}
    assert changes(old, new) == {("B", "removed", 1, None), ("C", "changed", 1, 5), ("D", "added", None, 1)}
    assert changes(new, old) == {("B", "added", None, 1), ("C", "changed", 5, 1), ("D", "removed", 1, None)}
