"""Approximate queries against exact answers, within their stated error bounds."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import sales
from tillroll.sources.files import TableFolder

from stored_tables import tables_dir


def test_top_words_bounds(spark):
    exact = {r.word: r["count"] for r in jobs.word_count_normalized(spark, tables_dir("sf0.01")).collect()}
    n = sum(exact.values())
    approx = {r.word: r.approx_count for r in jobs.approx_top_words(spark, tables_dir("sf0.01")).collect()}
    assert approx
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in approx, word
        if count < 0.0005 * n:
            assert word not in approx, word
    for word, est in approx.items():
        assert abs(est - exact[word]) <= 0.0001 * n


def test_daily_unique_customers_bounds(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    clean = sales.orders_clean(t.orders_raw, t.customers_raw)
    exact = {r.order_date: r.n for r in clean.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.order_date: r.approx_customers for r in jobs.approx_daily_unique_customers(spark, tables_dir("sf0.01")).collect()}
    assert set(approx) == set(exact)
    for day, count in exact.items():
        allowed = 1 if count < 20 else 0.05 * count
        assert abs(approx[day] - count) <= allowed, day


def test_order_value_quantile_ranks(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    values = sorted(r.gross_revenue_eur for r in sales.orders_clean(t.orders_raw, t.customers_raw).collect())
    n = len(values)
    rows = {r.p: r.value for r in jobs.approx_order_value_quantiles(spark, tables_dir("sf0.01")).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for p, value in rows.items():
        lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
        assert hi > lo, "the value is one of the inputs"
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_quantiles_of_nothing_are_null(spark):
    t = TableFolder(spark, tables_dir("sf0.001"))
    from tillroll.plans import reports

    none = t.orders_raw.where(F.lit(False))
    rows = reports.approx_order_value_quantiles(none, t.customers_raw).collect()
    assert sorted((r.p, r.value) for r in rows) == [(0.5, None), (0.9, None), (0.99, None)]
