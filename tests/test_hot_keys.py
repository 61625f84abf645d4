"""A third of all rows on one order id and one customer: results stay exact, work stays split."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.plans import sales
from tillroll.sources.files import ORDERS_SCHEMA


@pytest.fixture()
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        # At these few kilobytes coalescing would merge the partitions first;
        # at real sizes the two work together.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def build(n: int = 3000):
    """Orders where HOT is re-sent n times and customer GUEST places a third of the orders."""
    records = []
    for i in range(n):
        # n copies of one order, in many files, with decreasing creation times.
        records.append(("HOT", "C1", "web", f"2025-03-{1 + i % 28:02d} 10:00:00", "paid",
                        [("h", str(1 + i % 3), "2.50")], f"orders_2025-03-{1 + i % 31:02d}.json", i))
    for i in range(2 * n):
        customer = "GUEST" if i % 2 == 0 else f"C{i % 50}"
        records.append((f"O{i}", customer, "store" if i % 3 else "web", f"2025-03-{1 + i % 28:02d}", "PAID",
                        [("a", "1", "1.25"), ("b", "2", "-1")], f"orders_2025-03-{1 + i % 31:02d}.json", n + i))
    customers = [("GUEST", "Guestville", "1"), ("C1", "Paris", "true")] + [(f"C{k}", f"City{k % 7}", "y") for k in range(2, 50)]
    return records, customers


def brute_force(records, customers):
    """The daily report computed in plain Python from the same rows."""
    active = defaultdict(list)
    for cid, city, flag in customers:
        active[cid].append(city)
    best = {}
    for oid, cid, ch, created, status, items, f, pos in records:
        if status.lower() != "paid":
            continue
        for j, (sku, q, p) in enumerate(items):
            if Decimal(p) < 0:
                continue
            key = (created if len(created) > 10 else created + " 00:00:00", f, pos, j)
            if oid not in best or key < best[oid][0]:
                best[oid] = (key, cid, ch, int(q), Decimal(p))
    groups = defaultdict(lambda: [set(), set(), 0, Decimal(0)])
    for oid, (key, cid, ch, q, p) in best.items():
        for city in active.get(cid, []):
            g = groups[(key[0][:10], city, ch)]
            g[0].add(oid)
            g[1].add(cid)
            g[2] += q
            g[3] += q * p
    return sorted((d, c, ch, len(g[0]), len(g[1]), g[2], float(g[3])) for (d, c, ch), g in groups.items())


def test_hot_order_and_hot_customer(skew_settings):
    spark = skew_settings
    records, customers = build()
    orders = spark.createDataFrame(records, ORDERS_SCHEMA).repartition(8)
    cust = spark.createDataFrame(customers, "customer_id string, city string, is_active string")
    refunds = spark.createDataFrame([], "order_id string, amount string, created_at string")
    report = sales.daily_city_sales(orders, cust, refunds)
    got = sorted(
        (r.date, r.city, r.channel, r.orders_count, r.unique_customers, r.items_sold, r.gross_revenue_eur)
        for r in report.collect()
    )
    assert got == brute_force(records, customers)
    # The final adaptive plan of the run above: the hot order is cut before
    # its shuffle, and the hot customer's partition is split across tasks.
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" not in plan
    assert "SortMergeJoin(skew=true)" in plan


def test_records_are_dealt_out_before_their_lines_are_made(spark):
    """One input split can hold millions of records: their lines must not all be sorted by the task that reads it."""
    records, customers = build(30)
    orders = spark.createDataFrame(records, ORDERS_SCHEMA).coalesce(1)
    cust = spark.createDataFrame(customers, "customer_id string, city string, is_active string")
    plan = sales.orders_clean(orders, cust)._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan.partition("Generate posexplode")[2]
