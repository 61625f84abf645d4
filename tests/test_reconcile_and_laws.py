"""The table diff against a brute-force diff, and the laws the queries promise."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.quality import reconcile_tables
from tillroll.plans import sales
from tillroll.sources.files import TableFolder

from stored_tables import tables_dir

KEYS = ["date", "city", "channel"]


def brute_force_diff(a_rows, b_rows, columns, rtol=1e-6, atol=1e-9):
    """Plain-Python diff with the same rules, for checking the distributed one."""
    values = [c for c in columns if c not in KEYS]

    def index(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(r[k] for k in KEYS), []).append(r)
        return out

    ia, ib = index(a_rows), index(b_rows)
    issues = []
    for key in set(ia) | set(ib):
        ra, rb = ia.get(key, []), ib.get(key, [])
        if ra and not rb:
            issues.append(key + ("missing_in_b", None))
        if rb and not ra:
            issues.append(key + ("missing_in_a", None))
        if len(ra) > 1 or len(rb) > 1:
            issues.append(key + ("duplicate_key", None))
        if len(ra) == 1 and len(rb) == 1:
            for c in values:
                va, vb = ra[0][c], rb[0][c]
                if (va is None) != (vb is None):
                    differs = True
                elif va is None:
                    differs = False
                elif isinstance(va, (int, float)) and not isinstance(va, bool):
                    differs = abs(va - vb) > atol + rtol * abs(vb)
                else:
                    differs = va != vb
                if differs:
                    issues.append(key + ("value_differs", c))
    return Counter(issues)


def diff_counter(df):
    return Counter(tuple(r[k] for k in KEYS) + (r.issue, r.column_name) for r in df.collect())


def test_planted_differences(spark):
    schema = "date string, city string, channel string, n bigint, amount double, note string"
    a = spark.createDataFrame(
        [
            ("d1", "X", "web", 1, 10.0, "same"),
            ("d1", None, "web", 1, 10.0, "null city"),
            ("d2", "X", "web", 1, 10.0, "only in a"),
            ("d3", "X", "web", 1, 10.0, "dup in a"),
            ("d3", "X", "web", 2, 10.0, "dup in a"),
            ("d4", "X", "web", 1, 100.0, "tolerance"),
            ("d5", "X", "web", None, 1.0, "null vs value"),
            (None, None, None, 1, 1.0, "all null key"),
        ],
        schema,
    )
    b = spark.createDataFrame(
        [
            ("d1", "X", "web", 1, 10.0, "same"),
            ("d1", None, "web", 2, 10.0, "null city!"),
            ("d6", "X", "web", 1, 10.0, "only in b"),
            ("d3", "X", "web", 1, 10.0, "dup in a"),
            ("d4", "X", "web", 1, 100.00005, "tolerance"),
            ("d5", "X", "web", 3, 1.0, "null vs value"),
            (None, None, None, 1, 1.0, "all null key"),
        ],
        schema,
    )
    got = diff_counter(reconcile_tables(a, b, KEYS))
    assert got == brute_force_diff(a.collect(), b.collect(), a.columns)
    assert got[("d1", None, "web", "value_differs", "n")] == 1
    assert got[("d1", None, "web", "value_differs", "note")] == 1
    assert ("d4", "X", "web", "value_differs", "amount") not in got
    assert got[("d3", "X", "web", "duplicate_key", None)] == 1


def test_schema_mismatch_adds_one_row(spark):
    a = spark.createDataFrame([("d", "X", "w", 1)], "date string, city string, channel string, n bigint")
    b = spark.createDataFrame([("d", "X", "w", 1.0)], "date string, city string, channel string, n double")
    rows = reconcile_tables(a, b, KEYS).collect()
    assert [(r.issue, r.date) for r in rows] == [("schema", None)]


def test_dedup_modes_diff_matches_brute_force(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    a = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw)
    b = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw, dedup="order")
    got = diff_counter(jobs.reconcile_dedup_modes(spark, tables_dir("sf0.01")))
    assert got == brute_force_diff(a.collect(), b.collect(), a.columns)
    issues = {k[3] for k in got}
    assert "value_differs" in issues
    assert not any(k[4] in ("orders_count", "unique_customers") for k in got)


def test_laws_of_the_daily_job(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    lines = sales.order_item_lines(sales.paid_orders(t.orders_raw))
    assert sales.kept_lines(lines).count() + sales.rejected_lines(lines).count() == lines.count()
    total_items = t.orders_raw.select(F.sum(F.size("items")).alias("n")).first().n
    # Rows equal the total length of all non-null items arrays (size of null is null).
    assert sales.order_item_lines(t.orders_raw).count() == total_items
    report = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw)
    for r in report.collect():
        assert abs(r.net_revenue_eur - (r.gross_revenue_eur + r.refunds_eur)) < 1e-6
    first = sales.first_line_per_order(sales.kept_lines(lines))
    assert first.groupBy("order_id").count().where("count > 1").count() == 0
    counts = {r.stage: (r.rows_in, r.rows_out) for r in jobs.sales_etl_stage_counts(spark, tables_dir("sf0.01")).collect()}
    assert counts["explode"][1] - counts["reject"][1] == jobs.rejected_items(spark, tables_dir("sf0.01")).count()


def test_results_do_not_depend_on_partitioning(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    base = sales.daily_city_sales(t.orders_raw, t.customers_raw, t.refunds_raw)
    shuffled = sales.daily_city_sales(t.orders_raw.repartition(13, "customer_id"), t.customers_raw.repartition(3),
                                      t.refunds_raw.repartition(5))
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, base.collect())) == sorted(map(key, shuffled.collect()))


def test_other_laws(spark):
    d = tables_dir("sf0.01")
    totals = jobs.product_quantity_totals(spark, d).agg(F.sum("total_quantity")).first()[0]
    assert totals == jobs.total_quantity(spark, d).first().total_quantity
    union = jobs.union_all_order_ids(spark, d).count()
    t = TableFolder(spark, d)
    assert union == t.orders_raw.count() + t.refunds_raw.count()
    variants = jobs.join_variants(spark, d)
    inner = {tuple(r[1:]) for r in variants.where("join_type = 'inner'").collect()}
    for kind in ("left", "right", "full"):
        assert inner <= {tuple(r[1:]) for r in variants.where(f"join_type = '{kind}'").collect()}
    orphans = jobs.orphan_refunds(spark, d).count()
    matched = t.refunds_raw.join(t.orders_raw.select("order_id").distinct(), "order_id", "left_semi").count()
    assert orphans + matched == t.refunds_raw.count()
    tokens = jobs.split_on_space_tokens(spark, d)
    rebuilt = tokens.groupBy("line_no").agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "token")))
                                                         .getField("token"), " ").alias("v"))
    mismatched = rebuilt.join(t.text_lines, "line_no").where(F.col("v") != F.col("value")).count()
    assert mismatched == 0
