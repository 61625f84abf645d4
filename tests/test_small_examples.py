"""Small worked examples through the general operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import relational
from tillroll.plans import audits, shop, words
from tillroll.sources.files import ORDERS_SCHEMA, inline_table


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x bigint")


def col_values(df, name="x"):
    return [r[name] for r in df.collect()]


def test_words_of_lines(spark):
    lines = spark.createDataFrame([("red  kite",), (" kite,\tblue ",), ("",)], "value string")
    assert sorted(r.word for r in words.raw_word_rows(lines).collect()) == ["blue", "kite", "kite,", "red"]


def test_set_operations(spark):
    a, b = ints(spark, [7, 7, -1, 12]), ints(spark, [12, 12, 0])
    assert sorted(col_values(relational.distinct_rows(a))) == [-1, 7, 12]
    assert sorted(col_values(relational.union_all(a, b))) == [-1, 0, 7, 7, 12, 12, 12]
    assert col_values(relational.intersect_rows(a, b)) == [12]


def test_lists_and_sums_per_key(spark):
    lines = spark.createDataFrame([(31, -3), (30, 8), (32, None), (29, 5)], "id bigint, quantity bigint")
    assert {r.parity: r.ids for r in shop.group_by_parity(lines).collect()} == {0: [30], 1: [29, 31], None: [32]}
    pairs = spark.createDataFrame([("oak", 40), ("elm", 7), ("oak", -15)], "tree string, height bigint")
    lists = relational.sorted_value_lists(pairs, "tree", "height", "heights").collect()
    assert {r["_key"]: r["heights"] for r in lists} == {"oak": [-15, 40], "elm": [7]}
    assert {r.tree: r.total for r in relational.reduce_by_key(pairs, "tree", "height", "total").collect()} == {"oak": 25, "elm": 7}


def test_first_rows_in_order(spark):
    assert col_values(relational.limit_rows(ints(spark, [90, -4, 33, 16]), [F.col("x")], 2)) == [-4, 16]


def test_empty_fold_is_null(spark):
    empty = spark.createDataFrame([], "id bigint, city string, product string, quantity bigint, unit_price double")
    assert tuple(shop.total_quantity(empty).first()) == (None, 0)


def test_equal_revenues_are_ties(spark):
    # As doubles, three lines of 0.2 add up to more than one of 0.6.
    rows = [(k, "Metz", "tin", 1, 0.2) for k in range(3)] + [(3, "Albi", "can", 1, 0.6), (4, None, "jar", 2, 7.5)]
    lines = inline_table(spark, rows, "id bigint, city string, product string, quantity bigint, unit_price double")
    assert [tuple(r) for r in shop.city_revenue(lines).collect()] == [(None, 15.0), ("Albi", 0.6), ("Metz", 0.6)]
    assert [r["product"] for r in shop.top_products_by_revenue(lines).orderBy("rank").collect()] == ["jar", "can", "tin"]


def test_top_k_is_ranked_and_total(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "word string, count bigint")
    got = [tuple(r) for r in words.top_words(counts, k=2).collect()]
    assert got == [(1, "a", 3), (2, "b", 3)]


def test_join_variants(spark):
    a = spark.createDataFrame([("1", 1.0), ("2", 2.0), (None, 9.0)], "order_id string, g double")
    b = spark.createDataFrame([("2", -1.0), ("3", -3.0), (None, -9.0)], "order_id string, r double")
    rows = relational.join_variants(a, b, "order_id", ["g"], ["r"]).collect()
    by_type = {}
    for row in rows:
        by_type.setdefault(row.join_type, set()).add((row.a_order_id, row.b_order_id))
    assert by_type["inner"] == {("2", "2")}
    assert by_type["left"] == {("1", None), ("2", "2"), (None, None)}
    assert by_type["right"] == {("2", "2"), (None, "3"), (None, None)}
    assert len([r for r in rows if r.join_type == "full"]) == 5


def test_cached_releases(spark):
    df = ints(spark, range(10))
    with relational.cached(df) as c:
        assert c.is_cached and c.count() == 10
    assert not df.is_cached


def test_flatten_struct(spark):
    df = spark.createDataFrame([(1, ("a", "2"))], "id int, item struct<sku:string,qty:string>")
    assert relational.flatten_struct(df, "item", "item_").columns == ["id", "item_sku", "item_qty"]
    assert relational.flatten_struct(df, "item", fields=["qty"]).first().qty == "2"


def test_stage_counts_operator(spark):
    from tillroll.operators.quality import stage_counts

    a = ints(spark, range(5))
    b = a.where(F.col("x") > 2)
    rows = stage_counts([("filter", a, b), ("empty", b.where(F.lit(False)), b.where(F.lit(False)))]).collect()
    assert sorted(tuple(r) for r in rows) == [("empty", 0, 0), ("filter", 5, 2)]


def test_keep_first_count_and_cast(spark):
    from tillroll.functions.cleaning import cast_to_string

    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4)], "k string, v int")
    first = relational.keep_first_per_key(df, ["k"], [F.col("v").asc()]).collect()
    assert sorted((r.k or "", r.v) for r in first) == [("", 4), ("a", 1), ("b", 2)]
    counts = {r.k: r["count"] for r in relational.count_by_key(df, "k").collect()}
    assert counts == {"a": 2, "b": 1, None: 2}
    assert [r[0] for r in df.select(cast_to_string("v")).orderBy("v").collect()] == ["1", "2", "3", "4", "5"]


def test_very_large_and_small_prices_count(spark):
    lines = spark.createDataFrame([("Lyon", 2, 2e13), ("Lyon", 1, 0.5), ("Metz", 3, 1e-7), ("Metz", None, 4.0)], "city string, quantity long, unit_price double")
    assert [tuple(row) for row in shop.city_revenue(lines).collect()] == [("Lyon", 4e13 + 0.5), ("Metz", 3e-7)]


def test_coercion_audit_reports_prices_that_would_stop_the_job(spark):
    items = [("a", "1", "1e20"), ("a", "9999999999", "-1e20"), ("a", "x", "y")]
    orders = spark.createDataFrame([("O", "C", "web", "2025-03-01", "paid", items, "f", 0)], ORDERS_SCHEMA)
    assert tuple(audits.item_coercion_report(orders).first()) == ("f", 3, 1, 0, 1, 1)
