"""Shape of the physical plans: no Python evaluation, no cartesian products, pushdown."""

from __future__ import annotations

from tillroll import jobs

from stored_tables import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_plan_is_jvm_only(spark):
    plan = plan_text(jobs.daily_city_sales_report(spark, tables_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark):
    df = jobs.shop_line_amounts(spark, tables_dir("sf0.01"))
    plan = plan_text(df)
    assert "ReadSchema: struct<id:bigint,quantity:bigint,unit_price:double>" in plan


def test_filter_reaches_the_scan(spark):
    df = jobs.large_quantity_lines(spark, tables_dir("sf0.01"))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,6)]" in plan_text(df)


def test_top_k_is_a_partial_sort(spark):
    plan = plan_text(jobs.top_words_normalized(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_join_variants_need_one_join(spark):
    plan = plan_text(jobs.join_variants(spark, tables_dir("sf0.01")))
    assert plan.count("FullOuter") == 1
