"""Reports built on the order-level rows of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import top_k
from tillroll.plans import sales


def _order_rows(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    return sales.orders_with_refunds_exact(sales.orders_clean_exact(orders, customers), refunds)


def channel_daily_revenue(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Daily revenue per channel across all cities."""
    rows = _order_rows(orders, customers, refunds).withColumnRenamed("order_date", "date")
    keys = ["date", "channel"]
    report = sales.revenue_rollup(rows, keys)
    return sales.publish_money(report, keys, ["orders_count", "unique_customers", "items_sold"])


def city_channel_month_summary(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Month totals by city and channel; distinct counts over the whole month."""
    rows = _order_rows(orders, customers, refunds).withColumn("month", F.substring("order_date", 1, 7))
    keys = ["month", "city", "channel"]
    report = sales.revenue_rollup(rows, keys)
    return sales.publish_money(report, keys, ["orders_count", "unique_customers", "items_sold"])


def customer_month_revenue(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders, items, gross, refunds and net revenue per customer."""
    rows = _order_rows(orders, customers, refunds)
    report = rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("items_sold").alias("items_sold"),
        F.sum(sales.GROSS).alias(sales.GROSS),
        F.sum(sales.REFUNDS).alias(sales.REFUNDS),
    )
    return sales.publish_money(report, ["customer_id"], ["orders", "items_sold"])


def refund_rate_by_channel(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Share of gross revenue given back as refunds, per channel (null when gross is 0)."""
    rows = _order_rows(orders, customers, refunds)
    sums = rows.groupBy("channel").agg(
        F.sum(sales.GROSS).cast("double").alias("gross_revenue_eur"),
        F.sum(sales.REFUNDS).cast("double").alias("refunds_eur"),
    )
    rate = F.when(F.col("gross_revenue_eur") != 0, -F.col("refunds_eur") / F.col("gross_revenue_eur"))
    return sums.select("channel", "gross_revenue_eur", "refunds_eur", rate.alias("refund_rate"))


def top_skus_by_units(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with most units over all kept lines of each paid order's first record."""
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    first = sales.first_line_per_order(kept.where(F.col("order_id").isNotNull()), dedup="order")
    per_sku = (
        first.where(F.col("item_sku").isNotNull())
        .groupBy(F.col("item_sku").alias("sku"))
        .agg(
            F.sum(F.col("item_qty").cast("bigint")).alias("units"),
            F.sum(F.col("item_qty") * F.col(sales.PRICE)).cast("double").alias("revenue"),
        )
    )
    return top_k(per_sku, [F.col("units").desc(), F.col("sku").asc()], k)


def approx_daily_unique_customers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per order date (HyperLogLog++, relative error ``rsd``)."""
    rows = sales.orders_clean_exact(orders, customers)
    return rows.groupBy("order_date").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(
    orders: DataFrame, customers: DataFrame, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of order gross revenue; rank error at most ``1/accuracy`` of n."""
    rows = sales.orders_clean_exact(orders, customers).select(F.col(sales.GROSS).cast("double").alias("v"))
    q = rows.agg(F.percentile_approx("v", list(probabilities), accuracy).alias("q"))
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(i).alias("i")) for i, p in enumerate(probabilities)])
    return q.select(F.explode(pairs).alias("e"), "q").select(
        F.col("e.p").alias("p"), F.col("q")[F.col("e.i")].alias("value")
    )
