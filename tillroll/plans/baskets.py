"""What was bought, paid and given back per order, over every kept line of its first paid record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans import sales

#: Products of a basket that are paired at a time.
BLOCK = 64


def chosen_lines(orders: DataFrame, item_fields: Sequence[str] = ()) -> DataFrame:
    """Every kept line of the earliest paid record that has one, for each non-null order id."""
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders), item_fields=item_fields))
    return sales.first_line_per_order(kept.where(F.col("order_id").isNotNull()), dedup="order")


def paid_totals(orders: DataFrame) -> DataFrame:
    """Exact amount paid per order (columns order_id, paid)."""
    return chosen_lines(orders).groupBy("order_id").agg(F.sum(F.col("item_qty") * F.col(sales.PRICE)).alias("paid"))


def _basket_parts(baskets: DataFrame) -> DataFrame:
    """Pairs of blocks of each basket: small baskets as one row, large ones spread over the tasks."""
    blocks = F.expr(f"transform(sequence(0, div(size(skus) - 1, {BLOCK})), i -> slice(skus, i * {BLOCK} + 1, {BLOCK}))")
    large = baskets.where(F.size("skus") > BLOCK).select("order_id", blocks.alias("blocks"))
    left = large.select("order_id", "blocks", F.posexplode("blocks").alias("i", "one"))
    both = left.select("order_id", "i", "one", F.posexplode("blocks").alias("j", "two")).where("i <= j")
    return baskets.where(F.size("skus") <= BLOCK).select(F.col("skus").alias("one"), F.col("skus").alias("two")).union(
        both.repartition("order_id", "i", "j").select("one", "two")
    )


def also_bought(orders: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others found with it in the most baskets, with their number and share.

    A basket is the set of products of an order. Each unordered pair is made once, and
    pairs are summed within a task before they move. A basket of thousands of products is
    cut into blocks whose pairs are made by different tasks.
    """
    items = chosen_lines(orders).where(F.col("item_sku").isNotNull())
    baskets = items.groupBy("order_id").agg(F.sort_array(F.collect_set("item_sku")).alias("skus"))
    paired = _basket_parts(baskets).select(F.explode("one").alias("a"), "two").select("a", F.explode("two").alias("b")).where("a < b")
    together = paired.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets_together"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("sku"), F.col("b").alias("other_sku")), F.struct(F.col("b").alias("sku"), F.col("a").alias("other_sku"))))
    both = together.select(ways.alias("pair"), "baskets_together").select("pair.*", "baskets_together")
    order = Window.partitionBy("sku").orderBy(F.desc("baskets_together"), "other_sku")
    best = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    holding = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("baskets"))
    share = F.col("baskets_together") / F.col("baskets")
    return best.join(holding, "sku").select("sku", "rank", "other_sku", "baskets_together", share.alias("share"))


def over_refunded_orders(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders that got back more than was paid, with the excess and refund rows that repeat another exactly.

    The comparison is exact, so an order refunded in full is not listed.
    """
    rows = refunds.where(F.col("order_id").isNotNull()).groupBy("order_id")
    distinct = rows.agg(F.count_distinct(F.struct("amount", "created_at")).alias("different"))
    totals = sales.refund_totals_exact(refunds).join(distinct, "order_id")
    balance = F.col("paid") + F.col(sales.REFUNDS)
    return paid_totals(orders).join(totals, "order_id").where(balance < 0).select(
        "order_id",
        F.col("paid").cast("double").alias("paid_eur"),
        F.col(sales.REFUNDS).cast("double").alias("refunds_eur"),
        (-balance).cast("double").alias("excess_eur"),
        "refund_rows",
        (F.col("refund_rows") - F.col("different")).alias("repeated_rows"),
    )


def reversed_paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as revenue although their latest record is not paid, with that record and the money at stake.

    The latest record is the last one of the last daily file. Only its few fields move, already cut to one for each order and task.
    """
    latest = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("source_file", "record_pos", "payment_status")).alias("latest")
    )
    reversed_ = latest.where(~sales.is_paid("latest.payment_status"))
    counted = chosen_lines(orders).groupBy("order_id").agg(
        F.max("source_file").alias("counted_file"), F.sum(F.col("item_qty") * F.col(sales.PRICE)).cast("double").alias("paid_eur")
    )
    return counted.join(reversed_, "order_id").select(
        "order_id", F.col("latest.payment_status").alias("latest_status"), F.col("latest.source_file").alias("latest_file"), "counted_file", "paid_eur"
    )
