"""How sales, refunds and prices develop over the month: city trends, days without sales, late refunds, missing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import amount_or_null, created_date, date_of_key, strip_edges
from tillroll.plans import sales
from tillroll.plans.baskets import chosen_lines
from tillroll.plans.customers import city_name_dictionary, week_start

DAYS_PER_WEEK = 7


def city_sales_trend(orders: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Net revenue of each city and day, days without sales included, with the averages of the last seven days and the seven before.

    A city's spellings count as one city. Revenue is summed per spelling and day before
    names are looked up, so neither orders nor customers meet the dictionary.
    """
    rows = sales.orders_with_refunds_exact(sales.orders_clean_exact(orders, customers), refunds)
    spelled = rows.groupBy("city", "order_date").agg(F.sum("net_exact").alias("net"))
    names = city_name_dictionary(customers).select(F.col("city").alias("spelling"), "preferred_city")
    named = spelled.join(names, F.col("city") == F.col("spelling"), "left").groupBy(
        F.col("preferred_city").alias("city"), F.to_date("order_date", "yyyy-MM-dd").alias("day")
    )
    # Asking for the sum in every use lets Spark compute this table once.
    daily = named.agg(F.sum("net").alias("net")).where("net is not null")
    period = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    by_city = daily.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("day", "net"))).alias("sold"))
    every_day = by_city.withColumn("period", period).select(
        "city", "sold", F.explode(F.sequence("period.first", "period.last")).alias("day")
    )
    filled = every_day.select("city", "day", F.coalesce(F.try_element_at("sold", F.col("day")), F.lit(0)).alias("net"))

    def average(days_ago: int):
        week = Window.partitionBy("city").orderBy("day").rowsBetween(1 - DAYS_PER_WEEK - days_ago, -days_ago)
        return F.when(F.count("net").over(week) == DAYS_PER_WEEK, F.sum("net").over(week).cast("double") / DAYS_PER_WEEK)

    return filled.select(
        "city",
        F.col("day").cast("string").alias("date"),
        F.col("net").cast("double").alias("net_revenue_eur"),
        average(0).alias("avg_7_days_eur"),
        average(DAYS_PER_WEEK).alias("previous_avg_eur"),
    )


def product_sales_gaps(orders: DataFrame) -> DataFrame:
    """The longest run of days without a sale of each product, up to the last day on which anything sold; ties give the latest.

    Sales are summed per product and day first, so a best-seller has no more rows than there are days.
    """
    sold = chosen_lines(orders).where((F.col("item_qty") > 0) & F.col("item_sku").isNotNull() & F.col(sales.CREATED_KEY).isNotNull())
    day = F.to_date(date_of_key(sales.CREATED_KEY), "yyyy-MM-dd")
    # Asking for the units in every use lets Spark compute this table once.
    daily = sold.groupBy("item_sku", day.alias("day")).agg(F.sum(F.col("item_qty").cast("bigint")).alias("units")).where("units > 0")
    last = daily.agg(F.max("day")).scalar()
    next_sale = F.lead("day").over(Window.partitionBy("item_sku").orderBy("day"))
    gaps = daily.withColumn("next_sale", next_sale).withColumn("next_sale", F.coalesce("next_sale", F.date_add(last, 1)))
    gap = F.struct((F.datediff("next_sale", "day") - 1).alias("days"), F.date_add("day", 1).alias("start"), F.date_sub("next_sale", 1).alias("end"))
    longest = gaps.groupBy("item_sku").agg(F.max(gap).alias("gap"), F.count(F.lit(1)).alias("sale_days"), F.sum("units").alias("units"))
    return longest.where("gap.days > 0").select(
        "item_sku",
        F.col("gap.start").cast("string").alias("gap_start"),
        F.col("gap.end").cast("string").alias("gap_end"),
        F.col("gap.days").alias("gap_days"),
        "sale_days",
        "units",
    )


def refund_delay_by_week(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds of each week's orders by how many weeks later they were dated, beside all that was paid in that week.

    Refunds are summed per order and week before they meet the orders. Each order then
    carries its few sums, so one pass gives both the refunds and the week's full revenue.
    """
    paid = chosen_lines(orders).where(F.col(sales.CREATED_KEY).isNotNull()).groupBy("order_id").agg(
        week_start(date_of_key(F.min(sales.CREATED_KEY))).alias("week"), F.sum(F.col("item_qty") * F.col(sales.PRICE)).alias("paid")
    )
    dated = sales.refunds_clean_exact(refunds.where("order_id is not null")).withColumn("refund_week", week_start(created_date("created_at")))
    weekly = dated.groupBy("order_id", "refund_week").agg(F.count(F.lit(1)).alias("refund_rows"), F.sum("amount").alias("refunded"))
    listed = weekly.groupBy("order_id").agg(F.collect_list(F.struct("refund_week", "refund_rows", "refunded")).alias("refunds"))
    each = paid.join(listed, "order_id", "left").select("week", "paid", F.posexplode_outer("refunds").alias("place", "refund"))
    later = (F.datediff("refund.refund_week", "week") / DAYS_PER_WEEK).cast("int")
    counted = each.groupBy("week", later.alias("weeks_later")).agg(
        F.sum("refund.refund_rows").alias("refund_rows"),
        F.sum("refund.refunded").alias("refunded"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("paid"))).alias("paid"),
    )
    whole_week = counted.withColumn("paid", F.sum("paid").over(Window.partitionBy("week")).cast("double"))
    return whole_week.where("refund_rows is not null").select(
        F.col("week").cast("string").alias("order_week"),
        "weeks_later",
        "refund_rows",
        F.col("refunded").cast("double").alias("refunds_eur"),
        F.col("paid").alias("paid_eur"),
        F.when(F.col("paid") != 0, (-F.col("refunded")).cast("double") / F.col("paid")).alias("refunded_share"),
    )


def unreadable_price_repairs(orders: DataFrame) -> DataFrame:
    """Lines that count as zero revenue because their price can't be read, with the price they probably had.

    A price with a decimal comma is read with a point; if that makes it negative, the line
    is left out like other rejects. Any other takes the price its product most often had.
    Prices are counted per product before the lines meet them.
    """
    lines = chosen_lines(orders, item_fields=["unit_price"])
    price = amount_or_null("unit_price")
    seen = lines.where((price > 0) & F.col("item_sku").isNotNull()).groupBy("item_sku", price.alias("price")).agg(F.count(F.lit(1)).alias("n"))
    usual = seen.groupBy("item_sku").agg(F.min(F.struct((-F.col("n")).alias("fewer"), "price")).alias("usual"))
    text = strip_edges("unit_price")
    one_comma = F.length(text) - F.length(F.replace(text, F.lit(","))) == 1
    unread = lines.where(price.isNull()).withColumn("comma", F.when(one_comma, amount_or_null(F.replace(text, F.lit(","), F.lit(".")))))
    priced = unread.where("comma is null or comma >= 0").join(usual, "item_sku", "left").withColumn("price", F.coalesce("comma", "usual.price"))
    return priced.select(
        "source_file",
        "record_pos",
        "item_pos",
        "order_id",
        "item_sku",
        "item_qty",
        "unit_price",
        F.col("price").cast("double").alias("repaired_price"),
        F.when(F.col("comma").isNotNull(), "comma").when(F.col("price").isNotNull(), "usual").alias("basis"),
        (F.col("item_qty") * F.col("price")).cast("double").alias("missing_eur"),
    )
