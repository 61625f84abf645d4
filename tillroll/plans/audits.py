"""Audits of the raw inputs: what the daily report drops, repeats or would fail on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import (
    created_date,
    date_of_key,
    flag_from_text,
    is_paid,
    normalize_status,
    quantity_has_fraction,
)
from tillroll.functions.cleaning import number_text
from tillroll.operators.quality import field_presence
from tillroll.plans import sales
from tillroll.sources.files import inline_table


def orphan_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund rows whose order id is null or names no order record of any status.

    The refunded ids are the small side: the orders are probed with them (a
    semi join that can broadcast the refund ids, so the orders need not be
    shuffled), and the refunds whose id was found are then removed.
    """
    refunded = refunds.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    found = orders.select("order_id").join(refunded, "order_id", "left_semi").distinct()
    return refunds.join(found, "order_id", "left_anti").select("order_id", "amount", "created_at")


def duplicate_order_records(orders: DataFrame) -> DataFrame:
    """Orders carried by two or more records: how many, in which files, how many versions.

    A version is a distinct content of (customer_id, channel, created_at,
    payment_status, items), whole arrays compared element by element with
    nulls equal. Contents are compared by the SHA-256 of their JSON form
    (field names included, so where a null sits is part of the text), which
    keeps the item arrays out of the distinct-count shuffle.
    """
    content = F.sha2(F.to_json(F.struct("customer_id", "channel", "created_at", "payment_status", "items")), 256)
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.count_distinct(content).alias("versions"),
        )
    )
    return per_order.where(F.col("records") >= 2)


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid records whose customer id (null included) is absent from the customer export."""
    paid = sales.paid_orders(orders).select("customer_id", "order_id")
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    unknown = paid.join(known, "customer_id", "left_anti")
    return unknown.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_records"), F.count_distinct("order_id").alias("orders")
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids listed more than once, with active rows, cities and whether the copies conflict."""
    per_id = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag_from_text("is_active").cast("bigint")).alias("active_rows"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct(F.struct("city", "is_active")).alias("_versions"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "customer_id", "rows", "active_rows", "cities", (F.col("_versions") > 1).alias("conflicting")
    )


def late_order_arrivals(orders: DataFrame) -> DataFrame:
    """Records that sit in a daily file later than their creation day, by file, day and lag."""
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    created = created_date("created_at")
    dated = orders.select(
        "source_file",
        created.alias("order_date"),
        F.datediff(file_date, F.to_date(created, "yyyy-MM-dd")).cast("int").alias("lag_days"),
    )
    late = dated.where(F.col("order_date").isNotNull() & (F.col("lag_days") > 0))
    return late.groupBy("source_file", "order_date", "lag_days").agg(F.count(F.lit(1)).alias("records"))


def item_coercion_report(orders: DataFrame) -> DataFrame:
    """Per daily file: item lines, and how many quantities and prices were zeroed, truncated or negative."""
    lines = orders.select("source_file", F.explode("items").alias("item"))
    qty_number = number_text(F.col("item.qty")).try_cast("double")
    # As a double, since the audit must also report prices that would stop the job.
    price = number_text(F.col("item.unit_price")).try_cast("double")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(qty_number.isNull()).alias("qty_zeroed"),
        count_if(quantity_has_fraction(F.col("item.qty"))).alias("qty_truncated"),
        count_if(price.isNull()).alias("price_zeroed"),
        count_if(price < 0).alias("price_negative"),
    )


def order_date_validation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Records whose created_at does not parse, flagged ``blocking`` when the daily job would fail.

    A record blocks when it supplies the surviving line of its order id and
    that line pairs with an active customer row.
    """
    failing = orders.where(created_date("created_at").isNull()).select(
        "order_id", "customer_id", "created_at", "source_file", "record_pos"
    )
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    # A surviving line blocks only if its own record fails to parse, so only
    # survivors without a parsed time go on to the joins: a small set, not
    # every order.
    survivors = (
        sales.first_line_per_order(kept)
        .where(F.col(sales.CREATED_KEY).isNull())
        .select("customer_id", "source_file", "record_pos")
    )
    active_ids = sales.active_customers(customers).select("customer_id")
    blocking = (
        survivors.join(active_ids, "customer_id", "left_semi")
        .select("source_file", "record_pos")
        .withColumn("blocking", F.lit(True))
    )
    flagged = failing.join(blocking, ["source_file", "record_pos"], "left")
    return flagged.select(
        "order_id",
        "customer_id",
        "created_at",
        "source_file",
        "record_pos",
        F.coalesce(F.col("blocking"), F.lit(False)).alias("blocking"),
    )


def status_values(orders: DataFrame) -> DataFrame:
    """Each raw payment status (null included) with its mapping to paid/other and its record count."""
    counts = orders.groupBy("payment_status").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("payment_status", normalize_status("payment_status").alias("status_norm"), "records")


def required_item_fields(orders: DataFrame) -> DataFrame:
    """Per required item field (qty, unit_price): lines, filled lines and whether revenue can be computed."""
    lines = orders.select(F.explode("items").alias("item"))
    return field_presence(lines, "item", ["qty", "unit_price"])


# Known sales channels and how the customer is reached.
CHANNEL_KINDS = [
    ("online", "remote"),
    ("marketplace", "remote"),
    ("phone", "remote"),
    ("store", "in_person"),
]


def channel_kinds(orders: DataFrame) -> DataFrame:
    """Records per raw channel value with its kind from a literal lookup table.

    The lookup is written in the job as literal rows; its size is fixed, so
    it is broadcast. Channels spelled otherwise (case, spaces) get a null kind.
    """
    spark = orders.sparkSession
    kinds = inline_table(spark, CHANNEL_KINDS, "channel string, kind string")
    counts = orders.groupBy("channel").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(F.broadcast(kinds), "channel", "left").select("channel", "kind", "records")


def rejected_items_by_sku(orders: DataFrame) -> DataFrame:
    """Quarantined lines per SKU (null is one SKU) and daily file, with the lowest price seen.

    Shows products whose prices arrive negative again and again, and in which
    files. Partial counts per task before the shuffle.
    """
    rejected = sales.rejected_lines(sales.order_item_lines(sales.paid_orders(orders)))
    return rejected.groupBy("item_sku", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.min(sales.PRICE).cast("double").alias("lowest_price"),
    )


def refunds_without_paid_order(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund rows whose order id has records, none of them paid.

    The daily report attaches refunds to clean (paid) orders only, so these
    rows are ignored just like orphan refunds, but they point at a known
    order. The orders are probed with the small set of refunded ids (a semi
    join that can broadcast them), then each probed id is checked for a paid
    record.
    """
    refunded = refunds.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    probed = orders.select("order_id", is_paid("payment_status").cast("int").alias("_paid")).join(
        refunded, "order_id", "left_semi"
    )
    never_paid = probed.groupBy("order_id").agg(F.max("_paid").alias("_any_paid")).where(F.col("_any_paid") == 0)
    return refunds.join(never_paid.select("order_id"), "order_id", "left_semi").select("order_id", "amount", "created_at")


def revenue_coverage(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Item lines of paid records by order date and outcome: reported, or the first reason why the daily report lacks them.

    The line that stands for each order is found first, with what became of its customer.
    It is then attached to its record, which is unique to it, so that neither a much
    repeated order id nor a null one gathers its lines in one task, and every line reads
    its outcome off its record.
    """
    paid = sales.paid_orders(orders)
    first = sales.first_line_per_order(sales.kept_lines(sales.order_item_lines(paid)))
    activity = customers.groupBy("customer_id").agg(F.max(flag_from_text("is_active")).alias("active"))
    customer = F.when(F.col("active"), "reported").when(~F.col("active"), "inactive_customer").otherwise("unknown_customer")
    chosen = first.join(activity, "customer_id", "left").select(
        F.col("source_file").alias("_file"), F.col("record_pos").alias("_pos"), F.col("item_pos").alias("first_item"), customer.alias("customer_outcome")
    )
    same_record = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("record_pos").eqNullSafe(F.col("_pos"))
    records = paid.join(chosen, same_record, "left")
    lines = sales.order_item_lines(records, extra=["first_item", "customer_outcome"])
    outcome = (
        F.when(F.col(sales.PRICE) < 0, "negative_price")
        .when(F.col("first_item").isNull(), "repeated_record")
        .when(F.col("item_pos") != F.col("first_item"), "further_line")
        .otherwise(F.col("customer_outcome"))
    )
    return lines.groupBy(date_of_key(sales.CREATED_KEY).alias("order_date"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("item_qty") * F.col(sales.PRICE)).cast("double").alias("value_eur"),
    )


def report_changes(old: DataFrame, new: DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> DataFrame:
    """Rows of a daily report added, removed or changed since an earlier run, with the figures of both.

    Rows match on date, city and channel, null equal to null. Figures differ beyond
    ``atol + rtol * |new|``.
    """
    figures = [name for name in sales.DAILY_COLUMNS if name not in sales.DAILY_KEYS]
    sides = [
        report.select(*[F.col(k).alias(f"{side}{k}") for k in sales.DAILY_KEYS], *[F.col(f).alias(f"{side}{f}") for f in figures], F.lit(True).alias(f"{side}row"))
        for side, report in (("old_", old), ("new_", new))
    ]
    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in sales.DAILY_KEYS]
    joined = sides[0].join(sides[1], same, "full")
    differs = F.lit(False)
    for figure in figures:
        gap = F.abs(F.col(f"old_{figure}") - F.col(f"new_{figure}"))
        differs = differs | (gap > atol + rtol * F.abs(F.col(f"new_{figure}")))
    change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").when(differs, "changed")
    keys = [F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in sales.DAILY_KEYS]
    pairs = [f"{side}{figure}" for figure in figures for side in ("old_", "new_")]
    return joined.select(*keys, change.alias("change"), *pairs).where("change is not null")
