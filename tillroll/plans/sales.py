"""The daily sales job, stage by stage.

Every stage is a lazy ``DataFrame -> DataFrame`` function, so a caller can
stop at any stage, and Catalyst sees the whole chain at once:

    orders -> paid -> explode -> coerce -> price >= 0 -> first line per order
           -> order totals -> join active customers -> order date
           -> join refund totals -> group by date, city, channel

Money stays an exact decimal inside the chain and is published as double,
so totals are identical however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import (
    MONEY,
    coerce_amount,
    coerce_quantity,
    created_sort_key,
    date_of_key,
    flag_from_text,
    is_paid,
    parse_guard,
)

RECORD_COLUMNS = ["order_id", "customer_id", "channel", "created_at", "payment_status"]
LINE_COLUMNS = RECORD_COLUMNS + [
    "source_file",
    "record_pos",
    "item_pos",
    "item_sku",
    "item_qty",
    "item_unit_price",
]
ORDERS_CLEAN_COLUMNS = [
    "order_id",
    "customer_id",
    "city",
    "channel",
    "order_date",
    "items_sold",
    "gross_revenue_eur",
]
DAILY_KEYS = ["date", "city", "channel"]
DAILY_COLUMNS = DAILY_KEYS + [
    "orders_count",
    "unique_customers",
    "items_sold",
    "gross_revenue_eur",
    "refunds_eur",
    "net_revenue_eur",
]

# Internal exact price column carried between stages.
PRICE = "item_price"
# Internal parsed creation time (sortable text, null when unparsable),
# computed once per record before the items are exploded.
CREATED_KEY = "created_key"
# Internal exact money columns of order-level rows.
GROSS = "gross_exact"
REFUNDS = "refunds_exact"


def paid_orders(orders: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Records whose payment status is ``paid`` (case-insensitive unless asked), untrimmed."""
    return orders.where(is_paid("payment_status", case_sensitive))


def order_item_lines(orders: DataFrame, extra: Sequence[str] = (), item_fields: Sequence[str] = ()) -> DataFrame:
    """One typed row per element of ``items``; empty or null arrays give no rows.

    ``item_pos`` is the 0-based position in the array. Quantity is truncated
    toward zero and price parsed as an exact decimal; unparsable values are 0.
    The internal ``item_price`` column keeps the exact price and
    ``created_key`` the parsed creation time, computed once per record.
    Record columns named in ``extra`` are kept on every line, and item fields
    named in ``item_fields`` are kept as the text they were given as.
    """
    # Parse per record in its own projection; a column next to the generator
    # would be evaluated once per exploded line instead.
    keyed = orders.select(
        *RECORD_COLUMNS,
        "source_file",
        "record_pos",
        *extra,
        "items",
        created_sort_key("created_at").alias(CREATED_KEY),
    )
    exploded = keyed.select(
        *RECORD_COLUMNS,
        "source_file",
        "record_pos",
        *extra,
        CREATED_KEY,
        F.posexplode("items").alias("item_pos", "item"),
    )
    return exploded.select(
        *RECORD_COLUMNS,
        "source_file",
        "record_pos",
        *extra,
        CREATED_KEY,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.sku").alias("item_sku"),
        coerce_quantity(F.col("item.qty")).alias("item_qty"),
        coerce_amount(F.col("item.unit_price")).alias(PRICE),
        *[F.col(f"item.{name}").alias(name) for name in item_fields],
    )


def publish_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Item lines with the published columns: the exact price as a double."""
    cols = [F.col(c) for c in LINE_COLUMNS[:-1]] + [F.col(PRICE).cast("double").alias("item_unit_price")]
    return lines.select(*cols, *(extra or []))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines whose price is zero or more; unparsable prices (now 0) are kept."""
    return lines.where(F.col(PRICE) >= 0)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose price is below zero: the quarantine."""
    return lines.where(F.col(PRICE) < 0)


def _created_key(df: DataFrame) -> Column:
    return F.col(CREATED_KEY) if CREATED_KEY in df.columns else created_sort_key("created_at")


def record_order(df: DataFrame, line_level: bool = True) -> list[Column]:
    """Arrival order of lines: parsed creation time (unparsable last), file, record, item."""
    order = [
        _created_key(df).asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("record_pos").asc_nulls_last(),
    ]
    if line_level:
        order.append(F.col("item_pos").asc_nulls_last())
    return order


def first_line_per_order(kept: DataFrame, dedup: str = "line") -> DataFrame:
    """Keep the earliest line per ``order_id`` (null is one key) across all files.

    ``dedup='line'`` keeps one line, as the daily job always has;
    ``dedup='order'`` keeps every kept line of the earliest record that has
    one. The filter on ``row_number``/``rank`` lets Spark cut each key to its
    first rows before and after the shuffle (a window group limit), so even a
    key holding a large share of the rows never ships them all to one task.
    """
    if dedup not in ("line", "order"):
        raise ValueError("dedup must be 'line' or 'order'")
    w = Window.partitionBy("order_id").orderBy(*record_order(kept, line_level=dedup == "line"))
    rank = F.row_number() if dedup == "line" else F.rank()
    return kept.withColumn("_rank", rank.over(w)).where(F.col("_rank") == 1).drop("_rank")


def order_totals(lines: DataFrame, one_line_each: bool = False) -> DataFrame:
    """Items sold and exact gross revenue per (order_id, customer_id, channel, created_at).

    The parsed creation time depends only on created_at, so carrying it as a
    grouping key changes no group. ``one_line_each`` says that no order id has a
    second line, as after ``dedup='line'``: each line is then its order's total, and
    no task has to hold a table of its orders.
    """
    keys = ["order_id", "customer_id", "channel", "created_at"]
    if CREATED_KEY in lines.columns:
        keys.append(CREATED_KEY)
    items, gross = F.col("item_qty").cast("bigint"), F.col("item_qty") * F.col(PRICE)
    if one_line_each:
        return lines.select(*keys, items.alias("items_sold"), gross.alias(GROSS))
    return lines.groupBy(*keys).agg(F.sum(items).alias("items_sold"), F.sum(gross).alias(GROSS))


def customers_clean(customers: DataFrame) -> DataFrame:
    """Customer rows with ``is_active`` as a boolean; repeated rows and ids kept."""
    return customers.select(
        "customer_id",
        "city",
        flag_from_text("is_active").alias("is_active"),
    )


def active_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, city`` of every active customer row (a repeated id repeats)."""
    return customers_clean(customers).where(F.col("is_active")).select("customer_id", "city")


def with_customers(totals: DataFrame, customers: DataFrame, fail_on_bad_date: bool = False) -> DataFrame:
    """Pair each order with each active customer row of its id; others drop.

    An inner equi-join: null ids never match. Spark chooses broadcast or
    sort-merge from the runtime size of the active customers, and adaptive
    execution splits a hot customer (such as a guest account) across tasks.
    With ``fail_on_bad_date`` a paired order whose created_at does not parse
    fails the job; the check is part of the join condition so that it runs
    on paired rows only (see :func:`tillroll.functions.cleaning.parse_guard`).
    """
    active = customers_clean(customers).where(F.col("is_active")).select(
        F.col("customer_id").alias("_customer_key"), "city", F.col("is_active").alias("_paired")
    )
    cond = F.col("customer_id") == F.col("_customer_key")
    if fail_on_bad_date:
        cond = cond & parse_guard("created_at", _created_key(totals), F.col("_paired"))
    return totals.join(active, cond, "inner").drop("_customer_key", "_paired")


def orders_clean_exact(orders: DataFrame, customers: DataFrame, dedup: str = "line") -> DataFrame:
    """Order-level rows of active customers' paid orders, money still exact.

    A paired order whose created_at does not parse fails the job. Order files compress
    well, so one input split can hold millions of records. They are dealt out before
    their lines are made and sorted, so a task's memory does not grow with the split.
    """
    records = paid_orders(orders).hint("rebalance", "source_file", "record_pos")
    lines = kept_lines(order_item_lines(records))
    return clean_from_first_lines(first_line_per_order(lines, dedup), customers, one_line_each=dedup == "line")


def clean_from_first_lines(first: DataFrame, customers: DataFrame, one_line_each: bool = True) -> DataFrame:
    """Order-level rows from surviving lines: totals, active customer pairing, order date."""
    totals = order_totals(first, one_line_each)
    paired = with_customers(totals, customers, fail_on_bad_date=True)
    return paired.select(
        "order_id",
        "customer_id",
        "city",
        "channel",
        date_of_key(_created_key(paired)).alias("order_date"),
        "items_sold",
        GROSS,
    )


def publish_orders_clean(exact: DataFrame) -> DataFrame:
    return exact.select(*ORDERS_CLEAN_COLUMNS[:-1], F.col(GROSS).cast("double").alias("gross_revenue_eur"))


def orders_clean(orders: DataFrame, customers: DataFrame, dedup: str = "line") -> DataFrame:
    """The published ``orders_clean`` table."""
    return publish_orders_clean(orders_clean_exact(orders, customers, dedup))


def refunds_clean_exact(refunds: DataFrame) -> DataFrame:
    return refunds.select("order_id", coerce_amount("amount").alias("amount"), "created_at")


def refunds_clean(refunds: DataFrame) -> DataFrame:
    """Refund rows with ``amount`` as a number; invalid amounts are 0, signs kept."""
    return refunds_clean_exact(refunds).select("order_id", F.col("amount").cast("double").alias("amount"), "created_at")


def refund_totals_exact(refunds: DataFrame) -> DataFrame:
    """Exact signed refund total and row count per order id (null is one key)."""
    return refunds_clean_exact(refunds).groupBy("order_id").agg(
        F.sum("amount").alias(REFUNDS), F.count(F.lit(1)).alias("refund_rows")
    )


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Published refund totals: ``order_id, refunds_eur, refund_rows``."""
    return refund_totals_exact(refunds).select(
        "order_id", F.col(REFUNDS).cast("double").alias("refunds_eur"), "refund_rows"
    )


def orders_with_refunds_exact(clean_exact: DataFrame, refunds: DataFrame) -> DataFrame:
    """Attach each order's refund total (0 when none); refunds of other orders vanish.

    Refunds are summed per order before the join, which keeps the join
    one-to-one on the refund side and shrinks it before the shuffle.
    """
    totals = refund_totals_exact(refunds).where(F.col("order_id").isNotNull()).select("order_id", REFUNDS)
    joined = clean_exact.join(totals, "order_id", "left")
    refunds_col = F.coalesce(F.col(REFUNDS), F.lit(0).cast(MONEY))
    return joined.withColumn(REFUNDS, refunds_col).withColumn("net_exact", F.col(GROSS) + F.col(REFUNDS))


def orders_with_refunds(orders: DataFrame, customers: DataFrame, refunds: DataFrame, dedup: str = "line") -> DataFrame:
    """Published ``orders_clean`` rows with ``refunds_eur`` and ``net_revenue_eur``."""
    rows = orders_with_refunds_exact(orders_clean_exact(orders, customers, dedup), refunds)
    return rows.select(
        *ORDERS_CLEAN_COLUMNS[:-1],
        F.col(GROSS).cast("double").alias("gross_revenue_eur"),
        F.col(REFUNDS).cast("double").alias("refunds_eur"),
        F.col("net_exact").cast("double").alias("net_revenue_eur"),
    )


def revenue_rollup(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Distinct orders and customers plus exact item, gross and refund sums per key.

    ``rows`` are order-level rows with exact money (see
    :func:`orders_with_refunds_exact`). Nulls in keys form their own group;
    the distinct counts ignore null ids.
    """
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("items_sold").alias("items_sold"),
        F.sum(GROSS).alias(GROSS),
        F.sum(REFUNDS).alias(REFUNDS),
    )
    return agg


def publish_money(df: DataFrame, key_columns: list[str], extra: list[str]) -> DataFrame:
    """Cast exact gross and refunds to double and add ``net = gross + refunds``."""
    return df.select(
        *key_columns,
        *extra,
        F.col(GROSS).cast("double").alias("gross_revenue_eur"),
        F.col(REFUNDS).cast("double").alias("refunds_eur"),
        (F.col(GROSS) + F.col(REFUNDS)).cast("double").alias("net_revenue_eur"),
    )


def daily_city_sales(orders: DataFrame, customers: DataFrame, refunds: DataFrame, dedup: str = "line") -> DataFrame:
    """Daily revenue by order date, city and channel: the flagship report.

    The table carries no order; exports sort it with :func:`sort_report`.
    """
    return report_from_clean(orders_clean_exact(orders, customers, dedup), refunds)


def report_from_clean(clean_exact: DataFrame, refunds: DataFrame) -> DataFrame:
    """The daily report from exact order-level rows and the raw refunds."""
    rows = orders_with_refunds_exact(clean_exact, refunds)
    report = revenue_rollup(rows.withColumnRenamed("order_date", "date"), DAILY_KEYS)
    return publish_money(report, DAILY_KEYS, ["orders_count", "unique_customers", "items_sold"])


def sort_report(report: DataFrame, keys: list[str] = DAILY_KEYS) -> DataFrame:
    """Ascending by the keys, nulls first: the order of the CSV exports."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
