"""The whole daily sales job: files in, every output written.

``run_sales_job`` reads the customer and refund exports and a month of
daily order files, checks the item fields, quarantines rejected lines,
replaces the ``orders_clean`` and ``daily_city_sales`` tables and delivers the
CSV exports under plain names. Every output is replaced as a whole on each run
(see :mod:`tillroll.sinks`), so a rerun into the same places, after a stop or
with fewer files, leaves exactly what a clean run would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import date_of_key, is_paid

from tillroll.operators.quality import field_presence, require_ok
from tillroll.operators.relational import cached
from tillroll.plans import sales
from tillroll.sinks import delivery
from tillroll.sinks import files as sinks
from tillroll.sources.files import CUSTOMER_COLUMNS, REFUND_COLUMNS, scan_csv, scan_daily_order_files

MONEY_COLUMNS = ("gross_revenue_eur", "refunds_eur", "net_revenue_eur")


@dataclass(frozen=True)
class SalesJobSettings:
    """Parameters of one run of the daily sales job.

    With ``catalog_schema``, later jobs can also read both tables by name in that schema.
    """

    input_dir: str
    output_dir: str
    table_target: str
    month: str = "2025-03"
    csv_sep: str = ";"
    csv_encoding: str = "utf-8"
    csv_float_format: str = "%.2f"
    order_file_pattern: str | None = None
    dedup: str = "line"
    catalog_schema: str | None = None

    @property
    def pattern(self) -> str:
        return self.order_file_pattern or f"orders_{self.month}-*.json"


@dataclass(frozen=True)
class SalesJobOutputs:
    """Where one run wrote its outputs."""

    run_id: str
    rejects_path: str
    orders_clean_path: str
    daily_city_sales_path: str
    summary_csv_path: str
    day_csv_paths: list[str]


def read_inputs(spark: SparkSession, settings: SalesJobSettings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, customers, refunds) from the input folder; missing files fail the read."""
    base = settings.input_dir.rstrip("/")
    customers = scan_csv(spark, f"{base}/customers.csv", CUSTOMER_COLUMNS)
    refunds = scan_csv(spark, f"{base}/refunds.csv", REFUND_COLUMNS)
    orders = scan_daily_order_files(spark, base, settings.pattern)
    return orders, customers, refunds


def check_item_fields(orders: DataFrame) -> None:
    """Fail before any write when quantity or unit price is absent or never filled."""
    lines = orders.select(F.explode("items").alias("item"))
    require_ok(field_presence(lines, "item", ["qty", "unit_price"]), "item fields")


def run_sales_job(spark: SparkSession, settings: SalesJobSettings) -> SalesJobOutputs:
    """Run the job once; all its tables, exports and its quarantine replace those of the run before."""
    run_id = sinks.new_run_id()
    out = settings.output_dir.rstrip("/")
    orders, customers, refunds = read_inputs(spark, settings)
    # The parsed orders feed the quarantine and both tables; parse the JSON once. Kept on
    # disk, since a month of orders would take the memory that the sorts after it need.
    with cached(orders, StorageLevel.DISK_ONLY) as parsed:
        check_item_fields(parsed)
        lines = sales.order_item_lines(sales.paid_orders(parsed))
        rejects = sales.publish_lines(sales.rejected_lines(lines))
        staged = delivery.stage_rejects(rejects, out, run_id, settings.csv_sep, settings.csv_encoding)
        clean_path, daily_path = publish_sales_tables(
            parsed, customers, refunds, settings.table_target, settings.dedup, run_id
        )
    report = spark.read.parquet(daily_path)
    layout = csv_layout(settings.csv_sep, settings.csv_encoding, settings.csv_float_format)
    staged |= delivery.stage_summary(report, out, run_id, **layout) | delivery.stage_days(report, out, run_id, **layout)
    delivery.deliver(spark, out, staged, delivery.DAY_FILE, run_id)
    if settings.catalog_schema:
        for name, path in (("orders_clean", clean_path), ("daily_city_sales", daily_path)):
            sinks.point_catalog_table(spark, f"{settings.catalog_schema}.{name}", path)
    summary_path, rejects_path = f"{out}/{delivery.SUMMARY_FILE}", f"{out}/{delivery.REJECTS_FILE}"
    return SalesJobOutputs(run_id, rejects_path, clean_path, daily_path, summary_path, delivery.day_files(spark, out))


def csv_layout(sep: str = ";", encoding: str = "utf-8", float_format: str = "%.2f") -> dict:
    """How the daily report is sorted and printed in its CSV exports."""
    return dict(sort_keys=sales.DAILY_KEYS, money_columns=MONEY_COLUMNS, sep=sep, encoding=encoding, float_format=float_format)


def _daily_from_clean(clean: DataFrame, refunds: DataFrame) -> DataFrame:
    """The daily report from published ``orders_clean`` rows and the raw refunds.

    Money in the published table is double; it is turned back into the exact
    decimal it came from (cents survive the double round trip) before summing.
    """
    exact = clean.select(
        "order_id", "customer_id", "city", "channel", "order_date", "items_sold",
        F.col("gross_revenue_eur").cast("decimal(38,10)").alias(sales.GROSS),
    )
    return sales.report_from_clean(exact, refunds)


def stage_counts(orders: DataFrame, customers: DataFrame, refunds: DataFrame | None = None) -> DataFrame:
    """Rows in and out of each stage of the daily job, repeated and null-keyed rows included.

    Four aggregations give every count: over the records (paid), over the
    paid lines (explode, reject), over the first lines with their number of
    active customer rows (dedup, active), and over the paired rows (daily:
    distinct date, city, channel). Each emits partial (stage, in, out) rows
    that are merged per stage. Refunds change no row count and are not needed.
    """
    paid_flag = is_paid("payment_status")
    records = orders.agg(
        F.count(F.lit(1)).alias("records"), F.count_if(paid_flag).alias("paid")
    ).select(_stage_rows(("paid", "records", "paid"), ("explode", "paid", None)))
    lines = sales.order_item_lines(sales.paid_orders(orders))
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col(sales.PRICE) >= 0).alias("kept")
    ).select(_stage_rows(("explode", None, "lines"), ("reject", "lines", "kept"), ("dedup", "kept", None)))
    first = sales.first_line_per_order(sales.kept_lines(lines)).select(
        "customer_id", "channel", sales.CREATED_KEY
    )
    active = sales.active_customers(customers)
    pairings = active.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    first_counts = (
        first.join(pairings, "customer_id", "left")
        .agg(F.count(F.lit(1)).alias("first"), F.coalesce(F.sum("k"), F.lit(0)).alias("paired"))
        .select(_stage_rows(("dedup", None, "first"), ("active", "first", "paired")))
    )
    groups = first.join(active, "customer_id", "inner").select(
        date_of_key(sales.CREATED_KEY).alias("date"), "city", "channel"
    )
    daily = groups.agg(
        F.count(F.lit(1)).alias("paired"), F.count_distinct(F.struct("date", "city", "channel")).alias("groups")
    ).select(_stage_rows(("daily", "paired", "groups")))
    parts = records.unionByName(line_counts).unionByName(first_counts).unionByName(daily).select("r.*")
    merged = parts.groupBy("stage").agg(
        F.max("rows_in").cast("bigint").alias("rows_in"), F.max("rows_out").cast("bigint").alias("rows_out")
    )
    return merged


def _stage_rows(*specs: tuple[str, str | None, str | None]):
    """An exploded array of (stage, rows_in, rows_out) structs from one aggregate row."""

    def value(name: str | None):
        return F.col(name).cast("bigint") if name else F.lit(None).cast("bigint")

    rows = [
        F.struct(F.lit(stage).alias("stage"), value(i).alias("rows_in"), value(o).alias("rows_out"))
        for stage, i, o in specs
    ]
    return F.explode(F.array(*rows)).alias("r")


def publish_sales_tables(
    orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    table_target: str,
    dedup: str = "line",
    run_id: str | None = None,
) -> tuple[str, str]:
    """Replace the ``orders_clean`` and ``daily_city_sales`` tables; returns their new version paths.

    The report is computed from the just-published order table, so the
    order-level work runs once.
    """
    spark = orders.sparkSession
    run_id = run_id or sinks.new_run_id()
    clean_path = sinks.publish_table(sales.orders_clean(orders, customers, dedup), table_target, "orders_clean", run_id)
    daily = _daily_from_clean(spark.read.parquet(clean_path), refunds)
    daily_path = sinks.publish_table(daily, table_target, "daily_city_sales", run_id)
    return clean_path, daily_path
