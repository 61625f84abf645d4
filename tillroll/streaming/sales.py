"""The sales job on streams: daily order files, refund rows and text lines as they arrive.

Every stream runs with a checkpoint, so a stopped job restarts where it
left off and each file counts once. Stateful results (first line per order,
refund totals, word counts) live in Spark's state store through a streaming
aggregation in update mode; their changes go to a :class:`ChangeLog`, which
keeps a replayed batch from counting twice. The quarantine is append-only
and uses Spark's exactly-once file sink.

Each ``run_*`` function processes everything available (``availableNow``)
and returns when done; call it again after new files arrive. The matching
``read_*`` function returns the current result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.cleaning import coerce_amount, date_of_key
from tillroll.plans import sales, words
from tillroll.sinks import files as sinks
from tillroll.sources.files import REFUND_COLUMNS, order_records
from tillroll.streaming.changelog import BATCH_COLUMN, ChangeLog


def order_file_stream(
    spark: SparkSession, folder: str, pattern: str = "orders_*.json", files_per_batch: int | None = None
) -> DataFrame:
    """Records of daily JSON array files as they appear in ``folder``, with file and position."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return order_records(reader, f"{folder.rstrip('/')}/{pattern}")


# State on local disk with a bounded cache. Spark's default store holds every key in the executors' heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_with_state(spark: SparkSession, stream: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state on disk, unless the session names a store itself.

    A stream copies the session's settings when it starts. One that resumes stays with the
    store that its checkpoint was written by.
    """
    ours = {} if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") else _STATE_STORE
    before = {name: spark.conf.get(name, "") for name in ours}
    try:
        for name, value in ours.items():
            spark.conf.set(name, value)
        return stream.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- quarantine ------------------------------------------------------------------------------


def run_rejected_items(
    spark: SparkSession, orders_folder: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append each batch's negative-price lines of paid records to the quarantine at ``output``."""
    orders = order_file_stream(spark, orders_folder, files_per_batch=files_per_batch)
    rejects = sales.publish_lines(sales.rejected_lines(sales.order_item_lines(sales.paid_orders(orders))))
    query = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    _run(query)


def read_rejected_items(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine as committed by the file sink (its log hides uncommitted files)."""
    return spark.read.schema(sinks.REJECTS_SCHEMA).parquet(output)


# --- first line per order -----------------------------------------------------------------------

_BEST_FIELDS = [
    "customer_id",
    "channel",
    "created_at",
    "payment_status",
    "item_sku",
    "item_qty",
    sales.PRICE,
]


def _best_line(lines: DataFrame, *more: Column) -> DataFrame:
    """Per order id, the kept line that comes first (the ordering of the batch dedup), and ``more`` aggregates.

    The struct's leading fields are the ordering: unparsable times last,
    then time, file, record and item position; ``min`` over it is
    associative, so batches may arrive in any order and size.
    """
    ordered = F.struct(
        F.col(sales.CREATED_KEY).isNull().alias("no_time"),
        F.col(sales.CREATED_KEY).alias(sales.CREATED_KEY),
        "source_file",
        "record_pos",
        "item_pos",
        *_BEST_FIELDS,
    )
    return lines.groupBy("order_id").agg(F.min(ordered).alias("best"), *more)


def run_order_dedup(
    spark: SparkSession, orders_folder: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Keep the first kept line per order id in state; store each batch's improvements."""
    orders = order_file_stream(spark, orders_folder, files_per_batch=files_per_batch)
    lines = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    log = ChangeLog(spark, f"{output.rstrip('/')}/changes")
    stream = (
        _best_line(lines)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.append(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = _start_with_state(spark, stream)
    _run(query)


def _best_lines_schema() -> StructType:
    best = StructType(
        [
            StructField("no_time", BooleanType()),
            StructField(sales.CREATED_KEY, StringType()),
            StructField("source_file", StringType()),
            StructField("record_pos", LongType()),
            StructField("item_pos", IntegerType()),
            StructField("customer_id", StringType()),
            StructField("channel", StringType()),
            StructField("created_at", StringType()),
            StructField("payment_status", StringType()),
            StructField("item_sku", StringType()),
            StructField("item_qty", IntegerType()),
            StructField(sales.PRICE, DecimalType(20, 6)),
        ]
    )
    return StructType([StructField("order_id", StringType()), StructField("best", best)])


def current_first_lines(spark: SparkSession, output: str) -> DataFrame:
    """Current first line per order id, with the internal exact price and parsed time."""
    log = ChangeLog(spark, f"{output.rstrip('/')}/changes")
    rows = log.rows(_best_lines_schema())
    # min again over the stored improvements: the latest per key is the minimum.
    return _best_fields(rows.groupBy("order_id").agg(F.min("best").alias("best")))


def _best_fields(best: DataFrame) -> DataFrame:
    return best.select(
        "order_id",
        "best.customer_id",
        "best.channel",
        "best.created_at",
        "best.payment_status",
        "best.source_file",
        "best.record_pos",
        "best.item_pos",
        "best.item_sku",
        "best.item_qty",
        F.col(f"best.{sales.PRICE}").alias(sales.PRICE),
        F.col(f"best.{sales.CREATED_KEY}").alias(sales.CREATED_KEY),
    )


def read_order_dedup(spark: SparkSession, output: str) -> DataFrame:
    """The first-line-per-order table with its published columns."""
    return sales.publish_lines(current_first_lines(spark, output))


# --- refund totals -----------------------------------------------------------------------------

REFUND_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in REFUND_COLUMNS])


def run_refund_totals(
    spark: SparkSession, refunds_folder: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Running exact refund total and row count per order id from CSV files as they arrive."""
    reader = (
        spark.readStream.schema(REFUND_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", "\u0000")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    refunds = reader.csv(refunds_folder)
    totals = refunds.select("order_id", coerce_amount("amount").alias("amount")).groupBy("order_id").agg(
        F.sum("amount").alias(sales.REFUNDS), F.count(F.lit(1)).alias("refund_rows")
    )
    log = ChangeLog(spark, f"{output.rstrip('/')}/changes")
    stream = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.append(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = _start_with_state(spark, stream)
    _run(query)


def read_refund_totals(spark: SparkSession, output: str) -> DataFrame:
    schema = StructType(
        [
            StructField("order_id", StringType()),
            StructField(sales.REFUNDS, DecimalType(30, 6)),
            StructField("refund_rows", LongType()),
        ]
    )
    latest = ChangeLog(spark, f"{output.rstrip('/')}/changes").latest(["order_id"], schema)
    return latest.select("order_id", F.col(sales.REFUNDS).cast("double").alias("refunds_eur"), "refund_rows")


# --- word counts -------------------------------------------------------------------------------


def run_word_count(
    spark: SparkSession, text_folder: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Running normalized word counts over text files as they arrive."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = words.word_count_normalized(reader.load(text_folder))
    log = ChangeLog(spark, f"{output.rstrip('/')}/changes")
    stream = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.append(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = _start_with_state(spark, stream)
    _run(query)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    schema = StructType([StructField("word", StringType()), StructField("count", LongType())])
    return ChangeLog(spark, f"{output.rstrip('/')}/changes").latest(["word"], schema)


# --- daily report ------------------------------------------------------------------------------


REPORT_SCHEMA = (
    "date string, city string, channel string, orders_count long, unique_customers long, items_sold long, "
    "gross_revenue_eur double, refunds_eur double, net_revenue_eur double, day string"
)


def report_from_first_lines(first: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """daily_city_sales from the current first line per order and the static tables."""
    return sales.report_from_clean(sales.clean_from_first_lines(first, customers), refunds)


def run_daily_city_sales(
    spark: SparkSession,
    orders_folder: str,
    customers: DataFrame,
    refunds: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep the daily report current as order files arrive, rebuilding only the dates that a batch touches.

    The state holds each order's first line and every date its lines ever had. A changed
    order is stored under all of these dates, so each date's folder alone tells which
    orders count there now: a re-sent record moves totals between dates, and late records
    update earlier ones. Rows read and rebuilt depend on the touched dates, not on past batches.
    """
    orders = order_file_stream(spark, orders_folder, files_per_batch=files_per_batch)
    lines = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    out = output.rstrip("/")
    changes, reports = ChangeLog(spark, f"{out}/changes"), ChangeLog(spark, f"{out}/report")

    def publish(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("order_id", "best", F.explode("days").alias("day")).persist()
        touched = [row.day for row in dated.select("day").distinct().collect()]
        changes.append(dated, batch_id, partition_by=["day"])
        dated.unpersist()
        stored = changes.rows(StructType([*_best_lines_schema(), StructField("day", StringType())]))
        lines_of_day = stored.where(F.col("day").cast("string").isin(touched)).groupBy("day", "order_id").agg(F.min("best").alias("best"))
        first = _best_fields(lines_of_day.where(_day(f"best.{sales.CREATED_KEY}") == F.col("day").cast("string")))
        report = report_from_first_lines(first, customers, refunds).withColumn("day", F.col("date"))
        # A row without counts for each date replaces what was reported there, even if nothing is left.
        dates = spark.createDataFrame([(day,) for day in touched], "day string")
        reports.append(report.unionByName(dates, allowMissingColumns=True), batch_id)

    stream = (
        _best_line(lines, F.collect_set(_day(sales.CREATED_KEY)).alias("days"))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = _start_with_state(spark, stream)
    _run(query)


def _day(created_key: str) -> Column:
    return F.coalesce(date_of_key(created_key), F.lit("undated"))


def read_daily_city_sales(spark: SparkSession, output: str) -> DataFrame:
    """The current report: for each date, the rows of the last batch that touched it."""
    reported = ChangeLog(spark, f"{output.rstrip('/')}/report").rows(REPORT_SCHEMA)
    newest = reported.withColumn("_newest", F.max(BATCH_COLUMN).over(Window.partitionBy("day")))
    return newest.where((F.col(BATCH_COLUMN) == F.col("_newest")) & F.col("orders_count").isNotNull()).select(*sales.DAILY_COLUMNS)
