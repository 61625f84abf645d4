"""Distributed writers for the sales job's tables and exports.

Replacing tables without deleting anything
------------------------------------------
Every table is a folder holding committed versions ``v_<run id>``. A write commits a new version (Spark's output committer
writes the ``_SUCCESS`` marker only after every task has finished), and
readers resolve the newest committed version. So:

* a table is replaced atomically: readers see the old version until the new
  one is complete, and a job lost half-way leaves no visible partial output;
* rows that only an earlier run produced are not part of the current version;
* the writers never remove a file or folder. Old versions stay until a
  retention job prunes them.

Run ids sort by creation time, so "newest" is a name comparison. A catalog table can
name the current version as well. CSV exports get plain names in
:mod:`tillroll.sinks.delivery`.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.cleaning import day_token, format_money

VERSION_PREFIX = "v_"
SUCCESS_MARKER = "_SUCCESS"


def new_run_id() -> str:
    """A run id that sorts after every earlier one: UTC time, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as Hadoop's own."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed versions of ``folder``, oldest first."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                names.append(name)
    return sorted(names)


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Path of the newest committed version of ``folder``; fails when there is none."""
    versions = committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no committed version under {folder}")
    return f"{folder.rstrip('/')}/{versions[-1]}"


def next_version_path(folder: str, run_id: str | None = None) -> str:
    return f"{folder.rstrip('/')}/{VERSION_PREFIX}{run_id or new_run_id()}"


# --- tables ------------------------------------------------------------------------------


def publish_table(df: DataFrame, target: str, name: str, run_id: str | None = None) -> str:
    """Replace table ``name`` under ``target`` with ``df`` (Parquet); returns the new version path.

    An empty ``df`` still creates the table with its columns and types.
    """
    path = next_version_path(f"{target.rstrip('/')}/{name}", run_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current contents of table ``name`` under ``target``."""
    return spark.read.parquet(current_version_path(spark, f"{target.rstrip('/')}/{name}"))


def publish_catalog_table(df: DataFrame, name: str, location_root: str, run_id: str | None = None) -> str:
    """Replace catalog table ``name`` by a new committed version under ``location_root``.

    The data goes to a new version folder (see :func:`publish_table`), and the table is
    then pointed at it in one step, so readers always find either the old or the new
    rows. No file is deleted. A managed table, or one with other columns, is refused
    rather than dropped. Returns the new version path.
    """
    path = publish_table(df, location_root, name.split(".")[-1], run_id)
    point_catalog_table(df.sparkSession, name, path)
    return path


def point_catalog_table(spark: SparkSession, name: str, path: str) -> None:
    """Let catalog table ``name`` show the Parquet files at ``path``; it is created if missing."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; refusing to replace it and delete its data")
    columns = [[(field.name, field.dataType) for field in table.schema] for table in (spark.read.table(name), spark.read.parquet(path))]
    if columns[0] != columns[1]:
        raise ValueError(f"{name} has other columns than the new rows; drop it first")
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


# --- CSV exports -------------------------------------------------------------------------


def _csv_writer(df: DataFrame, sep: str, encoding: str, line_sep: str):
    return (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", line_sep)
    )


def report_as_text(
    df: DataFrame, money_columns: Sequence[str], float_format: str = "%.2f"
) -> DataFrame:
    """Every column as text: money printed with ``float_format``, other values as Spark prints them."""
    cols = []
    for f in df.schema.fields:
        if f.name in money_columns:
            cols.append(format_money(f.name, float_format).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_csv_export(
    df: DataFrame,
    folder: str,
    sort_keys: Sequence[str],
    money_columns: Sequence[str] = (),
    sep: str = ";",
    encoding: str = "utf-8",
    float_format: str = "%.2f",
    line_sep: str = "\n",
) -> None:
    """Write ``df`` as one sorted CSV part file with header into a new ``folder``.

    Sorted ascending by ``sort_keys`` with nulls first. The single file is
    written by one task, which suits a report (its size is bounded by its
    keys, not by the input).
    """
    text = report_as_text(df, money_columns, float_format)
    ordered = text.repartition(1).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in sort_keys])
    _csv_writer(ordered, sep, encoding, line_sep).csv(folder)


DAY_PARTITION = "daily_summary"


def write_csv_by_day(
    df: DataFrame,
    folder: str,
    date_column: str,
    sort_keys: Sequence[str],
    money_columns: Sequence[str] = (),
    sep: str = ";",
    encoding: str = "utf-8",
    float_format: str = "%.2f",
    line_sep: str = "\n",
) -> None:
    """One CSV part file per non-null date into a new ``folder``, in folders ``daily_summary=YYYYMMDD``; the date column is kept.

    Rows with a null date go to Spark's folder for null partitions. (A filter on the
    date would reach below the report's joins and hide orders whose date must fail the
    job.) Rows are shuffled by day so each day's file is written by one task, sorted
    like the single export.
    """
    text = report_as_text(df, money_columns, float_format)
    dated = text.withColumn(DAY_PARTITION, day_token(date_column))
    ordered = dated.repartition(DAY_PARTITION).sortWithinPartitions(
        DAY_PARTITION, *[F.col(k).asc_nulls_first() for k in sort_keys]
    )
    _csv_writer(ordered, sep, encoding, line_sep).partitionBy(DAY_PARTITION).csv(folder)


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";") -> DataFrame:
    """Data lines of an export read back as text; empty fields as empty strings."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_csv_by_day(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], sep: str = ";") -> DataFrame:
    """Data lines of per-day files as text, with the ``day_token`` of each file's name."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    if not paths:
        return spark.createDataFrame([], StructType([StructField("day_token", StringType()), *schema]))
    df = spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).csv(list(paths))
    token = F.regexp_extract("_metadata.file_name", r"(\d{8})\.csv$", 1)
    return df.select(token.alias("day_token"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


# --- quarantine and text ---------------------------------------------------------------------


def write_rejects(rejects: DataFrame, folder: str, sep: str = ";", encoding: str = "utf-8") -> None:
    """Quarantine CSV of rejected item lines (no array column) into a new ``folder``; written even when empty."""
    flat = rejects.select(*[f.name for f in rejects.schema.fields if not f.dataType.typeName() == "array"])
    _csv_writer(flat, sep, encoding, "\n").csv(folder)


def write_text_lines(lines: DataFrame, folder: str, column: str = "value") -> None:
    """Text part files, one value per line, plus a success marker; fails if ``folder`` exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)


REJECTS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("order_id", "customer_id", "channel", "created_at", "payment_status")]
    + [
        StructField("source_file", StringType()),
        StructField("record_pos", LongType()),
        StructField("item_pos", IntegerType()),
        StructField("item_sku", StringType()),
        StructField("item_qty", IntegerType()),
        StructField("item_unit_price", DoubleType()),
    ]
)


def read_rejects(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The quarantine read back with its column types; empty fields are null, quoted empties ''."""
    return (
        spark.read.schema(REJECTS_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def output_root(spark: SparkSession) -> str:
    """The shared folder the session names for job outputs.

    The checkpoint directory (``spark.checkpoint.dir``) when set, else the
    SQL warehouse directory; both are cluster settings, so outputs land on
    shared storage. Nothing is set here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_folder(spark: SparkSession, name: str) -> str:
    """A job's own folder under :func:`output_root`, the same in every run."""
    return f"{output_root(spark)}/tillroll/{name}"
