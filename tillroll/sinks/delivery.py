"""Deliver a run's results under the plain names that consumers rely on.

Spark names its part files itself. The writers here let the executors write each export
as one part file in a staging folder, and then rename it to its plain name, which moves
no data. A delivery replaces all files of its kind: those of an earlier run, also ones
that this run no longer has, are set aside in ``_earlier/<run id>`` of the same folder.
Readers pass over names that start with ``_``, and nothing is ever deleted.

A job lost before its delivery leaves the earlier files in place; one lost during it is
put right by running it again.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks import files

SUMMARY_FILE = "daily_summary_all.csv"
DAY_FILE = re.compile(r"daily_summary_\d{8}\.csv")
REJECTS_FILE = "rejects_items.csv"


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder that readers see; none where it does not exist."""
    fs, path = files.file_system(spark, folder)
    found = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(name for name in found if name[0] not in "._")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = files.file_system(spark, source)
    _, to = files.file_system(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(path, to):
        raise OSError(f"could not move {source} to {target}")


def part_file(spark: SparkSession, folder: str) -> str:
    """The one part file of a staged export."""
    parts = [name for name in _names(spark, folder) if name.startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"{folder} holds {len(parts)} part files, expected one")
    return f"{folder}/{parts[0]}"


def deliver(spark: SparkSession, folder: str, staged: Mapping[str, str], replaces: re.Pattern | str, run_id: str) -> None:
    """Put staged files in place under their names (name -> staged path).

    Earlier files whose whole name matches ``replaces`` are set aside; others are not touched.
    """
    folder = folder.rstrip("/")
    earlier = [name for name in _names(spark, folder) if name in staged or re.fullmatch(replaces, name)]
    for name in sorted({*earlier, *staged}):
        if name in earlier:
            _move(spark, f"{folder}/{name}", f"{folder}/_earlier/{run_id}/{name}")
        if name in staged:
            _move(spark, staged[name], f"{folder}/{name}")


def stage_summary(report: DataFrame, folder: str, run_id: str, **layout) -> dict[str, str]:
    """Write the daily report as one sorted CSV file; returns its plain name and where it waits."""
    path = f"{folder.rstrip('/')}/_staged/{run_id}/summary"
    files.write_csv_export(report, path, **layout)
    return {SUMMARY_FILE: part_file(report.sparkSession, path)}


def stage_days(report: DataFrame, folder: str, run_id: str, date_column: str = "date", **layout) -> dict[str, str]:
    """Write the daily report as one sorted CSV file for each date; rows without a date get none."""
    path, spark = f"{folder.rstrip('/')}/_staged/{run_id}/days", report.sparkSession
    files.write_csv_by_day(report, path, date_column, **layout)
    plain = {f"{name.replace('=', '_')}.csv": name for name in _names(spark, path)}
    return {name: part_file(spark, f"{path}/{day}") for name, day in plain.items() if DAY_FILE.fullmatch(name)}


def stage_rejects(rejects: DataFrame, folder: str, run_id: str, sep: str = ";", encoding: str = "utf-8") -> dict[str, str]:
    """Write the quarantine as one CSV file, with its header also when it is empty.

    One task writes the file; finding the rejected lines is spread over all.
    """
    path = f"{folder.rstrip('/')}/_staged/{run_id}/rejects"
    files.write_rejects(rejects.repartition(1), path, sep, encoding)
    return {REJECTS_FILE: part_file(rejects.sparkSession, path)}


def day_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the delivered files for single dates."""
    return [f"{folder.rstrip('/')}/{name}" for name in _names(spark, folder) if DAY_FILE.fullmatch(name)]


def delivered(spark: SparkSession, folder: str, schema: str, sep: str = ";") -> DataFrame:
    """What a folder and a catalog schema hold: kind (file or table), name and number of data records.

    All files are read in one pass. A line break within quotes ends no record.
    """
    names = _names(spark, folder)
    listed = spark.createDataFrame([("file", name) for name in names], "kind string, name string")
    read = spark.read.schema("first string").option("header", True).option("multiLine", True).option("sep", sep).option("escape", '"')
    out = listed.withColumn("rows", F.lit(0).cast("bigint"))
    if names:
        records = read.csv([f"{folder.rstrip('/')}/{name}" for name in names]).select(F.col("_metadata.file_name").alias("name"))
        counts = records.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
        out = listed.join(counts, "name", "left").select("kind", "name", F.coalesce("rows", F.lit(0)).alias("rows"))
    for table in sorted(table.name for table in spark.catalog.listTables(schema) if not table.isTemporary):
        rows = spark.read.table(f"`{schema}`.`{table}`").agg(F.count(F.lit(1)).alias("rows"))
        out = out.union(rows.select(F.lit("table"), F.lit(table), "rows"))
    return out
