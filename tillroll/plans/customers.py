"""Customers over time: their history across exports, how they come back, and what their cities are called."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.cleaning import date_of_key
from tillroll.plans import sales
from tillroll.sinks import files as sinks

VERSION_COLUMNS = ["customer_id", "city", "is_active"]
HISTORY_SCHEMA = "customer_id string, city string, is_active boolean, valid_from string, valid_to string"
HISTORY_TABLE = "customer_history"


def next_history(history: DataFrame, customers: DataFrame, day: str) -> DataFrame:
    """The history after the raw export of ``day`` (yyyy-MM-dd).

    A version is a distinct id, city and activity, null equal to null. New ones start
    on ``day``; open ones that the export lacks end on it. What an earlier export of the
    same day did is taken back first, so applying one again, or a corrected one, leaves
    what applying it once would. A version that comes back later starts a new row.
    """
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    current = sales.customers_clean(customers).select(*VERSION_COLUMNS, F.lit(None).cast("string").alias("valid_from"), F.lit(True).alias("exported"))
    still_open = before.where("valid_to is null").select(*VERSION_COLUMNS, "valid_from", F.lit(False).alias("exported"))
    # Grouping treats nulls as equal and needs no join; repeated export rows combine before the shuffle.
    merged = still_open.union(current).groupBy(*VERSION_COLUMNS).agg(F.max("valid_from").alias("valid_from"), F.max("exported").alias("exported"))
    opened = merged.select(*VERSION_COLUMNS, F.coalesce("valid_from", F.lit(day)).alias("valid_from"), F.when(~F.col("exported"), F.lit(day)).alias("valid_to"))
    return before.where("valid_to is not null").unionByName(opened)


def apply_export(spark: SparkSession, target: str, customers: DataFrame, day: str) -> str:
    """Bring the stored history under ``target`` up to the export of ``day``; returns its new version's path.

    The history starts empty. Exports must come in order of their days.
    """
    if sinks.committed_versions(spark, f"{target.rstrip('/')}/{HISTORY_TABLE}"):
        history = sinks.read_table(spark, target, HISTORY_TABLE)
        latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if latest and latest > day:
            raise ValueError(f"the history already holds the export of {latest}; {day} comes too late")
    else:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    return sinks.publish_table(next_history(history, customers, day), target, HISTORY_TABLE)


def customers_as_of(history: DataFrame, day: str) -> DataFrame:
    """The customer versions that held on ``day``: what a report rerun as of then should see."""
    held = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.where(held).select(*VERSION_COLUMNS)


@F.pandas_udf(StringType())
def _city_key(cities: pd.Series) -> pd.Series:
    """Composed characters (Unicode NFC), no white space at the ends, lower case; null for a blank name."""
    return cities.map(lambda city: None if city is None else unicodedata.normalize("NFC", city).strip().lower() or None)


def city_name_dictionary(customers: DataFrame) -> DataFrame:
    """Each spelling of a city with the preferred one: the most frequent that differs only in case, edge white space or composition.

    Spellings are counted first, so each distinct one is composed once, however many customers have it.
    """
    counted = customers.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("customer_rows"))
    keyed = counted.select("city", "customer_rows", _city_key("city").alias("name")).where("name is not null")
    best = keyed.groupBy("name").agg(F.min(F.struct((-F.col("customer_rows")).alias("fewer"), "city")).alias("best"))
    return keyed.join(best, "name").select("city", F.col("best.city").alias("preferred_city"), "customer_rows")


def week_start(date_text: Column) -> Column:
    """The Monday of a yyyy-MM-dd date's week, as a date."""
    day = F.to_date(date_text, "yyyy-MM-dd")
    return F.date_sub(day, F.weekday(day))


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order week who ordered again, by weeks later, with their share of that week's newcomers.

    Orders count by their first line. They are cut down to one row per customer and week
    before customers are gathered, so an account with a tenth of all orders has no more
    rows than there are weeks.
    """
    kept = sales.kept_lines(sales.order_item_lines(sales.paid_orders(orders)))
    first = sales.first_line_per_order(kept).where(F.col("customer_id").isNotNull() & F.col(sales.CREATED_KEY).isNotNull())
    weeks = first.select("customer_id", week_start(date_of_key(sales.CREATED_KEY)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("customer_id")))
    later = (F.datediff("week", "cohort") / 7).cast("int")
    counts = cohorts.groupBy("cohort", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select(F.col("cohort").cast("string").alias("cohort_week"), "weeks_later", "customers", (F.col("customers") / size).alias("retention"))
