"""Jobs over typed sales lines (city, product, quantity, unit price)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import (
    distinct_rows,
    reduce_by_key,
    sorted_value_lists,
    top_k,
)


def line_amount() -> F.Column:
    """quantity x unit_price as a double; null when either is null."""
    return (F.col("quantity") * F.col("unit_price")).cast("double")


def _revenue() -> F.Column:
    """Exact total of the line amounts, so that equal totals are ties however the rows are split.

    A quantity or price too large for it stops the job; none is left out.
    """
    return F.sum(F.col("quantity").cast("decimal(11,0)") * F.col("unit_price").cast("decimal(26,8)"))


def shop_line_amounts(lines: DataFrame) -> DataFrame:
    """Per-row line amount."""
    return lines.select("id", line_amount().alias("amount"))


def city_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per city (null is one city), highest first, ties by city."""
    per_city = lines.groupBy("city").agg(_revenue().alias("total_revenue"))
    ordered = per_city.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last())
    return ordered.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def product_quantity_totals(lines: DataFrame) -> DataFrame:
    """Sum of quantity per product (null if every quantity is null)."""
    return reduce_by_key(lines, "product", "quantity", "total_quantity")


def product_quantity_lists(lines: DataFrame) -> DataFrame:
    """Every non-null quantity per product, sorted ascending, duplicates kept."""
    return sorted_value_lists(lines, "product", "quantity", "quantities").withColumnRenamed("_key", "product")


def group_by_parity(lines: DataFrame) -> DataFrame:
    """Line ids grouped by the non-negative parity of their quantity (null quantity is the null key)."""
    parity = F.pmod(F.col("quantity"), F.lit(2)).cast("bigint")
    return sorted_value_lists(lines, parity, "id", "ids").withColumnRenamed("_key", "parity")


def distinct_shop_lines(lines: DataFrame) -> DataFrame:
    """Sales lines without exact duplicate rows."""
    return distinct_rows(lines)


def total_quantity(lines: DataFrame) -> DataFrame:
    """Whole-table fold: total units and number of lines, in exactly one row."""
    return lines.agg(F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("line_count"))


def top_products_by_revenue(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest revenue, ranked; null products left out."""
    per_product = (
        lines.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(_revenue().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    best = top_k(per_product, [F.col("revenue").desc(), F.col("product").asc()], k)
    return best.withColumn("revenue", F.col("revenue").cast("double"))


def large_quantity_lines(lines: DataFrame, threshold: int = 6) -> DataFrame:
    """Lines whose quantity is above ``threshold``; null quantity fails."""
    return lines.where(F.col("quantity") > threshold)
