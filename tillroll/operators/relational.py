"""Reusable relational operators built from DataFrame primitives.

These are the general forms of steps the sales job and its examples use:
ranking, keep-first per key, top-k, grouped value lists, set operations and
join variants. Each returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key by ``order``; nulls in keys form their own key.

    Filtering ``row_number() == 1`` lets Spark apply a window group limit on
    both sides of the shuffle, so a hot key is cut to one row per map task
    before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, with an optional 1-based rank column first.

    ``order`` must be a total order for the result to be repeatable. Spark
    plans sort-plus-limit as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so nothing big reaches one task.
    """
    limited = df.orderBy(*order).limit(k)
    if rank_name is None:
        return limited
    # The limited frame holds at most k rows, so ranking it in one window is cheap.
    ranked = limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in limited.columns])


def limit_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by a key; the key makes the choice repeatable."""
    return df.orderBy(*order).limit(n)


def sorted_value_lists(df: DataFrame, key: Column | str, value: str, name: str) -> DataFrame:
    """One row per key with every non-null value, sorted ascending, duplicates kept.

    Values are first counted per (key, value) with a map-side combine, so the
    shuffle carries each distinct value once per partition however skewed the
    keys are; the list is then rebuilt from (value, count) pairs. A key whose
    values are all null gets an empty list.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    keyed = df.select(key_col.alias("_key"), F.col(value).alias("_value"))
    counted = keyed.groupBy("_key", "_value").agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy("_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("_value").isNotNull(), F.struct("_value", "_n")))).alias("_pairs")
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["_value"], p["_n"].cast("int"))))
    return pairs.select(F.col("_key"), expanded.alias(name))


def flatten_struct(df: DataFrame, column: str, prefix: str = "", fields: Sequence[str] | None = None) -> DataFrame:
    """Replace a struct column by one column per field, named ``prefix + field``.

    With ``fields`` only those are kept, in that order; otherwise every field
    of the struct's schema.
    """
    names = list(fields) if fields is not None else df.schema[column].dataType.names
    others = [c for c in df.columns if c != column]
    return df.select(*others, *[F.col(column).getField(n).alias(prefix + n) for n in names])


def reduce_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key`` (null when every value is null); partial sums before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows without exact duplicates (null equal to null)."""
    return df.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by position, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables aligned by column name; columns missing on one side become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both tables.

    Spark plans this as a distinct over a semi join of ``a`` against ``b``:
    pass the larger table as ``a``, so the smaller one is the side that can
    be broadcast and the distinct is pre-aggregated in every task.
    """
    return a.intersect(b)


JOIN_TYPES = ("inner", "left", "right", "full")


def join_variants(a: DataFrame, b: DataFrame, key: str, a_cols: Sequence[str], b_cols: Sequence[str]) -> DataFrame:
    """Inner, left, right and full outer joins of ``a`` and ``b`` on ``key``, stacked.

    All four come from one full outer join: a row belongs to ``inner`` when
    both sides are present, to ``left`` when ``a`` is, to ``right`` when ``b``
    is, and always to ``full``. That is one shuffle instead of four. Null
    keys never match.
    """
    left = a.select(F.col(key).alias("_a_key"), *a_cols, F.lit(True).alias("_in_a"))
    right = b.select(F.col(key).alias("_b_key"), *b_cols, F.lit(True).alias("_in_b"))
    joined = left.join(right, F.col("_a_key") == F.col("_b_key"), "full")
    in_a = F.col("_in_a").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    kinds = F.array(
        F.when(in_a & in_b, F.lit("inner")),
        F.when(in_a, F.lit("left")),
        F.when(in_b, F.lit("right")),
        F.lit("full"),
    )
    exploded = joined.select("*", F.explode(F.filter(kinds, lambda t: t.isNotNull())).alias("join_type"))
    return exploded.select(
        "join_type",
        F.col("_a_key").alias(f"a_{key}"),
        *a_cols,
        F.col("_b_key").alias(f"b_{key}"),
        *b_cols,
    )


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for several actions and release it afterwards.

    Cached blocks lost with an executor are recomputed from lineage, so a
    lost executor costs time, not results.
    """
    persisted = df.persist(level)
    try:
        yield persisted
    finally:
        persisted.unpersist()
