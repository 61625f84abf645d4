"""Data-quality operators: field checks, stage counts and table reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


class MissingFieldError(ValueError):
    """Raised when a required field is absent or never filled."""


def field_presence(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """Per required field of a struct column: lines, non-null lines and an ok flag.

    ``ok`` is true when the field exists in the struct and (there are no
    lines or at least one line fills it). One aggregation pass computes all
    fields.
    """
    struct_type = df.schema[struct_col].dataType
    present = set(struct_type.names) if isinstance(struct_type, StructType) else set()
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in fields:
        filled = F.count(F.col(struct_col).getField(f)) if f in present else F.lit(0).cast("bigint")
        aggs.append(filled.alias(f"_nn_{f}"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col("lines").alias("lines"),
            F.col(f"_nn_{f}").alias("non_null"),
            (F.lit(f in present) & ((F.col("lines") == 0) | (F.col(f"_nn_{f}") > 0))).alias("ok"),
        )
        for f in fields
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_ok(check: DataFrame, what: str = "required fields") -> None:
    """Fail before any write when a check table has a row with ``ok`` false."""
    bad = [r["field"] for r in check.where(~F.col("ok")).select("field").collect()]
    if bad:
        raise MissingFieldError(f"{what} missing or never filled: {bad}")


def stage_counts(stages: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per stage with the row counts of its input and output.

    Each stage's input and output rows are tagged and stacked, then counted
    in one aggregation; all stages form one plan, so Spark can share the
    scans and exchanges they have in common.
    """
    parts = []
    for name, before, after in stages:
        tagged = before.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionAll(
            after.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
        )
        parts.append(
            tagged.agg(
                F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"),
            ).select(F.lit(name).alias("stage"), "rows_in", "rows_out")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(c: Column) -> Column:
    return c.cast("string")


def reconcile_tables(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    rtol: float = 1e-6,
    atol: float = 1e-9,
) -> DataFrame:
    """Distributed diff of two tables matched on ``keys`` (null equal to null).

    One row per key only in ``a`` (``missing_in_b``), only in ``b``
    (``missing_in_a``), present more than once in either (``duplicate_key``),
    and per differing column of a matched key (``value_differs``). Numbers
    differ when ``|a - b| > atol + rtol * |b|``, text when unequal, and a
    null against a value always. A difference in column names, order or
    types adds one ``schema`` row with null keys.

    Both sides are first reduced to one row per key, so the full outer join
    is one-to-one whatever the duplicates.
    """
    values = [c for c in a.columns if c not in keys]
    key_out = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]

    def per_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.first(c, ignorenulls=False).alias(c) for c in values if c in df.columns],
        )

    pa, pb = per_key(a).alias("a"), per_key(b).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = pa.join(pb, cond, "full")
    in_a, in_b = F.col("a._n").isNotNull(), F.col("b._n").isNotNull()
    dup = (F.col("a._n") > 1) | (F.col("b._n") > 1)
    b_types = dict((f.name, f.dataType) for f in b.schema.fields)

    def differs(c: str) -> Column:
        va, vb = F.col(f"a.{c}"), F.col(f"b.{c}")
        one_null = va.isNull() != vb.isNull()
        numeric = isinstance(a.schema[c].dataType, NumericType) and isinstance(b_types.get(c), NumericType)
        if numeric:
            gap = F.abs(va.cast("double") - vb.cast("double")) > F.lit(atol) + F.lit(rtol) * F.abs(vb.cast("double"))
        else:
            gap = _as_text(va) != _as_text(vb)
        return one_null | F.coalesce(gap, F.lit(False))

    issue_null = F.lit(None).cast("string")
    entries = [
        F.when(in_a & ~in_b, F.struct(F.lit("missing_in_b").alias("issue"), issue_null.alias("column_name"),
                                       issue_null.alias("value_a"), issue_null.alias("value_b"))),
        F.when(in_b & ~in_a, F.struct(F.lit("missing_in_a").alias("issue"), issue_null.alias("column_name"),
                                       issue_null.alias("value_a"), issue_null.alias("value_b"))),
        F.when(dup, F.struct(F.lit("duplicate_key").alias("issue"), issue_null.alias("column_name"),
                             issue_null.alias("value_a"), issue_null.alias("value_b"))),
    ]
    for c in values:
        if c not in b_types:
            continue
        entries.append(
            F.when(
                in_a & in_b & ~dup & differs(c),
                F.struct(
                    F.lit("value_differs").alias("issue"),
                    F.lit(c).alias("column_name"),
                    _as_text(F.col(f"a.{c}")).alias("value_a"),
                    _as_text(F.col(f"b.{c}")).alias("value_b"),
                ),
            )
        )
    issues = joined.select(*key_out, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    out = issues.select(*keys, "e.issue", "e.column_name", "e.value_a", "e.value_b")
    same_schema = [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]
    if same_schema:
        return out
    spark = a.sparkSession
    schema_row = spark.createDataFrame(
        [tuple([None] * len(keys)) + ("schema", None, ",".join(a.columns), ",".join(b.columns))],
        out.schema,
    )
    return out.unionByName(schema_row)
