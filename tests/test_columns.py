"""Column builders on small hand-made rows, including odd values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import cleaning, text


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_flag_tokens_with_edge_space(spark):
    values = [" Yes ", "T", "2", "", None, " true\t", " y ", "oui", "FALSE", "1", "0"]
    got = _values(spark, values, cleaning.flag_from_text)
    assert got == [True, True, False, False, False, True, True, False, False, True, False]


def test_flag_from_typed_columns(spark):
    df = spark.createDataFrame([(True, 0), (None, 3), (False, None)], "b boolean, n int")
    rows = df.select(
        cleaning.normalize_flag("b", df.schema["b"].dataType), cleaning.normalize_flag("n", df.schema["n"].dataType)
    ).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, True), (False, False)]


def test_quantity_truncates_and_zeroes(spark):
    values = ["2.5", "2.0", "x", " 3", "", None, "-1", "-2.7", "NaN", "inf", "1e2"]
    assert _values(spark, values, cleaning.coerce_quantity) == [2, 2, 0, 3, 0, 0, -1, -2, 0, 0, 100]


def test_amount_is_exact_and_zeroes_non_finite(spark):
    values = ["-2.50", "error", "NaN", "inf", "12,50", " 7.1 ", None, "", "-0.00", "20"]
    got = _values(spark, values, cleaning.coerce_amount)
    expected = ["-2.5", "0", "0", "0", "0", "7.1", "0", "0", "0", "20"]
    assert got == [Decimal(e) for e in expected]


def test_refund_sums_are_exact(spark):
    df = spark.createDataFrame([("-0.1",), ("-0.2",)], "v string")
    total = df.agg(F.sum(cleaning.coerce_amount("v")).cast("double")).first()[0]
    assert total == -0.3


def test_paid_status_is_case_insensitive_and_untrimmed(spark):
    values = ["paid", "PAID", "Paid", " paid", "paid ", None, "pending"]
    assert _values(spark, values, cleaning.is_paid) == [True, True, True, False, False, False, False]


def test_normalize_status(spark):
    values = ["paid", "P", "ok", "YES", " paid", None, "pending"]
    got = _values(spark, values, cleaning.normalize_status)
    assert got == ["paid", "paid", "paid", "paid", "other", "other", "other"]


def test_created_at_parsing(spark):
    values = [
        "2025-3-1",
        "2025-03-01 10:00:00",
        "2025-3-7 9:05:03",
        "2025-02-30 10:00:00",
        "2025-03-01T10:00:00",
        "07/03/2025 10:15",
        "",
        None,
        " 2025-03-01",
        "2025-03-01 24:00:00",
    ]
    dates = _values(spark, values, cleaning.created_date)
    assert dates == ["2025-03-01", "2025-03-01", "2025-03-07", None, None, None, None, None, None, None]
    keys = _values(spark, values[:3], cleaning.created_sort_key)
    assert keys == ["2025-03-01 00:00:00", "2025-03-01 10:00:00", "2025-03-07 09:05:03"]


def test_money_format_keeps_null_empty(spark):
    got = _values(spark, [1.0, -2.5, None, 1234.567], cleaning.format_money, "double")
    assert got == ["1.00", "-2.50", None, "1234.57"]


def test_day_token(spark):
    assert _values(spark, ["2025-03-01", None], cleaning.day_token) == ["20250301", None]


def test_ascii_punctuation_splits_accents(spark):
    words = _values(spark, ["L'été est là, non?"], lambda c: text.normalized_words(c))
    assert words == [["l", "t", "est", "l", "non"]]


def test_unicode_punctuation_keeps_accents(spark):
    words = _values(spark, ["L'été «est» là…"], lambda c: text.normalized_words(c, unicode=True))
    assert words == [["l", "été", "est", "là"]]


def test_raw_split_on_unicode_space(spark):
    words = _values(spark, ["a b\tc  d\x1ce", "   ", ""], lambda c: text.split_words(c))
    assert words == [["a", "b", "c", "d", "e"], [], []]


def test_split_on_single_space_keeps_empty(spark):
    parts = _values(spark, [" a  b ", ""], text.split_on_space)
    assert parts == [["", "a", "", "b", ""], [""]]


def test_money_is_rounded_from_the_exact_value(spark):
    values = [2.675, 1.005, 0.125, 0.375, -2.675, -0.125, 1.115, 0.285, 1234567.895, 12.0, 0.0, -4.1, 98765432109.5, None]
    rows = spark.createDataFrame([(k, value) for k, value in enumerate(values)], "k int, value double").orderBy("k")
    found = [tuple(row) for row in rows.select(cleaning.format_money("value"), cleaning.format_money("value", "%.1f")).collect()]
    assert found[:-1] == [(f"{value:.2f}", f"{value:.1f}") for value in values[:-1]]
    assert found[-1] == (None, None)
