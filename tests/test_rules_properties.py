"""The value rules against plain-Python versions of them, over generated dirty text."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import cleaning

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
SHAPE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?")

EDGE = st.sampled_from(["", " ", "\t", "\xa0", " ", "\x1c", "\n", "  \t"])
NUMBERISH = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["2.5", "-2.7", "2.0", "1e2", "1E-1", ".5", "5.", "+3", "-0.00", "12,50", "NaN", "inf", "x", "", "--1", "1e", "0x10", "2d"]),
)
DIRTY_NUMBER = st.tuples(EDGE, NUMBERISH, EDGE).map("".join) | st.none()
FLAG = st.tuples(EDGE, st.sampled_from(["1", "true", "TRUE", "Yes", "y", "T", "t", "0", "no", "oui", "2", "", "vrai"]), EDGE).map("".join) | st.none()
DATE = st.one_of(
    st.tuples(st.integers(1999, 2031), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.tuples(st.integers(2023, 2026), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25), st.integers(0, 61),
              st.integers(0, 61)).map(lambda t: f"{t[0]}-{t[1]:02d}-{t[2]}  {t[3]}:{t[4]}:{t[5]}".replace("  ", " ")),
    st.sampled_from(["2024-02-29", "2025-02-29", "2100-02-29", "2000-02-29", "2025-03-01T10:00:00", "07/03/2025 10:15",
                     " 2025-03-01", "2025-03-01 ", "", "2025-3-7 9:05:03", "20250301", "2025-03-01 10:00"]),
) | st.none()


def strip(s: str) -> str:
    return s.strip()


def quantity(s):
    if s is None or not NUMBER.fullmatch(strip(s)):
        return 0
    value = float(strip(s))
    if not math.isfinite(value):
        return 0
    whole = math.trunc(value)
    return whole if -(2**31) <= whole < 2**31 else 0


def amount(s):
    if s is None or not NUMBER.fullmatch(strip(s)):
        return Decimal(0)
    try:
        value = Decimal(strip(s)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return value if abs(value) < Decimal(10) ** 14 else Decimal(0)


def flag(s):
    return s is not None and strip(s).lower() in ("1", "true", "yes", "y", "t")


def created_date(s):
    m = SHAPE.fullmatch(s) if s is not None else None
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    try:
        dt.date(y, mo, d)
    except ValueError:
        return None
    if m[4] is not None and not (int(m[4]) < 24 and int(m[5]) < 60 and int(m[6]) < 60):
        return None
    return f"{y:04d}-{mo:02d}-{d:02d}"


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(DIRTY_NUMBER, min_size=1, max_size=60))
def test_quantity_rule(spark, values):
    assert evaluate(spark, values, cleaning.coerce_quantity) == [quantity(v) for v in values]


@SETTINGS
@given(st.lists(DIRTY_NUMBER, min_size=1, max_size=60))
def test_amount_rule(spark, values):
    assert evaluate(spark, values, cleaning.coerce_amount) == [amount(v) for v in values]


@SETTINGS
@given(st.lists(FLAG, min_size=1, max_size=60))
def test_flag_rule(spark, values):
    assert evaluate(spark, values, cleaning.flag_from_text) == [flag(v) for v in values]


@SETTINGS
@given(st.lists(DATE, min_size=1, max_size=60))
def test_created_date_rule(spark, values):
    assert evaluate(spark, values, cleaning.created_date) == [created_date(v) for v in values]


def test_edge_space_is_python_white_space():
    assert {c for c in cleaning.EDGE_SPACE_CHARS} == {chr(i) for i in range(0x110000) if chr(i).isspace()}
