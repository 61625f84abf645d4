"""Column builders that turn dirty export text into typed values.

Every function here returns a ``Column`` made only of built-in Spark
expressions, so the work stays inside whole-stage code generation and runs
on the executors. None of them needs to know the whole table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# White space stripped from the edges of values: the ASCII controls tab,
# line feed, vertical tab, form feed, carriage return, the separators
# U+001C..U+001F, space, next line, no-break space, ogham space, the spaces
# U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space (Python's str.strip set).
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text spellings of an active customer flag, compared after stripping edge
# white space and lower-casing.
ACTIVE_FLAG_TOKENS = ("1", "true", "yes", "y", "t")

# Lower-cased payment statuses that count as paid in the status mapping.
PAID_STATUS_TOKENS = ("paid", "p", "ok", "yes")

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Anything else (comma decimals, words, NaN, inf) is
# treated as unparsable.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Money is parsed into this exact decimal type and summed exactly, so totals
# do not depend on how rows are partitioned; it is published as double.
MONEY = "decimal(27,10)"

# created_at layout: y-M-d with an optional " H:m:s", one- or two-digit
# fields, nothing else around it.
CREATED_AT_SHAPE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, no-break spaces included).

    A character-set trim, much cheaper per value than a regular expression.
    """
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def flag_from_text(c: Column | str) -> Column:
    """True exactly when the stripped, lower-cased text is an active token; null is false."""
    token = F.lower(strip_edges(c))
    return F.coalesce(token.isin(*ACTIVE_FLAG_TOKENS), F.lit(False))


def normalize_flag(c: Column | str, data_type: DataType = StringType()) -> Column:
    """Boolean flag from a column of any type.

    Booleans pass through, numbers are true when non-zero, text follows
    :func:`flag_from_text`; null is always false.
    """
    col = _col(c)
    if isinstance(data_type, BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(data_type, NumericType):
        return F.coalesce(col != 0, F.lit(False))
    return flag_from_text(col.cast("string"))


def is_paid(c: Column | str, case_sensitive: bool = False) -> Column:
    """Payment status equals ``paid``; not trimmed, so ``" paid"`` is not paid; null is not paid."""
    col = _col(c)
    value = col if case_sensitive else F.lower(col)
    return F.coalesce(value == F.lit("paid"), F.lit(False))


def normalize_status(c: Column | str) -> Column:
    """Map a raw status to ``paid`` or ``other``; shorthand spellings of paid are accepted."""
    return F.when(F.lower(_col(c)).isin(*PAID_STATUS_TOKENS), F.lit("paid")).otherwise(F.lit("other"))


def number_text(c: Column | str) -> Column:
    """The stripped text when it is a plain finite number, else null."""
    text = strip_edges(c)
    return F.when(text.rlike(NUMBER_TEXT), text)


def coerce_quantity(c: Column | str) -> Column:
    """Integer quantity: the number truncated toward zero; null or unparsable gives 0.

    A number beyond the integer range fails the job rather than change a total.
    """
    return F.coalesce(number_text(c).try_cast("double").cast("int"), F.lit(0))


def quantity_has_fraction(c: Column | str) -> Column:
    """True when the text is a finite number with a non-zero fractional part."""
    as_double = number_text(c).try_cast("double")
    return F.coalesce(as_double % 1 != 0, F.lit(False))


def coerce_amount(c: Column | str) -> Column:
    """Exact decimal amount (price or refund); null, unparsable, NaN or infinite gives 0.

    A number of more than 17 digits before the point fails the job rather than change a total.
    """
    return F.coalesce(amount_or_null(c), F.lit(0).cast(MONEY))


def amount_or_null(c: Column | str) -> Column:
    """Exact decimal amount, or null when the text is not a finite decimal.

    A negative number too small for the type becomes its smallest negative value, so it keeps its sign.
    """
    text = number_text(c)
    amount = text.cast(MONEY)
    return F.when((amount == 0) & (text.try_cast("double") < 0), F.lit("-0.0000000001").cast(MONEY)).otherwise(amount)


def created_sort_key(c: Column | str) -> Column:
    """Sortable ``yyyy-MM-dd HH:mm:ss`` text of a created_at, null when it does not parse.

    The text must be y-M-d or y-M-d H:m:s with one- or two-digit fields and
    a real calendar date and time. Zero-padded fixed-width text orders
    chronologically and carries no time zone, so the result never depends on
    the session zone. Validation is arithmetic (month lengths, leap years),
    with no exception-driven parsing on bad values.
    """
    col = _col(c)
    parts = F.split(col, "[- :]")
    text = [F.try_element_at(parts, F.lit(i + 1)) for i in range(6)]
    year, month, day, hour, minute, second = [t.try_cast("int") for t in text]
    padded = [F.lpad(t, 2, "0") for t in text]
    has_time = F.size(parts) == 6
    leap = ((year % 4) == 0) & (((year % 100) != 0) | ((year % 400) == 0))
    month_days = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    date_ok = month.between(1, 12) & day.between(1, month_days)
    time_ok = ~has_time | ((hour < 24) & (minute < 60) & (second < 60))
    clock = F.when(has_time, F.concat_ws(":", padded[3], padded[4], padded[5])).otherwise(F.lit("00:00:00"))
    key = F.concat(text[0], F.lit("-"), padded[1], F.lit("-"), padded[2], F.lit(" "), clock)
    shaped = F.coalesce(col.rlike(CREATED_AT_SHAPE), F.lit(False))
    return F.when(shaped & date_ok & time_ok, key)


def date_of_key(key: Column | str) -> Column:
    """``yyyy-MM-dd`` part of a :func:`created_sort_key` (null stays null)."""
    return F.substring(_col(key), 1, 10)


def created_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of a created_at, null when it does not parse."""
    return date_of_key(created_sort_key(c))


def parse_guard(c: Column | str, parsed: Column, witness: Column, what: str = "created_at") -> Column:
    """True when ``parsed`` is not null; raises when it is and ``witness`` is true.

    Meant as an extra join condition, with ``witness`` a column of the other
    side: a condition that spans both sides stays in the join, and Spark
    evaluates it only on key-matched pairs, so exactly the rows that survive
    the join fail the job. As a plain projection the check could be moved
    below the join by filter pushdown and fail on rows the join drops.
    """
    col = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"unparsable {what}: "), F.coalesce(col, F.lit("NULL"))))
    return F.when(parsed.isNotNull(), F.lit(True)).otherwise(F.when(witness, failure).cast("boolean"))


def day_token(date_text: Column | str) -> Column:
    """``YYYYMMDD`` token of a ``yyyy-MM-dd`` date, naming a daily export."""
    return F.regexp_replace(_col(date_text), "-", "")


def format_money(c: Column | str, fmt: str = "%.2f") -> Column:
    """Printf-formatted money text; null stays null (an empty CSV field).

    ``%.Nf`` rounds the exact value of the double to the nearest, so 2.675, which is
    stored as slightly less, gives 2.67. A true tie goes to the even digit.
    """
    value = _col(c).cast("double")
    digits = re.fullmatch(r"%\.([0-6])f", fmt)
    text = F.format_string(fmt, value)
    if digits:
        scale = 10 ** int(digits[1])
        # value * scale as a rounded product and its exact error, from halves that multiply exactly.
        product = value * F.lit(float(scale))
        spread = value * F.lit(134217729.0)
        high = spread - (spread - value)
        error = (high * F.lit(float(scale)) - product) + (value - high) * F.lit(float(scale))
        below = F.floor(product)
        rest = product - below
        up = (rest > 0.5) | ((rest == 0.5) & ((error > 0) | ((error == 0) & (below % 2 != 0))))
        units = (below + F.when(up, 1).otherwise(0)).cast("decimal(38,0)")
        exact = (units.cast("decimal(28,0)") / F.lit(scale).cast("decimal(8,0)")).cast(f"decimal(30,{digits[1]})").cast("string")
        # Larger doubles have no digits left to round.
        text = F.when(F.abs(value) < 1e9, exact).otherwise(text)
    return F.when(value.isNotNull(), text)


def cast_to_string(c: Column | str) -> Column:
    """Any value as text."""
    return _col(c).cast("string")
