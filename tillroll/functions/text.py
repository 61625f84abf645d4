"""Column builders for tokenising text lines.

All of them are Java regular expressions evaluated by Spark, so word
counting never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are neither ASCII word characters nor ASCII white space.
ASCII_PUNCTUATION = r"[^\w\s]"
# Characters that are neither Unicode word characters nor Unicode white space.
UNICODE_PUNCTUATION = r"(?U)[^\w\s]"
# Runs of ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
ASCII_SPACE_RUN = r"[ \t\n\x0b\f\r]+"
# Runs of Unicode white space plus the separators U+001C..U+001F.
UNICODE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str, unicode: bool = False) -> Column:
    """Replace every character that is neither a word character nor white space by a space.

    With ``unicode=False`` word characters are ASCII letters, digits and
    underscore, so accented letters split words (``L'été`` gives ``L``, ``t``).
    """
    return F.regexp_replace(_col(c), UNICODE_PUNCTUATION if unicode else ASCII_PUNCTUATION, " ")


def change_case(c: Column | str, upper: bool = False) -> Column:
    """Lower- or upper-case text."""
    return F.upper(_col(c)) if upper else F.lower(_col(c))


def split_words(c: Column | str, unicode_space: bool = True) -> Column:
    """Array of the maximal runs of non-white-space characters; empty strings dropped."""
    pattern = UNICODE_SPACE_RUN if unicode_space else ASCII_SPACE_RUN
    return F.array_remove(F.split(_col(c), pattern), "")


def split_on_space(c: Column | str) -> Column:
    """Array of the pieces between single U+0020 spaces; empty pieces kept."""
    return F.split(_col(c), " ", -1)


def normalized_words(c: Column | str, unicode: bool = False) -> Column:
    """Words after punctuation removal and lower-casing."""
    cleaned = change_case(strip_punctuation(c, unicode=unicode))
    return split_words(cleaned, unicode_space=unicode)
