"""Word counts over text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalized_words, split_on_space, split_words
from tillroll.operators.relational import top_k


def _count(words: DataFrame) -> DataFrame:
    # Partial counts per task before the shuffle keep frequent words cheap.
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def normalized_word_rows(lines: DataFrame, column: str = "value", unicode: bool = False) -> DataFrame:
    """One row per word after punctuation removal and lower-casing."""
    return lines.select(F.explode(normalized_words(column, unicode=unicode)).alias("word"))


def raw_word_rows(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per white-space separated token, case and punctuation kept."""
    return lines.select(F.explode(split_words(column, unicode_space=True)).alias("word"))


def word_count_normalized(lines: DataFrame, column: str = "value") -> DataFrame:
    return _count(normalized_word_rows(lines, column))


def word_count_unicode(lines: DataFrame, column: str = "value") -> DataFrame:
    return _count(normalized_word_rows(lines, column, unicode=True))


def word_count_raw(lines: DataFrame, column: str = "value") -> DataFrame:
    return _count(raw_word_rows(lines, column))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word (code point order), ranked 1..k."""
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def split_on_space_tokens(lines: DataFrame) -> DataFrame:
    """One row per single-space separated token with its 0-based position; empty tokens kept."""
    return lines.select("line_no", F.posexplode(split_on_space("value")).alias("pos", "token")).select(
        "line_no", F.col("pos").cast("int").alias("pos"), "token"
    )


def first_lines(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n lines with the smallest line number."""
    return lines.orderBy("line_no").limit(n).select("line_no", "value")


def approx_top_words(
    lines: DataFrame,
    column: str = "value",
    min_share: float = 0.001,
    max_share_left_out: float = 0.0005,
    items_tracked: int = 100_000,
) -> DataFrame:
    """Frequent normalized words found with a mergeable frequent-items sketch.

    Each task builds a sketch of at most ``items_tracked`` counters and the
    sketches are merged, so no task or shuffle holds the full vocabulary.
    The sketch's count error is at most about ``3.5 / items_tracked`` of the
    word total N. Every word with a share of at least ``min_share`` is
    returned and none below ``max_share_left_out``: the candidates are the
    ``1 / max_share_left_out`` best estimates, kept when their estimate
    reaches the midpoint of the two shares.
    """
    k = int(round(1 / max_share_left_out))
    threshold = (min_share + max_share_left_out) / 2
    word_rows = normalized_word_rows(lines, column)
    sketch = word_rows.agg(
        F.expr(f"approx_top_k(word, {k}, {items_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    candidates = sketch.select("n", F.explode("top").alias("e"))
    return candidates.where(F.col("e.count") >= F.col("n") * F.lit(threshold)).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("approx_count")
    )
