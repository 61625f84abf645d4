"""Expected results stated as SQL (DuckDB dialect) for the word counts, used by the tests."""

from __future__ import annotations

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_WS = r" \t\n\x0b\x0c\r"
# Python's str.split white space.
_UNICODE_WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _normalized_words(col: str) -> str:
    cleaned = f"lower(regexp_replace({col}, '[^A-Za-z0-9_{_ASCII_WS}]', ' ', 'g'))"
    return f"unnest(regexp_split_to_array({cleaned}, '[{_ASCII_WS}]+'))"


def _unicode_words(col: str) -> str:
    cleaned = (
        f"lower(regexp_replace({col}, '[^\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Nl}}\\p{{Pc}}\\x{{200c}}\\x{{200d}}"
        f"{_UNICODE_WS[1:-1]}]', ' ', 'g'))"
    )
    return f"unnest(regexp_split_to_array({cleaned}, '{_UNICODE_WS}+'))"


def _raw_words(col: str) -> str:
    return f"unnest(regexp_split_to_array({col}, '{_UNICODE_WS}+'))"


def _count(words: str, table: str = "text_lines") -> str:
    return f"""
SELECT word, count(*) AS count FROM (SELECT {words} AS word FROM {table})
WHERE word <> '' GROUP BY word
"""


def _top(count_sql: str) -> str:
    return f"""
WITH c AS ({count_sql})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""


WORD_COUNT_NORMALIZED_SQL = _count(_normalized_words("value"))
WORD_COUNT_UNICODE_SQL = _count(_unicode_words("value"))
WORD_COUNT_RAW_SQL = _count(_raw_words("value"))
WORD_COUNT_DOCUMENTS_SQL = _count(_normalized_words("text"), table="documents")
TOP_WORDS_NORMALIZED_SQL = _top(WORD_COUNT_NORMALIZED_SQL)
TOP_WORDS_RAW_SQL = _top(WORD_COUNT_RAW_SQL)

SPLIT_ON_SPACE_TOKENS_SQL = """
SELECT line_no, CAST(generate_subscripts(string_split(value, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(value, ' ')) AS token
FROM text_lines
"""

FIRST_TEXT_LINES_SQL = "SELECT line_no, value FROM text_lines ORDER BY line_no LIMIT 20"

# Written text lines read back: the same multiset of values.
WRITE_TEXT_LINES_SQL = "SELECT value FROM text_lines"
