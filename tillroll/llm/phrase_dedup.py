"""Remove passages of words that already stood earlier in a collection.

Passages that recur are confirmed first (see `tillroll.llm.repeats`). Each chunk of
documents then gets an Aho-Corasick automaton of the passages known to recur in it,
and all its documents are streamed through that automaton to find every occurrence.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays, repeats

LENGTH = 20
GRAM = 6


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, _, first = arrays.words(data, bounds)
    return arrays.word_hashes(data, starts), first


def _letters(words: np.ndarray) -> str:
    """Two letters for each distinct word, from two alphabets, so that no match starts within a word.

    An automaton searches the letters that follow a state one by one, so a small alphabet is faster than one letter for each word.
    """
    numbers = np.unique(words, return_inverse=True)[1]
    base = int(np.sqrt(numbers.max())) + 1 if len(numbers) else 1
    digits = np.stack([numbers // base, numbers % base + base], axis=1) + 1
    return (digits + 0x800 * (digits >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


def _automaton(letters: str, begin: np.ndarray, found: dict[str, np.ndarray], length: int) -> ahocorasick.Automaton:
    """Automaton of the passages; each gives its length in words and its first place in the collection."""
    passages: dict[str, tuple[int, ...]] = {}
    columns = (begin, found["size"] + length, *(found[name] for name in ("first_doc", "first_chunk", "first_row", "first_at")))
    for start, size, *first in zip(*(column.tolist() for column in columns), strict=True):
        key, place = letters[2 * start : 2 * (start + size)], (size, *first)
        passages[key] = min(passages.get(key, place), place)
    automaton = ahocorasick.Automaton()
    for key, place in passages.items():
        automaton.add_word(key, place)
    automaton.make_automaton()
    return automaton


def _cut(left: pa.Table, right: pa.Table, length: int) -> pa.Table:
    """One chunk's documents without the passages that stood earlier."""
    left = repeats.by_doc(left)
    found, docs = repeats.runs(right), left["doc"].to_numpy()
    chunk = left["chunk"][0].as_py() if left.num_rows else 0
    parts, firsts, texts = [], [np.zeros(1, np.int64)], []
    for _, data, bounds in arrays.slices(left["text"]):
        values, first = _words(data, bounds)
        parts.append(values)
        firsts.append(first[1:] + firsts[-1][-1])
        text = data.tobytes()
        texts += [text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    bounds = np.concatenate(firsts)
    letters, automaton = "", None
    if len(found["row"]):
        letters = _letters(np.concatenate(parts))
        automaton = _automaton(letters, bounds[found["row"]] + found["at"], found, length)
    kept, removed, own = [], [], 0
    for row, text in enumerate(texts):
        words, doc = text.split(), int(docs[row])
        if doc == repeats.NO_ID or doc != docs[own] or text != texts[own]:
            own = row
        gone = np.zeros(len(words) + 1, np.int64)
        if automaton is not None and len(words) >= length:
            for last, (size, *first) in automaton.iter(letters[2 * bounds[row] : 2 * bounds[row + 1]]):
                end = last // 2
                start = end - size + 1
                if [doc, chunk, own, start] > first:
                    gone[start] += 1
                    gone[end + 1] -= 1
        stays = np.cumsum(gone[:-1]) == 0
        kept.append(b" ".join(compress(words, stays.tolist())) if not stays.all() else b" ".join(words))
        removed.append(len(words) - int(stays.sum()))
    return pa.table(
        {
            "rest": left["rest"],
            "n_words": pa.array(np.diff(bounds), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Cut every word covered by `length` consecutive words that also start earlier.

    Earlier means in a document with a smaller id, or further up in the same one, so
    the first copy of a passage stays. Passages are judged on the input, not on what is
    left of it. Words are separated by ASCII white space and compared as they are; a
    null text has none. Returns the input's columns but the text, with n_words,
    n_removed and kept (the words left, joined by one space). Rows that repeat a
    document id with the same text are one document: neither makes the other later. Rows
    with one id and different texts, and rows without an id, are documents of their own:
    of what they share one copy stays. A column of the input named like a result is replaced.
    """
    gram = max(1, min(GRAM, length // 2))
    placed, shards = repeats.dealt(docs, id_column, text_column, chunk_bytes)

    answers = repeats.repeated(placed, shards, _words, length, gram)
    rest = placed.schema["rest"].dataType
    out = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda left, right: _cut(left, right, length), f"rest {rest.simpleString()}, n_words long, n_removed long, kept string"
    )
    results = ["n_words", "n_removed", "kept"]
    return out.select(*[F.col(f"rest.`{name}`") for name in rest.names if name not in results], *results)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when passages of 20 words that stood earlier are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
