"""Remove every byte string of a given length that occurs more than once in a collection.

Suffixes are ordered only through the first `length` bytes, by digits, most
significant first; groups still equal after the last digit are the repeated
strings. A digit is a hash of bytes, so equal suffixes meet without the text
being moved (see `tillroll.llm.repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays, repeats

LENGTH = 200


def _bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.BYTE_VALUES[data], bounds


def _among(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ids are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(ids), bool)
    return known[np.minimum(np.searchsorted(known, ids), len(known) - 1)] == ids


def remove_repeated_strings(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    chunk_bytes: int = 4 << 20,
    result_names: dict[str, str] | None = None,
) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts anywhere else.

    Texts are UTF-8 bytes; null counts as empty. All copies of a repeated string go,
    the first included, in one document or across several; strings that overlap
    count. Strings are judged on the input, not on what is left of it. Returns the
    input's columns but the text, with n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept (the bytes left, as binary). Rows that repeat a document id
    with the same text are copies like any other. A column of the input named like
    a result is replaced; `result_names` gives results other names.
    """
    gram = max(1, length // 3)
    placed, shards = repeats.dealt(docs, id_column, text_column, chunk_bytes)
    placed = placed.withColumn("doc", F.lit(0).cast("long"))  # all copies go, so none has to come first

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = repeats.by_doc(left)
        found = repeats.runs(right)
        whole = np.unique(found["id"].view(np.uint64))
        opened = repeats.OpenRegions(right)
        kept, sizes, removed, spans = [], [], [], []
        for row, data, bounds in arrays.slices(left["text"]):
            tokens, _ = _bytes(data, bounds)
            first, last, _, ids = repeats.regions(tokens, bounds, length, gram)
            starts, windows = opened.windows(row, bounds, tokens, length)
            again, single = _among(ids, whole), starts[_among(windows, whole)]
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, np.append(first[again], single), 1)
            np.add.at(change, np.append(last[again], single) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = bounds[:-1][bounds[:-1] < len(data)]
            opens[edges] = gone[edges]
            total, runs = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
            left_over = data[~gone].tobytes()
            ends = bounds - total[bounds]
            kept += [left_over[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes.append(np.diff(bounds))
            removed.append(np.diff(total[bounds]))
            spans.append(np.diff(runs[bounds]))
        counts = {name: np.concatenate(x or [np.zeros(0, int)]) for name, x in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans))}
        return pa.table({"rest": left["rest"]} | {k: pa.array(v, pa.int64()) for k, v in counts.items()} | {"kept": pa.array(kept, pa.binary())})

    answers = repeats.repeated(placed, shards, _bytes, length, gram)
    rest = placed.schema["rest"].dataType.simpleString()
    out = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, f"rest {rest}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    names = {name: (result_names or {}).get(name, name) for name in ("n_bytes", "n_removed", "n_spans", "kept")}
    others = [F.col(f"rest.`{name}`") for name in placed.schema["rest"].dataType.names if name not in names.values()]
    return out.select(*others, *[F.col(name).alias(new) for name, new in names.items()])


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when strings of 200 bytes that occur twice or more are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_strings(docs)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
