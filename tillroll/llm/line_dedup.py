"""Drop lines that several documents share, all but the copy in the last document.

Every long line becomes a 128-bit hash with its document and position. The hashes are
dealt into ranges, sorted by document within each line, and streamed: the document met
first keeps the line, and once there are enough documents the others lose it. A line
that a large share of all documents holds fills several ranges; what is still open at
the ends of a range is settled in a small table afterwards. The result is a compressed
bitmap of the lines to keep for each document, so no text moves to find them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import stored

SHORTEST = 20
DOCUMENTS = 3

_SPACES = " \t\n\v\f\r"
_PLACE = pa.schema({"high": pa.int64(), "low": pa.int64(), "doc": pa.int64(), "version": pa.int64(), "line": pa.int32()})
_DECIDED = _PLACE.append(pa.field("docs", pa.int64()))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents as doc, version (tells texts with one id apart), text and row (all other columns); those without an id come first."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    doc = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(-(2**63)))
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_column])
    return docs.select(doc.alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"), others.alias("row"))


def _long_lines(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Hash, document and position of every line of `shortest` characters or more."""
    for batch in batches:
        digests, rows, lines = [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            for number, line in enumerate(text.split("\n")):
                key = line.strip(_SPACES)
                if len(key) >= shortest:
                    digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
                    rows.append(row)
                    lines.append(number)
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        places = pa.array(rows, pa.int64())
        columns = [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch["doc"].take(places), batch["version"].take(places)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int32())], schema=_PLACE)


def _decisions(rows: Iterator[tuple], documents: int) -> Iterator[tuple]:
    """Rows of one range that lose their line, with null `docs`, and those left open at its ends.

    Of an open line, the first document's rows carry the number of its documents in this
    range, and other rows 0. At most `documents` documents of one line are held at a time.
    """
    opened, first = [], True
    for _, same_line in groupby(rows, itemgetter(0, 1)):
        seen, keeping, waiting = 0, [], []
        for _, lines in groupby(same_line, itemgetter(2, 3)):
            seen += 1
            if seen == 1:
                keeping = list(lines)
            elif seen < documents:
                waiting += lines
            else:
                for row in (*waiting, *lines):
                    yield (*row, None)
                waiting = []
        opened = [(*row, seen) for row in keeping] + [(*row, 0) for row in waiting]
        if first:
            yield from opened
            opened, first = [], False
    yield from opened


def _stream(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for part in batched(_decisions(rows, documents), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), _DECIDED, strict=True)], schema=_DECIDED)


def _dropped_lines(texts: DataFrame, shortest: int, documents: int) -> DataFrame:
    """Document, version and number of every line to drop."""
    lines = texts.select("doc", "version", "text").mapInArrow(
        lambda batches: _long_lines(batches, shortest), "high long, low long, doc long, version long, line int"
    )
    latest = [F.col("doc").desc(), F.col("version").desc()]
    # A range never ends within a document, so each is counted once.
    ranges = lines.repartitionByRange("high", "low", *latest).sortWithinPartitions("high", "low", *latest, "line")
    decided = stored(
        ranges.mapInArrow(lambda batches: _stream(batches, documents), "high long, low long, doc long, version long, line int, docs long")
    )
    opened = decided.where("docs is not null")
    holders = opened.groupBy("high", "low", "doc", "version").agg(F.max("docs").alias("docs"))
    shared = holders.groupBy("high", "low").agg(F.sum("docs").alias("docs"), F.max(F.struct("doc", "version")).alias("last"))
    settled = opened.drop("docs").join(shared.where(F.col("docs") >= documents), ["high", "low"]).where(F.struct("doc", "version") < F.col("last"))
    return decided.where("docs is null").select("doc", "version", "line").union(settled.select("doc", "version", "line"))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for size, gone in zip(batch["n_lines"].to_pylist(), batch["gone"].to_pylist(), strict=True):
            keep = np.ones(size, bool)
            keep[gone or []] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(maps, pa.binary())], ["doc", "version", "n_lines", "n_dropped", "keep"])


def _line_bitmaps(texts: DataFrame, shortest: int, documents: int) -> DataFrame:
    gone = _dropped_lines(texts, shortest, documents).groupBy("doc", "version").agg(F.collect_set("line").alias("gone"))
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    sizes = texts.groupBy("doc", "version").agg(F.max(n_lines.cast("long")).alias("n_lines"))
    sized = sizes.join(gone, ["doc", "version"], "left")
    sized = sized.select("doc", "version", "n_lines", F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), "gone")
    return sized.mapInArrow(_bitmaps, "doc long, version long, n_lines long, n_dropped long, keep binary")


def line_bitmaps(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST, documents: int = DOCUMENTS
) -> DataFrame:
    """Which lines of each document stay: doc_id, version, n_lines, n_dropped and keep.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased.
    A line of at least `shortest` characters held by at least `documents` documents stays
    only in the one with the largest id, there in every place. `keep` holds one bit for
    each line, first line in the highest bit, compressed with zlib. A null or empty text
    is one empty line. Equal rows are one document; rows with one id and different texts
    are documents of their own, told apart by `version` (xxhash64 of the text), and rows
    without an id come before all others.
    """
    found = _line_bitmaps(_keyed(docs, id_column, text_column), shortest, documents)
    return found.withColumn("doc", F.nullif("doc", F.lit(-(2**63)))).withColumnRenamed("doc", "doc_id")


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, dropped, keep in zip(batch["text"].to_pylist(), batch["n_dropped"].to_pylist(), batch["keep"].to_pylist(), strict=True):
            if dropped:
                lines = text.split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                text = "\n".join(line for line, bit in zip(lines, bits.tolist(), strict=True) if bit)
            kept.append(text)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["n_lines"], batch["n_dropped"], pa.array(kept, pa.string())], ["row", "n_lines", "n_dropped", "kept"])


def drop_shared_lines(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST, documents: int = DOCUMENTS
) -> DataFrame:
    """Every row without the lines that :func:`line_bitmaps` drops.

    Returns the input's columns but the text, with n_lines (before dropping), n_dropped
    and kept (the lines left, joined by line breaks; a text left without any is empty).
    A column of the input named like a result is replaced.
    """
    texts = _keyed(docs, id_column, text_column)
    joined = texts.join(_line_bitmaps(texts, shortest, documents), ["doc", "version"])
    schema = T.StructType([texts.schema["row"]]).add("n_lines", "long").add("n_dropped", "long").add("kept", "string")
    out = joined.select("row", "text", "n_lines", "n_dropped", "keep").mapInArrow(_kept_lines, schema)
    results = schema.names[1:]
    return out.select(*[F.col(f"row.`{name}`") for name in schema["row"].dataType.names if name.lower() not in results], *results)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that three or more documents hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
