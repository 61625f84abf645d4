"""Readers for the sales job's raw inputs and for stored tables.

Raw exports are read with every leaf as text, so the meaning of a value
never depends on its neighbours; typing happens afterwards in
:mod:`tillroll.functions.cleaning`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

ITEM_SCHEMA = StructType(
    [
        StructField("sku", StringType()),
        StructField("qty", StringType()),
        StructField("unit_price", StringType()),
    ]
)

# One order record of a daily file, every leaf as text.
ORDER_RECORD_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("channel", StringType()),
        StructField("created_at", StringType()),
        StructField("payment_status", StringType()),
        StructField("items", ArrayType(ITEM_SCHEMA)),
    ]
)

ORDER_FIELDS = [f.name for f in ORDER_RECORD_SCHEMA.fields]

# Orders as the job sees them: the record plus where it came from.
ORDERS_SCHEMA = StructType(
    ORDER_RECORD_SCHEMA.fields
    + [StructField("source_file", StringType()), StructField("record_pos", LongType())]
)

CUSTOMER_COLUMNS = ("customer_id", "city", "is_active")
REFUND_COLUMNS = ("order_id", "amount", "created_at")

# Sentinel that never occurs in the exports: with it as the CSV null marker an
# unquoted empty field reads as null and a quoted empty field as ''.
_NO_NULL_TOKEN = "\u0000"


def scan_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """Header CSV with every field as text; columns are bound by header name.

    A missing file fails the read. Quoted empty fields stay empty strings,
    unquoted empty fields become null. When ``columns`` is given the result
    holds exactly those header columns, in that order. ``multi_line`` allows
    quoted line breaks inside fields, at the cost of reading each file in
    one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .csv(path)
    )
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the values."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("preferDate", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def schema_table(df: DataFrame, file_name: str) -> DataFrame:
    """One row per column of ``df``: file, column_name, 1-based position and SQL type name."""
    spark = df.sparkSession
    rows = [(file_name, f.name, i + 1, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "file string, column_name string, position int, data_type string")


def scan_daily_order_files(spark: SparkSession, folder: str, pattern: str = "orders_2025-03-*.json") -> DataFrame:
    """All daily order files of ``folder`` matching ``pattern``, one row per record.

    Each file holds one JSON array. The file name becomes ``source_file`` and
    the 0-based position of the record in its array ``record_pos``, which
    break ties between re-sent copies. Days without a file are skipped; a
    glob matching nothing, or a malformed file, fails the job instead of
    silently losing rows.

    A JSON array is not splittable, so each file is read by one task, record by record.
    """
    return order_records(spark.read, f"{folder.rstrip('/')}/{pattern}")


def scan_json_array(spark: SparkSession, path: str, schema: StructType = ORDER_RECORD_SCHEMA) -> DataFrame:
    """One multi-line JSON array file (or a folder of them) as one row per element.

    Leaves are read with the declared schema; a malformed file fails the
    read instead of turning into a null row.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


_QUOTED = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"""
# Text up to and with the next bracket that stands outside quotes, an unpaired quote, or the end.
_NEXT_BRACKET = re.compile(rf"""[^]["'{{}}]*+(?:{_QUOTED}[^]["'{{}}]*+)*+([]{{}}["']|\Z)""")
# A field's value given as a number; quoted texts are matched to be passed over.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_NUMBER_FIELD = re.compile(rf"({_QUOTED}\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])|{_QUOTED}")
_MAY_HOLD_NUMBER = re.compile(r""":(?<=["'\s]:)\s*+[-0-9]""")


def _numbers_as_text(record: str) -> str:
    """Put numbers in quotes, since Spark's parser would print them anew (1.20 as 1.2)."""
    if not _MAY_HOLD_NUMBER.search(record):
        return record
    return _NUMBER_FIELD.sub(lambda found: f'{found[1]}"{found[2]}"' if found[2] else found[0], record)


class _ArrayFile:
    """Cuts the lines of a JSON array file into the text of its records, holding one record at a time."""

    def __init__(self):
        self.depth = self.place = 0
        self.opening = self.between = ""
        self.record: list[str] = []

    def records(self, line: str) -> Iterator[tuple[int, str]]:
        """Place and text of each record that ends on the line."""
        start = 0
        for found in _NEXT_BRACKET.finditer(line):
            bracket = found[1]
            if not bracket:
                break
            if bracket in "\"'":
                raise ValueError(f"a text of record {self.place} does not end on its line")
            if not self.depth:
                if bracket != "{":
                    continue
                self._separate(line[start : found.end() - 1])
                if self.between != "," if self.place else self.between not in ("", "["):
                    raise ValueError(f"not a JSON array of records: {self.between[:100]!r} before record {self.place}")
                if not self.place:
                    self.opening = self.between
                self.between, start = "", found.end() - 1
            self.depth += 1 if bracket in "{[" else -1
            if not self.depth:
                self.record.append(line[start : found.end()])
                yield self.place, _numbers_as_text("\n".join(self.record))
                self.record, self.place, start = [], self.place + 1, found.end()
        if self.depth:
            self.record.append(line[start:])
        else:
            self._separate(line[start:])

    def _separate(self, text: str) -> None:
        self.between += "".join(text.split())

    def end(self) -> None:
        if self.depth or self.opening + self.between not in ("", "[]"):
            raise ValueError(f"the JSON array does not end after {self.place} records")


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of JSON array files, whose lines arrive file by file and in order."""
    path, file = None, _ArrayFile()
    for batch in batches:
        rows = []
        for line_path, name, line in zip(*(column.to_pylist() for column in batch.columns)):
            if line_path != path:
                file.end()
                path, file = line_path, _ArrayFile()
            rows += [(name, place, record) for place, record in file.records(line or "")]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["source_file", "record_pos", "record"])
    file.end()


def order_records(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """One row per record of the JSON array files at ``path``, with file name and position.

    Works for a batch or a stream. Spark's JSON reader would hold all records of an array at
    once, so the files are read line by line, cut into records, and Spark parses each of
    these. Memory follows the longest line or record, not the file. Multi-line CSV is the
    reader that gives a file's lines to one task in order; control characters cannot stand
    in JSON, so no line is split into fields.
    """
    lines = reader.format("csv").schema("line string").options(
        multiLine=True, lineSep="\n", sep="\u0001", quote="", mode="FAILFAST"
    ).load(path)
    texts = lines.select("_metadata.file_path", "_metadata.file_name", "line").mapInArrow(
        _cut_records, "source_file string, record_pos long, record string"
    )
    parsed = F.from_json("record", ArrayType(ORDER_RECORD_SCHEMA), {"mode": "FAILFAST"})
    # A generator, so that a later filter does not parse the records a second time.
    return texts.select(F.inline(parsed), "source_file", "record_pos")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """A text file, or a folder of part files, as ``value`` rows without line breaks."""
    return spark.read.text(path)


def scan_parquet_table(spark: SparkSession, path_or_name: str) -> DataFrame:
    """A stored columnar table by path (a folder or file) or by catalog name."""
    if "/" in path_or_name or path_or_name.endswith(".parquet"):
        return spark.read.parquet(path_or_name)
    return spark.read.table(path_or_name)


def inline_table(spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str) -> DataFrame:
    """Literal rows written in a job as a distributed table."""
    return spark.createDataFrame(list(rows), schema)


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
