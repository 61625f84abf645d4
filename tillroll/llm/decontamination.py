"""Find benchmark items in documents, allowing for some changed characters.

An item may differ in a number of characters, its error budget. Cut into one piece more
than that, it keeps at least one piece unchanged, so exact hits of the pieces find every
candidate place. Myers' bit-parallel edit distance then settles each.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERRORS = 0.05
BLOCK_CHARS = 1 << 20


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """An item in errors + 1 pieces of nearly equal length, with their starts."""
    edges = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def best_distance(item: str, text: str, enough: int = 0) -> int:
    """Least edit distance between an item and any part of a text; stops early at `enough`."""
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    masks: dict[str, int] = {}
    for place, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << place
    up, down, distance = full, 0, len(item)
    least = distance
    for letter in text:
        equal = masks.get(letter, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(across | up) & full, up & across
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        across = equal | down
        up, down = fall | ~(across | rise) & full, rise & across
        if distance < least:
            least = distance
            if least <= enough:
                break
    return least


class ItemFinder:
    """Automaton of the pieces of a block of items."""

    def __init__(self, items: dict[int, str], errors: float):
        self.items = {item: (text, int(errors * len(text))) for item, text in items.items()}
        found: dict[str, list[tuple[int, int]]] = {}
        for item, (text, budget) in self.items.items():
            for start, piece in pieces(text, budget):
                found.setdefault(piece, []).append((item, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def items_in(self, text: str) -> list[int]:
        """Items within their error budget of some part of a text."""
        text, found, tried = plain(text), set(), set()
        for end, places in self.automaton.iter(text) if self.items else ():
            for item, offset in places:
                start = end + 1 - offset
                if item in found or (item, start) in tried:
                    continue
                tried.add((item, start))
                words, budget = self.items[item]
                begin = max(0, start)
                if text.startswith(words, begin) or best_distance(words, text[max(0, start - budget) : start + len(words) + budget], budget) <= budget:
                    found.add(item)
        return sorted(found)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    result_column: str = "item_ids",
    errors: float = ERRORS,
) -> DataFrame:
    """Every document with the sorted ids of the items that it holds.

    Case and white space do not count; an item may differ by an edit distance of 5 % of
    its length. Items go out in blocks of about a million characters, each of which all
    documents pass, so the number of items is not limited. Null and blank items are never
    found, and a null text holds none. Items with equal ids must be equal. A column named
    like the result is replaced.
    """
    docs = docs.drop(result_column)
    wanted = items.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).where("id is not null and text is not null")
    place = docs.columns.index(text_column)
    block: dict[int, str] = {}
    out, size = docs.withColumn(result_column, F.expr("cast(array() as array<long>)")), 0

    def searched(found: DataFrame, block: dict[int, str]) -> DataFrame:
        known = docs.sparkSession.sparkContext.broadcast(dict(block))

        def search(batches):
            finder = ItemFinder(known.value, errors)
            for batch in batches:
                before = batch.column(batch.num_columns - 1).to_pylist()
                texts = batch.column(place)
                ids = [sorted({*old, *finder.items_in(text.as_py() or "")}) for old, text in zip(before, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.list_(pa.int64()))], batch.schema.names)

        return found.mapInArrow(search, found.schema)

    for row in wanted.toLocalIterator():
        text = plain(row.text)
        if text:
            block[row.id] = text
            size += len(text)
        if size >= BLOCK_CHARS:
            out, block, size = searched(out, block), {}, 0
    return searched(out, block) if block else out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), F.size("item_ids").cast("long").alias("n_items"), "item_ids")
