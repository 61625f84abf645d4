"""Find phrases whose words stand together far more often than chance, for each language.

Every run of words has a Rabin-Karp fingerprint, read off the prefix polynomials of a
text in constant time. Only fingerprints and counts are shuffled, in three passes: words,
pairs, longer runs. A run is counted only if all its shorter parts were frequent, which
each pass looks up in a bitmap of fixed size that holds the frequent fingerprints of the
pass before. A crowded bitmap lets more through but never loses a phrase. The last pass
checks the occurrences of each remaining fingerprint against the words themselves and
writes out and counts only those phrases, so that no fingerprint decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.tables import stored

LONGEST = 5
LEAST = 100
TOP = 2000

#: Bits of a bitmap of frequent fingerprints, as a power of two: 16 MB.
BITMAP_BITS = 27
_PART_BITS = 15
_COUNTED = "lang string, phrase string, size int, print long, n long"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_ENDS_PIECE] = 32


class Runs:
    """The words of several texts, with fingerprints of all runs of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray):
        """`languages` holds a 64-bit number for the language of each text."""
        plain = _PLAIN[data]
        starts, ends, first = arrays.words(plain, bounds)
        sizes = np.diff(first)
        self.pieces = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts) + np.repeat(np.arange(len(sizes)), sizes)
        self.languages = np.repeat(languages, sizes)
        edges = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        letters = pa.py_buffer(plain[~arrays.SPACES[plain]])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), letters]).dictionary_encode()
        self.words, self.numbers = words.dictionary, words.indices.to_numpy()
        hashes = arrays.word_hashes(*_letters(self.words))[self.numbers]
        powers = np.multiply.accumulate(np.full(len(starts), _BASE, np.uint64))
        self.prefixes = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self.inverses = np.multiply.accumulate(np.full(len(starts), _INVERSE, np.uint64))

    def fingerprints(self, size: int) -> np.ndarray:
        """A fingerprint for each run of `size` words, different from language to language."""
        count = max(0, len(self.numbers) - size + 1)
        runs = (self.prefixes[size:][:count] - self.prefixes[:count]) * self.inverses[:count]
        return arrays.mixed(arrays.mixed(runs) ^ self.languages[:count])

    def candidates(self, size: int, frequent: list[np.ndarray]) -> np.ndarray:
        """Starts of the runs of `size` words within one piece whose parts are frequent as far as the bitmaps tell."""
        count = max(0, len(self.numbers) - size + 1)
        if size == 1:
            return np.arange(count)
        known = min(size - 1, len(frequent), 2)
        part = np.zeros(len(self.numbers) - known + 1 if count else 0, bool)
        starts = self.candidates(known, frequent)
        part[starts[holds(frequent[known - 1], self.fingerprints(known)[starts])]] = True
        whole = self.pieces[:count] == self.pieces[size - 1 :][:count]
        for place in range(size - known + 1):
            whole &= part[place:][:count]
        return np.flatnonzero(whole)

    def counted(self, starts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A first occurrence and the number of occurrences of each distinct run; runs that only share a fingerprint are told apart."""
        prints = self.fingerprints(size)
        while len(starts):
            _, first, group = np.unique(prints[starts], return_index=True, return_inverse=True)
            pointers = starts[first]
            same = self.languages[starts] == self.languages[pointers][group]
            for place in range(size):
                same &= self.numbers[starts + place] == self.numbers[pointers + place][group]
            yield pointers, np.bincount(group[same], minlength=len(first))
            starts = starts[~same]

    def table(self, pointers: np.ndarray, size: int, n: np.ndarray, names: dict[int, str], prints: np.ndarray) -> pa.RecordBatch:
        """The runs at some places written out, with their numbers of occurrences and fingerprints."""
        words = [self.words.take(pa.array(self.numbers[pointers + place])).cast(pa.large_string()) for place in range(size)]
        columns = [
            pa.array([names[number] for number in self.languages[pointers].tolist()], pa.string()),
            pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            pa.array(np.full(len(n), size), pa.int32()),
            pa.array(prints[pointers].view(np.int64)),
            pa.array(n, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "print", "n"])


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and where each word starts."""
    _, edges, data = words.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(edges or b"", np.int64)[: len(words)]


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[edges], np.diff(np.append(edges, len(values)))


def holds(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints a bitmap may hold."""
    slots = prints >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[Runs, dict[int, str]]]:
    """The texts of a batch, a few megabytes at a time, with the names of their languages."""
    groups = batch["lang"].dictionary_encode()
    names = groups.dictionary.to_pylist()
    numbers = np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)
    languages = numbers[groups.indices.to_numpy()]
    for row, data, bounds in arrays.slices(batch["text"], 4 << 20):
        yield Runs(data, bounds, languages[row : row + len(bounds) - 1]), dict(zip(numbers.tolist(), names, strict=True))


def _count_prints(texts: DataFrame, sizes: range, frequent: list[np.ndarray]) -> DataFrame:
    """Fingerprints of the candidate runs, with their number in a part of the texts (columns print, n)."""
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for batch in batches:
            for runs, _ in _runs(batch):
                found = [runs.fingerprints(size)[runs.candidates(size, known.value)] for size in sizes]
                prints, n = tally(np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n, pa.int64())], ["print", "n"])

    return texts.mapInArrow(count, "print long, n long")


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word of each language, with its fingerprint."""

    def count(batches):
        for batch in batches:
            for runs, names in _runs(batch):
                prints, places, size = runs.fingerprints(1), np.zeros(len(names) * len(runs.words), np.int64), len(runs.words)
                groups = np.searchsorted(np.array(sorted(names), np.uint64), runs.languages)
                keys = groups * size + runs.numbers
                places[keys] = np.arange(len(keys))
                keys, n = tally(keys)
                yield runs.table(places[keys], 1, n, names, prints)

    found = texts.mapInArrow(count, _COUNTED)
    return found.groupBy("lang", "phrase", "size").agg(F.first("print").alias("print"), F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, sizes: range, frequent: list[np.ndarray]) -> DataFrame:
    """Runs whose fingerprints are frequent, written out, with the number of their occurrences."""
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for batch in batches:
            for runs, names in _runs(batch):
                for size in sizes:
                    prints, starts = runs.fingerprints(size), runs.candidates(size, known.value)
                    starts = starts[holds(known.value[min(size, 3) - 1], prints[starts])]
                    for pointers, n in runs.counted(starts, size):
                        yield runs.table(pointers, size, n, names, prints)

    return texts.mapInArrow(count, _COUNTED).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _bitmap(counted: DataFrame, least: int) -> np.ndarray:
    """The fingerprints counted `least` times or more, as a bitmap."""
    frequent = counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slots = frequent.select(F.shiftrightunsigned("print", 64 - BITMAP_BITS).alias("slot"))
    part, bit = F.shiftright("slot", _PART_BITS), F.col("slot").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    parts = slots.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")).toArrow()
    bitmap = np.zeros((1 << (BITMAP_BITS - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for number, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bitmap[number] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _scores(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """For each phrase of two words or more, the cut with the lowest score."""
    exact = lambda column: F.col(column).cast("decimal(38,0)")
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "size", "a", "cut",
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(totals, "lang").withColumns({"above": 1000 * exact("a") * exact("n"), "below": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "size", "a", "best.l", "best.r", "n", "best.score")


def collocations(
    docs: DataFrame, *, text_column: str = "text", language_column: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP
) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    Texts are lower-cased (A-Z) and split at .,;:!? and line breaks into pieces, and
    those at spaces and tabs into words. Phrases have 2 to `longest` words and occur
    `least` times or more within pieces, overlaps included (a). Cut in two, with l and r
    occurrences of the parts and n words in the language, a phrase scores
    floor(1000 * a * n / (l * r)); the cut with the lowest score counts, of equal ones the
    first. A phrase that a longer one always contains is left out. Returns lang, rank,
    phrase, a, l, r, n and score; ties go to the more frequent phrase, then to the smaller
    text. A null language is `und`; null and empty texts have no words.
    """
    language = F.coalesce(F.col(f"`{language_column}`").cast("string"), F.lit("und"))
    texts = docs.select(language.alias("lang"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    words = stored(_count_words(texts))
    frequent = [_bitmap(words, least)]
    frequent.append(_bitmap(_count_prints(texts, range(2, 3), frequent), least))
    if longest > 2:
        frequent.append(_bitmap(_count_prints(texts, range(3, longest + 1), frequent), least))
    phrases = _count_phrases(texts, range(2, longest + 1), frequent)
    counts = stored(words.drop("print").union(phrases).where(F.col("n") >= least))
    scored = _scores(counts, words.groupBy("lang").agg(F.sum("n").alias("n")))
    inner = [F.array_join(F.slice(F.split("phrase", " "), start, F.col("size") - 1), " ") for start in (1, 2)]
    covered = counts.where("size > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("n").alias("longer"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang"))
