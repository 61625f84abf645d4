"""Name a text's language by which language's sample helps most to compress it."""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
LANGUAGES = 250
SAMPLES = 100
SAMPLE_BYTES = 2048
BLOCK = 1024
NARROW = 0.02

_LETTER = re.compile(r"[^\W\d_]")
_OTHERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case letters with one space for all else: case, figures and marks say little about a language."""
    return _OTHERS.sub(" ", text.lower()).encode()


def language_samples(labelled: DataFrame, *, text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """A dictionary of about 200 KB for each language: the beginnings of some 100 texts, chosen by their hash.

    The commonest 250 languages are learned. Only this sample goes to the driver; which
    texts are in it does not depend on how the rows are stored.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(value) for lang, count in counts.items() for value in (lang, min(1.0, 2 * SAMPLES / count))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.try_element_at(share, "lang")
    found: dict[str, set[bytes]] = {}
    for row in rows.where(drawn).select("lang", F.left("text", F.lit(SAMPLE_BYTES)).alias("text")).toLocalIterator():
        found.setdefault(row.lang, set()).add(_letters(row.text))
    return {lang: b"\n".join(sorted(texts)[:SAMPLES]) for lang, texts in sorted(found.items(), key=lambda item: -counts[item[0]])}


def _compressors(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, sample in samples.items():
        dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        out[lang] = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return out


def name_language(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """Language, score and whether the margin is wide enough, over all blocks of a text."""
    if not text or not compressors or not _LETTER.search(text):
        return UNKNOWN, 0.0, False
    data = _letters(text)
    blocks = [data[start : start + BLOCK] for start in range(0, len(data), BLOCK)]
    sizes = [(sum(len(compressor.compress(block)) for block in blocks), lang) for lang, compressor in compressors.items()]
    sizes.sort(key=lambda found: found[0])
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], margin / (margin + NARROW), margin >= NARROW


def identify_languages(docs: DataFrame, samples: dict[str, bytes], *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every document: doc_id, lang_pred, score and certain.

    Each text is compressed whole, in blocks of 1 KB that start afresh from a language's
    sample; the language with the smallest sum wins, of equals the commonest. The score is 0.5 where
    the runner-up needs 2 % more bytes, and `certain` is false below that margin. A null
    text, or one without a letter, is `und` with score 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(samples)

    def identify(batches):
        compressors = _compressors(known.value)
        for batch in batches:
            found = [name_language(text.as_py(), compressors) for text in batch["text"]]
            langs, scores, certain = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())],
                ["doc_id", "lang_pred", "score", "certain"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(identify, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, certain boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in five, by a hash of the id, is held out of the learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    out = identify_languages(docs, language_samples(docs.where(~held_out)))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
