"""Score a text's quality by the labels of the labelled texts most like it.

Texts are compared by form, not by topic: three-letter patterns of character classes,
weighted and reduced to a few latent dimensions by a singular value decomposition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import arrays

LABELLED = 4000
BUCKETS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 256

#: Character classes: lower case and longer characters, upper case, digits, space, line break, other white space; other ASCII as itself.
_CLASSES = np.arange(10, 266, dtype=np.uint32)
_CLASSES[97:123] = _CLASSES[128:] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[9, 11, 12, 13]] = 6
_CLASSES[32], _CLASSES[10] = 4, 5


def features(column: pa.Array | pa.ChunkedArray):
    """Rows of pattern shares for a few hundred texts at a time; the last column is the share of words equal to the one before."""
    for _, data, bounds in arrays.slices(column):
        classes = _CLASSES[data]
        patterns = (classes[:-2] * 65536 + classes[1:-1] * 256 + classes[2:]) * np.uint32(2654435761) >> np.uint32(21)
        inside = arrays.within(bounds, 3)
        starts, _, first = arrays.words(data, bounds)
        hashes = arrays.word_hashes(data, starts)
        again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        again[first[first < len(hashes)]] = False
        same = np.append(0, np.cumsum(again))
        for row in range(0, len(bounds) - 1, BLOCK):
            edges = bounds[row : row + BLOCK + 1]
            lengths = np.diff(edges)
            span = slice(edges[0], min(edges[-1], len(patterns)))
            doc = np.repeat(np.arange(len(lengths)), lengths)[: span.stop - span.start]
            chosen = inside[span]
            cells = np.bincount(doc[chosen] * BUCKETS + patterns[span][chosen], minlength=len(lengths) * BUCKETS)
            out = np.zeros((len(lengths), BUCKETS + 1), np.float32)
            out[:, :-1] = cells.reshape(len(lengths), BUCKETS) / np.maximum(lengths, 1)[:, None]
            words = first[row : row + len(lengths) + 1]
            out[:, -1] = np.diff(same[words]) / np.maximum(np.diff(words), 1)
            yield np.sqrt(out)


@dataclass
class Neighbours:
    """Labelled texts as unit vectors in the latent space, and the way into it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        vectors = rows @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by similarity; 0 for a text without any pattern."""
        if not len(self.labels):
            return np.zeros(len(rows))
        alike = self.place(rows) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        weights = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0).astype(np.float64) ** 16
        votes = (weights * self.labels[nearest]).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-30)
        return np.clip(np.where(rows.any(axis=1), votes, 0), 0, 1)


def learn(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Neighbours:
    """Fit the latent space on about 4,000 labelled documents, chosen by a hash of their id, or on all if there are fewer."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("id is not null and label is not null")
    share = min(1.0, LABELLED / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share)).limit(2 * LABELLED)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")

    def describe(batches):
        for batch in batches:
            found = [row for part in features(batch["text"]) for row in part]
            yield pa.RecordBatch.from_arrays([batch["label"], arrays.lists(found, pa.float32())], ["label", "features"])

    table = rows.select("label", "text").mapInArrow(describe, "label double, features array<float>").toArrow()
    values = arrays.flat(table["features"], np.float32).reshape(-1, BUCKETS + 1)
    if not len(values):
        return Neighbours(np.zeros((BUCKETS + 1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    rarity = np.log((1 + len(values)) / (1 + np.count_nonzero(values, axis=0))).astype(np.float32) + 1
    weighted = values * rarity
    _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = (axes[:, : -DIMENSIONS - 1 : -1] * rarity[:, None]).astype(np.float32)
    model = Neighbours(projection, np.zeros(0), table["label"].to_numpy())
    model.vectors = model.place(values)
    return model


def score_quality(docs: DataFrame, model: Neighbours, *, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Every document with a score between 0 and 1: higher where more of the labelled texts like it are good.

    The whole text counts. A null or empty text, or one of fewer than three bytes, scores 0,
    as all do where nothing is labelled. A column named like the score is replaced.
    """
    docs = docs.drop(score_column)
    known = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def score(batches):
        for batch in batches:
            scores = [known.value.score(rows) for rows in features(batch.column(place))]
            values = pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, score_column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one in three, by a hash of the id, is held out of the learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    scored = score_quality(docs, learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
