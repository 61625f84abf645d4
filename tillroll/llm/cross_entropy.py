"""Score documents by how much better a model of wanted text predicts them than a model of all text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays, ngram_model

#: Slots of the table of wanted ids, and how many of them Spark keeps in one bitmap.
SLOTS = 1 << 26
PART = 32768

_SCORED = "doc_id long, n_tokens long, target_loss double, background_loss double"


def _slot() -> Column:
    """A document's place in the table of wanted ids."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def _may_be_among(wanted: DataFrame):
    """A function of slots that is true for every wanted document and few others, so that few texts move to be joined.

    It holds one bit for each slot, 8 MB whatever the number of ids. More ids only let more other texts pass.
    """
    place = _slot() + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((SLOTS // PART, PART // 8), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    known = wanted.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def among(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy()
        return pd.Series((known.value[slots >> 3] >> (slots & 7)) & 1 == 1)

    return among


def cross_entropy_difference(docs: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Loss per token under both models, and their difference, for every document.

    `target` names the wanted documents by id. Both are models of word pairs with the same
    vocabulary, order and smoothing; the background model counts every document, the target
    model the wanted ones. The lower the difference, the more a document reads like the
    target. A text of fewer than two tokens has null losses, as all have where nothing is wanted.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), F.lit("").alias("lang"))
    wanted = target.select(F.col(id_column).cast("long").alias("doc_id")).distinct()
    # The same join at every size: the wanted ids may be too many for one machine's memory.
    chosen = rows.where(_may_be_among(wanted)(_slot())).join(wanted.hint("merge"), "doc_id", "left_semi")
    shards = ngram_model.shard_count(rows)
    words = ngram_model.vocabulary(rows, shards)
    models = [ngram_model.fit(texts, words, shards) for texts in (chosen, rows)]
    known = rows.sparkSession.sparkContext.broadcast((words, models))

    def score(batches):
        words, models = known.value
        for batch in batches:
            languages = ngram_model.language_keys(batch["lang"])
            sizes, losses = [np.zeros(0, np.int64)], ([np.zeros(0)], [np.zeros(0)])
            for row, data, bounds in arrays.slices(batch["text"]):
                pairs, first = words.pairs(data, bounds, languages[row : row + len(bounds) - 1])
                sizes.append(np.diff(first))
                for model, parts in zip(models, losses, strict=True):
                    parts.append(model.text_losses(pairs, first) / np.maximum(sizes[-1], 1))
            columns = [np.concatenate(parts) for parts in losses]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(sizes), pa.int64()), *(pa.array(x, pa.float64(), mask=np.isnan(x)) for x in columns)],
                ["doc_id", "n_tokens", "target_loss", "background_loss"],
            )

    return rows.mapInArrow(score, _SCORED).withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def quality_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return cross_entropy_difference(docs, good)
