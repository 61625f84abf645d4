"""Prepare a document collection for training, stage by stage.

Run it over a folder that holds documents.parquet, labels.parquet and benchmark.parquet:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/corpus_tokens")

Each stage works on all that the one before it kept. Its result is written to the
session's shared folder, so a lost executor costs only the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, near_duplicates, piece_tokenizer, quality_neighbours, string_dedup
from tillroll.llm.tables import stored


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not use."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as poor. Without labels, all stay."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = quality_neighbours.learn(docs, labels)
    if not len(model.labels):
        return docs
    score = _free_name(docs, "quality_score")
    return quality_neighbours.score_quality(docs, model, score_column=score).where(F.col(score) >= 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, rows without an id last.

    Rows get a key of their own, so those that repeat an id or have none are told apart.
    """
    key = _free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(keyed, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    ids = keyed.select(key, F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("place"))
    first = groups.join(ids, key).groupBy("component_id").agg(F.min("place").alias("place"))
    return keyed.join(first.select(f"place.{key}"), key, "left_semi").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur twice or more; n_chars follows. Characters cut in half go as well."""
    names = {name: _free_name(docs, name) for name in ("n_bytes", "n_removed", "n_spans", "kept")}
    cut = string_dedup.remove_repeated_strings(docs, result_names=names)
    text = F.replace(F.make_valid_utf8(F.col(names["kept"]).cast("string")), F.lit("�"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col(names["n_removed"]) > 0, text).otherwise(F.col(names["kept"]).cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = _free_name(docs, "item_ids")
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), result_column=found)
    return leaks.where(F.size(found) == 0).drop(found)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document left."""
    return piece_tokenizer.encode_texts(docs, piece_tokenizer.read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
