"""Quality rules: simple counts of each text, and perplexity bands for each language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays, ngram_model
from tillroll.llm.tables import stored

WINDOW = 8
#: How far from the median of its language a document's log perplexity may lie, in distances from the median
#: to the quartile on that side, and the length in characters at which that is doubled, as short texts vary more.
SPREADS = 7.0
SHORT = 300

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SCORED = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text in windows of eight words that the text holds twice or more."""
    starts = np.flatnonzero(arrays.within(first, WINDOW))
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(starts):
        doc = np.searchsorted(first, starts, side="right").astype(np.uint64)
        windows = arrays.mixed(arrays.joined(arrays.run_hashes(hashes, WINDOW)[starts], doc))
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        again = starts[order[np.append(False, same) | np.append(same, False)]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return np.diff(np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))[first])


def _score(words: ngram_model.Vocabulary, model: ngram_model.Model, batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = ngram_model.language_keys(batch["lang"])
    found: list[list[np.ndarray]] = [[] for _ in range(6)]
    for row, data, bounds in arrays.slices(batch["text"]):
        starts, ends, first = arrays.words(data, bounds)
        totals = lambda flags: np.diff(np.append(0, np.cumsum(flags))[bounds])
        text = data.tobytes()
        lines = [_repeated_lines(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        pairs, first_pair = words.pairs(data, bounds, languages[row : row + len(bounds) - 1])
        spoken = np.maximum(np.diff(first_pair) - totals(ngram_model.SIGNS[data]), 1)
        columns = (
            np.diff(first),
            totals(~arrays.SPACES[data] & ((data & 0xC0) != 0x80)),
            totals(_SYMBOLS[data]),
            np.array(lines),
            _repeated_words(arrays.word_hashes(data, starts), first),
            model.text_losses(pairs, first_pair) / spoken,
        )
        for part, column in zip(found, columns, strict=True):
            part.append(column)
    counts = [pa.array(np.concatenate(part or [np.zeros(0)]), pa.int64()) for part in found[:5]]
    scores = np.concatenate(found[5] or [np.zeros(0)])
    columns = [batch["doc_id"], batch["lang"], *counts, pa.array(scores, pa.float64(), mask=np.isnan(scores))]
    return pa.RecordBatch.from_arrays(columns, _SCORED.replace(" long", "").replace(" string", "").replace(" double", "").split(", "))


def quality_rules(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts, perplexity and a verdict for every document.

    Word pairs of all documents are counted for each language. Perplexity is that of a
    word with the signs around it, so that text cluttered with signs stands out. A document
    fails when it is far above or below the usual one of its language: in the logarithm, by
    over 7 times the distance from the median to the quartile on that side, and more for
    short texts, so that a corpus without outliers loses nothing. Its counts fail it (base_failed) with fewer than 20
    words, or with over 30 % of them in repeated windows of eight. A null language is one
    of its own. Texts of fewer than two tokens have no perplexity (null) and fail by their counts.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(lang_column, F.lit("")).alias("lang")
    )
    shards = ngram_model.shard_count(rows)
    words = ngram_model.vocabulary(rows, shards)
    known = rows.sparkSession.sparkContext.broadcast((words, ngram_model.fit(rows, words, shards)))

    def score(batches):
        for batch in batches:
            yield _score(*known.value, batch)

    scored = stored(rows.mapInArrow(score, _SCORED))
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    # Once stored, its size is known: Spark sends it to every task if it is small, so that no language gathers in one.
    usual = stored(scored.groupBy("lang").agg(quartiles.alias("usual")))
    low, middle, high = (F.col("usual")[place] for place in range(3))
    width = lambda spread: SPREADS * F.greatest(spread, F.lit(0.01)) * (1 + SHORT / F.greatest("word_chars", F.lit(1)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        scored.join(usual, "lang", "left")
        .withColumn("perplexity", F.exp("log_perplexity"))
        .withColumn("lower_band", F.exp(middle - width(middle - low)))
        .withColumn("upper_band", F.exp(middle + width(high - middle)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("lower_band"), F.col("upper_band")), F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity", "lower_band", "upper_band"
        )
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang"))
