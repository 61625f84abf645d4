"""Modified Kneser-Ney models of word pairs for each language, counted by Spark over all documents.

Tokens are words without case, single ASCII signs, and single characters of scripts that
put no spaces between words. Every task adds up its own tokens and pairs, then sends each
once, as arrays of numbers, to one of many shards, so counting works the same at any size.

A model is looked up in sorted arrays that every task holds. What it keeps has a bound
that no corpus can break: a word makes up at least a millionth of all tokens, so there are
a million at most, and a pair a quarter of a millionth, so there are four million at most.
The probability of rarer pairs comes from how many words the second one follows, which
counts every pair, kept or not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.tables import stored

#: Least share of all tokens that a word of the vocabulary and a pair of the model have, and their least counts.
WORD_SHARE, PAIR_SHARE = 1e-6, 2.5e-7
LEAST_WORD, LEAST_PAIR = 3, 2
#: Bytes of text whose counts one shard adds up, and the distinct numbers that a task holds before it sends them.
SHARD_BYTES, HELD = 32 << 20, 1 << 22

_WORD_BITS, _ID_BITS = np.uint64(40), np.uint64(21)
_BYTES = np.arange(256, dtype=np.uint8)
_PLAIN = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes that are a token each.
SIGNS = (_BYTES < 128) & ~arrays.SPACES & ~np.isin(_PLAIN, list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
#: First bytes of Thai and its neighbours, kana, Chinese characters, Hangul and rarer scripts of long characters.
_WIDE = np.isin(_BYTES, [0xE0, *range(0xE3, 0xEE), 0xF0])

PAIRS, FOLLOWS, CONTEXTS, RARE = range(4)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 40-bit hash of every token, and the index of each text's first one (one more for the end)."""
    data = _PLAIN[data]
    single = _WIDE[data]
    inside = single.copy()
    for step in (1, 2):
        inside[step:] |= single[:-step]
    inside[3:] |= data[:-3] == 0xF0
    apart = arrays.SPACES[data] | SIGNS[data] | inside
    fresh = np.append(True, apart[:-1])[: len(data)]
    fresh[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(single | SIGNS[data] | (fresh & ~apart))
    hashes = arrays.word_hashes(data, starts) >> (np.uint64(64) - _WORD_BITS)
    return np.maximum(hashes, 1), np.searchsorted(starts, bounds)


def language_keys(names: pa.Array) -> np.ndarray:
    """The number that stands above the words of each row's language."""
    coded = names.dictionary_encode()
    known = [xxhash.xxh3_64_intdigest(name or "") >> 40 for name in coded.dictionary.to_pylist()]
    return np.array(known, np.uint64)[coded.indices.to_numpy()] << _WORD_BITS


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _totals(docs: DataFrame, shards: int, keys: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each number that `keys` reads off the texts occurs in a task, as arrays for each shard."""

    def sent(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        numbers, counts = _sums(*map(np.concatenate, zip(*parts, strict=True)))
        shard = (arrays.mixed(numbers) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        edges = np.flatnonzero(np.diff(shard[order])) + 1
        split = lambda values: np.split(values[order], edges)
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[order][np.append(0, edges)]), arrays.lists(split(numbers.view(np.int64)), pa.int64()), arrays.lists(split(counts), pa.int64())],
            ["shard", "keys", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            languages = language_keys(batch["lang"])
            for row, data, bounds in arrays.slices(batch["text"]):
                found = keys(data, bounds, languages[row : row + len(bounds) - 1])
                if len(found):
                    parts.append(_sums(found, np.ones(len(found), np.int64)))
                if sum(len(part[0]) for part in parts) > HELD:
                    parts = [_sums(*map(np.concatenate, zip(*parts, strict=True)))]
                    if len(parts[0][0]) > HELD // 2:
                        yield sent(parts)
                        parts = []
        if parts:
            yield sent(parts)

    return docs.select("text", "lang").mapInArrow(count, "shard int, keys array<long>, counts array<long>")


def _added(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _sums(arrays.flat(table["keys"], np.int64).view(np.uint64), arrays.flat(table["counts"], np.int64))


def shard_count(docs: DataFrame) -> int:
    """Shards for the counts of these texts, in proportion to their size."""
    return math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES) + 7


@dataclass
class Vocabulary:
    """Sorted numbers of the words kept. The first of each language stands for all its other words."""

    keys: np.ndarray

    def ids(self, words: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """The id of each word, from one up; that of its language for a rare word, and zero in a rare language."""
        return self._find(languages | words, self._find(languages, np.zeros(len(languages), np.uint64)))

    def _find(self, keys: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return otherwise
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, place.astype(np.uint64) + np.uint64(1), otherwise)

    def pairs(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every two neighbouring tokens of a text as one number, and the index of each text's first pair."""
        words, first = tokens(data, bounds)
        sizes = np.diff(first)
        ids = self._find(np.repeat(languages, sizes) | words, np.repeat(self._find(languages, np.zeros(len(languages), np.uint64)), sizes))
        starts = np.flatnonzero(arrays.within(first, 2))
        return (ids[starts] << _ID_BITS) | ids[starts + 1] if len(starts) else ids[:0], np.append(0, np.cumsum(np.maximum(sizes - 1, 0)))


def vocabulary(docs: DataFrame, shards: int) -> Vocabulary:
    """The words that make up at least a millionth of all tokens, from columns text and lang."""

    def keys(data: np.ndarray, bounds: np.ndarray, languages: np.ndarray) -> np.ndarray:
        words, first = tokens(data, bounds)
        above = np.repeat(languages, np.diff(first))
        return np.concatenate([above | words, above])

    def add(table: pa.Table) -> pa.Table:
        numbers, counts = _added(table)
        kept = counts >= LEAST_WORD
        return pa.table({"key": numbers[kept].view(np.int64), "n": counts[kept]})

    counted = stored(_totals(docs, shards, keys).groupBy("shard").applyInArrow(add, "key long, n long"))
    # A language's own number counts all its tokens.
    every = counted.where(F.col("key").bitwiseAND((1 << int(_WORD_BITS)) - 1) == 0).agg(F.sum("n")).first()[0] or 0
    kept = counted.where(F.col("n") >= WORD_SHARE * every).select("key").toArrow()
    return Vocabulary(np.sort(kept["key"].to_numpy().view(np.uint64)))


@dataclass
class Model:
    """Sorted pairs with their discounted probabilities; for each word, what its pairs leave over and how freely it follows others."""

    pairs: np.ndarray
    shares: np.ndarray
    left_over: np.ndarray
    follows: np.ndarray
    learned: bool

    def losses(self, pairs: np.ndarray) -> np.ndarray:
        """Negative natural logarithm of the probability of each pair's second word after its first."""
        second = pairs & ((np.uint64(1) << _ID_BITS) - np.uint64(1))
        chance = self.left_over[pairs >> _ID_BITS] * self.follows[second]
        if len(self.pairs):
            place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            chance += np.where(self.pairs[place] == pairs, self.shares[place], 0)
        return -np.log(np.maximum(chance, 1e-12))

    def text_losses(self, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Summed loss of each text's pairs; not a number for a text without any, or if the model saw none."""
        return np.where((np.diff(first) > 0) & self.learned, np.diff(np.append(0, np.cumsum(self.losses(pairs)))[first]), np.nan)


def fit(docs: DataFrame, words: Vocabulary, shards: int) -> Model:
    """Count the word pairs of all texts and estimate their probabilities."""
    known = docs.sparkSession.sparkContext.broadcast(words)

    def add(table: pa.Table) -> pa.Table:
        pairs, counts = _added(table)
        often = counts >= LEAST_PAIR
        second, follows = np.unique(pairs & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), return_counts=True)
        contexts, sums = _sums(pairs >> _ID_BITS, counts)
        rare = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        parts = [(pairs[often], counts[often]), (second, follows), (contexts, sums), (np.arange(1, 5), rare)]
        return pa.table(
            {
                "kind": np.repeat(np.arange(4, dtype=np.int32), [len(keys) for keys, _ in parts]),
                "key": np.concatenate([keys.astype(np.int64) for keys, _ in parts]),
                "n": np.concatenate([n.astype(np.int64) for _, n in parts]),
            }
        )

    totals = _totals(docs, shards, lambda *texts: known.value.pairs(*texts)[0])
    counted = stored(totals.groupBy("shard").applyInArrow(add, "kind int, key long, n long"))
    every = counted.where(F.col("kind") == CONTEXTS).agg(F.sum("n")).first()[0] or 0
    kept = counted.where((F.col("kind") == PAIRS) & (F.col("n") >= PAIR_SHARE * every)).select("key", "n").toArrow()
    sums = counted.where(F.col("kind") != PAIRS).groupBy("kind", "key").agg(F.sum("n").alias("n")).toArrow()
    kind, key, n = (sums[name].to_numpy() for name in ("kind", "key", "n"))
    dense = lambda wanted, size: np.bincount(key[kind == wanted], weights=n[kind == wanted], minlength=size)
    size = len(words.keys) + 1
    return estimate(words, kept["key"].to_numpy().view(np.uint64), kept["n"].to_numpy(), dense(CONTEXTS, size), dense(FOLLOWS, size), dense(RARE, 5))


def estimate(words: Vocabulary, pairs: np.ndarray, counts: np.ndarray, contexts: np.ndarray, follows: np.ndarray, rare: np.ndarray) -> Model:
    """Probabilities from the counts of frequent pairs and, over all pairs, of contexts, words followed and rare counts."""
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order].astype(np.float64)
    first = (pairs >> _ID_BITS).astype(np.int64)
    shares = (counts - _discounts(rare)[np.minimum(counts, 3).astype(int)]) / contexts[first]
    left_over = np.clip(1 - np.bincount(first, weights=shares, minlength=len(contexts)), 1e-9, 1)
    # One more for each word, so that none is impossible where only the other model's texts hold it.
    languages = np.unique(np.append(np.uint64(0), (words.keys >> _WORD_BITS) + np.uint64(1)), return_inverse=True)[1]
    free = (follows + 1) / np.bincount(languages, weights=follows + 1)[languages]
    # A rare word is one of many: at most a millionth of all tokens is the same one.
    unknown = np.append(True, words.keys & ((np.uint64(1) << _WORD_BITS) - np.uint64(1)) == 0)
    shares[unknown[(pairs & ((np.uint64(1) << _ID_BITS) - np.uint64(1))).astype(np.int64)]] *= WORD_SHARE
    free[unknown] *= WORD_SHARE
    return Model(pairs, shares.astype(np.float32), left_over.astype(np.float32), free.astype(np.float32), bool(contexts.any()))


def _discounts(rare: np.ndarray) -> np.ndarray:
    """What is taken from counts of one, two, and three or more; usual values where too few pairs are that rare."""
    n = rare
    if min(n[1:5]) == 0:
        return np.array([0, 0.5, 0.75, 0.9])
    share = n[1] / (n[1] + 2 * n[2])
    found = [1 - 2 * share * n[2] / n[1], 2 - 3 * share * n[3] / n[2], 3 - 4 * share * n[4] / n[3]]
    return np.array([0, *(min(max(value, 0.1), k * 0.95) for k, value in enumerate(found, start=1))])
