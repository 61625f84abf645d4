"""Group words that differ in one letter under their most frequent spelling.

Letters fall into a few groups. A trie arranges the words by how many letters of the
first group they have, then of the second, and so on. One inserted, deleted or replaced
letter adds at most one letter to a group and takes at most one from another, so a
depth-first search from each word, with one surplus and one deficit to spend, reaches
every word near it; those in the leaves it ends at are compared letter by letter.

The first groups form the trunk of the trie, which deals the words out to tasks. Each
word also visits the trunks within reach, so a task needs only its own part of the trie.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

SHORTEST = 5
LEAST = 3

#: A letter belongs to the group of its code point's remainder.
GROUPS = 13

#: Words in a trunk, roughly.
TRUNK_WORDS = 4000

_WORD = re.compile("[a-zÀ-ÿ]+")
_PAIRS = 1 << 18

#: Masks of the first 0 to 4 letters of 8 bits each.
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def count_words(docs: DataFrame, *, text_column: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Words of Latin letters with A-Z lower-cased, and how often they occur (columns word, n).

    Those shorter than `shortest` or seen less than `least` times are left out. A null text has no words.
    """

    def count(batches):
        for batch in batches:
            words = Counter()
            for text in batch["text"].to_pylist():
                words.update(_WORD.findall(text.encode().lower().decode()))
            chosen = [word for word in words if len(word) >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.string()), pa.array([words[word] for word in chosen], pa.int64())], ["word", "n"])

    texts = docs.select(F.col(f"`{text_column}`").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts (and the last ends)."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.append(0, np.cumsum([len(word) for word in words])).astype(np.int64)


def _vectors(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    letters, starts = _letters(words)
    cells = np.repeat(np.arange(len(words)) * GROUPS, np.diff(starts)) + letters % GROUPS
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _moves(depth: int) -> np.ndarray:
    """What one surplus and one deficit can change in the first `depth` counts; of two opposite changes, one."""
    unit = np.eye(depth + 1, depth, dtype=np.int64)
    every = {tuple(more - less) for more in unit for less in unit}
    return np.array([move for move in sorted(every) if move >= (0,) * depth])


def _trunks(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Each word under its own trunk (home), and under those that it visits."""
    moves = _moves(depth)
    for batch in batches:
        counts = _vectors(batch["word"].to_pylist())[:, :depth]
        for move in moves:
            trunk = counts + move
            here = np.flatnonzero((trunk >= 0).all(axis=1))
            names = pa.array(["-".join(map(str, row)) for row in trunk[here].tolist()], pa.string())
            chosen = batch.take(pa.array(here))
            yield pa.RecordBatch.from_arrays([names, chosen["word"], chosen["n"], pa.array(np.full(len(here), not move.any()))], ["trunk", "word", "n", "home"])


class Trie:
    """Words by their letter-group counts; level by level, the children of each node."""

    def __init__(self, vectors: np.ndarray):
        nodes, self.width, self.levels = np.zeros(len(vectors), np.int64), int(vectors.max(initial=0)) + 3, []
        for counts in vectors.T:
            children, nodes = np.unique(nodes * self.width + counts + 1, return_inverse=True)
            self.levels.append(children)
        self.words = np.argsort(nodes, kind="stable")
        self.leaves = np.searchsorted(nodes[self.words], np.arange(len(self.levels[-1]) + 1))

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched vector and a leaf within one surplus and one deficit of it.

        All searches that spend their budget alike go down together.
        """
        vectors = np.minimum(vectors, self.width - 2)
        ways = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), 1, 1)]
        while ways:
            level, searches, nodes, surplus, deficit = ways.pop()
            if level == len(self.levels):
                yield searches, nodes
                continue
            children = self.levels[level]
            for change in range(-deficit, surplus + 1):
                wanted = nodes * self.width + vectors[searches, level] + change + 1
                places = np.minimum(np.searchsorted(children, wanted), len(children) - 1)
                there = children[places] == wanted
                if there.any():
                    ways.append((level + 1, searches[there], places[there], surplus - (change > 0), deficit - (change < 0)))


class Words:
    """Words as code points, and which pairs of them differ by exactly one inserted, deleted or replaced letter."""

    def __init__(self, words: list[str]):
        self.letters, edges = _letters(words)
        self.starts, self.sizes = edges[:-1], np.diff(edges).astype(np.int32)
        self.head, self.tail = np.zeros(len(words), np.uint32), np.zeros(len(words), np.uint32)
        for place in range(4):
            longer = np.flatnonzero(self.sizes > place)
            self.head[longer] |= (self.letters[self.starts[longer] + place] & 0xFF) << 8 * place
            self.tail[longer] |= (self.letters[edges[longer + 1] - 1 - place] & 0xFF) << 8 * place

    def near(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Indices of the pairs that are one letter apart."""
        size = np.maximum(self.sizes[one], self.sizes[two])
        half = np.minimum(size, 8)
        # One change leaves either the first half or the rest as it is; up to four letters of each are looked at here.
        alike = ((self.head[one] ^ self.head[two]) & _MASKS[half // 2] == 0) | ((self.tail[one] ^ self.tail[two]) & _MASKS[half - half // 2] == 0)
        left = np.flatnonzero(alike & (size - np.minimum(self.sizes[one], self.sizes[two]) <= 1))
        swap = self.sizes[one[left]] > self.sizes[two[left]]
        short, long = np.where(swap, two[left], one[left]), np.where(swap, one[left], two[left])
        same = self._alike(short, long, np.zeros(len(left), np.int64), 0)
        more = self.sizes[long] - self.sizes[short]
        differ = (more == 1) | (same < self.sizes[short])
        after = np.minimum(same + 1 - more, self.sizes[short])
        return left[differ & (self._alike(short, long, after, more) == self.sizes[short])]

    def _alike(self, short: np.ndarray, long: np.ndarray, place: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        """How far each short word equals the long one, letters shifted, from a place on."""
        place, shift = place.copy(), np.broadcast_to(shift, place.shape)
        going = np.flatnonzero(place < self.sizes[short])
        while len(going):
            here = place[going]
            going = going[self.letters[self.starts[short[going]] + here] == self.letters[self.starts[long[going]] + here + shift[going]]]
            place[going] += 1
            going = going[place[going] < self.sizes[short[going]]]
        return place


def _near_words(trunk: pa.Table) -> pa.Table:
    """Pairs of near words that meet in one trunk, both ways round."""
    words, home = trunk["word"].to_pylist(), trunk["home"].to_numpy()
    homes, vectors, letters = np.flatnonzero(home), _vectors(words), Words(words)
    trie, found = Trie(vectors[homes]), [np.zeros((2, 0), np.int64)]
    for searches, leaves in trie.search(vectors) if len(homes) else ():
        sizes = trie.leaves[leaves + 1] - trie.leaves[leaves]
        ends, first = np.cumsum(sizes), 0
        while first < len(searches):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + _PAIRS)))
            size = sizes[first:last]
            one = np.repeat(searches[first:last], size)
            place = np.arange(len(one)) - np.repeat(np.cumsum(size) - size, size)
            two = homes[trie.words[np.repeat(trie.leaves[leaves[first:last]], size) + place]]
            near = letters.near(one, two)
            # Two words at home find each other twice.
            near = near[~home[one[near]] | (one[near] < two[near])]
            found.append(np.stack([one[near], two[near]]))
            first = last
    one, two = np.concatenate(found, axis=1)
    one, two = pa.array(np.append(one, two)), pa.array(np.append(two, one))
    return pa.table({"word": trunk["word"].take(one), "near": trunk["word"].take(two), "near_n": trunk["n"].take(two)})


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words one letter apart, both ways round (columns word, near, near_n), from columns word and n."""
    depth = min(GROUPS, 2 + math.ceil(math.log2(words.count() / TRUNK_WORDS + 1) / 2))
    trunks = words.select("word", "n").mapInArrow(lambda batches: _trunks(batches, depth), "trunk string, word string, n long, home boolean")
    return trunks.groupBy("trunk").applyInArrow(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word over its forms (columns word, root), from columns word and form.

    Each pass doubles the steps taken. A form is at least twice as frequent as its word, so no path comes back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word's more usual spelling, from distinct words and how often they occur (columns word, n).

    Words one inserted, deleted or replaced letter apart are near. A word's form is the
    most frequent near word, of equals the smallest, if that occurs at least twice as
    often as the word; root is the last word reached from form to form, or the word itself.
    Returns word, form, root, n, n_near (number of near words) and form_n.
    """
    words = stored(words.select("word", "n").where("word is not null"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = (-F.col("best.less")) >= 2 * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    joined = stored(joined)
    found = joined.join(_roots(joined.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
