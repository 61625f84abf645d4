"""Shared lines, phrases and spelling variants against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import collocations, line_dedup, spelling_variants

SCHEMA = "doc_id long, text string, lang string, kept string, n_lines int, row string"
FOOTER = "all rights reserved by the makers"


def as_rows(texts, lang=("en", "fr", None)):
    return [(3 * k - 20, text, lang[k % len(lang)], "old", k, "x") for k, text in enumerate(texts)]


def lines_left(rows):
    """(id, lines, lines dropped, text left) of each row by the plain rule; equal rows are one document."""
    key = lambda line: re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip(" \t\n\v\f\r"))
    place = lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(place(row))
    out = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or place(row) == max(holders[key(line)])]
        out.append((row[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def pages():
    texts = [None, "", "\n\n", " \t\n", FOOTER, FOOTER.upper(), f"  {FOOTER}\t\n{FOOTER}", "x" * 20, "é" * 19 + "\n" + "é" * 20]
    texts += [f"page {k} has words of its own\n{FOOTER}\nend\n{FOOTER}" for k in range(60)] + ["é" * 20, "é" * 20 + "\r", "É" * 20, "x" * 20]
    return as_rows(texts)


def test_shared_lines(spark, pages):
    found = line_dedup.drop_shared_lines(spark.createDataFrame(pages, SCHEMA).repartition(7))
    assert found.columns == ["doc_id", "lang", "row", "n_lines", "n_dropped", "kept"]
    rows = found.select("doc_id", "n_lines", "n_dropped", "kept").collect()
    assert sorted(map(tuple, rows), key=repr) == lines_left(pages)


def test_shared_lines_of_rows_that_repeat_or_have_no_id(spark):
    texts = [FOOTER, FOOTER, f"{FOOTER}\nmore", f"less\n{FOOTER}"]
    rows = [(None, text) for text in texts] + [(4, text) for text in texts[:1] * 3] + [(None, None)] * 2
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    # Which of several texts without an id counts as the last is left to their hashes, but id 4 comes after all of them.
    assert sorted(map(tuple, found.collect()), key=repr) == lines_left(rows)


def test_decisions_do_not_depend_on_where_ranges_end():
    rows = [(1, 1, doc, 0, line) for doc in (9, 7, 4, 2) for line in range(2)] + [(1, 2, 5, 0, 0), (2, 0, 8, 0, 0), (2, 0, 6, 0, 0)]
    whole = list(line_dedup._decisions(iter(rows), 3))
    assert [row[2:5] for row in whole if row[5] is None] == [(doc, 0, line) for doc in (7, 4, 2) for line in range(2)]
    assert {row[2]: row[5] for row in whole if row[5] is not None} == {9: 4, 8: 2, 6: 0}


def test_line_bitmaps_keep_one_bit_a_line(spark, pages):
    found = line_dedup.line_bitmaps(spark.createDataFrame(pages, SCHEMA)).collect()
    assert len(found) == len(pages)
    for row in found:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(row.keep), np.uint8), count=row.n_lines)
        assert row.n_lines - int(bits.sum()) == row.n_dropped


def strongest(rows, least, top):
    """Phrases by the plain rule."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[a : a + k]) for k in range(1, 6) for a in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {words: n for words, n in found.items() if n >= least}
        inner = {words[a:b] for words, n in frequent.items() for a in range(len(words)) for b in range(a + 1, len(words) + 1) if b - a < len(words) and found[words[a:b]] == n}
        scored = []
        for words, a in frequent.items():
            if len(words) > 1 and words not in inner:
                score, cut = min((1000 * a * sizes[lang] // (found[words[:k]] * found[words[k:]]), k) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), found[words[:cut]], found[words[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def test_phrases(spark):
    texts = [None, "", " .,;", "New York, new york city; NEW YORK", "ha " * 40, "a b a b a b a b. a b", "è è\tè  è|è:è", "the new york times\nthe new\x0bthe new york times"]
    rows = as_rows(texts * 3 + [f"the word{k % 5} of word{k % 3} and the word{k % 2}" for k in range(90)])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((3, 2000), (6, 4)):
        found = collocations.collocations(docs, least=least, top=top)
        assert sorted(map(tuple, found.collect())) == strongest(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_runs_that_share_a_fingerprint_are_counted_apart(monkeypatch):
    text = np.frombuffer(b"one two one two three one two", np.uint8)
    runs = collocations.Runs(text, np.array([0, len(text)]), np.array([7], np.uint64))
    monkeypatch.setattr(runs, "fingerprints", lambda size: np.zeros(len(runs.numbers) - size + 1, np.uint64))
    found = {tuple(runs.numbers[[place, place + 1]]): int(n) for places, counts in runs.counted(np.arange(6), 2) for place, n in zip(places, counts, strict=True) if n}
    assert sorted(found.values()) == [1, 1, 1, 3]


def test_phrases_of_long_batches_take_little_memory():
    text = " ".join(f"w{k % 5000}" for k in range(500))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5000, "text": [text] * 5000})
    tracemalloc.start()
    try:
        words = sum(len(runs.numbers) for runs, _ in collocations._runs(batch))
        assert tracemalloc.get_traced_memory()[1] < 130e6
    finally:
        tracemalloc.stop()
    assert words == 2_500_000


def one_apart(one: str, two: str) -> bool:
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two, strict=True)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("trunk_words", [1, 4000])
def test_spelling_variants(spark, monkeypatch, trunk_words):
    monkeypatch.setattr(spelling_variants, "TRUNK_WORDS", trunk_words)
    words = {"".join(letters): 0 for letters in np.random.default_rng(5).choice(list("abné"), (250, 5))}
    words |= {word + "a": 0 for word in list(words)[:60]} | {word[1:] + "zz": 0 for word in list(words)[:60]} | {"x" * 300: 0, "x" * 299: 0, "a": 0, "": 0, "日本語": 0, "日本": 0}
    words = {word: 1 << k % 9 for k, word in enumerate(words)}
    near = {word: [other for other in words if one_apart(word, other)] for word in words}
    best = {word: min(found, key=lambda other: (-words[other], other)) for word, found in near.items() if found}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}
    expected = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        expected.append((word, form.get(word), root, n, len(near[word]), words[form[word]] if word in form else None))
    found = spelling_variants.spelling_variants(spark.createDataFrame([*words.items(), (None, 5)], "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert spelling_variants.spelling_variants(found.limit(0)).count() == 0


def test_words_are_counted_by_their_latin_letters(spark):
    docs = spark.createDataFrame([(None,), ("",), ("Été été ÉTÉ theatre's THEATRE",), ("theatre théâtre4théâtre théâtre",)], "text string")
    assert sorted(map(tuple, spelling_variants.count_words(docs).collect())) == [("theatre", 3), ("théâtre", 3)]
