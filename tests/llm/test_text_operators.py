"""Text operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import arrays, cross_entropy, decontamination, language_id, licenses, near_duplicates
from tillroll.llm import ngram_model, perplexity, phrase_dedup, piece_tokenizer, quality_neighbours, string_dedup

SCHEMA = "doc_id long, text string, lang string, kept string, score int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def passage(seed: int, size: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(1, 8))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, periodic text, and null, empty, blank and very long texts."""
    base = passage(1, 120)
    texts = [None, "", " \t\n", "one", "One", "a b c d", base, base, base.upper(), base.replace(" ", "  ", 5), f"{base} tail", f"new {base[:400]}"]
    texts += [" ".join(passage(2, 200).split()[:180] + passage(k, 20 + k).split()) for k in range(10, 16)]
    texts += [f"{passage(k, 30)}\n{passage(3, 45)}\n{passage(k + 50, 30)}" for k in range(20, 26)]
    texts += ["ha " * 300, "ha " * 90 + "é" * 260, "é" * 199, passage(4, 9000), passage(4, 9000)[5000:9000], "x" * 5000]
    return [(3 * k - 20, text, ("en", "fr", None)[k % 3], "old", k) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings(docs, rows, empty):
    size, seen = 200, Counter()
    data = {doc: (text or "").encode() for doc, text, *_ in rows}
    for text in data.values():
        seen.update(text[a : a + size] for a in range(len(text) - size + 1))
    found = {r.doc_id: r for r in string_dedup.remove_repeated_strings(docs, chunk_bytes=20_000).collect()}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for a in range(len(text) - size + 1):
            if seen[text[a : a + size]] > 1:
                gone[a : a + size] = b"\x01" * size
        spans = len(re.findall(b"\x01+", bytes(gone)))
        kept = bytes(letter for letter, flag in zip(text, gone, strict=True) if not flag)
        assert (found[doc].n_bytes, found[doc].n_removed, found[doc].n_spans, bytes(found[doc].kept)) == (len(text), sum(gone), spans, kept)
    assert string_dedup.remove_repeated_strings(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    size, first = 20, set()
    found = {r.doc_id: r for r in phrase_dedup.remove_repeated_passages(docs, chunk_bytes=20_000).collect()}
    for doc, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = WORDS.findall(text or "")
        gone = set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            if window in first:
                gone.update(range(start, start + size))
            first.add(window)
        kept = " ".join(word for place, word in enumerate(words) if place not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept) == (len(words), len(gone), kept)
    assert phrase_dedup.remove_repeated_passages(empty).count() == 0


def test_repeats_among_rows_that_share_an_id_or_have_none(spark):
    shared, string = passage(70, 30), passage(71, 70)
    texts = [f"{passage(k, 10 + k)} {shared} {passage(k + 40, 25)} {string} {passage(k + 80, 5)}" for k in range(100, 108)]
    rows = [(None if k % 2 else 4, text) for k, text in enumerate(texts)] + [(None, passage(72, 40))] * 2 + [(4, passage(73, 40))] * 2 + [(None, None), (4, "")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "number int, doc_id long, text string").repartition(3)

    size, seen = 200, Counter()
    data = [(text or "").encode() for _, text in rows]
    for text in data:
        seen.update(text[a : a + size] for a in range(len(text) - size + 1))
    for chunk_bytes in (1000, 1 << 20):
        found = {r.number: r for r in string_dedup.remove_repeated_strings(docs, chunk_bytes=chunk_bytes).collect()}
        for number, text in enumerate(data):
            gone = {a + k for a in range(len(text) - size + 1) if seen[text[a : a + size]] > 1 for k in range(size)}
            assert bytes(found[number].kept) == bytes(letter for place, letter in enumerate(text) if place not in gone)

        left = {r.number: r for r in phrase_dedup.remove_repeated_passages(docs, chunk_bytes=chunk_bytes).collect()}
        # Each row loses nothing but shared passages, and one copy of each stays; equal rows with one id are one document.
        whole = [number for number in range(8) if shared in left[number].kept]
        assert len(whole) == 1 and rows[whole[0]][0] is None
        for number in set(range(8)) - set(whole):
            assert left[number].kept == " ".join(rows[number][1].replace(shared, "").replace(string, "").split())
        assert left[whole[0]].n_removed == 0
        assert sorted(left[k].n_removed for k in (8, 9)) == [0, 40]
        assert [left[k].n_removed for k in (10, 11, 12, 13)] == [0, 0, 0, 0]


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for doc, text, *_ in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets[doc] = set(zip(*[words[k:] for k in range(5)], strict=False)) if len(words) >= 5 else {tuple(words)} - {()}
    smallest = {doc: doc for doc in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {doc: (len(sets[doc]), smallest[doc], smallest[doc] == doc) for doc in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_chains_and_unlinked_members_of_a_bucket(spark):
    # Each text shares most words with the next only, so the component is a chain.
    words = passage(9, 400).split()
    chain = [(k, " ".join(words[12 * k : 12 * k + 160])) for k in range(12)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_copies_that_share_an_id_or_have_none_keep_one_text(spark):
    copied, unnamed, other = passage(60, 80), passage(61, 80), passage(62, 80)
    rows = [(7, copied), (7, copied), (3, f"{copied} tail"), (None, unnamed), (None, unnamed), (None, other), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    alone = corpus_pipeline.drop_near_copies(spark, docs, "")
    left = corpus_pipeline.cut_repeated_strings(spark, alone, "").collect()
    assert Counter(map(tuple, left)) == Counter([(3, f"{copied} tail"), (None, unnamed), (None, other), (9, ""), (9, "")])


def test_quality_counts(docs, rows, empty):
    found = {r.doc_id: r for r in perplexity.quality_rules(docs).collect()}
    for doc, text, *_ in rows:
        text = text or ""
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = Counter(tuple(words[a : a + 8]) for a in range(len(words) - 7))
        again = {a + k for a in range(len(words) - 7) if windows[tuple(words[a : a + 8])] > 1 for k in range(8)}
        row = found[doc]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert perplexity.quality_rules(empty).count() == 0


def word_model(texts):
    shards = ngram_model.shard_count(texts)
    words = ngram_model.vocabulary(texts, shards)
    return words, ngram_model.fit(texts, words, shards)


def test_model_probabilities_add_up(spark):
    rows = [(" ".join(random.Random(k).choices(passage(0, 40).split(), k=300)) + f" once{k}", lang) for k in range(6) for lang in ("a", "b")]
    words, model = word_model(spark.createDataFrame(rows, "text string, lang string"))
    languages = words.keys >> np.uint64(40)
    assert len(set(languages.tolist())) == 2
    for first in (1, 5, 20):
        second = np.flatnonzero(languages == languages[first - 1]) + 1
        chances = np.exp(-model.losses((np.uint64(first) << np.uint64(21)) | second.astype(np.uint64)))
        chances[0] /= ngram_model.WORD_SHARE
        assert chances.sum() == pytest.approx(1, abs=1e-3)


def test_word_pairs_are_counted_over_all_texts(spark, rows, docs):
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.lit("").alias("lang"))
    tokens = [re.findall(r"[a-z0-9é]+", (text or "").lower()) for _, text, *_ in rows]
    counts = Counter(word for words in tokens for word in words)
    words, model = word_model(texts)
    assert len(words.keys) == 1 + sum(n >= ngram_model.LEAST_WORD for n in counts.values())
    named = [[word if counts[word] >= ngram_model.LEAST_WORD else None for word in words] for words in tokens]
    pairs = Counter(pair for words in named for pair in zip(words, words[1:], strict=False))
    assert len(model.pairs) == sum(n >= ngram_model.LEAST_PAIR for n in pairs.values())


@pytest.mark.parametrize("letters", ["abcdefghij", "абвгдежзик", "的一是不了人我在有他"])
def test_shuffled_words_are_less_likely(spark, letters):
    # Made-up sentences of fixed phrases; the script without spaces is read sign by sign.
    draw, between = random.Random(5), "" if letters[0] == "的" else " "
    names = [a + b for a in letters for b in letters] if between else list(letters)
    follows = {name: draw.sample(names, 2) for name in names}

    def sentence(size: int) -> list[str]:
        out = [draw.choice(names)]
        while len(out) < size:
            out.append(draw.choice(follows[out[-1]]))
        return out

    texts = [sentence(80) for _ in range(60)]
    words, model = word_model(spark.createDataFrame([(between.join(text), "x") for text in texts], "text string, lang string"))
    for _ in range(10):
        text = sentence(60)
        both = pa.array([between.join(text), between.join(draw.sample(text, len(text)))])
        data, bounds = next(part[1:] for part in arrays.slices(both))
        right, wrong = model.text_losses(*words.pairs(data, bounds, ngram_model.language_keys(pa.array(["x", "x"]))))
        assert right < wrong


def test_every_language_has_its_own_bands(spark):
    rows = [(40 * lang + k, passage(1000 * lang + k % 7, 60), f"l{lang}") for lang in range(20) for k in range(8)]
    found = perplexity.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    bands = {r.doc_id // 40: (r.lower_band, r.upper_band) for r in found if r.doc_id % 40 == 0}
    assert len(found) == len(rows) and len(set(bands.values())) == 20


def test_cross_entropy_prefers_the_target(spark, docs, empty):
    # Made-up texts in two alphabets; the first few of one are wanted.
    texts = [(k, passage(k, 60) if k % 2 else passage(k, 60).translate(str.maketrans("aeiou", "bcdfg"))) for k in range(40)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = cross_entropy.cross_entropy_difference(frame, frame.where("doc_id % 2 = 1 and doc_id < 20")).collect()
    assert max(r.difference for r in found if r.doc_id % 2) < min(r.difference for r in found if not r.doc_id % 2)
    assert cross_entropy.cross_entropy_difference(docs, empty).where("difference is not null").count() == 0


def test_licenses(spark, empty):
    texts = ["Released UNDER the MIT-License. under the mit license", None, "", "CC BY-NC 4.0", "the mit license", "x " + licenses.NOTICES["gpl-3"]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[1:7]) for r in licenses.find_licenses(frame).collect()}
    assert found[0] == (9, 2, 1, 5, "mit", "mit")
    assert found[1] == found[2] == (0, 0, None, None, "", "")
    assert found[3] == (5, 1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert found[4] == (3, 0, None, None, "", "")
    assert found[5][4:] == ("", "gpl-3")
    assert licenses.find_licenses(empty).count() == 0


def test_related_licenses_are_not_confused(spark):
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    shared = "This work is licensed under a Creative Commons Attribution{} {} License."
    latest, older = "4.0 International", "3.0 Unported"
    texts = {"gpl-3": gnu.format(""), "agpl-3": gnu.format("Affero "), "lgpl": gnu.format("Lesser ")}
    texts |= {"cc-by": shared.format("", latest), "cc-by-sa": shared.format("-ShareAlike", latest), "cc-by-nc": shared.format("-NonCommercial", latest)}
    texts |= {"cc-by-nd": shared.format("-NoDerivatives", latest), "cc-by-nc-sa": shared.format("-NonCommercial-ShareAlike", latest)}
    texts |= {"cc-by-nc-nd": shared.format("-NonCommercial-NoDerivatives", latest)}
    expected = list(texts) + ["cc-by-nc-sa", "cc-by-nd"]
    rows = [*texts.values(), shared.format("-NonCommercial-ShareAlike", older), shared.format("-NoDerivatives", older)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.labels for row in found] == expected


def test_license_headers_give_spans(spark):
    header = """# Tally is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {}General Public License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal"""
    texts = [header.format("", 3), header.format("", 2), header.format("Lesser ", 3), f"one two {mit} {passage(90, 30)} {header.format('', 3)}"]
    texts.append("Some libraries use the GNU Lesser General Public License instead.")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert [found[k].labels for k in range(5)] == ["gpl-3", "gpl-2", "lgpl", "gpl-3,mit", ""]
    words = re.findall("[0-9a-z]+", texts[3].lower())
    spans = [(span.label, words[span.start], words[span.end - 1]) for span in found[3].spans]
    assert spans == [("mit", "permission", "files"), ("gpl-3", "free", "version")]


def test_benchmark_items_with_changes(spark, docs, empty):
    item = passage(30, 40)
    changed = item[:50] + "#" + item[52:90] + item[91:]
    texts = [f"{passage(31, 30)} {item.upper()} end", f"start {changed}", passage(32, 80), item[: len(item) // 2], None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, " "), (7, None)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.find_items(frame, items).collect()}
    assert found == {0: [5], 1: [5], 2: [], 3: [], 4: []}
    assert decontamination.find_items(docs, empty.select(F.col("doc_id").alias("item_id"), "text")).where("size(item_ids) > 0").count() == 0


def test_edit_distance():
    draw = random.Random(5)
    for _ in range(300):
        item = "".join(draw.choice("ab ") for _ in range(draw.randint(1, 8)))
        text = "".join(draw.choice("ab ") for _ in range(draw.randint(0, 12)))
        row = [0] * (len(text) + 1)
        for place, letter in enumerate(item, start=1):
            next_row = [place]
            for column, other in enumerate(text):
                next_row.append(min(row[column] + (letter != other), row[column + 1] + 1, next_row[column] + 1))
            row = next_row
        assert decontamination.best_distance(item, text, -1) == min(row)


def test_languages_and_quality_on_held_out_rows(spark, docs, empty):
    # Two made-up languages of 90 words each; poor texts are all capitals.
    vocabularies = [passage(80 + k, 90).split() for k in range(2)]

    def text(k):
        words = " ".join(random.Random(k).choices(vocabularies[k % 2], k=60))
        return words.upper() if k % 3 == 0 else words

    frame = spark.createDataFrame([(k, text(k), "abc"[k % 2], int(k % 3 > 0)) for k in range(200)], "doc_id long, text string, lang string, quality int")
    known, held_out = frame.where("doc_id < 150"), frame.where("doc_id >= 150")
    named = language_id.identify_languages(held_out, language_id.language_samples(known)).join(frame, "doc_id")
    assert named.where("lang_pred <> lang").count() == 0
    model = quality_neighbours.learn(known, known.select("doc_id", "quality"))
    assert quality_neighbours.score_quality(held_out, model).where("(score >= 0.5) <> (quality = 1)").count() == 0
    odd = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.language_samples(known)).collect()}
    assert odd[-20].lang_pred == odd[-17].lang_pred == "und"
    assert quality_neighbours.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    nothing = quality_neighbours.learn(docs, empty.select("doc_id", F.lit(1).alias("quality")))
    assert quality_neighbours.score_quality(docs, nothing).agg(F.max("score")).first()[0] == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pieces_match_the_models_own_library(spark, docs, rows):
    import sentencepiece

    data = piece_tokenizer.read_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoded = piece_tokenizer.encode_texts(docs, data)
    found = {r.doc_id: r for r in encoded.collect()}
    for doc, text, *_ in rows:
        assert found[doc].token_ids == own.encode(text or "") and found[doc].round_trip
    texts = {r.doc_id: r.text for r in piece_tokenizer.decode_texts(encoded, data).collect()}
    assert texts == {doc: text or "" for doc, text, *_ in rows}
    odd = ["  two  spaces ", "line\n\nbreak", "<s> 日本 🙂", "a\x00b"]
    assert [ids.tolist() for ids in piece_tokenizer.PieceCodec(data).encode(odd)] == own.encode(odd)


def test_near_duplicates_among_texts_that_share_a_long_passage(spark):
    """Thousands of texts hold one passage; few are linked, some only over others."""
    shared = passage(900, 60).split()
    texts = [" ".join(shared + passage(1000 + k, 14 + k % 30).split()) for k in range(1500)]
    texts += [" ".join(shared + passage(1000 + k, 14 + k % 30).split()[: -1 - k % 6]) for k in range(0, 1500, 25)]
    texts += [" ".join(shared[k % 9 :] + passage(5000, 12).split()) for k in range(60)]
    sets = [frozenset(zip(*(words[k:] for k in range(5)), strict=False)) for words in (text.lower().split() for text in texts)]
    component = list(range(len(texts)))
    for one in range(len(texts)):
        for two in range(one):
            if component[one] != component[two]:
                common = len(sets[one] & sets[two])
                if 100 * common >= 75 * (len(sets[one]) + len(sets[two]) - common):
                    low, high = sorted((component[one], component[two]))
                    component = [low if c == high else c for c in component]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6))
    assert [row.component_id for row in found.orderBy("doc_id").collect()] == component


def test_edited_copies_are_compared_with_their_common_text_first(spark, monkeypatch):
    """Copies with edits of their own are alike only through the last text; pairs grow with the copies, not with their square."""
    base = passage(6000, 200).split()
    copies = [[f"new{k}" if place in random.Random(k).sample(range(0, 200, 8), 5) else word for place, word in enumerate(base)] for k in range(400)]
    pairs, candidates = [], near_duplicates._candidates

    def counted(*args):
        pairs.append(near_duplicates.stored(candidates(*args)))
        return pairs[-1]

    monkeypatch.setattr(near_duplicates, "_candidates", counted)
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate([*copies, base])], "doc_id long, text string")
    assert {row.component_id for row in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert sum(found.count() for found in pairs) < 10 * len(copies)


def test_quality_features_do_not_depend_on_the_text_before():
    texts = ["stop go", "go", None, "", "go go", "go", "x"]
    together = np.concatenate(list(quality_neighbours.features(pa.array(texts))))
    alone = np.concatenate([next(quality_neighbours.features(pa.array([text]))) for text in texts])
    assert np.array_equal(together, alone)


def test_text_cluttered_with_signs_is_outside_the_bands(spark):
    # Made-up prose, and a few of the same texts with signs strewn in.
    words = passage(7, 300).split()
    texts = [" ".join(random.Random(k).choices(words, k=200)) for k in range(80)]
    texts += [text.replace(" ", " $%& ") for text in texts[:3]]
    found = perplexity.quality_rules(spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.collect() if not r.kept and not r.base_failed} == {80, 81, 82}
