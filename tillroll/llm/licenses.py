"""Find licence notices in texts with a suffix automaton over the words of known notices.

The automaton is streamed over a text and gives, at each word, the longest run of words
ending there that stands in any notice. Long runs are chained into spans that cover a notice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: What Creative Commons calls its licences, by label, and the versions in use.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-sa": "attribution sharealike",
}
CREATIVE_COMMONS_VERSIONS = ("4 0 international", "3 0 unported")

#: File headers and passages of the texts of common licences, by label; an empty line parts two of them.
NOTICES = {
    "agpl-3": """
        this work is licensed under the gnu affero general public license version 3

        free software you can redistribute it and or modify it under the terms of the gnu affero general
        public license as published by the free software foundation either version 3 of the license or at your
        option any later version

        the gnu affero general public license is a free copyleft license for software and other kinds of works
        specifically designed to ensure cooperation with the community in the case of network server software
    """,
    "apache-2": """
        licensed under the apache license version 2 0 the license you may not use this file except in
        compliance with the license

        apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use
        reproduction and distribution 1 definitions license shall mean the terms and conditions for use
        reproduction and distribution as defined by sections 1 through 9 of this document
    """,
    "bsd": """
        redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met

        redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer 2 redistributions in binary form must reproduce the above copyright notice this
        list of conditions and the following disclaimer in the documentation and or other materials provided
        with the distribution
    """,
    "cc0": """
        to the extent possible under law the author has waived all copyright and related or neighboring rights
        to this work
    """,
    "gpl-2": """
        this work is licensed under the gnu general public license version 2

        free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 2 of the license or at your option
        any later version

        free software you can redistribute it and or modify it under the terms of the gnu general public
        license version 2 as published by the free software foundation

        the licenses for most software are designed to take away your freedom to share and change it by
        contrast the gnu general public license is intended to guarantee your freedom to share and change free
        software to make sure the software is free for all its users
    """,
    "gpl-3": """
        this work is licensed under the gnu general public license version 3

        free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 3 of the license or at your option
        any later version

        free software you can redistribute it and or modify it under the terms of the gnu general public
        license version 3 as published by the free software foundation

        the gnu general public license is a free copyleft license for software and other kinds of works the
        licenses for most software and other practical works are designed to take away your freedom to share
        and change the works
    """,
    "isc": """
        permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies
    """,
    "lgpl": """
        licensed under the gnu lesser general public license

        free software you can redistribute it and or modify it under the terms of the gnu lesser general
        public license as published by the free software foundation either version 2 1 of the license or at
        your option any later version

        free software you can redistribute it and or modify it under the terms of the gnu lesser general
        public license as published by the free software foundation either version 3 of the license or at your
        option any later version

        the licenses for most software are designed to take away your freedom to share and change it by
        contrast the gnu general public licenses are intended to guarantee your freedom to share and change
        free software to make sure the software is free for all its users this license the lesser general
        public license applies to some

        this version of the gnu lesser general public license incorporates the terms and conditions of version
        3 of the gnu general public license supplemented by the additional permissions listed below
    """,
    "mit": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files

        to deal in the software without restriction including without limitation the rights to use copy modify
        merge publish distribute sublicense and or sell copies of the software and to permit persons to whom
        the software is furnished to do so subject to the following conditions the above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the software
    """,
    "mpl-2": """
        this source code form is subject to the terms of the mozilla public license v 2 0

        mozilla public license version 2 0 1 definitions 1 1 contributor means each individual or legal entity
        that creates contributes to the creation of or owns covered software
    """,
    "unlicense": """
        this is free and unencumbered software released into the public domain anyone is free to copy modify
        publish use compile sell or distribute this software
    """,
} | {
    label: "\n\n".join(f"this work is licensed under a creative commons {name} {version} license" for version in CREATIVE_COMMONS_VERSIONS)
    for label, name in CREATIVE_COMMONS.items()
}

LONG = 4
GAP = 10
COVERED = 0.75
#: Words that a span covers at least, or all of a shorter notice, so that merely naming a licence is not enough.
LEAST = 8

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class _State:
    length: int
    link: int
    end: int
    next: dict[int, int] = field(default_factory=dict)
    #: Where the state's words end in each notice that holds them.
    notices: dict[int, int] = field(default_factory=dict)
    #: Phrases that end with the state, and how many words must have matched.
    phrases: tuple[tuple[int, int], ...] = ()


class NoticeAutomaton:
    """Generalised suffix automaton of phrases and notices, as lists of word numbers."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.numbers: dict[bytes, int] = {}
        self.phrase_labels = list(phrases.values())
        parts = [(label, part) for label, text in notices.items() for part in text.split("\n\n")]
        self.notice_labels = [label for label, _ in parts]
        self.states = [_State(0, -1, -1)]
        texts = [[self.numbers.setdefault(word, len(self.numbers)) for word in text.encode().split()] for text in [*phrases, *(part for _, part in parts)]]
        self.sizes = [len(text) for text in texts[len(phrases) :]]
        for text in texts:
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, word, place)
        self._mark(texts, len(phrases))

    def _extend(self, last: int, word: int, place: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        states.append(_State(states[last].length + 1, 0, place))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            target = states[at].next[word]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, target, word)
        return new

    def _split(self, at: int, target: int, word: int) -> int:
        states, old = self.states, self.states[target]
        states.append(_State(states[at].length + 1, old.link, old.end, dict(old.next)))
        copy = old.link = len(states) - 1
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def _mark(self, texts: list[list[int]], phrases: int) -> None:
        own: dict[int, list[tuple[int, int]]] = {}
        for index, text in enumerate(texts):
            state = 0
            for place, word in enumerate(text):
                state = self.states[state].next[word]
                at = state
                while index >= phrases and at > 0:
                    self.states[at].notices.setdefault(index - phrases, place)
                    at = self.states[at].link
            if index < phrases:
                own.setdefault(state, []).append((index, len(text)))
        for number in sorted(range(1, len(self.states)), key=lambda n: self.states[n].length):
            state = self.states[number]
            shorter = tuple((index, 0) for index, _ in self.states[state.link].phrases) if state.link > 0 else ()
            state.phrases = shorter + tuple(own.get(number, ()))

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[tuple[int, int, str]], float]:
        """Number of words, places of phrases (phrase, last word), spans that cover a notice, and the largest share covered of any."""
        words = _WORDS.findall(text.lower())
        states, places, runs, state, length = self.states, [], [], 0, 0
        for place, word in enumerate(map(self.numbers.get, words)):
            if word is None:
                if length >= LONG:
                    runs.append((place, length, state))
                state = length = 0
                continue
            after = states[state].next.get(word)
            if after is None:
                if length >= LONG:
                    runs.append((place, length, state))
                while after is None and state > 0:
                    state = states[state].link
                    length = states[state].length
                    after = states[state].next.get(word)
                if after is None:
                    continue
            state, length = after, length + 1
            for phrase, least in states[state].phrases:
                if length >= least:
                    places.append((phrase, place))
        if length >= LONG:
            runs.append((len(words), length, state))
        return len(words), places, *self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, str]], float]:
        best, chains = 0.0, {}
        spans: dict[tuple[int, int], tuple[int, int]] = {}
        for end, length, state in runs:
            for notice, last in self.states[state].notices.items():
                begin, stop, reached, covered = chains.get(notice, (0, -GAP - 1, 0, 0))
                first = last - length + 1
                if end - length - stop > GAP or last < reached:
                    begin, reached, covered = end - length, 0, 0
                covered += last + 1 - max(first, reached)
                chains[notice] = (begin, end, last + 1, covered)
                best = max(best, covered / self.sizes[notice])
                if covered >= max(COVERED * self.sizes[notice], min(LEAST, self.sizes[notice])):
                    spans[notice, begin] = (covered, end)
        return self._clearest(spans), best

    def _clearest(self, spans: dict[tuple[int, int], tuple[int, int]]) -> list[tuple[int, int, str]]:
        """Spans in order, without those that lie mostly in one that covers more: notices of related licences share much of their words."""
        kept: list[tuple[int, int, int, str]] = []
        for (notice, begin), (covered, end) in sorted(spans.items(), key=lambda span: (-span[1][0], span[0])):
            label = self.notice_labels[notice]
            within = (
                2 * (min(end, other_end) - max(begin, other)) > end - begin and (more > covered or name == label)
                for more, other, other_end, name in kept
            )
            if not any(within):
                kept.append((covered, begin, end, label))
        return sorted(span[1:] for span in kept)


_FOUND = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
_FOUND += "spans array<struct<start: long, end: long, label: string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))


def find_licenses(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Licences named in every document.

    Words are runs of digits, letters and non-ASCII characters, lower-cased (A-Z). n_base
    counts the places of the phrases, overlapping ones too; first_word and last_word are
    their smallest and largest start, or null. `labels` adds each notice of which a chain of
    runs of four words or more covers three quarters and eight words; `spans` has the first word, the word
    after the last, and the label of each such chain. The score is the largest covered
    share, and 1 where a phrase stands. A null text has no words, empty labels and score 0.
    """
    sizes = [len(phrase.split()) for phrase in phrases]

    def find(batches):
        automaton = NoticeAutomaton(phrases, notices)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                count, places, spans, share = automaton.scan((text.as_py() or "").encode())
                starts = [end - sizes[phrase] + 1 for phrase, end in places]
                base = {automaton.phrase_labels[phrase] for phrase, _ in places}
                more = {label for _, _, label in spans}
                score = 1.0 if base else share
                first, last = (min(starts), max(starts)) if starts else (None, None)
                rows.append((count, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | more)), min(score, 1.0), spans))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _SPANS]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
            )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(find, _FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("spans")
