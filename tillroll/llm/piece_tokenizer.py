"""Encode and decode text with a SentencePiece model, through the tokenizers library.

The model file is read directly: pieces, scores, normaliser, white-space marker and byte
fallback are rebuilt as a tokenizer of that library, which encodes batches in several
threads. Its results must equal those of the model's own library.
"""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tillroll.llm import arrays

MARK = "▁"
BATCH_BYTES = 1 << 20
#: Memory that each task may spend on words it has encoded already, and what a word costs besides its letters.
REMEMBERED_BYTES = 32 << 20
WORD_BYTES = 250
_MARKED_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

#: Numbers that the file format gives to kinds of pieces and of models.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, PAIRS = 1, 2


@dataclass
class PieceModel:
    """What a SentencePiece model file holds."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True


def _fields(data: bytes):
    """Number and value of each field of a protobuf message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        kind = key & 7
        if kind == 0:
            value, at = number(at)
        elif kind == 2:
            size, at = number(at)
            value, at = data[at : at + size], at + size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = data[at : at + size], at + size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {kind}")
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read a model file's bytes."""
    out = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            out.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            out.kind, out.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(_fields(value))
            out.character_map = normalizer.get(2, b"")
            out.add_prefix, out.trim_spaces = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
    return out


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that form another one, best score first."""
    usable = {piece: (score, number) for number, (piece, score, kind) in enumerate(model.pieces) if kind == NORMAL}
    found = []
    for piece, (score, _) in usable.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in usable and right in usable:
                found.append((-score, usable[left][1], usable[right][1], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer with the model's pieces, scores, normaliser, marker and byte fallback."""
    if any(kind == USER_DEFINED for *_, kind in model.pieces):
        raise ValueError("models with user-defined pieces are not supported")
    unknown = next((number for number, (*_, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    if model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == PAIRS:
        name = model.pieces[unknown][0] if unknown is not None else None
        numbers = {piece: number for number, (piece, *_) in enumerate(model.pieces)}
        core = models.BPE(numbers, _merges(model), unk_token=name, fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is not supported")
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if model.add_prefix else []
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in piece.lstrip(MARK) for piece, *_ in model.pieces):
        # No piece reaches over the start of a word, so words can be encoded, and remembered, one by one.
        out.pre_tokenizer = pre_tokenizers.Split(Regex(_MARKED_WORDS.pattern), "isolated")
    ending = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    return out


class PieceCodec:
    """Encodes and decodes texts with one model.

    Where no piece reaches over the start of a word, each distinct word is encoded once and
    remembered, and checked against the model's own library, whose result counts.
    """

    def __init__(self, data: bytes, remembered: int = REMEMBERED_BYTES):
        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word = self.tokenizer.pre_tokenizer is not None and self.model.add_prefix
        self.simple = not self.model.character_map and not self.model.trim_spaces
        self.remembered, self.held, self.known = remembered, 0, {}
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else piece.replace(MARK, " ").encode()
            for piece, _, kind in self.model.pieces
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece numbers of each text."""
        if not self.by_word:
            return [np.array(found.ids, np.int32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.simple:
            texts = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        else:
            texts = [self.tokenizer.normalizer.normalize_str(text) for text in texts]
        words = [_MARKED_WORDS.findall(text) for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if self.held > self.remembered:
            self.held, self.known = 0, {}
            new = list(set(chain.from_iterable(words)))
        self.held += sum(map(len, new)) + WORD_BYTES * len(new)
        self.known.update(zip(new, self._encode_words(new), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32) for found in words]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Pieces of normalised words, as the bytes of 32-bit numbers; those of the usual form go several hundred to a text, which saves most of the time."""
        packed = lambda ids: np.array(ids, np.int32).tobytes()
        usual = [place for place, word in enumerate(words) if word[0] == MARK and len(word) > 1 and word[1] != MARK]
        groups = [usual[start : start + 500] for start in range(0, len(usual), 500)]
        normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, normalizers.Sequence([])
        joined = self.tokenizer.encode_batch(["".join(words[place] for place in group) for group in groups], add_special_tokens=False)
        rest = sorted(set(range(len(words))) - set(usual))
        single = self.tokenizer.encode_batch_fast([words[place] for place in rest], add_special_tokens=False)
        self.tokenizer.normalizer = normalizer
        found = dict(zip(rest, (packed(word.ids) for word in single), strict=True))
        expected = self.reference.encode([" ".join(words[place][1:] for place in group) for group in groups], num_threads=1)
        for group, encoded, ids in zip(groups, joined, expected, strict=True):
            edges = np.flatnonzero(np.diff(np.array(encoded.word_ids, np.int64))) + 1
            if encoded.ids == ids and len(edges) == len(group) - 1:
                edges, ids = [0, *(4 * edges).tolist(), 4 * len(ids)], packed(ids)
                found.update((place, ids[a:b]) for place, a, b in zip(group, edges[:-1], edges[1:], strict=True))
            else:
                found.update(zip(group, map(packed, self.reference.encode([words[place][1:] for place in group], num_threads=1)), strict=True))
        return [found[place] for place in range(len(words))]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of piece numbers; byte pieces that form no character become replacement characters."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.add_prefix and text.startswith(" ") else text


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, token_ids and round_trip.

    round_trip says whether the ids decode to the very text, which can fail only where the
    model normalises or the text holds the white-space marker itself. A null or empty text has no tokens.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        codec = PieceCodec(known.value)
        for batch in batches:
            start, sizes = 0, pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            while start < len(sizes):
                end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), BATCH_BYTES)))
                texts = [text or "" for text in batch["text"][start:end].to_pylist()]
                found = codec.encode(texts)
                same = [codec.decode(ids.tolist()) == text for ids, text in zip(found, texts, strict=True)]
                ids = arrays.lists(found, pa.int32())
                counts = pa.array([len(row) for row in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], counts, ids, pa.array(same)], ["doc_id", "n_tokens", "token_ids", "round_trip"])
                start = end

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean")


def decode_texts(tokens: DataFrame, model: bytes, *, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """Every row with the text of its token ids; null ids give a null text. A column named like the text is replaced."""
    tokens = tokens.drop(text_column)
    known, place = tokens.sparkSession.sparkContext.broadcast(model), tokens.columns.index(ids_column)

    def decode(batches):
        codec = PieceCodec(known.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField(text_column, T.StringType())]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), read_model())
