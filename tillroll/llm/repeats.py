"""Find runs of tokens that occur more than once in a collection, without moving every run.

Documents are dealt into chunks of a few megabytes. A fixed number of tokens (a
window) is repeated exactly when an equal window starts elsewhere. Looking every
window up would move several times the input, so the work goes digit by digit,
most significant first, and only what is still undecided goes on:

1. In each window the gram with the smallest hash is its anchor. Equal windows
   have equal anchors. Consecutive windows with one anchor form a region. Each
   chunk sends every distinct region once, as hashes, to the shard of its anchor.
2. A region found in two places is repeated as a whole. An anchor with several
   different regions leaves them open; one copy of each goes on.
3. The windows of open regions are looked up one by one by their own hash.

A chunk sends equal regions once however often it holds them, so a passage that
a third of all documents share costs one row for each chunk, not for each document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays

Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

#: Stands for a null document id.
NO_ID = -(2**63)

_PLACE_BITS = np.uint64(31)
_PLACE = "id array<long>, row array<int>, at array<int>"
_FIRST = ("first_doc", "first_chunk", "first_row", "first_at")
_ANSWER = f"chunk int, {_PLACE}, size array<int>, first_doc array<long>, first_chunk array<int>, first_row array<int>, first_at array<int>, open array<boolean>"
_KINDS = {"row": pa.int32(), "at": pa.int32(), "size": pa.int32(), "many": pa.bool_(), "open": pa.bool_()}
_KINDS |= {"first_chunk": pa.int32(), "first_row": pa.int32(), "first_at": pa.int32()}


def dealt(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Documents with a chunk number (columns chunk, doc, text, and rest for the other columns), and the shard count."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    chunks = math.ceil(total / chunk_bytes) + 1
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_column])
    placed = docs.select(
        F.pmod(F.xxhash64(id_column, text_column), F.lit(chunks)).cast("int").alias("chunk"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        rest.alias("rest"),
    )
    return placed, chunks // 16 + 11


def regions(tokens: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last window start, anchor hash and content hash of every region."""
    starts = np.flatnonzero(arrays.within(bounds, width))
    if not len(starts):
        return starts, starts, starts.astype(np.uint64), starts.astype(np.uint64)
    grams = arrays.mixed(arrays.run_hashes(tokens, gram))
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (arrays.smallest(ranked, width - gram + 1)[starts] & low).astype(np.int64)
    change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    first, last = starts[np.append(0, change)], starts[np.append(change - 1, len(starts) - 1)]
    windows = arrays.run_hashes(tokens, width)
    content = arrays.joined(arrays.joined(windows[first], windows[last]), (last - first).astype(np.uint64))
    key = grams[anchor[np.append(0, change)]]
    return first, last, key, arrays.mixed(arrays.joined(key, content))


def by_doc(table: pa.Table) -> pa.Table:
    """A chunk's documents in the order of their ids, the same in every pass. A row is known by its place in it."""
    return table.sort_by([("doc", "ascending"), ("text", "ascending")])


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first place of each distinct id, and whether it has more."""
    _, first, count = np.unique(ids, return_index=True, return_counts=True)
    return first, count > 1


def _send(shard: np.ndarray, chunk: int, columns: dict[str, tuple[np.ndarray, pa.DataType]]) -> pa.Table:
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order])) + 1
    names = shard[order][np.append(0, edges)] if len(order) else order
    split = lambda values: np.split(values[order], edges) if len(order) else []
    return pa.table(
        {"shard": pa.array(names, pa.int32()), "chunk": pa.array(np.full(len(names), chunk), pa.int32())}
        | {name: arrays.lists(split(values), kind) for name, (values, kind) in columns.items()}
    )


def repeated(placed: DataFrame, shards: int, tokens: Tokens, width: int, gram: int) -> DataFrame:
    """Runs of tokens whose windows all occur elsewhere, for each chunk: one row holds many of them.

    For each distinct run in a chunk: its id, its first place there (row, at), the
    windows it spans less one (size), and its first place in the whole collection
    (first_doc, first_chunk, first_row, first_at). Places are ordered by document id,
    then by chunk and row, which tell documents with one id or none apart, and then by
    position. `open` is unused by readers.
    """
    window_schema = f"shard int, chunk int, {_PLACE}, doc array<long>, many array<boolean>"
    found_schema = f"{window_schema}, size array<int>, anchor array<int>"

    def find(table: pa.Table) -> pa.Table:
        chunk, table = table["chunk"][0].as_py(), by_doc(table)
        docs, parts = table["doc"].to_numpy(), []
        for row, data, bounds in arrays.slices(table["text"]):
            values, bounds = tokens(data, bounds)
            first, last, key, ids = regions(values, bounds, width, gram)
            doc = np.searchsorted(bounds, first, side="right") - 1
            keep, many = _distinct(ids)
            first, doc = first[keep], doc[keep]
            parts.append((ids[keep], row + doc, first - bounds[doc], (last[keep] - first), key[keep], many))
        ids, rows, at, size, key, many = (np.concatenate(part) for part in zip(*parts, strict=True))
        keep, more = _distinct(ids)
        again = _any(ids, many)
        return _send(
            (key[keep] % np.uint64(shards)).astype(np.int64),
            chunk,
            {
                "id": (ids[keep].view(np.int64), pa.int64()),
                "row": (rows[keep], pa.int32()),
                "at": (at[keep], pa.int32()),
                "doc": (docs[rows[keep]], pa.int64()),
                "many": (more | again, pa.bool_()),
                "size": (size[keep], pa.int32()),
                "anchor": ((key[keep] >> np.uint64(32)).astype(np.uint32).view(np.int32), pa.int32()),
            },
        )

    def decide(table: pa.Table) -> pa.Table:
        chunk, ids, row, at, doc, many = _places(table)
        size, anchor = arrays.flat(table["size"], np.int64), arrays.flat(table["anchor"], np.int64)
        order = np.lexsort((at, row, chunk, doc, ids, anchor))
        chunk, ids, row, at, doc, many, size, anchor = (x[order] for x in (chunk, ids, row, at, doc, many, size, anchor))
        new = np.append(True, ids[1:] != ids[:-1])
        group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        several = np.bitwise_or.reduceat(many, heads) | (np.diff(np.append(heads, len(ids))) > 1)
        same_anchor = anchor[heads][1:] == anchor[heads][:-1]
        contested = np.append(False, same_anchor) | np.append(same_anchor, False)
        opened = contested[group] & new
        keep = several[group] | opened
        return _answers(
            chunk[keep],
            {
                "id": ids[keep],
                "row": row[keep],
                "at": at[keep],
                "size": np.where(several[group], size, -1 - size)[keep],
                **{name: x[heads][group][keep] for name, x in zip(_FIRST, (doc, chunk, row, at), strict=True)},
                "open": opened[keep],
            },
        )

    def windows(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            none = np.zeros(0, np.int64)
            return _send(none, 0, {name: (none, _KINDS.get(name, pa.int64())) for name in ("id", "row", "at", "doc", "many")})
        chunk, left = left["chunk"][0].as_py(), by_doc(left)
        opened, docs, parts = OpenRegions(right), left["doc"].to_numpy(), []
        for row, data, bounds in arrays.slices(left["text"]):
            values, bounds = tokens(data, bounds)
            starts, hashes = opened.windows(row, bounds, values, width)
            doc = np.searchsorted(bounds, starts, side="right") - 1
            parts.append((hashes, row + doc, starts - bounds[doc]))
        hashes, rows, at = (np.concatenate(part) for part in zip(*parts, strict=True))
        order = np.lexsort((at, rows))
        hashes, rows, at = hashes[order], rows[order], at[order]
        keep, many = _distinct(hashes)
        hashes, rows, at = hashes[keep], rows[keep], at[keep]
        columns = {"id": (hashes.view(np.int64), pa.int64()), "row": (rows, pa.int32()), "at": (at, pa.int32()), "doc": (docs[rows], pa.int64())}
        return _send((hashes % np.uint64(shards)).astype(np.int64), chunk, columns | {"many": (many, pa.bool_())})

    def match(table: pa.Table) -> pa.Table:
        chunk, ids, row, at, doc, many = _places(table)
        order = np.lexsort((at, row, chunk, doc, ids))
        chunk, ids, row, at, doc, many = (x[order] for x in (chunk, ids, row, at, doc, many))
        new = np.append(True, ids[1:] != ids[:-1])
        group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        keep = (np.bitwise_or.reduceat(many, heads) | (np.diff(np.append(heads, len(ids))) > 1))[group]
        columns = {"id": ids, "row": row, "at": at, "size": np.zeros(len(ids), np.int64)}
        columns |= {name: x[heads][group] for name, x in zip(_FIRST, (doc, chunk, row, at), strict=True)}
        columns["open"] = np.zeros(len(ids), bool)
        return _answers(chunk[keep], {name: values[keep] for name, values in columns.items()})

    found = placed.groupBy("chunk").applyInArrow(find, found_schema)
    decided = found.groupBy("shard").applyInArrow(decide, _ANSWER)
    single = placed.groupBy("chunk").cogroup(decided.groupBy("chunk")).applyInArrow(windows, window_schema)
    return decided.unionByName(single.groupBy("shard").applyInArrow(match, _ANSWER))


class OpenRegions:
    """The windows of a chunk that are looked up one by one."""

    def __init__(self, answers: pa.Table):
        chosen = arrays.flat(answers["open"], bool)
        size = arrays.flat(answers["size"], np.int64)[chosen]
        self.size = np.where(size < 0, -1 - size, size) + 1
        self.at = arrays.flat(answers["at"], np.int64)[chosen]
        self.row = arrays.flat(answers["row"], np.int64)[chosen]

    def windows(self, row: int, bounds: np.ndarray, tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of those in the documents from `row` on, whose tokens start at `bounds`."""
        here = np.flatnonzero((self.row >= row) & (self.row < row + len(bounds) - 1))
        if not len(here):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.repeat(bounds[self.row[here] - row] + self.at[here], self.size[here]) + _counting(self.size[here])
        return starts, arrays.mixed(arrays.run_hashes(tokens, width))[starts]


def runs(table: pa.Table) -> dict[str, np.ndarray]:
    """The repeated runs of one chunk as arrays, without those that were only open."""
    columns = {name: arrays.flat(table[name], np.int64) for name in ("id", "row", "at", "size", *_FIRST)}
    keep = columns["size"] >= 0
    return {name: values[keep] for name, values in columns.items()}


def _places(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Chunk, id, row, position, document id and `many` of everything sent to a shard."""
    chunk = np.repeat(table["chunk"].to_numpy(), arrays.lengths(table["id"]))
    return chunk, *(arrays.flat(table[name], np.int64) for name in ("id", "row", "at", "doc")), arrays.flat(table["many"], bool)


def _any(ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """For each distinct id in order, whether any of its flags is set."""
    order = np.argsort(ids, kind="stable")
    if not len(order):
        return np.zeros(0, bool)
    ids = ids[order]
    return np.bitwise_or.reduceat(flags[order], np.flatnonzero(np.append(True, ids[1:] != ids[:-1])))


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... size - 1 for each size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _answers(chunk: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    table = _send(chunk, 0, {name: (values, _KINDS.get(name, pa.int64())) for name, values in columns.items()})
    return table.drop_columns("chunk").rename_columns(["chunk", *columns])
