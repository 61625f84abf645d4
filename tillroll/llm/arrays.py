"""NumPy helpers over batches of texts: UTF-8 bytes, words, hashes of token runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: the only characters that separate words.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random odd 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR) | np.uint64(1)
_WORD_BYTES = np.where(SPACES, np.uint64(0), BYTE_VALUES)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent runs from the hashes of each."""
    out = left ^ (left >> np.uint64(29))
    out *= _FACTOR
    out += right
    return out


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts (one more for the end). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array | pa.ChunkedArray, size: int = 1 << 20):
    """Yield (first row, bytes, starts) for consecutive rows of about `size` bytes; a longer text comes alone."""
    data, bounds = utf8(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more for the end)."""
    inside = ~SPACES[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), np.uint64(0xD6E8FEB86659FD93))
    powers[0] = 1
    values = _WORD_BYTES[data[starts[0] :]] * np.multiply.accumulate(powers)[place]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def run_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive tokens, built from runs of 1, 2, 4 ... tokens."""
    count = len(tokens) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    whole, covered, part, size = None, 0, tokens, 1
    while True:
        if width & size:
            whole = part if whole is None else joined(whole[: len(part) - covered], part[covered:])
            covered += size
        if covered == width:
            return whole[:count]
        part, size = joined(part[:-size], part[size:]), size * 2


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` consecutive values, in time that does not depend on the width."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def within(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which starts of runs of `width` tokens keep the run inside one text."""
    size = int(bounds[-1])
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(bounds[1:] - width + 1, bounds[:-1]), 1)
    np.add.at(change, bounds[1:], -1)
    return (np.cumsum(change)[: max(0, size - width + 1)]) == 0


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one array for each row."""
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def flat(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of an Arrow list column, in order."""
    parts = [part.flatten().to_numpy(zero_copy_only=False) for part in column.chunks]
    return np.concatenate(parts).astype(kind, copy=False) if parts else np.zeros(0, kind)


def lengths(column: pa.ChunkedArray) -> np.ndarray:
    """Number of values in each row of an Arrow list column."""
    return pc.list_value_length(column).to_numpy().astype(np.int64)
