"""Vectorised word and shingle hashing over Arrow text columns.

The operators of this package read whole texts as UTF-8 bytes.  Texts are taken from the Arrow
buffers in chunks of about a megabyte, so memory stays bounded by the longest single text, and all
hashing is NumPy arithmetic on those bytes: no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_STEP = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words are runs of anything but ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``size`` bytes; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more entry at the end)."""
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order, not empty, and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    values = _BYTE[data[place + np.repeat(starts, lengths)]] * _PLACE[place & 4095]
    if int(lengths.max()) > 4096:
        values *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return mix(np.add.reduceat(values, before) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    return span_hashes(LOWER[data], starts, ends)


def roll(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring words; runs may cross texts."""
    n = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        rolled += hashes[k: k + n] * _STEP[k]
    return mix(rolled)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text with fewer than ``size`` words is one shingle, the whole sequence; one without words has none.
    """
    rolled = roll(hashes, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a: b - size + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        elif b > a:
            yield mix((hashes[a:b] * _STEP[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def text_shingles(column: pa.Array, size: int, breaks: np.ndarray = SPACE) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every row of a text column, in row order."""
    for _, data, offsets in text_chunks(column):
        starts, ends, first = words(data, offsets, breaks)
        yield from shingles(word_hashes(data, starts, ends), first, size)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark longs (same bits)."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def as_lists(parts: list[np.ndarray]) -> pa.Array:
    """Arrays of hashes as one array<long> column."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), as_long(flat.astype(np.uint64, copy=False)))
