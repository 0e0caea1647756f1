"""Arrow text columns as NumPy byte arrays, so task code needs no Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task; bounds the temporary arrays.
SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    column = pc.fill_null(texts.cast(kind), b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of at most ``limit`` bytes (or one longer row): first row, bytes, offsets."""
    data, bounds = byte_view(texts)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; runs end at row bounds."""
    word = is_word[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = word[1:] != word[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    inside = word[cuts[:-1]] if len(data) else np.zeros(0, dtype=bool)
    return cuts[:-1][inside], cuts[1:][inside]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all bits (the finaliser of a multiply-xorshift generator)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit content hash of each byte span, equal for equal bytes wherever they stand.

    A rolling polynomial modulo 2^64: prefix sums give every span's value, and multiplying by the
    inverse power moves it to position zero.
    """
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_ODD, len(data)), out=sums[1:])
    shift = _powers(_INVERSE, len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))
