"""Suffix sorting with a difference cover, for text that fits in one task."""

from __future__ import annotations

import numpy as np

#: Symbols and ranks are packed three to a 63-bit key, so a text holds fewer symbols than this.
MAX_SYMBOLS = 1 << 21
_BITS = 21


def inverse(order: np.ndarray) -> np.ndarray:
    """The inverse of a permutation: ranks from an order, or the order from ranks."""
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.arange(len(order))
    return out


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of the suffix at every position of ``symbols`` (int64, from 1 to below ``MAX_SYMBOLS``).

    Suffixes at positions 1 and 2 modulo 3 are sorted by their first three symbols; if some triples
    are equal, the triples' names form a text of two thirds the length that is sorted the same way.
    The other suffixes follow from one symbol and the rank after it, and are merged in by counting
    the sampled suffixes before each.
    """
    n = len(symbols)
    if n < 3:
        order = sorted(range(n), key=lambda i: symbols[i:].tolist())
        return inverse(np.array(order, dtype=np.int64))
    s = np.concatenate([symbols, np.zeros(4, dtype=np.int64)])
    # With n = 1 modulo 3 an empty suffix is sampled too, so that the first half ends in a blank.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triples = (s[sample] << 2 * _BITS) | (s[sample + 1] << _BITS) | s[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sample):
        names = suffix_ranks(names + 1)
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names + 1

    rest = np.arange(0, n, 3)
    by_one = (s[rest] << _BITS) | rank[rest + 1]
    rest = rest[np.argsort(by_one)]
    by_one = (s[rest] << _BITS) | rank[rest + 1]
    by_two = (s[rest] << 2 * _BITS) | (s[rest + 1] << _BITS) | rank[rest + 2]
    sample = sample[inverse(names)]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted((s[ones] << _BITS) | rank[ones + 1], by_one)
    before += np.searchsorted((s[twos] << 2 * _BITS) | (s[twos + 1] << _BITS) | rank[twos + 2], by_two)

    merged = np.full(len(rest) + len(sample), -1, dtype=np.int64)
    merged[before + np.arange(len(rest))] = rest
    merged[merged < 0] = sample
    merged = merged[merged < n]
    return inverse(merged)


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the ``length``-byte string at each place occurs anywhere else in the pieces."""
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    raw = np.frombuffer(b"\0".join(pieces) + bytes(9), dtype=np.uint8)
    symbols = raw[:ends[-1]].astype(np.int64) + 1
    symbols[ends - 1] = 257 + np.arange(len(pieces))  # a separate end for each piece: no match crosses it
    ranks = suffix_ranks(symbols)

    left = np.repeat(ends - 1, sizes + 1) - np.arange(ends[-1])
    starts = np.flatnonzero(left >= length)
    starts = starts[np.argsort(ranks[starts])]
    words = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
    same = np.arange(max(0, len(starts) - 1))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[starts[same] + at] == words[starts[same + 1] + at]]
    repeated = np.zeros(ends[-1], dtype=bool)
    repeated[starts[same]] = repeated[starts[same + 1]] = True
    return [repeated[e - n - 1:e - n - 1 + max(0, n - length + 1)] for e, n in zip(ends, sizes)]
