"""Hashing the words and word n-grams of whole text batches with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 2 ** 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]                                     # A-Z hash as a-z
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_PLACES = _RANDOM.integers(1, 2 ** 64, 64, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a null-free string array and the offset of each text, without a copy."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def word_hashes(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """In slices of about ``most_bytes``: (first text, hash of every word, words per text)."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        piece = data[offsets[first]:offsets[last]]
        begins = offsets[first:last] - offsets[first]
        inside = _WORD_BYTE[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[begins] = edge[-1] = True
        apart = edge[:-1].copy()
        apart[1:] |= ~inside[:-1]
        starts = np.flatnonzero(inside & apart)
        apart = edge[1:].copy()
        apart[:-1] |= ~inside[1:]
        ends = np.flatnonzero(inside & apart) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2 ** 64), len(piece) + 1)[starts])
        bounds = np.searchsorted(starts, np.append(begins, len(piece)))
        yield first, words, np.diff(bounds)
        first = last


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(text index, its distinct shingles sorted) for every text; a text with fewer words is one shingle."""
    for first, words, counts in word_hashes(texts):
        joined = np.zeros(len(words), np.uint64)
        for place in range(width):
            n = len(words) - place
            if n > 0:
                joined[:n] += words[place:] * _PLACES[place]
        joined, begin = mix(joined), 0
        for i, count in enumerate(counts.tolist()):
            if count >= width:
                found = np.sort(joined[begin:begin + count - width + 1])
                keep = np.empty(len(found), bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                found = found[keep]
            else:
                short = np.append(words[begin:begin + count] * _PLACES[:count], _PLACES[-1 - count]).sum(dtype=np.uint64)
                found = mix(np.full(min(count, 1), short, np.uint64))
            yield first + i, found
            begin += count
