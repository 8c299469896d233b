"""Hashes of words and word n-grams, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype="u8")
_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, "u8")


def _base_powers(n: int) -> np.ndarray:
    """Powers of the base modulo 2**64, kept between calls."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE)), dtype="u8")
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of all texts, in chunks of about a megabyte.

    Words are runs of characters other than ASCII white space.  Yields the
    first row of a chunk, the hashes of its words and, per text, where its
    words begin (one more entry at the end).  Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], "u1") if texts.buffers()[2] else np.empty(0, "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + CHUNK_BYTES, side="right")) - 1)
        own = edges[first : last + 1] - edges[first]
        part = data[edges[first] : edges[last]]
        solid = np.append(~_SPACE[part], False)
        before = np.append(False, solid[:-1])
        before[own[:-1]] = False  # a text begins a new word
        starts = np.flatnonzero(solid[:-1] & ~before[: len(part)])
        after = solid[1:].copy()
        after[own[1:][own[1:] > 0] - 1] = False
        ends = np.flatnonzero(solid[:-1] & ~after) + 1
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[part] * _base_powers(len(part) + 1)[:-1], dtype="u8"))
        # the sum over a word, shifted so that its place in the chunk does not matter
        shift = _base_powers(len(part) + 1)[len(part) - starts]
        yield first, mix((sums[ends] - sums[starts]) * shift * _tail(len(part))), np.searchsorted(starts, own)
        first = last


def _tail(n: int) -> np.uint64:
    """Inverse of the base to the power n, modulo 2**64."""
    return np.uint64(pow(int(_BASE), -n, 1 << 64))


def shingles(words: np.ndarray, bounds: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams per text, and where each text's begin.

    A text of fewer than n words has one n-gram, all its words; one without
    words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    out = np.append(0, np.cumsum(counts))
    # where each n-gram begins among the words
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    end = np.repeat(bounds[1:], counts)
    total = np.zeros(len(at), "u8")
    padded = np.append(words, np.zeros(n, "u8"))
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return mix(total), out


def band_keys(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys of texts that all have n-grams: one row per text, one column per band."""
    short = (grams >> np.uint64(32)).astype("u4")
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype="u4") * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 1 << 32, bands * rows, dtype="u4")
    keys = np.zeros((len(bounds) - 1, bands), "u8")
    for i, (factor, flip) in enumerate(zip(factors, flips, strict=True)):
        hashed = (short ^ flip) * factor
        hashed ^= hashed >> np.uint32(15)
        least = np.minimum.reduceat(hashed * np.uint32(0x2C1B3C6D), bounds[:-1])
        keys[:, i // rows] = mix(keys[:, i // rows] * np.uint64(31) + least + np.uint64(1))
    return keys


def choose_bands(similarity: float, recall: float, rows: int) -> int:
    """Bands of `rows` rows that find a pair of this similarity with at least this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
