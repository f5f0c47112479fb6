"""Hashed words and word shingles of texts, computed for whole batches at once."""

from __future__ import annotations

import hashlib

import numpy as np

from fleetlens.llm.batches import text_chunks

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUE = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case, every other byte as it is.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes 0x20 and 0x09 to 0x0D separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_words(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word in a byte buffer that ends with a separator."""
    gap = separators[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int32)
    first = np.where(begins, place, 0)
    place -= np.maximum.accumulate(first)
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    values = _BYTE_VALUE[_LOWER[data]] * powers[place]
    values[gap] = 0
    return starts, mixed(np.add.reduceat(values, starts))


def word_hashes(texts: list[str], separators: np.ndarray = WHITE_SPACE) -> list[np.ndarray]:
    """The hashes of each text's words in order, with A-Z in lower case."""
    out = []
    for lo, hi in text_chunks(texts, 500_000):
        parts = [t.encode("utf-8", "surrogatepass") for t in texts[lo:hi]]
        starts, hashes = _hash_words(np.frombuffer(b" ".join(parts) + b" ", np.uint8), separators)
        ends = np.cumsum([len(p) + 1 for p in parts])
        out += np.split(hashes, np.searchsorted(starts, ends[:-1]))
    return out


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles; fewer words are one shingle, none give none."""
    n = min(width, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    count = len(words) - n + 1
    total = np.full(count, _PLACE_VALUE[n])
    for i in range(n):
        total += words[i:i + count] * _PLACE_VALUE[-1 - i]
    return np.unique(mixed(total))


def set_digest(shingles: np.ndarray) -> bytes:
    """A 128-bit fingerprint that equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
