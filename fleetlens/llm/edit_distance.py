"""Edit distance between long texts."""

from __future__ import annotations

import numpy as np


def _bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _steps(bits: int, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits.to_bytes(n // 8 + 1, "little"), np.uint8), count=n, bitorder="little").astype(np.int32)


def _common_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` begin with alike."""
    alike, most = 0, min(len(a), len(b))
    while alike < most:
        step = 1
        while alike + step <= most and a[alike:alike + step] == b[alike:alike + step]:
            alike, step = alike + step, 2 * step
        if step == 1:
            break
    return alike


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced characters turn ``a`` into ``b``.

    What both begin and end with is left out.  Of the rest, a whole column of the distance table is
    kept as the bits of two integers, which mark where the distance rises and falls by one (Myers
    1999).  Now and then the column is written out, and work stops once every way through it takes
    more than ``most`` edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    same = _common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not a or not b:
        return True
    letters = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), np.uint32)
    places = {chr(c): _bits(letters == c) for c in np.unique(letters)}
    full = (1 << len(a)) - 1
    wide = (full << 2) | 3
    rises, falls = full, 0
    stride = max(64, len(b) // 16)
    rest = np.arange(len(a) - 1, -1, -1)
    for start in range(0, len(b), stride):
        for letter in b[start:start + stride]:
            same = places.get(letter, 0)
            down = same | falls
            across = (((same & rises) + rises) ^ rises) | same
            up = ((falls | (wide ^ (across | rises))) << 1) | 1
            rises = full & (((rises & across) << 1) | (wide ^ (down | up)))
            falls = up & down
        done = min(start + stride, len(b))
        column = done + np.cumsum(_steps(rises, len(a)) - _steps(falls, len(a)))
        least = min(done + abs(len(a) - len(b) + done), int((column + np.abs(rest - (len(b) - done))).min()))
        if least > most:
            return False
    return True


def pair_differences(a: list[str], b: list[str], bins: int = 512, run: int = 2) -> np.ndarray:
    """For each a and b, by how much their counts of ``run`` neighbouring characters differ in all.

    An edit removes at most ``run`` such runs of characters and adds at most as many, so texts that differ by
    more than ``2 * run`` times the allowed edits need no closer look.  Runs are counted in ``bins``; those
    that share one can only make texts look more alike.
    """
    def counts(texts: list[str]) -> np.ndarray:
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        n = max(len(chars) - run + 1, 0)
        hashes = np.zeros(n, np.uint32)
        for i in range(run):
            hashes = hashes * np.uint32(0x9E3779B1) + chars[i:i + n]
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)
        inside = owners[:n] == owners[len(owners) - n:]
        places = owners[:n][inside] * bins + hashes[inside] % bins
        return np.bincount(places, minlength=len(texts) * bins).reshape(len(texts), bins)

    return np.abs(counts(a) - counts(b)).sum(axis=1)
