"""Working on Arrow batches of texts with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def text_chunks(texts: list[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges ``(from, to)`` of consecutive texts with about ``max_chars`` characters in all.

    A longer text forms a range of its own.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > max_chars:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def filled(texts) -> list[str]:
    """The texts of a column, null as the empty text."""
    return [t if isinstance(t, str) else "" for t in texts]


def sum_by_owner(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` owners."""
    return np.bincount(owners, weights=values, minlength=n).astype(np.int64)
