"""Automata that count while they read.

An automaton is one dense table: the entry of (state, symbol) holds the next state
and how many units (phrases, tokens) that step completes.  ``scan`` runs many pieces
of text through a table side by side, one symbol of every piece per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_COUNT_BITS = 8
_COUNT_MASK = (1 << _COUNT_BITS) - 1


@dataclass
class CountingAutomaton:
    """``table[state * symbols + symbol]`` is ``next state << 8 | completed units``."""

    table: np.ndarray
    symbols: int

    @classmethod
    def of(cls, following: np.ndarray, completed: np.ndarray) -> CountingAutomaton:
        """Pack two (states, symbols) arrays: the next state and the units completed."""
        packed = (following.astype(np.uint32) << _COUNT_BITS) | np.minimum(completed, _COUNT_MASK).astype(np.uint32)
        return cls(packed.ravel(), following.shape[1])

    def scan(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Units completed in each piece ``codes[start:start + length]``, read from state 0."""
        order = np.argsort(-lengths, kind="stable")
        at = starts[order].astype(np.int64)
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.zeros(len(order), np.int64)
        counts = np.zeros(len(order), np.int64)
        for step, n in enumerate(running):
            entry = self.table[state[:n] * self.symbols + codes[at[:n] + step]]
            state[:n] = entry >> _COUNT_BITS
            counts[:n] += entry & _COUNT_MASK
        out = np.empty_like(counts)
        out[order] = counts
        return out


def suffix_automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence: state 0 is the start, and the
    paths from it spell exactly the sequence's substrings."""
    moves: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for c in codes.tolist():
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


def phrase_counter(codes: np.ndarray, symbols: int) -> CountingAutomaton:
    """Cross-parsing against a sample: reads a text as the longest phrases that occur in the
    sample and counts the phrases completed.  A symbol absent from the sample is a phrase."""
    moves = suffix_automaton(codes)
    start = np.zeros(symbols, np.int64)
    absent = np.ones(symbols, np.int64)
    for c, to in moves[0].items():
        start[c], absent[c] = to, 0
    following = np.tile(start, (len(moves), 1))
    completed = np.tile(absent + 1, (len(moves), 1))
    completed[0] = absent
    for state, row in enumerate(moves):
        if row:
            at = list(row)
            following[state, at] = list(row.values())
            completed[state, at] = 0
    return CountingAutomaton.of(following, completed)
