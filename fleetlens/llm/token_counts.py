"""Token counts by linear longest-match.

Word-piece tokenisation takes the longest vocabulary piece that starts at the current
place, again and again.  A trie of the vocabulary with failure links does this in one
pass: when the text leaves the trie, the failure link names the state that remains after
popping the finished pieces, and their number is known beforehand.  Counting therefore
adds precomputed numbers and never builds a piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.automata import CountingAutomaton
from fleetlens.llm.batches import filled, sum_by_owner, text_chunks

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
PIECE_BYTES = 1024
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def piece_counter(vocabulary: Iterable[str]) -> CountingAutomaton:
    """The longest-match automaton over UTF-8 bytes; a white-space byte starts a word.

    Every single byte counts as a piece too, so text outside the vocabulary falls back to bytes.
    """
    start = WORD_START.encode()
    pieces = {b" " + p[len(start):] if p.startswith(start) else p
              for p in (v.encode() for v in vocabulary if v and WORD_START not in v[1:])} | {bytes([b]) for b in range(256)}
    children: list[dict[int, int]] = [{}]
    final = [False]
    for piece in pieces:
        at = 0
        for b in piece:
            if b not in children[at]:
                children[at][b] = len(children)
                children.append({})
                final.append(False)
            at = children[at][b]
        final[at] = True
    following = np.zeros((len(children), 256), np.int32)
    popped = np.zeros((len(children), 256), np.uint8)
    following[0, list(children[0])] = list(children[0].values())
    # By depth, so that the row of the state left after popping is ready when it is copied.
    waiting = deque((to, 0, 1) for to in children[0].values())
    while waiting:
        node, rest, done = waiting.popleft()
        following[node], popped[node] = following[rest], popped[rest] + done
        for b, to in children[node].items():
            if final[to]:
                waiting.append((to, 0, 1))
            else:
                waiting.append((to, int(following[node, b]), int(popped[node, b])))
        if children[node]:
            at = list(children[node])
            following[node, at], popped[node, at] = list(children[node].values()), 0
    return CountingAutomaton.of(following, popped)


def count_pieces(texts: list[str], counter: CountingAutomaton) -> np.ndarray:
    """Number of pieces in each text; each word is matched on its own, white space is not counted."""
    counts = np.zeros(len(texts), np.int64)
    for lo, hi in text_chunks(texts):
        # A space before each text starts its first word; the one after the last ends it.
        parts = [t.encode("utf-8", "replace") for t in texts[lo:hi]]
        sizes = np.array([len(p) + 1 for p in parts])
        data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
        gap = _SPACE[data]
        keep = ~gap
        keep[:-1] |= ~gap[1:]
        keep[-1] = True
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        codes = np.where(gap, np.uint8(32), data)[keep]
        # Pieces of about equal length that begin where a word begins.
        words = np.flatnonzero(codes == 32)
        if len(words) < 2:
            continue
        words, end = words[:-1], words[-1]
        text_of = np.searchsorted(kept_before[np.cumsum(sizes)], words, side="right")
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] // PIECE_BYTES != words[:-1] // PIECE_BYTES) | (text_of[1:] != text_of[:-1])
        starts = words[first]
        lengths = np.diff(starts, append=end) + 1
        # The space after a piece pops its last tokens and is itself not read as a token.
        counts[lo:hi] = sum_by_owner(counter.scan(codes, starts, lengths), text_of[first], hi - lo)
    return counts


def count_tokens(docs: DataFrame, vocabulary: Iterable[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole text.

    Null and blank texts have no tokens.  Repeated rows give repeated results, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_counter(vocabulary))

    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["id"], "n_tokens": count_pieces(filled(batch["t"]), shared.value)})

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).mapInPandas(count, "doc_id long, n_tokens long")


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    other = (model.is_control, model.is_unknown, model.is_byte)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in other)]
