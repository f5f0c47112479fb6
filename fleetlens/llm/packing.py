"""Packing documents into training sequences of a fixed length.

Documents are tokenised where they lie.  What goes where depends only on how many pieces
there are of each length, so the plan is made from that histogram, whose size is bounded by
the sequence length.  A sequence is filled greedily with the longest pieces that fit; then
its smallest piece gives way to two unpacked ones if they fill its place more tightly.  A
filled sequence serves as a pattern for as many sequences as there are pieces for.  Each
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.sequence import with_running_count
from fleetlens.llm.batches import filled, text_chunks
from fleetlens.llm.storage import stored

RANK_CHUNK_ROWS = 1000
#: These separate words for str.split() but not for the tokenizer.
_SPLIT_ONLY = re.compile("[\x1c-\x1f]")
#: Below it, letters have the same lower case for Python and for the tokenizer.
_BEYOND_LATIN = "\u0250"


class WordCachingEncoder:
    """Token ids of whole texts, encoding each white-space-delimited word once.

    The tokenizer must drop white space and never merge across it.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        #: Whether words of ASCII letters reach the model unchanged but for their case.
        before, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = bool(before and split and before.normalize_str("Az") == "az"
                          and [w for w, _ in split.pre_tokenize_str("az.,")] == ["az", ".,"])
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.max_words = max_words

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Add words to the cache; a word of letters shares its ids with its capitalised and punctuated forms."""
        if len(self.words) + len(words) > self.max_words:
            self.words.clear()
        if len(self.stems) > self.max_words:
            self.stems.clear()
        stems, others = {}, []
        for word in words:
            stem = word.rstrip(".,").lower()
            if self.plain and stem.isalpha() and (word.isascii() or max(word) < _BEYOND_LATIN):
                stems[word] = stem
            else:
                others.append(word)
        new = set(stems.values()).difference(self.stems)
        simple = [stem for stem in new if stem.isascii()]
        accented = [stem for stem in new if not stem.isascii()]
        for stem in simple:
            self.stems[stem] = array("I", [token.id for token in self.model.tokenize(stem)]).tobytes()
        self.stems.update(zip(accented, self._encode(self.tokenizer, accented)))
        ends = {word[len(stem):] for word, stem in stems.items()}
        ends = dict(zip(ends, self._encode(self.tokenizer, list(ends))))
        for word, stem in stems.items():
            end = ends[word[len(stem):]]
            self.words[word] = self.stems[stem] + end if end else self.stems[stem]
        self.words.update(zip(others, self._encode(self.tokenizer, others)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for lo, hi in text_chunks(texts, 1_000_000):
            split = [None if _SPLIT_ONLY.search(t) else t.split() for t in texts[lo:hi]]
            missing = set().union(*filter(None, split)).difference(self.words)
            if missing:
                known = len(self.words)
                self._learn(missing)
                if len(self.words) < known:
                    self._learn(set().union(*filter(None, split)).difference(self.words))
            for text, words in zip(texts[lo:hi], split):
                yield (self._encode(self.tokenizer, [text])[0] if words is None
                       else b"".join(map(self.words.__getitem__, words)))


_ENCODERS: dict[int, WordCachingEncoder] = {}


def _encoder(tokenizer_json: str) -> WordCachingEncoder:
    """One encoder for each Python worker, so that its words serve all of the worker's tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordCachingEncoder(tokenizer_json)
    return _ENCODERS[key]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                     doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` (little-endian unsigned
    32-bit) of each document's pieces of at most ``capacity`` tokens, its end token included.

    The tokenizer file is read where the job is started and sent to the workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"], encoder.encode(filled(batch["t"]))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).mapInPandas(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


def best_two_fit(counts: np.ndarray) -> pd.DataFrame:
    """Plan for ``counts[length]`` pieces of each length up to the capacity, the last index.

    Each row places the pieces of a ``length`` with ranks from ``rank_from`` on, one in each
    sequence from ``sequence_from`` on, at ``offset``.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    lengths, rank = np.arange(capacity + 1), np.zeros(capacity + 1, np.int64)
    plan, sequence = [], 0
    left[0] = 0
    while left.any():
        free = left.copy()
        longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        taken, gap = [], capacity
        while longest[gap]:
            n = int(longest[gap])
            taken.append(n)
            gap -= n
            free[n] -= 1
            if not free[n]:
                longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        if gap and len(taken) > 1:
            room = gap + taken[-1]
            one = lengths[1:room // 2 + 1]
            two = longest[room - one]
            fits = (free[one] > 0) & (two > 0) & ((one != two) | (free[one] > 1))
            if fits.any():
                best = int(np.where(fits, one + two, 0).argmax())
                if one[best] + two[best] > taken[-1]:
                    taken[-1:] = [int(two[best]), int(one[best])]
        need = np.bincount(taken, minlength=capacity + 1)
        times = int((left[need > 0] // need[need > 0]).min())
        offset = 0
        for n in taken:
            plan.append((n, rank[n], sequence, offset))
            rank[n] += times
            offset += n
        left -= need * times
        sequence += times
    return pd.DataFrame(plan, columns=["length", "rank_from", "sequence_from", "offset"]).astype(np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled from 0 without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and should be a stored
    table, as it is read twice.  An empty table stays empty.
    """
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram.collect():
        counts[row["length"]] = row["n"]
    plan = best_two_fit(counts).sort_values(["length", "rank_from"])
    shared = pieces.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan})

    # A frequent length is ranked in chunks of about RANK_CHUNK_ROWS pieces.
    chunks = [int(n) // RANK_CHUNK_ROWS + 1 for n in counts]
    chunk = F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(F.lit(chunks), (F.col("length") + 1).cast("int")))
    ranked = with_running_count(pieces, ["length"], ["doc_id", "piece"], [chunk], "rank")

    def place(batches):
        p = shared.value
        # Plan rows are sorted by length and rank: one search finds a piece's row.
        width = int(p["rank_from"].max(initial=0)) + int(counts.max()) + 1
        keys = p["length"] * width + p["rank_from"]
        for batch in batches:
            rank = batch["rank"].to_numpy() - 1
            row = np.searchsorted(keys, batch["length"].to_numpy() * width + rank, side="right") - 1
            batch["sequence_id"] = p["sequence_from"][row] + rank - p["rank_from"][row]
            batch["offset"] = p["offset"][row]
            yield batch.drop(columns="rank")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise and pack all documents; the columns are those of ``tokenised_pieces`` and ``pack``.

    A null text counts as empty and is its end token alone.  Only documents longer than
    ``capacity`` are cut.  Repeated rows are packed as often as they occur; other columns are ignored.
    """
    pieces = tokenised_pieces(docs, tokenizer_path, capacity, end_id, doc_id, text, with_ids)
    return pack(stored(pieces, "pieces"), capacity)
