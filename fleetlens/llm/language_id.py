"""Language identification by cross-parsing.

For every language a suffix automaton holds a sample of labelled text.  A document is
cut greedily into the longest phrases that occur in a language's sample; text in that
language needs few, long phrases.  The phrase count, weighted by the bits that address a
phrase in the sample, estimates the cross entropy, and the cheapest language wins.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.automata import CountingAutomaton, phrase_counter
from fleetlens.llm.batches import filled, sum_by_owner, text_chunks

#: Symbol 0 is any run of other characters than letters.  Frequent letters have a symbol of
#: their own; all others share the rest by code point.
OWN_SYMBOLS, SHARED_SYMBOLS = 63, 32
SYMBOLS = 1 + OWN_SYMBOLS + SHARED_SYMBOLS
PIECE_SYMBOLS = 512
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Phrase counters by language, the bits of a phrase in each, and the symbol of each character."""

    languages: list[str]
    counters: list[CountingAutomaton]
    phrase_bits: np.ndarray
    symbol_of: np.ndarray


def _symbols(texts: list[str], symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols one after the other, and the number of symbols of each."""
    lowered = [t.lower() for t in texts]
    codes = symbol_of[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    ends = np.cumsum([len(t) for t in lowered])
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    return codes[keep], np.diff(kept, prepend=0)


def _alphabet(text: str) -> np.ndarray:
    """Symbol of each code point, given the text that languages are learned from."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    symbol_of = np.where(letters, 1 + OWN_SYMBOLS + points % SHARED_SYMBOLS, 0).astype(np.uint8)
    frequent = Counter(c for c in text.lower() if c.isalpha()).most_common(OWN_SYMBOLS)
    for i, (char, _) in enumerate(frequent):
        symbol_of[ord(char)] = 1 + i
    return symbol_of


def model_of(samples: dict[str, str]) -> LanguageModel:
    """The model of one sample text per language."""
    samples = {k: samples[k] for k in sorted(samples) if any(map(str.isalpha, samples[k]))}
    symbol_of = _alphabet("".join(samples.values()))
    codes = [_symbols([s], symbol_of)[0] for s in samples.values()]
    bits = np.array([math.log2(len(c) + 2) for c in codes])
    return LanguageModel(list(samples), [phrase_counter(c, SYMBOLS) for c in codes], bits, symbol_of)


def equal_slices(texts: list[str], chars: int) -> list[str]:
    """The beginnings of the texts, ``chars`` characters in all; what short texts leave goes to the others."""
    slices = []
    for i, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        slices.append(text[:chars // (len(texts) - i)])
        chars -= len(slices[-1])
    return slices


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                       chars_per_language: int = 30_000, texts_per_language: int = 200) -> LanguageModel:
    """Learn from a bounded sample of labelled texts.

    Of each language about ``texts_per_language`` distinct texts are drawn by a hash of the text, and
    ``chars_per_language`` characters are kept, as many of each text as of the others.  Rows without text or label are
    ignored; without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(label).alias("l")).where("l is not null and length(t) > 0")
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count_distinct(F.xxhash64("t")).alias("n")).collect()}
    if not sizes:
        return model_of({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    drawn = F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < F.element_at(share, F.col("l")) * 1_000_000
    parts: dict[str, list[str]] = {}
    texts = rows.where(drawn).select("l", F.xxhash64("t").alias("hash"), F.substring("t", 1, chars_per_language).alias("t"))
    for r in texts.dropDuplicates(["l", "hash"]).collect():
        parts.setdefault(r["l"], []).append(r["t"])
    return model_of({k: "\n".join(equal_slices(v, chars_per_language)) for k, v in parts.items()})


def identify(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    The score is how much cheaper the winner is than the runner-up, from 0 to 1.  A text without
    a letter, or a model without languages, gives ``und`` and 0; ties go to the first language by name.
    """
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    for lo, hi in text_chunks(texts) if model.languages else ():
        codes, sizes = _symbols(texts[lo:hi], model.symbol_of)
        pieces = -(-sizes // PIECE_SYMBOLS)
        owner = np.repeat(np.arange(hi - lo), pieces)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_SYMBOLS
        starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + within
        lengths = np.minimum(PIECE_SYMBOLS, sizes[owner] - within)
        cost = np.stack([(1 + sum_by_owner(c.scan(codes, starts, lengths), owner, hi - lo)) * bits
                         for c, bits in zip(model.counters, model.phrase_bits)])
        best, least = cost.argmin(axis=0), np.sort(cost, axis=0)
        gap = 1 - least[0] / least[1] if len(least) > 1 else np.ones(hi - lo)
        lettered = np.bincount(np.repeat(np.arange(hi - lo), sizes), weights=codes > 0, minlength=hi - lo) > 0
        for i in np.flatnonzero(lettered):
            names[lo + i], scores[lo + i] = model.languages[best[i]], gap[i]
    return names, scores


def predict_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row; the whole text is read.

    Null and letterless texts are ``und`` with score 0.  Repeated rows give repeated results,
    and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            names, scores = identify(filled(batch["t"]), shared.value)
            yield pd.DataFrame({"doc_id": batch["id"], "lang_pred": names, "score": scores})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t"))
    return rows.mapInPandas(predict, "doc_id long, lang_pred string, score double")
