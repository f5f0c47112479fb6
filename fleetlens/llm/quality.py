"""Document quality by co-training on two views.

One classifier sees only the text, the other only the metadata.  Each labels the unlabelled
documents of a pool that it is sure about, and the other learns from them in the next round.
Both are calibrated on labelled documents that neither has learned from, and their evidence
is added up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.batches import filled
from fleetlens.llm.logistic import LogisticModel, sigmoid

#: Unlabelled documents that a view gives these log-odds or more teach the other view.
SURE = 4.0
SOURCE_CELLS, LANG_CELLS = 64, 16
_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_SPACE = np.array([b in (9, 10, 11, 12, 13, 32) for b in range(256)])
_SYMBOL = ~_LETTER & ~_SPACE & ~np.array([chr(b).isdigit() or chr(b) in ".,;:'\"-()?" for b in range(256)])


def text_features(text: str) -> list[float]:
    """What the text view sees of a whole text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * 9
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = Counter(words)
    n = len(words)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    common = counts.most_common(1)[0][1]
    letters = max(1, int(_LETTER[data].sum()))
    symbols = _SYMBOL[data].sum() / len(data)
    return [np.log1p(n), len(counts) / n ** 0.9, repeats, common / n if n > 20 else 0.0, float(np.sqrt(symbols)),
            float(symbols > 0.02), _UPPER[data].sum() / letters, letters / len(data), min(30.0, len(data) / n)]


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """What the metadata view sees; missing values leave their cells empty."""
    row = np.zeros(SOURCE_CELLS + LANG_CELLS + 2)
    if isinstance(source, str):
        row[zlib.crc32(source.encode()) % SOURCE_CELLS] = 1
    if isinstance(lang, str):
        row[SOURCE_CELLS + zlib.crc32(lang.encode()) % LANG_CELLS] = 1
    if n_chars is not None and n_chars == n_chars and n_chars >= 0:
        row[-2:] = np.log1p(n_chars), n_chars < 200
    return row


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_features(t) for t in filled(batch["text"])]).reshape(len(batch), -1)
    meta = [metadata_features(*row) for row in zip(batch["source"], batch["lang"], batch["n_chars"])]
    return text, np.array(meta).reshape(len(batch), -1)


@dataclass
class QualityModel:
    """The two views' classifiers, the calibration of each, and the log-odds of good documents."""

    views: list[LogisticModel]
    calibrations: list[LogisticModel]
    prior: float

    def quality(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability that each document is good, from both views' evidence."""
        odds = np.full(len(views[0]), self.prior)
        for x, view, calibration in zip(views, self.views, self.calibrations):
            odds += calibration.log_odds(view.log_odds(x)[:, None]) - self.prior
        return sigmoid(odds)


def _columns(docs: DataFrame) -> DataFrame:
    """The columns that the views read; ``source``, ``lang`` and ``n_chars`` may be absent."""
    kinds = {"doc_id": "long", "text": "string", "source": "string", "lang": "string", "n_chars": "double"}
    return docs.select(*[(F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()])


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: tuple[np.ndarray, np.ndarray],
             rounds: int = 3) -> list[LogisticModel]:
    """The text and the metadata classifier after exchanging sure pseudo-labels for some rounds."""
    taught = [(np.zeros(0, np.int64), np.zeros(0))] * 2
    for last in range(rounds):
        models = [LogisticModel(np.concatenate([x, u[at]]), np.concatenate([labels, guess]))
                  for x, u, (at, guess) in zip(labelled, pool, taught)]
        if len(pool[0]) and last < rounds - 1:
            odds = [m.log_odds(u) for m, u in zip(models, pool)]
            taught = [(at := np.flatnonzero(np.abs(o) >= SURE), (o[at] > 0).astype(float)) for o in odds[::-1]]
    return models


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 12_000,
                max_pool: int = 6_000, rounds: int = 3) -> QualityModel | None:
    """Learn from about ``max_labelled`` labelled and ``max_pool`` unlabelled documents, drawn by a hash
    of ``doc_id``.  Without labels of both kinds there is no model."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("y"))

    def sampled(ids: DataFrame, most: int) -> DataFrame:
        share = min(1.0, most / max(1, ids.count()))
        return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    ids = sampled(known, max_labelled).union(
        sampled(docs.select("doc_id").join(known, "doc_id", "left_anti"), max_pool).select("doc_id", F.lit(None).cast("double")))
    rows = _columns(docs).join(sized_broadcast(ids.dropDuplicates(["doc_id"])), "doc_id")

    def look(batches):
        for batch in batches:
            text, meta = _views(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "text": list(text), "meta": list(meta)})

    seen = rows.mapInPandas(look, "doc_id long, y double, text array<double>, meta array<double>").toPandas()
    seen = seen.sort_values("doc_id", ignore_index=True)
    y = seen["y"].to_numpy(float)
    fit = np.array([zlib.crc32(str(i).encode()) % 4 != 0 for i in seen["doc_id"]], bool)
    parts = {"fit": fit & ~np.isnan(y), "calibrate": ~fit & ~np.isnan(y), "pool": np.isnan(y)}
    if any(len(np.unique(y[parts[p]])) < 2 for p in ("fit", "calibrate")):
        return None
    views = [np.stack(seen[c]) for c in ("text", "meta")]
    part = {k: tuple(v[at] for v in views) for k, at in parts.items()}
    models = co_train(part["fit"], y[parts["fit"]], part["pool"], rounds)
    checked = y[parts["calibrate"]]
    calibrations = [LogisticModel(m.log_odds(x)[:, None], checked) for m, x in zip(models, part["calibrate"])]
    rate = checked.mean()
    return QualityModel(models, calibrations, float(np.log(rate / (1 - rate))))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``quality``, the probability that a document is good, for every row's whole text.

    Null texts are seen as empty and missing metadata as unknown; without a model every document
    is good.  Repeated rows give repeated results, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            good = np.ones(len(batch)) if shared.value is None else shared.value.quality(_views(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": good})

    return _columns(docs).mapInPandas(score, "doc_id long, quality double")
