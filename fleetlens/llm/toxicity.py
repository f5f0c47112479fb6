"""Toxicity scores from gradient-boosted trees over dense features.

A lexicon of words and word stems that mark toxic text is learned from labelled documents.
The trees see how dense its words are, how near they stand to words that address the
reader, and the rates of capitals, punctuation and disguised spellings.  An isotonic
regression on documents that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.batches import filled
from fleetlens.llm.storage import stored

#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine tu te toi ton ta tes vous votre vos "
                          "usted ustedes tú ti tus vosotros".split())
NEAR_WORDS = 5
STEM_LETTERS = (4, 5, 6)
#: Letters, perhaps with symbols or digits that stand for letters inside.
_WORD = re.compile(r"[^\W\d_]+(?:[*@$!0-9]+[^\W\d_]+)*")
_SYMBOLS = str.maketrans("@$!013457", "asioleast")
FEATURES = ["lexicon_count", "lexicon_density", "near_second_person", "capitals", "exclamations", "punctuation",
            "disguised", "disguised_lexicon"]


def _terms(word: str) -> list[str]:
    """A word, and its stems marked with a star."""
    return [word] + [word[:n] + "*" for n in STEM_LETTERS if len(word) > n]


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The dense features of a whole text; an empty text has zeros."""
    words = _WORD.findall(text.lower())
    plain = [w if w.isalpha() else w.translate(_SYMBOLS) for w in words]
    known = {w for w in set(plain) if not lexicon.isdisjoint(_terms(w))}
    hits = [i for i, w in enumerate(plain) if w in known] if known else []
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    disguised = sum(not w.isalpha() for w in words)
    n_words, n_chars = max(1, len(words)), max(1, len(text))
    data = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    capitals = int(((data >= 65) & (data <= 90)).sum())
    marks = int(((data > 32) & (data < 48) | (data > 57) & (data < 63)).sum())
    return [float(len(hits)), 1000 * len(hits) / n_words, 1000 * near / n_words, capitals / n_chars,
            1000 * text.count("!") / n_chars, marks / n_chars, 1000 * disguised / n_words,
            1000 * sum(not words[i].isalpha() for i in hits) / n_words]


@dataclass
class ToxicityModel:
    """The lexicon, the trees and their calibration; without trees every text scores ``base_rate``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _learn_lexicon(labelled: DataFrame, size: int) -> frozenset[str]:
    """Terms whose documents are toxic far more often than others, judged by document counts."""
    def terms(batches):
        for batch in batches:
            rows = [(t, label) for text, label in zip(filled(batch["t"]), batch["label"])
                    for t in {t for w in set(_WORD.findall(text.lower())) for t in _terms(w)}]
            yield pd.DataFrame(rows, columns=["term", "label"])

    counts = (labelled.select("t", "label").mapInPandas(terms, "term string, label double").groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    totals = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("rate")).first()
    purity = (F.col("toxic") + totals["rate"]) / (F.col("n") + 1)
    marked = counts.where((F.col("toxic") >= 3) & (purity >= 0.7))
    return frozenset(r["term"] for r in marked.orderBy(F.desc("toxic"), "term").limit(size).select("term").collect())


def _with_features(rows: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``rows`` with text ``t`` replaced by the feature columns."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in rows.schema.fields if f.name != "t"]

    def add(batches):
        for batch in batches:
            found = [features(t, shared.value) for t in filled(batch["t"])]
            found = pd.DataFrame(found, columns=FEATURES, index=batch.index, dtype=float)
            yield pd.concat([batch.drop(columns="t"), found], axis=1)

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in others] + [f"{f} double" for f in FEATURES])
    return rows.mapInPandas(add, schema)


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _raw(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_rows: int = 20_000, lexicon_size: int = 500, trees: int = 12) -> ToxicityModel:
    """Learn from a sample of about ``max_rows`` labelled documents among those that are ``usable``, a
    condition on the columns of ``labels``.  Rows without label are ignored."""
    known = labels.where(usable).where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["id"])
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(sized_broadcast(stored(sample, "labels")), "id")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3))
    rows = stored(rows.withColumn("part", part), "labelled")
    # The trees learn from other documents than the lexicon, whose words look purer on its own.
    lexicon = _learn_lexicon(rows.where("part = 0"), lexicon_size)
    seen = stored(_assembled(_with_features(rows, lexicon)).select("label", "part", "features"), "features")
    sizes = {(r["part"], r["label"]): r["count"] for r in seen.groupBy("part", "label").count().collect()}
    total = sum(sizes.values())
    base_rate = sum(n for (_, y), n in sizes.items() if y) / total if total else 0.0
    if len({(p, y) for p, y in sizes if p}) < 4:
        return ToxicityModel(lexicon, None, None, base_rate)
    boosted = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1).fit(seen.where("part = 1"))
    held_out = _raw(boosted.transform(seen.where("part = 2")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held_out)
    return ToxicityModel(lexicon, boosted, calibration, base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every row's whole text.

    A null text is scored like an empty one.  Repeated rows give repeated results, and other
    columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t"))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(model.base_rate))
    else:
        scored = model.calibration.transform(_raw(model.trees.transform(_assembled(_with_features(rows, model.lexicon)))))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
