"""Judging URLs by rules and, where none fits, by character language models.

Two variable-order Markov models read the characters of accepted and of rejected URLs.
The difference of a URL's log-likelihoods, divided by its length, is calibrated into the
probability that the URL is acceptable.

What the models say of a character depends only on the four before it.  So every window of five
bytes is counted and scored once, in tables that grow with the URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.logistic import LogisticModel, sigmoid
from fleetlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
ORDERS = range(5)


@dataclass(frozen=True)
class Rule:
    """Judges a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``, both empty without ``://``."""
    def part(i):
        return F.coalesce(F.regexp_extract(F.col(url), r"://([^/?#]*)([^?#]*)", i), F.lit(""))

    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.select("*", host.alias("host"), part(2).alias("path"))


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` with ``rule`` and ``rule_verdict`` of the longest rule that fits, null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return urls.select("*", name.alias("rule"), verdict.alias("rule_verdict"))


def _windows(addresses: DataFrame) -> DataFrame:
    """``addresses`` (``address``) with ``windows``: for every byte and the end, that byte and the
    four before it as one number."""
    def cut(batches):
        for batch in batches:
            found = []
            for address in batch["address"]:
                data = np.frombuffer(b"\n" * max(ORDERS) + address.encode("utf-8", "replace") + b"\n", np.uint8).astype(np.int64)
                n = len(data) - max(ORDERS)
                found.append(sum(data[i:i + n] << 8 * (max(ORDERS) - i) for i in ORDERS))
            yield pd.DataFrame({"address": batch["address"], "windows": found})

    return addresses.select("address").mapInPandas(cut, "address string, windows array<long>")


def window_scores(windows: DataFrame, counted: DataFrame) -> DataFrame:
    """``windows`` (``window``) with ``score``, the log-likelihood of acceptance against rejection of
    its last byte.

    ``counted`` has, for each ``window``, how often it stands in accepted (``n0``) and in rejected
    (``n1``) URLs.
    """
    scored = windows.select("window", F.lit(1 / 256).alias("p0"), F.lit(1 / 256).alias("p1"))
    for order in ORDERS:
        gram = F.col("window").bitwiseAND((1 << 8 * (order + 1)) - 1)
        grams = counted.groupBy(gram.alias("gram")).agg(F.sum("n0").alias("followed0"), F.sum("n1").alias("followed1"))
        contexts = grams.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("followed0").alias("seen0"), F.sum("followed1").alias("seen1"))
        # Up to two bytes there are few contexts, each with many windows.
        contexts = F.broadcast(contexts) if order <= 2 else contexts
        grams = F.broadcast(grams) if order <= 1 else grams
        scored = scored.withColumn("gram", gram).withColumn("context", F.shiftright("gram", 8))
        scored = scored.join(grams, "gram", "left").join(contexts, "context", "left").na.fill(0)
        # Each order falls back on the one below with the weight of a few observations.
        scored = scored.select("window", *[((F.col(f"followed{i}") + 4 * F.col(f"p{i}")) / (F.col(f"seen{i}") + 4)).alias(f"p{i}")
                                           for i in (0, 1)])
    return scored.select("window", (F.log("p0") - F.log("p1")).alias("score"))


def address_ratios(addresses: DataFrame, judged: DataFrame) -> DataFrame:
    """``address`` and ``ratio``, the length-normalised log-likelihood of acceptance against rejection,
    for each of the distinct ``addresses``; learned from ``judged`` (``address``, ``side``, ``n``)."""
    cut = stored(_windows(addresses), "urls")
    counted = cut.join(judged, "address").select(F.explode("windows").alias("window"), "side", "n").groupBy("window").agg(
        *[F.sum(F.when(F.col("side") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in (0, 1)])
    each = cut.select("address", F.explode("windows").alias("window"))
    scores = stored(window_scores(each.select("window").distinct(), stored(counted, "urls")), "urls")
    return each.join(sized_broadcast(scores), "window").groupBy("address").agg(F.avg("score").alias("ratio"))


def calibrated(rated: DataFrame) -> LogisticModel | None:
    """The probability of acceptance by ``ratio``, learned from ``rated`` (``ratio``, ``side``, ``n``);
    none without URLs of both verdicts."""
    found = rated.groupBy(F.round("ratio", 2).alias("ratio"), "side").agg(F.sum("n").alias("n")).toPandas()
    totals = found.groupby("side")["n"].sum()
    if len(totals) < 2:
        return None
    # Both verdicts weigh the same, whatever the rules happen to cover.
    weights = (found["n"] / found["side"].map(totals)).to_numpy() * 1000
    return LogisticModel(found[["ratio"]].to_numpy(), 1 - found["side"].to_numpy(), weights)


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url",
               calibration_share: int = 5) -> DataFrame:
    """For every row ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``acceptance``.

    The longest fitting rule decides.  Other URLs are judged by models learned from those that the
    rules judge, on host and path; one in ``calibration_share`` addresses calibrates them.  Without
    URLs of both verdicts, every URL is acceptable.  A null URL, or one without ``://``, has an empty
    host and path.  Repeated rows give repeated results; other columns are ignored.
    """
    urls = apply_rules(split_url(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))), rules)
    urls = urls.withColumn("address", F.concat("host", "path"))
    judged = urls.where("rule is not null").groupBy("address", (F.col("rule_verdict") == BLOCK).cast("int").alias("side"))
    judged = stored(judged.agg(F.count("*").alias("n")), "urls")
    held_out = F.crc32("address") % calibration_share == 0
    ratios = stored(address_ratios(urls.select("address").distinct(), judged.where(~held_out)), "urls")
    model = calibrated(judged.where(held_out).join(ratios, "address"))

    def judge(batches):
        for batch in batches:
            accepted = np.ones(len(batch)) if model is None else sigmoid(model.log_odds(batch[["ratio"]].to_numpy()))
            by_model = np.where(accepted >= 0.5, ALLOW, BLOCK)
            verdict = batch["rule_verdict"].where(batch["rule"].notna(), by_model)
            yield batch[["page_id", "host", "path", "rule"]].assign(verdict=verdict, acceptance=accepted)

    rated = urls.join(sized_broadcast(ratios), "address", "left")
    return rated.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string, acceptance double")
