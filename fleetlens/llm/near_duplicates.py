"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its distinct five-word shingles.  Of 256 hash orders the
smallest shingle is found; groups of six minima are the document's band keys, and two bits of
each minimum form a signature of 64 bytes.  Documents that share a band key are candidates.
Counting equal lanes in two signatures, corrected for lanes that agree by chance, estimates
their similarity; candidates that come close are confirmed on their full shingle sets.

At a similarity of exactly 0.75 a pair shares no band key with a probability of 0.0003,
and less above it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.batches import filled
from fleetlens.llm.components import similar_groups
from fleetlens.llm.shingles import mixed, set_digest, shingle_set, word_hashes
from fleetlens.llm.storage import stored

ORDERS, BAND_ROWS, LANE_BITS = 256, 6, 2
BANDS = ORDERS // BAND_ROWS
LANE_LOW_BITS = 0x5555555555555555
#: Five standard errors of the estimate at a similarity of 0.75.
ESTIMATE_MARGIN = 0.17

_RANDOM = np.random.default_rng(20240301)
_FLIP = _RANDOM.integers(0, 2**32, (ORDERS, 1), np.uint32)
_FACTOR = _RANDOM.integers(0, 2**31, (ORDERS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTOR = _RANDOM.integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set in each of the hash orders."""
    low = shingles.astype(np.uint32)
    least = np.full(ORDERS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, ((low[None, i:i + 512] ^ _FLIP) * _FACTOR).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mixed((rows * _BAND_FACTOR).sum(axis=1)).view(np.int64)


def packed_signature(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 to a long."""
    lanes = ((least * np.uint32(0x9E3779B1)) >> np.uint32(32 - LANE_BITS)).astype(np.uint64)
    shifts = np.arange(0, 64, LANE_BITS, dtype=np.uint64)
    return (lanes.reshape(-1, 64 // LANE_BITS) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(x: Column, y: Column) -> Column:
    """Similarity estimated from two packed signatures, corrected for chance agreement."""
    differing = F.lit(0)
    for i in range(ORDERS * LANE_BITS // 64):
        bits = x[i].bitwiseXOR(y[i])
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LANE_LOW_BITS)))
    chance = 1 / 2**LANE_BITS
    return (1 - differing / ORDERS - chance) / (1 - chance)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["id"], word_hashes(filled(batch["t"]))):
                shingles = shingle_set(words, width)
                least = minima(shingles)
                full = len(shingles) > 0
                rows.append((doc_id, len(shingles), set_digest(shingles) if full else None,
                             band_keys(least) if full else [], packed_signature(least)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "keys", "sketch"])

    return docs.mapInPandas(sign, "id long, n_shingles long, digest binary, keys array<long>, sketch array<long>")


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            sets = [shingle_set(w, width).view(np.int64) for w in word_hashes(filled(batch["t"]))]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    return docs.mapInPandas(cut, "id long, shingles array<long>")


def pairs_by_difference(people: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a family that can be similar, from different groups and with a stray among them.

    Members of a large family have most shingles in common, so each is described by the shingles in
    which it differs from the family's smallest member.  Similar sets x and y differ in at most
    (|x| + |y|) (100 - percent) / (100 + percent) shingles, which sets how many differences dx and dy must
    have in common.  The first common one, counted from the rarest, then stands near the front of both,
    and only such meetings are returned.  All members share one more element, for sets that
    are similar without a common difference.  The bound is exact: no similar pair is left out.
    """
    far, near = 100 - percent, 100 + percent
    centres = sets.select(F.col("id").alias("family"), F.col("shingles").alias("centre"))
    differences = F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"), F.array(F.lit(0).cast("long")))
    people = people.join(sets, "id").join(centres, "family").select(
        "family", "id", "group", "stray", F.size("shingles").cast("long").alias("n"), differences.alias("d"))
    people = stored(people.withColumn("size", F.size("d").cast("long")), "differences")
    elements = people.select("family", "id", "group", "stray", "n", "size", F.explode("d").alias("element"))
    common = elements.groupBy("family", "element").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("id")   # as many rows as a document has differences
    ranked = elements.join(common, ["family", "element"]).withColumn(
        "rank", F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "element")) - 1)
    ranked = stored(ranked.where(F.col("rank") * percent <= F.col("n") * far).drop("times"), "differences")
    x, y = ranked.where(F.col("rank") * 2 * percent <= F.col("n") * far).alias("x"), ranked.alias("y")
    c = lambda name: F.col(name)
    longer = c("y.size") - c("x.size")
    allowed = (c("x.n") + c("y.n")) * far
    pairs = x.join(y, (c("x.family") == c("y.family")) & (c("x.element") == c("y.element")) & (c("x.group") != c("y.group"))
                   & (c("x.stray") | c("y.stray")) & ((longer > 0) | (longer == 0) & (c("x.id") < c("y.id")))
                   & (c("x.rank") * 2 * near <= allowed - longer * near) & (c("y.rank") * 2 * near <= allowed + longer * near))
    return pairs.select(c("x.id").alias("a"), c("y.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 75) -> DataFrame:
    """For every row ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have at least ``percent`` percent of their union
    in common.  ``component_id`` is the smallest id that links lead to, and that document is kept.
    Words are separated by ASCII white space and compared with A-Z in lower case.  A text of
    fewer words than ``width`` is one shingle; null and blank texts have none, are linked with
    nothing and kept.  ``doc_id`` identifies a document: repeated rows share their result.  A row
    without id has no component and is kept.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t"))
    signed = stored(_signatures(rows, width), "signatures")
    # Documents with equal sets are one class, and only its smallest member is compared with others.
    classes = stored(signed.where("id is not null and digest is not null").groupBy("digest")
                     .agg(F.min("id").alias("class_id")), "classes")
    items = signed.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    def near(x: Column, y: Column) -> Column:
        return estimated_similarity(x, y) >= percent / 100 - ESTIMATE_MARGIN

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = rows.join(sized_broadcast(ids.distinct()), "id", "left_semi").dropDuplicates(["id"])
        return stored(_shingles(wanted, width), "shingles")

    def search(people: DataFrame) -> DataFrame:
        people = stored(people, "families")
        return pairs_by_difference(people, sets_of(people.select(F.explode(F.array("id", "family")).alias("id"))), percent)

    def confirm(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = pairs.join(b, "b").join(a, "a").select(
            "a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"),
            (F.size("set_a") + F.size("set_b")).alias("total"))
        return both.where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("a", "b")

    groups = similar_groups(stored(items.select("id", "keys", "sketch"), "items"), near, confirm, search)
    classes = stored(classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
                     .select("digest", F.coalesce("group_id", "class_id").alias("group_id")), "classes")
    # A text without shingles gets a digest of its own, lest all of them meet in one task.
    signed = signed.select("id", "n_shingles", F.coalesce("digest", F.col("id").cast("string").cast("binary")).alias("digest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))
    return signed.join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
