"""Near-duplicates by SimHash fingerprints whose segments are matched through a Golay code.

The 23-bit Golay code is perfect: every 23-bit value lies within three bits of exactly one of
4096 codewords.  Two values at most two bits apart have a common neighbour one bit from both, so
the codewords nearest to a value and to its neighbours (six at most) are keys that both share.
A fingerprint is cut into three segments.  Of two fingerprints at most two bits apart, one segment
is equal, and that segment with a codeword of the 23 bits behind it is a key that both have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.functions.partitions import spread
from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import stored

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GOLAY = 0b101011100011
#: First bit and width of the segments, of which one is equal in linked fingerprints.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
WINDOW = 23
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@cache
def nearest_codeword() -> np.ndarray:
    """For every 23-bit value, the number of its nearest codeword."""
    words = np.zeros(1, np.uint32)
    for shift in range(12):
        words = np.concatenate([words, words ^ np.uint32(GOLAY << shift)])
    errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(WINDOW), n)]
    nearest = np.empty(1 << WINDOW, np.uint16)
    nearest[words[:, None] ^ np.array(errors, np.uint32)] = np.arange(len(words), dtype=np.uint16)[:, None]
    return nearest


def fingerprint(text: bytes, width: int = 3, block: int = 100_000) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are ``width`` consecutive words in lower case, repeats included; fewer words are one
    shingle.  A text without words has the fingerprint zero.
    """
    words = text.translate(LOWER).split()
    n = min(width, len(words))
    if not n:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(n))))
    total, ones = len(words) - n + 1, np.zeros(64, np.int64)
    for size in [block] * (total // block) + [total % block]:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, size)), ">u8", size)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def neighbours(prints: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint and those one bit from it outside the segment, and the key of each of them."""
    first, width = SEGMENTS[segment]
    flips = [0] + [1 << (first + width + i) % 64 for i in range(64 - width)]
    near = prints[:, None] ^ np.array(flips, np.uint64)
    turned = (near >> np.uint64(first)) | (near << np.uint64((64 - first) % 64)) if first else near
    equal = turned & np.uint64((1 << width) - 1)
    behind = (turned >> np.uint64(width)) & np.uint64((1 << WINDOW) - 1)
    code = nearest_codeword()[behind].astype(np.uint64)
    return near, (np.uint64(segment) << np.uint64(40)) | (equal << np.uint64(12)) | code


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of each fingerprint."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        for segment in range(len(SEGMENTS)):
            keys = np.sort(neighbours(prints, segment)[1], axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            row = np.nonzero(new)[0]
            yield pd.DataFrame({"key": keys[new].view(np.int64), "fingerprint": batch["fingerprint"].to_numpy()[row],
                                "first_id": batch["first_id"].to_numpy()[row]})


def _meeting_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The neighbours of each fingerprint that have the given key."""
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        for segment in range(len(SEGMENTS)):
            rows = np.flatnonzero(keys >> np.uint64(40) == segment)
            near, key = neighbours(batch["fingerprint"].to_numpy().view(np.uint64)[rows], segment)
            at, which = np.nonzero(key == keys[rows, None])
            yield pd.DataFrame({"point": near[at, which].view(np.int64),
                                "first_id": batch["first_id"].to_numpy()[rows[at]]})


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart.

    ``prints`` has distinct longs ``fingerprint`` and their ``first_id``.  Fingerprints that share a
    key are verified by their neighbours with that key: those with a common one are at most two
    bits apart, and all others are not.  At most 65 fingerprints surround a neighbour, so no group
    grows with the data, and each links to the smallest id around it instead of to all others.
    """
    keys = prints.mapInPandas(_keys, "key long, fingerprint long, first_id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = keys.join(sized_broadcast(stored(shared, "shared_keys")), "key")
    points = members.mapInPandas(_meeting_points, "point long, first_id long")
    smallest = F.min("first_id").over(Window.partitionBy("point"))
    return points.select(F.col("first_id").alias("a"), smallest.alias("b")).where("a <> b").distinct()


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``doc_id``, its ``fingerprint`` (long) and ``component_id``.

    Documents with fingerprints at most two bits apart are linked; ``component_id`` is the smallest
    id that links lead to.  Null counts as an empty text, and texts without words have the
    fingerprint zero, which links like any other.  Repeated rows are returned as often as they
    occur.  A row without id gets the id of its group, or null in a group without ids.
    """
    def signed(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in batch["t"]]})

    texts = spread(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                               F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t")))
    signed_docs = stored(texts.mapInPandas(signed, "doc_id long, fingerprint long"), "fingerprints")
    prints = stored(signed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                    "fingerprints")
    links = linked_fingerprints(prints.where("first_id is not null").select("fingerprint", "first_id"))
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    group_of = (prints.join(groups, "first_id", "left").where("n > 1 or group_id is not null")
                .select("fingerprint", F.coalesce("group_id", "first_id").alias("group_id")))
    return signed_docs.join(sized_broadcast(stored(group_of, "groups")), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("group_id", "doc_id").alias("component_id"))
