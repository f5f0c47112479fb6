"""Removing lines that stand almost alike elsewhere in the corpus.

A line is compared as a whole, digits and punctuation included, in lower case and with single
spaces.  Equal lines are collapsed first.  Each other line gets a SimHash of 256 bits, made of its
runs of characters: single ones in the shortest lines, runs of four in long ones, so that lines at the least
similarity still agree in most bits while unrelated lines differ in half of them.

The SimHash is cut into 32 blocks.  By the pigeonhole principle differing bits leave some blocks
untouched, so lines become candidates when they agree in a few blocks at once and are about as long.
How many blocks a key joins follows from the number of lines, so a line meets about as many
strangers in a large corpus as in a small one; the number of keys grows with it to keep the chance of a
meeting.  Candidates whose whole SimHashes are close are confirmed by edit similarity.  Of each connected
group one occurrence stays.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.batches import filled, text_chunks
from fleetlens.llm.components import similar_groups
from fleetlens.llm.edit_distance import pair_differences, within_edits
from fleetlens.llm.shingles import mixed
from fleetlens.llm.storage import stored

#: Lengths from which a line's SimHash is made of runs of one, two, three and four characters.  A line up to
#: a tenth shorter than the next length has both kinds, as its partner may be of the next one.
RUN_LENGTHS = (0, 20, 80, 200)
#: Longs in a SimHash, and its blocks of eight bits.
WORDS, BLOCKS = 4, 32
#: Of 4,277 pairs of similar lines nearly all differ in fewer than 50 of the 256 bits; unrelated ones differ in about 124.
MOST_DIFFERING_BITS = 52
#: Keys handled in one step, which bounds the size of a shuffle.
KEYS_PER_STEP = 8
#: Lines share a key only if their lengths fall into the same band, whose ends differ by this factor.
BAND = 1.25
_BINS = 2048
_RANDOM = np.random.default_rng(20240302)
_SIGNS = _RANDOM.permuted(np.tile(np.repeat(np.float32([-1, 1]), _BINS // 2)[:, None], 64 * WORDS), axis=0)


def compared(line: str) -> str:
    """The line as it is compared."""
    return " ".join(line.lower().split())


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def simhashes(lines: list[str], run: int) -> np.ndarray:
    """The SimHash of each line's runs of ``run`` characters, as rows of longs."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    counts = np.zeros(len(lines) * _BINS, np.int64)
    for at in range(0, len(chars) - run + 1, 1_000_000):
        n = min(1_000_000, len(chars) - run + 1 - at)
        hashes = np.zeros(n, np.uint64)
        for i in range(at, at + run):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + chars[i:i + n]
        first, last = owners[at:at + n], owners[at + run - 1:at + run - 1 + n]
        bins = first * _BINS + (mixed(hashes) % np.uint64(_BINS)).astype(np.int64)
        counts += np.bincount(bins[first == last], minlength=len(counts))
    sums = counts.reshape(-1, _BINS).astype(np.float32) @ _SIGNS
    return np.packbits(sums > 0, axis=1).view(np.int64)


def line_sketches(lines: list[str]) -> list[np.ndarray]:
    """The length of each line, its SimHash, and the one of the next kind if it is almost long enough."""
    sizes = np.array([len(x) for x in lines], np.int64)
    sketches = [sizes[i:i + 1] for i in range(len(lines))]
    for run, (least, end) in enumerate(zip(RUN_LENGTHS, (*RUN_LENGTHS[1:], math.inf)), 1):
        own = np.flatnonzero((10 * sizes >= 9 * least) & (sizes < end))
        for at in range(0, len(own), 1000):
            part = own[at:at + 1000]
            for i, found in zip(part, simhashes([lines[i] for i in part], run)):
                sketches[i] = np.append(sketches[i], found)
    return sketches


def _kind(length: Column) -> Column:
    return sum(((length >= least).cast("int") for least in RUN_LENGTHS[1:]), F.lit(0))


def may_be_alike(x: Column, y: Column) -> Column:
    """Whether the sketches allow an edit similarity of 0.9."""
    longer, shorter = F.greatest(x[0], y[0]), F.least(x[0], y[0])

    def simhash(sketch: Column) -> Column:
        return F.slice(sketch, 2 + WORDS * (_kind(longer) - _kind(sketch[0])), WORDS)

    differing = F.zip_with(simhash(x), simhash(y), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return (10 * (longer - shorter) <= longer) & (bits <= MOST_DIFFERING_BITS)


def sketch_keys(sketches: pa.ListArray, chosen: dict[int, list[int]], bits: int) -> pa.ListArray:
    """Keys of each sketch: one for each number in ``chosen``, made of ``bits`` bits of its blocks, and as many
    again if the line also has a SimHash of the next kind."""
    values, sizes = sketches.flatten().to_numpy(), sketches.value_lengths().to_numpy()
    n_hashes = (sizes - 1) // WORDS
    line = np.repeat(np.arange(len(sizes)), n_hashes)
    shift = np.arange(len(line)) - np.repeat(np.cumsum(n_hashes) - n_hashes, n_hashes)
    starts = (np.cumsum(sizes) - sizes)[line]
    length = np.maximum(values[starts], 1)
    kind = np.searchsorted(RUN_LENGTHS[1:], length, side="right") + shift
    blocks = values[(starts + 1 + WORDS * shift)[:, None] + np.arange(WORDS)].astype("<i8").view(np.uint8).astype(np.uint64)
    keys = np.empty((len(line), len(chosen)), np.uint64)
    for at, (number, places) in enumerate(chosen.items()):
        joined = np.zeros(len(line), np.uint64)
        for place in places:
            joined = (joined << np.uint64(8)) | blocks[:, place]
        band = np.floor(np.log(length) / math.log(BAND) + number * 0.618).astype(np.int64)
        group = ((number * len(RUN_LENGTHS) + kind) << 32) + band
        keys[:, at] = mixed((joined >> np.uint64(8 * len(places) - bits)) ^ mixed(group.astype(np.uint64)))
    offsets = np.concatenate([[0], np.cumsum(n_hashes * len(chosen))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def block_keys(sketch: Column, n_lines: int) -> list[Column]:
    """Arrays of keys, one for each step, by which similar lines among ``n_lines`` meet."""
    bits = min(max(math.ceil(math.log2(n_lines + 1)) + 2, 8), 56)
    n_keys = KEYS_PER_STEP * math.ceil(4 * 2 ** (max(bits - 20, 0) / 5))
    choice = np.random.default_rng(20240303)
    chosen = [choice.permutation(BLOCKS)[:math.ceil(bits / 8)].tolist() for _ in range(n_keys)]

    def step(first: int) -> Column:
        part = {i: chosen[i] for i in range(first, first + KEYS_PER_STEP)}

        def keys(sketches: pa.Array) -> pa.Array:
            return sketch_keys(sketches, part, bits)

        return F.arrow_udf(keys, "array<long>")(sketch)

    return [step(first) for first in range(0, n_keys, KEYS_PER_STEP)]


def _signed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``line_no``, ``line`` (a hash of what is compared) and ``sketch`` of lines with enough letters and digits."""
    enough = re.compile(rf"(?:[^\W_][\W_]*){{{min_chars}}}")

    def sign(batches):
        for batch in batches:
            texts, ids = filled(batch["t"]), batch["id"].to_numpy()
            for lo, hi in text_chunks(texts, 500_000):
                found = [(doc_id, i, x) for doc_id, t in zip(ids[lo:hi], texts[lo:hi])
                         for i, x in enumerate(map(compared, t.split("\n"))) if enough.search(x)]
                if not found:
                    continue
                doc_ids, line_no, lines = zip(*found)
                yield pd.DataFrame({"doc_id": doc_ids, "line_no": line_no, "line": [_hash(x) for x in lines],
                                    "sketch": line_sketches(lines)})

    return rows.mapInPandas(sign, "doc_id long, line_no int, line long, sketch array<long>")


def _alike(similarity: float):
    def alike(batches):
        for batch in batches:
            lines_a, lines_b = ([compared(x) for x in batch[c]] for c in ("line_a", "line_b"))
            # The small addend keeps products such as 10 * (1 - 0.9) from falling just below a whole number.
            most = [int((1 - similarity) * max(len(a), len(b)) + 1e-6) for a, b in zip(lines_a, lines_b)]
            keep = np.zeros(len(batch), bool)
            for lo, hi in text_chunks(lines_a, 200_000):
                for at in range(lo, hi, 250):
                    part = slice(at, min(at + 250, hi))
                    near = pair_differences(lines_a[part], lines_b[part], bins=4096, run=4) <= 8 * np.array(most[part])
                    for i in at + np.flatnonzero(near):
                        keep[i] = within_edits(lines_a[i], lines_b[i], most[i])
            yield batch.loc[keep, ["a", "b"]]

    return alike


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 4,
                   similarity: float = 0.9) -> DataFrame:
    """``doc_id`` and ``repeats``, the numbers (from 0) of the lines that another occurrence stands for.

    Lines are connected when their edit distance is at most ``1 - similarity`` of the longer one.
    The occurrence with the smallest document id and line number stays.  Lines of fewer than
    ``min_chars`` letters and digits, such as brackets or list numbers, are left alone.  Documents without such lines are not returned.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).where("id is not null and t is not null")
    signed = stored(_signed_lines(rows, min_chars), "lines")
    place = F.struct("doc_id", "line_no")
    distinct = stored(signed.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")), "lines")

    def confirm(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        ends = stored(distinct.join(ends, "line").select("line", "first.*"), "lines")
        found = rows.join(sized_broadcast(ends), rows["id"] == ends["doc_id"])
        found = stored(found.select("line", F.split("t", "\n")[F.col("line_no")].alias("words"))
                       .dropDuplicates(["line"]), "lines")
        a, b = (found.select(F.col("line").alias(x), F.col("words").alias(f"line_{x}")) for x in "ab")
        both = pairs.join(b, "b").join(a, "a").select("a", "b", "line_a", "line_b")
        return both.mapInPandas(_alike(similarity), "a long, b long")

    items = stored(signed.select(F.col("line").alias("id"), "sketch").dropDuplicates(["id"]), "lines")
    groups = similar_groups(items, may_be_alike, confirm, keys=block_keys(F.col("sketch"), items.count()))
    grouped = distinct.join(groups.withColumnRenamed("id", "line"), "line", "left")
    grouped = stored(grouped.where("n > 1 or group_id is not null")
                     .select("line", "first", F.coalesce("group_id", "line").alias("group_id")), "lines")
    stays = grouped.groupBy("group_id").agg(F.min("first").alias("stays"))
    grouped = stored(grouped.join(stays, "group_id").select("line", "stays"), "lines")
    repeats = signed.select("doc_id", "line_no", "line").join(sized_broadcast(grouped), "line").where(place != F.col("stays"))
    return repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeats"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 4,
                           similarity: float = 0.9) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``.

    All rows and columns stay; a text may become empty, null stays null.  ``doc_id`` identifies a
    document: repeated rows share their result, and rows without id keep their lines.  A column
    ``lines_removed`` that ``docs`` already has is replaced.
    """
    repeats = repeated_lines(docs, doc_id, text, min_chars, similarity).withColumnRenamed("doc_id", "repeats_of")
    joined = docs.join(repeats, docs[doc_id] == repeats["repeats_of"], "left")
    found = repeats["repeats"]
    lines = F.filter(F.split(docs[text], "\n"), lambda line, i: ~F.array_contains(found, i))
    shorter = F.when(found.isNull(), docs[text]).otherwise(F.array_join(lines, "\n"))
    removed = F.coalesce(F.size(found), F.lit(0)).alias("lines_removed")
    kept = [c for c in docs.columns if c != "lines_removed"]
    return joined.select(*[shorter.alias(c) if c == text else docs[c] for c in kept], removed)
