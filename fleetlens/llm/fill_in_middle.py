"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into units, either a run of letters A-Z or one other character.  Two random cuts
part it into prefix, middle and suffix, and the middle moves to the end behind markers.  Whole Arrow
batches are cut, sorted into parts and joined by ``pyarrow.compute``, without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.partitions import spread

#: A unit in UTF-8: letters, or one byte and the continuation bytes behind it.
UNIT = rb"([A-Za-z]+|[^A-Za-z][\x80-\xBF]*)"
#: A byte that no UTF-8 text holds, put before each unit.
BEFORE_UNIT = b"\xff"
MARKERS = "<P>|<S>|<M>"


def draws(doc_id: str, seed: int, n: int = 4) -> list[Column]:
    """``n`` unsigned 32-bit numbers drawn for each document by hashing its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def units(texts: pa.Array) -> pa.Array:
    """Each text's units as a list behind one empty item."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=BEFORE_UNIT + rb"\1")
    return pc.split_pattern(marked, pattern=BEFORE_UNIT)


def cut(texts: pa.Array, draw1: np.ndarray, draw2: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text (large binary), and its prefix, middle and suffix.

    The cuts are after ``draw1`` and ``draw2`` units, each modulo the number of units plus one.
    """
    lists = units(texts)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    cuts = np.sort([draw1 % (n + 1), draw2 % (n + 1)], axis=0)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(n + 1) - n, n + 1)  # the empty item has -1
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    role[ordinal < 0] = 0
    parts = []
    for part in range(3):
        chosen = role == part
        ends = np.cumsum(np.bincount(parent[chosen], minlength=len(texts)))
        rebuilt = pa.LargeListArray.from_arrays(np.append(0, ends), flat.filter(pa.array(chosen)))
        parts.append(pc.binary_join(rebuilt, pa.scalar(b"", flat.type)))
    return n, parts


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One batch of documents in its final form."""
    texts = batch["text"].cast(pa.large_binary())
    n, (prefix, middle, suffix) = cut(texts, batch["draw1"].to_numpy(), batch["draw2"].to_numpy())
    plain = pc.or_(pc.or_(pc.equal(pa.array(n), 0), pc.match_substring_regex(texts, MARKERS)), batch["plain"])
    form = pc.if_else(plain, "plain", pc.if_else(batch["suffix_first"], "spm", "psm"))
    mark_p, mark_s, mark_m, nothing = (pa.scalar(m, pa.large_binary()) for m in (b"<P>", b"<S>", b"<M>", b""))
    psm = pc.binary_join_element_wise(mark_p, prefix, mark_s, suffix, mark_m, middle, nothing)
    spm = pc.binary_join_element_wise(mark_s, suffix, mark_p, prefix, mark_m, middle, nothing)
    output = pc.if_else(plain, texts, pc.if_else(batch["suffix_first"], spm, psm))
    chars = [pc.if_else(plain, None, pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64()))
             for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), form, *chars, output.cast(pa.string())],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _in_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Batches with about ``max_bytes`` of text each; a longer text is one of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """For every row ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``, the
    text as it is.  The draw that decides depends on ``seed`` and the id alone, so repeated rows
    come out alike and so does every run.  Null counts as an empty text; empty texts and those that
    hold a marker stay plain, with null as the length of their parts.
    """
    draw1, draw2, draw3, draw4 = draws(doc_id, seed)
    rows = spread(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        draw1.alias("draw1"), draw2.alias("draw2"), (draw3 % 100 >= 100 - plain_percent).alias("plain"),
        (draw4 % 100 < suffix_first_percent).alias("suffix_first")))
    return rows.mapInArrow(lambda batches: map(_rearranged, _in_slices(batches)),
                           "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, MARKERS)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
