"""Ordered-sequence helpers that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a server that owns a third of the fleet's rows would run on a single
core.  These helpers window over ``(key, bucket)`` chunks instead, where the
bucket is a coarse, order-preserving function of the sort key (a calendar day,
an id range).  Each chunk is sorted on its own; the rows at the edge of a chunk
take their neighbour, or their running offset, from a small per-chunk summary
that has one row per ``(key, bucket)``.

The bucket must be monotone in the sort order: every row of an earlier bucket
sorts before every row of a later bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column,
                    carry: Sequence[str], prev: str | None = "prev", nxt: str | None = "next") -> DataFrame:
    """Add struct columns ``prev`` and ``next`` holding ``carry`` of the rows just before
    and after each row in ``order`` within ``keys`` (null at the ends).

    Ties in ``order`` are broken arbitrarily, so callers pass a total order.
    """
    keys = list(keys)
    order_cols = _cols(order)
    b = "_seq_bucket"
    d = df.withColumn(b, bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    order_key = F.struct(*order_cols)
    w = Window.partitionBy(*keys, b).orderBy(*order_cols)
    if prev:
        d = d.withColumn("_in_prev", F.lag(payload).over(w))
    if nxt:
        d = d.withColumn("_in_next", F.lead(payload).over(w))

    aggs = []
    if list(carry) == list(order) and len(carry) == 1:
        # Carrying the sort column itself: plain min/max keep a hash aggregation.
        c = carry[0]
        if prev:
            aggs.append(F.struct(F.max(c).alias(c)).alias("_last"))
        if nxt:
            aggs.append(F.struct(F.min(c).alias(c)).alias("_first"))
    else:
        if prev:
            aggs.append(F.max_by(payload, order_key).alias("_last"))
        if nxt:
            aggs.append(F.min_by(payload, order_key).alias("_first"))
    edges = df.withColumn(b, bucket).groupBy(*keys, b).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(b)
    sel = [*keys, b]
    if prev:
        sel.append(F.lag("_last").over(wb).alias("_edge_prev"))
    if nxt:
        sel.append(F.lead("_first").over(wb).alias("_edge_next"))
    edges = edges.select(*sel)

    out = d.join(edges, on=[*keys, b], how="left")
    if prev:
        out = out.withColumn(prev, F.coalesce("_in_prev", "_edge_prev"))
    if nxt:
        out = out.withColumn(nxt, F.coalesce("_in_next", "_edge_next"))
    return out.drop(b, "_in_prev", "_in_next", "_edge_prev", "_edge_next")


def with_running_count(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Sequence,
                       out: str, flag: Column | None = None) -> DataFrame:
    """Add ``out``: the running count of rows (or running sum of ``flag``) up to and
    including each row, in ``order`` within ``keys``; with no keys, over the whole
    frame.  ``bucket`` is one or more columns, monotone in ``order``.

    Rows are numbered inside ``(keys, bucket)`` chunks and shifted by the total of
    all earlier chunks, taken from a per-chunk summary.  With no keys, that summary
    (one row per chunk, e.g. per server and day, not per input row) is ordered in a
    single window partition; the input rows themselves are never gathered.
    """
    keys = list(keys)
    bucket_cols = _cols(bucket)
    bnames = [f"_rc_b{i}" for i in range(len(bucket_cols))]
    d = df
    for name, c in zip(bnames, bucket_cols):
        d = d.withColumn(name, c)
    inc = F.lit(1).cast("long") if flag is None else F.when(flag, 1).otherwise(0).cast("long")
    d = d.withColumn("_rc_inc", inc)
    w = (Window.partitionBy(*keys, *bnames).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_rc_local", F.sum("_rc_inc").over(w))
    totals = d.groupBy(*keys, *bnames).agg(F.sum("_rc_inc").alias("_rc_n"))
    wt = Window.orderBy(*bnames) if not keys else Window.partitionBy(*keys).orderBy(*bnames)
    wt = wt.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_rc_off", F.coalesce(F.sum("_rc_n").over(wt), F.lit(0)))
    res = d.join(totals.drop("_rc_n"), on=[*keys, *bnames], how="left")
    res = res.withColumn(out, (F.col("_rc_off") + F.col("_rc_local")).cast("long"))
    return res.drop(*bnames, "_rc_inc", "_rc_local", "_rc_off")
