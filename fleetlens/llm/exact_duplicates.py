"""Exact duplicates by progressive refinement.

Rows are grouped by the length of their text, then by a hash of its beginning, and only the
texts of groups that still have several rows are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.storage import stored


def exact_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", head_chars: int = 64,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """For every row ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, then the columns ``carry``.

    Texts are equal when identical, without normalisation; null counts as empty.  Of equal texts
    the row with the largest ``doc_id`` stays.  Repeated rows count as often as they occur and are
    kept alike; a row without id is kept only among rows without id.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("t"), *[F.col(c).alias(f"carry_{c}") for c in carry])
    size, head = F.octet_length("t").alias("size"), F.xxhash64(F.substring("t", 1, head_chars)).alias("head")
    outlines = rows.select(size, head)
    sizes = outlines.groupBy("size").agg(F.count("*").alias("n")).where("n > 1").select("size")
    heads = (outlines.join(sized_broadcast(sizes), "size", "left_semi").groupBy("size", "head")
             .agg(F.count("*").alias("n")).where("n > 1").select("size", "head", F.lit(True).alias("shared")))
    read_on = rows.select("*", size, head).join(sized_broadcast(stored(heads, "outlines")), ["size", "head"], "left")
    # A text that nothing else can equal is a group of its own, named by its row.
    own = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    named = read_on.withColumn("name", F.when(F.col("shared"), F.sha2("t", 256)).otherwise(own))
    named = stored(named.drop("t", "size", "head", "shared"), "named")
    groups = (named.where("name not like 'row %'").groupBy("name")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    keep_id = F.coalesce("keep_id", "id")
    return named.join(stored(groups, "groups"), "name", "left").select(
        F.col("id").alias("doc_id"), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"), *[F.col(f"carry_{c}").alias(c) for c in carry])
