"""Exporting central rows as search-index bulk documents.

The settings table holds a cursor: the highest central id already exported.
Rows of registered servers above the cursor are exported in id order, in pages
of 1000.  Each row becomes an action line and a document line.  Document ids
are repeatable, so a replayed page overwrites its own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.names import name_key
from fleetlens.functions.sequence import with_running_count

CURSOR_KEY = "ElasticSearchIntegration"
CURSOR_SUB_KEY = "LastExportedId_WaitsStatistics"
PAGE_SIZE = 1000
INDEX_PREFIX = "wait-statistics-"
DOC_TYPE = "wait-statistics"

# Id-range chunk used to number export rows without a single-task window.
ID_CHUNK = 1 << 20


def is_cursor_row(key: str = CURSOR_KEY, sub_key: str = CURSOR_SUB_KEY):
    """Condition on settings rows that hold the export cursor (names compared by name_key)."""
    return ((name_key("key_name") == F.lit(key.lower().rstrip(" ")))
            & (name_key("sub_key_name") == F.lit(sub_key.lower().rstrip(" "))))


def cursor_rows(meta: DataFrame, key: str = CURSOR_KEY, sub_key: str = CURSOR_SUB_KEY) -> DataFrame:
    """Settings rows that hold the export cursor."""
    return meta.where(is_cursor_row(key, sub_key))


def export_cursor(meta: DataFrame, key: str = CURSOR_KEY, sub_key: str = CURSOR_SUB_KEY) -> DataFrame:
    """One row: the greatest non-null cursor value, or 0."""
    return cursor_rows(meta, key, sub_key).agg(
        F.coalesce(F.max("long_value"), F.lit(0)).cast("long").alias("cursor"))


def cursor_value(meta: DataFrame, key: str = CURSOR_KEY, sub_key: str = CURSOR_SUB_KEY) -> int:
    """The export cursor as a number."""
    return export_cursor(meta, key, sub_key).first()[0]


def next_export_batch(enriched: DataFrame, cursor: int, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` lowest ids above the cursor (a top-k, planned as TakeOrderedAndProject)."""
    return enriched.where(F.col("id") > F.lit(cursor)).orderBy("id").limit(size)


def plan_export_batches(enriched: DataFrame, cursor: int, size: int = PAGE_SIZE) -> DataFrame:
    """Every row above the cursor with its page: ``batch_no = (rank - 1) div size``.

    The rank is counted after unregistered rows are dropped, so pages equal
    repeated ``next_export_batch`` calls even where ids have gaps.
    """
    rows = enriched.where(F.col("id") > F.lit(cursor))
    ranked = with_running_count(rows, keys=[], order=["id"],
                                bucket=[F.floor(F.col("id") / F.lit(ID_CHUNK))], out="_rank")
    return ranked.withColumn("batch_no", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("long")).drop("_rank")


def export_fields(enriched: DataFrame, local_tz: str = "UTC") -> DataFrame:
    """Adds collect_date (UTC ISO, ms), doc_id, index_name and doc_type.

    doc_id and index_name use the wall-clock time in ``local_tz``; the doc id puts
    minutes before hours, which keeps ids equal to those already in the index.
    Needs a UTC session.
    """
    local = F.from_utc_timestamp("collect_time", local_tz)
    return enriched.select(
        "*",
        F.date_format("collect_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("collect_date"),
        F.concat(F.date_format(local, "yyyyMMddmmHHss"), F.lit("_"),
                 F.translate("server_name", "\\", "_"), F.lit("_"), F.col("wait_type")).alias("doc_id"),
        F.concat(F.lit(INDEX_PREFIX), F.date_format(local, "yyyy-MM-dd")).alias("index_name"),
        F.lit(DOC_TYPE).alias("doc_type"),
    )


def bulk_lines(fields: DataFrame) -> DataFrame:
    """Action line and document line of each row (single-line JSON, nulls written)."""
    action = F.to_json(F.struct(F.struct(
        F.col("index_name").alias("_index"), F.col("doc_type").alias("_type"),
        F.col("doc_id").alias("_id")).alias("index")))
    record = F.to_json(F.struct(
        F.col("collect_date").alias("CollectDate"), F.col("server_name").alias("ServerName"),
        F.col("cluster_group").alias("ClusterGroup"), F.col("wait_type").alias("WaitType"),
        F.col("wait_sec").alias("WaitSec"), F.col("wait_count").alias("WaitCount")),
        {"ignoreNullFields": "false"})
    return fields.select("*", action.alias("index_line"), record.alias("record_line"))


def export_backlog(enriched: DataFrame, cursor: int) -> DataFrame:
    """Per registered server: central rows not yet exported (id above the cursor), the
    oldest and newest of their times, and the server's newest central time."""
    pending = F.col("id") > F.lit(cursor)
    return enriched.groupBy("server_name", "cluster_group").agg(
        F.sum(F.when(pending, 1).otherwise(0)).cast("long").alias("pending_rows"),
        F.min(F.when(pending, F.col("collect_time"))).alias("oldest_pending"),
        F.max(F.when(pending, F.col("collect_time"))).alias("newest_pending"),
        F.max("collect_time").alias("newest_central"))
