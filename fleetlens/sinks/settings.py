"""Committing the export cursor to the settings table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.export import CURSOR_KEY, CURSOR_SUB_KEY, is_cursor_row
from fleetlens.schemas import META_CONFIG


def commit_export_cursor(meta: DataFrame, last_exported: int | None, now: dt.datetime) -> DataFrame:
    """Settings after an export: every cursor row gets the highest exported id and ``now``;
    without a cursor row one is added with the next id.  With nothing exported the
    settings are returned unchanged."""
    if last_exported is None:
        return meta
    spark = meta.sparkSession
    is_cursor = F.coalesce(is_cursor_row(), F.lit(False))
    has_cursor = not meta.where(is_cursor).isEmpty()
    updated = meta.select(
        "id", "key_name", "sub_key_name", "char_value",
        F.when(is_cursor, F.lit(last_exported)).otherwise(F.col("long_value")).cast("long").alias("long_value"),
        F.when(is_cursor, F.lit(now).cast("timestamp")).otherwise(F.col("date_value")).alias("date_value"),
        "float_value", "comment")
    if has_cursor:
        return updated
    next_id = (meta.agg(F.max("id")).first()[0] or 0) + 1
    row = spark.createDataFrame(
        [(next_id, CURSOR_KEY, CURSOR_SUB_KEY, None, last_exported, now, None, None)], META_CONFIG)
    return updated.unionByName(row)
