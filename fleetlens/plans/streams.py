"""Streaming jobs over a table folder: each reads its landing table as a stream,
processes all available input, stops, and returns what it wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.common import AS_OF, tables
from fleetlens.session import run_dir
from fleetlens.sources.tables import stream_path
from fleetlens.streaming import jobs


def stream_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter deltas computed by a stream over the landed samples."""
    tables(spark, data_dir)
    return jobs.stream_counter_deltas(spark, stream_path(data_dir, "wait_samples"),
                                      run_dir(spark, "stream_counter_deltas"))


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central rows appended by a stream over the local delta tables."""
    fleet, servers = tables(spark, data_dir, "fleet_waits", "db_servers")
    return jobs.stream_consolidate(spark, stream_path(data_dir, "server_deltas"), fleet, servers,
                                   run_dir(spark, "stream_consolidate"))


def stream_bulk_export(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Rows exported by a stream over the central table."""
    servers, meta = tables(spark, data_dir, "db_servers", "meta_config")
    return jobs.stream_bulk_export(spark, stream_path(data_dir, "fleet_waits"), servers, meta,
                                   run_dir(spark, "stream_bulk_export"), now)


def stream_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions captured by a stream over the configuration polls."""
    (history,) = tables(spark, data_dir, "config_history")
    return jobs.stream_config_changes(spark, stream_path(data_dir, "config_polls"), history,
                                      run_dir(spark, "stream_config_changes"))


def stream_cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute cluster series maintained by a stream."""
    (servers,) = tables(spark, data_dir, "db_servers")
    return jobs.stream_cluster_series(spark, stream_path(data_dir, "fleet_waits"), servers,
                                      run_dir(spark, "stream_cluster_series"))
