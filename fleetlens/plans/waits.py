"""Wait-counter jobs: from landed samples to the local delta table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.waits import MIN_DELTA_MS, RETENTION_DAYS
from fleetlens.operators import counters
from fleetlens.operators.analytics import daily_cluster_waits as _daily
from fleetlens.plans.common import AS_OF, UTC, tables
from fleetlens.session import run_dir
from fleetlens.sinks.run_store import RunStore
from fleetlens.sinks.tables import read_or_empty, retained, write_wait_deltas as _write_deltas
from fleetlens.schemas import SERVER_DELTAS, WAIT_DELTAS
from fleetlens.sources.samples import quarantine_samples, valid_samples


def read_wait_samples(spark: SparkSession, data_dir: str, source_tz: str = "UTC") -> DataFrame:
    """Landed samples with a declared schema: distinct rows with both counters present and not
    negative, times read as wall-clock in ``source_tz``.  Bad rows go to a quarantine folder."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    out = run_dir(spark, "read_wait_samples")
    quarantine_samples(samples).write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid_samples(samples, source_tz)


def pair_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick with the server's previous and next tick."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.pair_ticks(samples)


def exclude_benign_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples without idle or background wait types."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.exclude_benign_waits(samples)


def active_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete counters with wait time, in seconds."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.active_counters(samples)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed tick-to-tick change of every counter."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.counter_deltas(samples)


def significant_waits(spark: SparkSession, data_dir: str, min_ms: int = MIN_DELTA_MS) -> DataFrame:
    """Deltas above the threshold, as stored seconds."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.wait_deltas(samples, min_ms=min_ms)


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the counter collector behaved, per server."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    return counters.collector_health(samples)


def write_wait_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the significant deltas to a new local delta table and read it back."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    path = f"{run_dir(spark, 'write_wait_deltas')}/deltas"
    return _write_deltas(counters.wait_deltas(samples), path)


def apply_retention(spark: SparkSession, data_dir: str,
                    now: dt.datetime = dt.datetime(2026, 4, 19, tzinfo=UTC),
                    days: int = RETENTION_DAYS) -> DataFrame:
    """The local delta table after retention: rows strictly newer than ``now - days``.

    The table is stored by day, then its expired days are deleted and the boundary day is rewritten.
    """
    (deltas,) = tables(spark, data_dir, "server_deltas")
    store = RunStore(spark, run_dir(spark, "apply_retention"))
    store.start(now - dt.timedelta(seconds=1))
    store.write("deltas", deltas.withColumn("collect_date", F.to_date("collect_time")), "collect_date")
    store.commit()
    store.start(now)
    store.expire("deltas", SERVER_DELTAS, now - dt.timedelta(days=days))
    return store.read_kept("deltas", SERVER_DELTAS).select(*SERVER_DELTAS.fieldNames())


def collect_wait_deltas(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF,
                        min_ms: int = MIN_DELTA_MS, days: int = RETENTION_DAYS) -> DataFrame:
    """The collector: validate samples, quarantine bad rows, compute the significant deltas of the
    last 14 days and append them to the local table (partitioned by date)."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    base = run_dir(spark, "collect_wait_deltas")
    quarantine_samples(samples, negatives=False).write.mode("overwrite").parquet(f"{base}/quarantine")
    deltas = counters.wait_deltas(counters.samples_after(samples, now - dt.timedelta(days=days)), min_ms=min_ms)
    _write_deltas(retained(deltas, now, days), f"{base}/deltas")
    return read_or_empty(spark, f"{base}/deltas", WAIT_DELTAS)


def daily_cluster_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each cluster spent on each wait type per day, from raw counter samples."""
    samples, servers = tables(spark, data_dir, "wait_samples", "db_servers")
    return _daily(counters.wait_deltas(samples), servers)
