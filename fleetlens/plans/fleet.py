"""Central-table jobs: registry, consolidation, export and fleet analytics."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.waits import RETENTION_DAYS
from fleetlens.operators import analytics, consolidate, estate, export, registry
from fleetlens.plans.common import AS_OF, tables
from fleetlens.schemas import FLEET_WAITS, with_field
from fleetlens.session import cut_lineage, run_dir
from fleetlens.sinks.settings import commit_export_cursor as _commit
from fleetlens.sinks.tables import (
    append_log, append_new, read_or_empty, write_bulk_files as _write_files, write_snapshot,
)
from fleetlens.sources.tables import table_path

FLEET_KEY = ["server_name", "collect_time", "wait_type"]
EXPORT_COLS = ["id", "batch_no", "index_line", "record_line"]
EXPORT_LOG = "last_exported long, exported_at timestamp"


# Registry -------------------------------------------------------------------

def read_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server registry, one entry per name."""
    (servers,) = tables(spark, data_dir, "db_servers")
    return registry.read_servers(servers)


def registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers with data but no registration, names registered twice, registrations without data."""
    servers, samples, deltas, fleet = tables(spark, data_dir, "db_servers", "wait_samples", "server_deltas",
                                             "fleet_waits")
    return registry.registry_gaps(servers, samples, deltas, fleet)


def enrich_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central rows of registered servers with their cluster."""
    fleet, servers = tables(spark, data_dir, "fleet_waits", "db_servers")
    return registry.enrich_with_cluster(fleet, servers)


# Consolidation ----------------------------------------------------------------

def own_server_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local delta rows stamped with the server they were read from."""
    (deltas,) = tables(spark, data_dir, "server_deltas")
    return consolidate.own_server_rows(deltas)


def read_fleet_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local delta rows of registered servers."""
    deltas, servers = tables(spark, data_dir, "server_deltas", "db_servers")
    return consolidate.read_fleet_deltas(deltas, servers)


def server_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered server's latest central time."""
    fleet, servers = tables(spark, data_dir, "fleet_waits", "db_servers")
    return consolidate.server_watermarks(fleet, servers).drop("name_key")


def incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local delta rows strictly newer than their server's central mark."""
    deltas, fleet, servers = tables(spark, data_dir, "server_deltas", "fleet_waits", "db_servers")
    return consolidate.incremental_pull(deltas, fleet, servers)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the rows a pull would append."""
    deltas, fleet, servers = tables(spark, data_dir, "server_deltas", "fleet_waits", "db_servers")
    marks = cut_lineage(consolidate.central_marks(fleet))
    return consolidate.consolidate_fleet_waits(deltas, fleet, servers, marks=marks).select(
        "id", "server_name", "collect_time", "wait_type")


def consolidate_fleet_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull every registered server's new rows into the central table, with fresh ids.

    The rows are appended (one partitioned append next to the given central table)
    and the appended rows are returned, read back.
    """
    deltas, servers = tables(spark, data_dir, "server_deltas", "db_servers")
    append_path = f"{run_dir(spark, 'consolidate_fleet_waits')}/fleet_waits"
    append_pulled(spark, deltas, servers, [table_path(data_dir, "fleet_waits")], append_path)
    return central_table(spark, [append_path])


def central_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The central table: the union of its base table and every appended folder."""
    parts = [spark.read.schema(FLEET_WAITS).parquet(p).select(*FLEET_WAITS.fieldNames()) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that already hold a table."""
    found = []
    for p in paths:
        try:
            spark.read.parquet(p).schema
            found.append(p)
        except AnalysisException:
            pass
    return found


MARKS = "name_key string, latest timestamp, last_id long"


def append_pulled(spark: SparkSession, deltas: DataFrame, servers: DataFrame, base_paths: list[str],
                  append_path: str, marks_path: str | None = None) -> DataFrame:
    """Pull new rows into the central table (base paths plus ``append_path``) in one
    partitioned append; rows already there are never added again.

    The pull reads its marks from ``marks_path`` (default ``<append_path>_marks``),
    one row per server plus the greatest id, instead of scanning the central table;
    the first run builds them from the table, and every append moves them forward.
    """
    marks_path = marks_path or f"{append_path}_marks"
    current = central_table(spark, base_paths + existing_paths(spark, [append_path]))
    stored = read_or_empty(spark, marks_path, with_field(StructType.fromDDL(MARKS), "gen", "long"))
    if stored.isEmpty():
        marks, gen = cut_lineage(consolidate.central_marks(current)), 0
    else:
        gen = stored.agg(F.max("gen")).first()[0]
        marks = stored.where(F.col("gen") == gen).drop("gen")
        # An append whose marks were never written left ids above the marks: build them anew.
        if (current.agg(F.max("id")).first()[0] or 0) > (marks.agg(F.max("last_id")).first()[0] or 0):
            marks = cut_lineage(consolidate.central_marks(current))
    new = cut_lineage(consolidate.consolidate_fleet_waits(deltas, current, servers, marks=marks))
    rows = new.withColumn("collect_date", F.to_date("collect_time"))
    append_new(rows, append_path, FLEET_KEY, FLEET_WAITS, partition_by=["collect_date"], materialise=False)
    (consolidate.advance_marks(marks, new).withColumn("gen", F.lit(gen + 1).cast("long"))
     .write.mode("overwrite").parquet(f"{marks_path}/gen={gen + 1}"))
    return central_table(spark, base_paths + [append_path])


def append_fleet_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pulled rows, with ids, to the central table and read the whole table back."""
    deltas, servers = tables(spark, data_dir, "server_deltas", "db_servers")
    append_path = f"{run_dir(spark, 'append_fleet_waits')}/fleet_waits"
    return append_pulled(spark, deltas, servers, [table_path(data_dir, "fleet_waits")], append_path)


def reconcile_fleet_waits(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Where the central table and the servers' local tables disagree."""
    deltas, fleet, servers = tables(spark, data_dir, "server_deltas", "fleet_waits", "db_servers")
    return consolidate.reconcile_fleet_waits(deltas, fleet, servers, now)


def append_lost(spark: SparkSession, samples: DataFrame, servers: DataFrame, base_paths: list[str], append_path: str,
                until: dt.datetime) -> None:
    """Append the waits up to ``until`` that were dropped before a pull; running it again adds nothing."""
    current = central_table(spark, base_paths + existing_paths(spark, [append_path]))
    rows = cut_lineage(consolidate.lost_waits(samples, current, servers, until).withColumn("collect_date", F.to_date("collect_time")))
    append_new(rows, append_path, FLEET_KEY, FLEET_WAITS, partition_by=["collect_date"], materialise=False)


def backfill_lost_waits(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Restore central rows that the servers dropped before anyone pulled them; returns the appended rows."""
    samples, servers = tables(spark, data_dir, "wait_samples", "db_servers")
    append_path = f"{run_dir(spark, 'backfill_lost_waits')}/fleet_waits"
    append_lost(spark, samples, servers, [table_path(data_dir, "fleet_waits")], append_path, now - dt.timedelta(days=days))
    return central_table(spark, [append_path])


# Export -----------------------------------------------------------------------

def export_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last exported central id."""
    (meta,) = tables(spark, data_dir, "meta_config")
    return export.export_cursor(meta)


def _enriched(spark, data_dir):
    fleet, servers, meta = tables(spark, data_dir, "fleet_waits", "db_servers", "meta_config")
    return registry.enrich_with_cluster(fleet, servers), meta


def next_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page of 1000 central rows to export."""
    enriched, meta = _enriched(spark, data_dir)
    return export.next_export_batch(enriched, export.cursor_value(meta))


def plan_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every remaining export row with its page number."""
    enriched, meta = _enriched(spark, data_dir)
    return export.plan_export_batches(enriched, export.cursor_value(meta)).select("id", "batch_no")


def export_fields(spark: SparkSession, data_dir: str, local_tz: str = "UTC") -> DataFrame:
    """Search-document fields of every registered central row."""
    enriched, _ = _enriched(spark, data_dir)
    return export.export_fields(enriched, local_tz).select("id", "collect_date", "doc_id", "index_name", "doc_type")


def bulk_lines(spark: SparkSession, data_dir: str, local_tz: str = "UTC") -> DataFrame:
    """Bulk action and document lines of every registered central row."""
    enriched, _ = _enriched(spark, data_dir)
    return export.bulk_lines(export.export_fields(enriched, local_tz)).select("id", "index_line", "record_line")


def page_lines(planned: DataFrame, local_tz: str = "UTC") -> DataFrame:
    """Planned rows as exported: id, page and the two bulk lines."""
    return export.bulk_lines(export.export_fields(planned, local_tz)).select(*EXPORT_COLS)


def export_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is still waiting to be exported, per registered server."""
    enriched, meta = _enriched(spark, data_dir)
    return export.export_backlog(enriched, export.cursor_value(meta))


def write_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one payload folder per page; return per page its size and id range."""
    enriched, meta = _enriched(spark, data_dir)
    planned = cut_lineage(export.plan_export_batches(enriched, export.cursor_value(meta)))
    _write_files(planned, f"{run_dir(spark, 'write_bulk_files')}/payloads", page_lines)
    return planned.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("docs"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))


def run_export(spark: SparkSession, enriched: DataFrame, meta: DataFrame, out: str,
               now: dt.datetime, local_tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Export everything above the cursor: payload files first, then the settings snapshot
    with the advanced cursor.  Returns (exported pages, settings after the commit)."""
    cursor = export.cursor_value(meta)
    planned = cut_lineage(export.plan_export_batches(enriched, cursor))
    pages = page_lines(planned, local_tz)
    stats = planned.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).first()
    if not stats["n"]:
        return pages, meta
    _write_files(planned, f"{out}/payloads", lambda rows: page_lines(rows, local_tz))
    settings = write_snapshot(_commit(meta, stats["last"], now), f"{out}/settings")
    return pages, settings


def export_wait_documents(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF,
                          state_dir: str | None = None) -> DataFrame:
    """Export everything above the cursor, then advance the cursor.

    With ``state_dir`` the cursor is remembered there, and the next run continues after it.
    Payload files are written before the cursor, so a run that stops between the two sends the
    same documents, under the same ids, again.
    """
    enriched, meta = _enriched(spark, data_dir)
    if state_dir is None:
        return run_export(spark, enriched, meta, run_dir(spark, "export_wait_documents"), now)[0]
    log = f"{state_dir}/export_cursor"
    last = read_or_empty(spark, log, EXPORT_LOG).agg(F.max("last_exported")).first()[0]
    if last is not None and last > export.cursor_value(meta):
        meta = _commit(meta, last, now)
    pages, settings = run_export(spark, enriched, meta, f"{state_dir}/exports/{uuid.uuid4().hex}", now)
    if settings is not meta:
        append_log(spark.createDataFrame([(export.cursor_value(settings), now)], EXPORT_LOG), log)
    return pages


def commit_export_cursor(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Settings after exporting every eligible row (written as a new settings snapshot)."""
    enriched, meta = _enriched(spark, data_dir)
    _, settings = run_export(spark, enriched, meta, run_dir(spark, "commit_export_cursor"), now)
    return settings


# Fleet analytics --------------------------------------------------------------

def cluster_wait_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute wait series per cluster and wait type."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.cluster_wait_series(enriched)


def top_waits_per_cluster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest wait types per cluster and day."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.top_waits_per_cluster_day(enriched)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of wait seconds per cluster and wait type."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.approx_wait_quantiles(enriched)


def approx_active_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct servers reporting per cluster and hour."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.approx_active_servers(enriched)


def wait_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day wait seconds per cluster and wait type."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.wait_forecast(enriched)


def cluster_wait_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's daily wait time by wait family."""
    enriched, _ = _enriched(spark, data_dir)
    return analytics.cluster_wait_categories(enriched)


def sync_commit_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica commit waits against local log waits, per server and day."""
    (fleet,) = tables(spark, data_dir, "fleet_waits")
    return analytics.sync_commit_overhead(fleet)


def wait_share_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's daily wait seconds per type and their share."""
    (fleet,) = tables(spark, data_dir, "fleet_waits")
    return analytics.wait_share_by_server(fleet)


def compare_wait_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait seconds per hour in two periods and their ratio."""
    (fleet,) = tables(spark, data_dir, "fleet_waits")
    return analytics.compare_wait_periods(fleet)


def wait_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours far above a server's own baseline."""
    (fleet,) = tables(spark, data_dir, "fleet_waits")
    return analytics.wait_anomalies(fleet)


def wait_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each server's wait type moved to a new level."""
    (fleet,) = tables(spark, data_dir, "fleet_waits")
    return analytics.wait_shift_days(fleet)


def cluster_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters that take more of the fleet's wait time in an hour than the headroom setting allows."""
    enriched, meta = _enriched(spark, data_dir)
    return analytics.cluster_headroom(enriched, meta)


def commit_delay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose log writes slow down along with each server's synchronous commits."""
    fleet, servers = tables(spark, data_dir, "fleet_waits", "db_servers")
    return estate.commit_delay_sources(fleet, servers)
