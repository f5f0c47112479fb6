"""Jobs that run day after day and continue where their last run ended.

Each keeps its tables in a ``RunStore``: in ``state_dir`` if given, so that a later call goes on from
there, else in a new folder under the shared one.  A run changes nothing until it commits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.functions.waits import MIN_DELTA_MS, RETENTION_DAYS
from fleetlens.operators import configs, consolidate, counters, export, history, registry
from fleetlens.plans.common import AS_OF, UTC, tables
from fleetlens.schemas import ACKS, CONFIG_HISTORY, FLEET_WAITS, META_CONFIG, WAIT_DELTAS, WAIT_SAMPLES
from fleetlens.session import cut_lineage, run_dir
from fleetlens.sinks.run_store import RunStore
from fleetlens.sinks.settings import commit_export_cursor
from fleetlens.sinks.tables import stored_by_day, write_bulk_files
from fleetlens.sources.samples import quarantine_samples

COLLECTOR_LOG = ("run_time timestamp, server_name string, appended long, expired long, stored long, "
                 "stored_sec decimal(26,2)")
EXPORT_LOG = ("run_time timestamp, id long, server_name string, collect_time timestamp, wait_type string, "
              "wait_sec decimal(16,2), wait_count long")
MARKS = "name_key string, latest timestamp, last_id long"
REPORTS = ("run_time timestamp, object_id string, change_time timestamp, object_name string, current_version long, "
           "previous_version long, added array<string>, removed array<string>")
DAY = dt.timedelta(days=1)


def _each_day(store: RunStore, first: dt.datetime, last: dt.datetime, run: Callable[[dt.datetime], None]) -> None:
    """Run once for each day from ``first`` to ``last`` that has no committed run yet."""
    now = first
    while now <= last:
        if store.last_run is None or now > store.last_run:
            run(now)
        now += DAY


def _since_last_run(rows: DataFrame, time: str, store: RunStore, now: dt.datetime) -> DataFrame:
    """Rows with a time before ``now`` that no earlier run has seen.  Of rows stored by ``day``, other days are not opened."""
    by_day = "day" in rows.columns
    rows = rows.where(F.col(time) < F.lit(now))
    if by_day:
        rows = rows.where(F.col("day") <= F.lit(now.date()))
    if store.last_run:
        rows = rows.where(F.col(time) >= F.lit(store.last_run))
        if by_day:
            rows = rows.where(F.col("day") >= F.lit(store.last_run.date()))
    return rows.drop("day")


# Wait collector -------------------------------------------------------------------

def last_ticks_of(samples: DataFrame) -> DataFrame:
    """The distinct rows of each server's last tick.

    There is one such tick per server, however many samples, so the samples stay where they are.
    """
    newest = cut_lineage(samples.groupBy("server_name").agg(F.max("collect_time").alias("collect_time")))
    return samples.join(sized_broadcast(newest), ["server_name", "collect_time"], "left_semi").distinct()


def collect_once(store: RunStore, samples: DataFrame, now: dt.datetime, min_ms: int = MIN_DELTA_MS,
                 days: int = RETENTION_DAYS) -> None:
    """One run of the collector: append the deltas since the last run, expire old ones, log both.

    Besides the new samples it reads the last tick of each server, which earlier runs left.
    Expired days are dropped whole; only the boundary day is written anew.
    """
    cutoff = now - dt.timedelta(days=days)
    fresh = _since_last_run(samples, "collect_time", store, now)
    last_ticks, log = store.latest("last_ticks", WAIT_SAMPLES), store.latest("log", COLLECTOR_LOG)
    old = store.read_kept("deltas", WAIT_DELTAS).where(F.col("collect_date") <= F.lit(cutoff.date()))
    store.start(now)
    seen = cut_lineage(fresh if last_ticks is None else fresh.unionByName(last_ticks))
    new_rows = seen.where(F.col("collect_time") >= F.lit(store.last_run)) if store.last_run else seen
    store.write("quarantine", quarantine_samples(new_rows, negatives=False))
    store.write("last_ticks", last_ticks_of(seen))

    deltas = counters.wait_deltas(seen, min_ms=min_ms).withColumn("new", F.lit(True))
    touched = cut_lineage(deltas.unionByName(old.drop("collect_date").withColumn("new", F.lit(False))))
    new, expired = F.col("new"), F.col("collect_time") <= F.lit(cutoff)
    store.write("deltas", touched.where(~expired).drop("new").withColumn("collect_date", F.to_date("collect_time")),
                "collect_date")

    def total(condition, value=F.lit(1)):
        return F.sum(F.when(condition, value).otherwise(0))

    changes = touched.groupBy("server_name").agg(
        total(new).alias("appended"), total(expired).alias("expired"),
        (total(new) - total(expired)).alias("stored"),
        (total(new, F.col("wait_sec")) - total(expired, F.col("wait_sec"))).alias("stored_sec"))
    if log is not None:
        zero = F.lit(0).cast("long")
        changes = changes.unionByName(log.select("server_name", zero.alias("appended"), zero.alias("expired"),
                                                 "stored", "stored_sec"))
    sums = changes.groupBy("server_name").agg(*[F.sum(c).alias(c) for c in ("appended", "expired", "stored")],
                                              F.sum("stored_sec").cast("decimal(26,2)").alias("stored_sec"))
    store.write("log", sums.where("appended > 0 or expired > 0 or stored > 0").select(
        F.lit(now).cast("timestamp").alias("run_time"), "*"))
    store.commit(kept_from=cutoff.date())
    store.delete_expired("deltas")


def run_wait_collector(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       first: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=UTC),
                       last: dt.datetime = AS_OF) -> DataFrame:
    """The wait collector at each midnight: per run and server, delta rows appended, expired and stored."""
    (samples,) = tables(spark, data_dir, "wait_samples")
    store = RunStore(spark, state_dir or run_dir(spark, "run_wait_collector"))
    _each_day(store, first, last, lambda now: collect_once(store, samples, now))
    return store.read("log", COLLECTOR_LOG)


# Consolidation and export -----------------------------------------------------------

def export_once(store: RunStore, deltas: DataFrame, fleet: DataFrame, servers: DataFrame, meta: DataFrame,
                now: dt.datetime) -> None:
    """One run: pull new local deltas into the central table, then export what is above the cursor.

    ``fleet`` and ``meta`` are the central table and the settings before the first run.  Marks,
    cursor and payload files belong to the same commit as the appended rows.
    """
    marks, settings = store.latest("marks", MARKS), store.latest("settings", META_CONFIG)
    marks = cut_lineage(consolidate.central_marks(fleet)) if marks is None else marks
    settings = meta if settings is None else settings
    cursor = export.cursor_value(settings)
    store.start(now)
    start = max(cursor, marks.agg(F.max("last_id")).first()[0] or 0)
    new = cut_lineage(consolidate.consolidate_fleet_waits(
        deltas.where(F.col("collect_time") < F.lit(now)), fleet, servers, start=start, marks=marks))
    store.write("fleet_waits", new)
    store.write("marks", consolidate.advance_marks(marks, new))

    central = fleet.unionByName(store.read("fleet_waits", FLEET_WAITS)).where(F.col("id") > F.lit(cursor))
    planned = export.plan_export_batches(registry.enrich_with_cluster(central, servers), cursor)
    pages = cut_lineage(export.bulk_lines(export.export_fields(planned)))
    write_bulk_files(pages, store.folder("payloads"))
    store.write("exported", pages.select(F.lit(now).cast("timestamp").alias("run_time"), *FLEET_WAITS.fieldNames()))
    store.write("settings", commit_export_cursor(settings, pages.agg(F.max("id")).first()[0], now))
    store.commit()


def run_fleet_export(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     first: dt.datetime = dt.datetime(2026, 3, 30, tzinfo=UTC),
                     last: dt.datetime = AS_OF) -> DataFrame:
    """Consolidation and search export at each midnight: every exported row with the run that sent it."""
    deltas, fleet, servers, meta = tables(spark, data_dir, "server_deltas", "fleet_waits", "db_servers", "meta_config")
    store = RunStore(spark, state_dir or run_dir(spark, "run_fleet_export"))
    _each_day(store, first, last, lambda now: export_once(store, deltas, fleet, servers, meta, now))
    return store.read("exported", EXPORT_LOG)


# Configuration change control ---------------------------------------------------------

def control_once(store: RunStore, polls: DataFrame, stored: DataFrame, now: dt.datetime) -> None:
    """One run: capture versions from new polls, report what is pending and mark it as alerted.

    ``stored`` is the version history before the first run.  There is one message for each run that
    reports something.  Polls may have been checked before (see ``configs.checked_polls``).
    """
    fresh = _since_last_run(polls, "observed_at", store, now)
    latest = store.latest("objects", configs.LATEST)
    if latest is None:
        latest = cut_lineage(configs.latest_stored(stored))
    store.start(now)
    if "problem" not in fresh.columns:
        fresh = cut_lineage(configs.checked_polls(fresh))   # each payload is checked once
    store.write("rejected", configs.rejected_config_polls(fresh))
    new = cut_lineage(configs.new_versions(fresh, latest))
    store.write("objects", configs.advance_latest(latest, new))
    store.write("versions", configs.with_leaves(new.withColumn("alert_sent", F.lit(False))))
    known = stored.select(configs.VERSION_COLS).unionByName(store.read("versions", CONFIG_HISTORY))
    report = cut_lineage(history.change_report(history.with_acknowledged(known, store.read("acks", ACKS))))
    if not report.isEmpty():
        at = F.lit(now).cast("timestamp")
        store.write("outbox", history.report_messages(history.render_change_report(report)))
        store.write("acks", history.acknowledgements(report).withColumn("acked_at", at))
        store.write("reports", report.withColumn("run_time", at))
    store.commit()


def run_change_control(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       first: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=UTC),
                       last: dt.datetime = AS_OF) -> DataFrame:
    """Configuration capture and change report at each midnight: the rows of every report with its run.

    The polls of all runs that are due are read and checked once, and stored by day while the runs last.
    """
    polls, stored = tables(spark, data_dir, "config_polls", "config_history")
    store = RunStore(spark, state_dir or run_dir(spark, "run_change_control"))
    if store.last_run is None or store.last_run < last:
        due = configs.checked_polls(_since_last_run(polls, "observed_at", store, last))
        with stored_by_day(due, "observed_at") as checked:
            _each_day(store, first, last, lambda now: control_once(store, checked, stored, now))
    return store.read("reports", REPORTS)
