"""Configuration change-control jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import configs, estate, history
from fleetlens.operators.analytics import wait_anomalies
from fleetlens.plans.common import AS_OF, UTC, tables
from fleetlens.schemas import ACKS, CONFIG_HISTORY
from fleetlens.session import cut_lineage, run_dir
from fleetlens.sinks.tables import append_log, read_or_empty


# Polls -----------------------------------------------------------------------

def read_config_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per usable poll and polled object; unusable polls go to a quarantine folder."""
    (polls,) = tables(spark, data_dir, "config_polls")
    polls = cut_lineage(configs.checked_polls(polls))   # each payload is checked once
    configs.rejected_config_polls(polls).write.mode("overwrite") \
        .parquet(f"{run_dir(spark, 'read_config_snapshots')}/rejected")
    return configs.read_config_snapshots(polls)


def rejected_config_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that cannot be used, with the reason."""
    (polls,) = tables(spark, data_dir, "config_polls")
    return configs.rejected_config_polls(polls)


def filter_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled objects tagged Owner = DBA."""
    (polls,) = tables(spark, data_dir, "config_polls")
    return configs.filter_by_tag(polls)


def flatten_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path/value leaves of every polled configuration document."""
    (polls,) = tables(spark, data_dir, "config_polls")
    return configs.flatten_configs(configs.read_config_snapshots(polls))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tagged poll, whether it differs from the object's latest stored version."""
    polls, hist = tables(spark, data_dir, "config_polls", "config_history")
    return configs.detect_changes(polls, hist)


def build_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions from polls alone: first poll and every change of leaf set."""
    (polls,) = tables(spark, data_dir, "config_polls")
    return configs.build_version_history(polls)


def capture_config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versions, with the rejected polls quarantined and the versions stored with their leaves."""
    polls, hist = tables(spark, data_dir, "config_polls", "config_history")
    base = run_dir(spark, "capture_config_versions")
    polls = cut_lineage(configs.checked_polls(polls))   # each payload is checked once
    configs.rejected_config_polls(polls).write.mode("overwrite").parquet(f"{base}/rejected")
    new = cut_lineage(configs.capture_config_versions(polls, hist))
    store_versions(new, f"{base}/versions")
    return new


def serialize_objects(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The server registry as configuration snapshots, so it can be put under change control."""
    (servers,) = tables(spark, data_dir, "db_servers")
    return configs.serialize_objects(servers.select("id", "server_name", "cluster_group"), "id", now)


# Version store -----------------------------------------------------------------

def store_versions(versions: DataFrame, path: str) -> None:
    """One append of version rows, each carrying its raw JSON and all its leaves."""
    rows = configs.with_leaves(versions)
    existing = read_or_empty(versions.sparkSession, path, CONFIG_HISTORY).select("object_id", "version")
    rows.join(existing, ["object_id", "version"], "left_anti").write.mode("append").parquet(path)


def stored_leaves(spark: SparkSession, path: str) -> DataFrame:
    """The leaf table of a version store: one row per stored leaf occurrence."""
    return (spark.read.parquet(path).select("object_id", "version", F.inline("leaves"))
            .select("object_id", "version", "path", "value"))


def write_config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store new versions with their leaves and return the stored leaves."""
    polls, hist = tables(spark, data_dir, "config_polls", "config_history")
    path = f"{run_dir(spark, 'write_config_versions')}/versions"
    store_versions(configs.capture_config_versions(polls, hist), path)
    return stored_leaves(spark, path)


# History and report --------------------------------------------------------------

def _history(spark, data_dir):
    (hist,) = tables(spark, data_dir, "config_history")
    return hist


def _all_versions(spark, data_dir):
    """Stored versions and those that the polls add."""
    polls, hist = tables(spark, data_dir, "config_polls", "config_history")
    return hist.unionByName(configs.capture_config_versions(polls, hist))


def version_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of every stored version."""
    return history.version_leaves(_history(spark, data_dir))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of each object."""
    return history.latest_versions(_history(spark, data_dir))


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions not yet alerted."""
    return history.pending_changes(_history(spark, data_dir))


def latest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object, highest pending version and latest pending change time."""
    return history.latest_pending(_history(spark, data_dir))


def previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored version with the object's greatest earlier version."""
    return history.previous_version(_history(spark, data_dir))


def object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each stored version from its Name tag."""
    return history.object_names(_history(spark, data_dir))


def added_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each stored version added against its previous version."""
    return history.added_values(_history(spark, data_dir))


def removed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each stored version removed against its previous version."""
    return history.removed_values(_history(spark, data_dir))


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object with pending versions: the latest one against the version before."""
    return history.change_report(_history(spark, data_dir))


def render_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered rows; the messages built from them go to an outbox folder (none when empty)."""
    rendered = cut_lineage(history.render_change_report(history.change_report(_history(spark, data_dir))))
    messages = history.report_messages(rendered)
    messages.write.mode("overwrite").parquet(f"{run_dir(spark, 'render_change_report')}/outbox")
    return rendered


def net_config_changes(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC),
                       end: dt.datetime = AS_OF) -> DataFrame:
    """What changed on balance in every object between two moments."""
    return history.net_config_changes(_all_versions(spark, data_dir), start, end)


def cluster_config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings in which a database server's instance differs from most instances of its cluster."""
    (servers,) = tables(spark, data_dir, "db_servers")
    return estate.cluster_config_drift(_all_versions(spark, data_dir), servers)


def cluster_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each cluster had issues, what stood out, and which instances were changed just before."""
    fleet, servers = tables(spark, data_dir, "fleet_waits", "db_servers")
    return estate.cluster_incidents(wait_anomalies(fleet), servers, _all_versions(spark, data_dir))


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version with what it added and removed."""
    return history.config_change_log(_history(spark, data_dir))


def daily_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration churn per day."""
    return history.daily_config_changes(_history(spark, data_dir))


def config_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored state of every object as typed columns."""
    return history.config_inventory(_history(spark, data_dir))


def vanished_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects the tagged polls stopped reporting."""
    polls, hist = tables(spark, data_dir, "config_polls", "config_history")
    return configs.vanished_objects(polls, hist)


def path_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration paths that change most often, and across how many objects."""
    return history.path_churn(_history(spark, data_dir))


def instance_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each instance stayed in each run state."""
    return history.instance_state_intervals(_history(spark, data_dir))


def open_ingress_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security groups whose latest version accepts traffic from anywhere."""
    return history.open_ingress_rules(_history(spark, data_dir))


def waits_around_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server waits in the day before and after each instance change."""
    hist, fleet = tables(spark, data_dir, "config_history", "fleet_waits")
    return history.waits_around_config_changes(hist, fleet)


def send_report(hist: DataFrame, out: str, now: dt.datetime, log: str | None = None) -> DataFrame:
    """Build the report, write its messages to the outbox, then record the acknowledgement.

    The acknowledgement log holds (object_id, through_version, acked_at); the alert
    flags are the stored flags with the log applied, so nothing is updated in place
    and a rerun acknowledges nothing new.  The log is ``log``, or ``acks`` in the folder ``out``.
    """
    report = cut_lineage(history.change_report(hist))
    if report.isEmpty():
        return report
    history.report_messages(history.render_change_report(report)).write.parquet(f"{out}/outbox")
    acks = history.acknowledgements(report).withColumn("acked_at", F.lit(now).cast("timestamp"))
    append_log(acks, log or f"{out}/acks")
    return report


def report_config_changes(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF,
                          state_dir: str | None = None) -> DataFrame:
    """Send the change report (outbox) and acknowledge what it showed.

    With ``state_dir`` the acknowledgements are remembered there, and the next run reports only
    what is new since.
    """
    hist = _history(spark, data_dir)
    if state_dir is None:
        return send_report(hist, run_dir(spark, "report_config_changes"), now)
    log = f"{state_dir}/acks"
    hist = history.with_acknowledged(hist, read_or_empty(spark, log, ACKS))
    return send_report(hist, f"{state_dir}/reports/{uuid.uuid4().hex}", now, log)


def mark_alerted(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Alert flags after the report is sent: acknowledged up to each reported version."""
    hist = _history(spark, data_dir)
    out = run_dir(spark, "mark_alerted")
    send_report(hist, out, now)
    acks = read_or_empty(spark, f"{out}/acks", ACKS)
    return history.mark_alerted(hist, acks)
