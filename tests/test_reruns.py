"""Writing jobs are repeatable: a second run adds nothing."""

import datetime as dt
import tempfile

from fleetlens.operators import configs, history, registry
from fleetlens.plans.configs import report_config_changes, send_report, store_versions
from fleetlens.plans.fleet import append_pulled, export_wait_documents, run_export
from fleetlens.schemas import ACKS
from fleetlens.sinks.tables import read_or_empty, write_wait_deltas
from fleetlens.sources.tables import read_table, table_path

NOW = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)


def test_second_pull_appends_nothing(spark, small_dir):
    deltas = read_table(spark, small_dir, "server_deltas")
    servers = read_table(spark, small_dir, "db_servers")
    base = [table_path(small_dir, "fleet_waits")]
    target = tempfile.mkdtemp(prefix="central-") + "/appended"
    once = append_pulled(spark, deltas, servers, base, target).count()
    twice = append_pulled(spark, deltas, servers, base, target).count()
    assert once == twice > read_table(spark, small_dir, "fleet_waits").count()


def test_second_export_exports_nothing(spark, small_dir):
    fleet = read_table(spark, small_dir, "fleet_waits")
    enriched = registry.enrich_with_cluster(fleet, read_table(spark, small_dir, "db_servers"))
    meta = read_table(spark, small_dir, "meta_config")
    pages, settings = run_export(spark, enriched, meta, tempfile.mkdtemp(prefix="export-"), NOW)
    assert pages.count() > 0
    again, unchanged = run_export(spark, enriched, settings, tempfile.mkdtemp(prefix="export-"), NOW)
    assert again.count() == 0 and unchanged is settings


def test_version_store_rerun_adds_nothing(spark, small_dir):
    polls = read_table(spark, small_dir, "config_polls")
    hist = read_table(spark, small_dir, "config_history")
    path = tempfile.mkdtemp(prefix="versions-") + "/v"
    new = configs.capture_config_versions(polls, hist)
    store_versions(new, path)
    store_versions(new, path)
    stored = read_or_empty(spark, path, hist.schema)
    assert stored.count() == new.count()
    cols = ["object_id", "version", "change_time", "config_json", "alert_sent"]
    assert configs.capture_config_versions(polls, hist.unionByName(stored.select(*cols))).count() == 0


def test_report_then_acknowledge_leaves_nothing_pending(spark, small_dir):
    hist = read_table(spark, small_dir, "config_history")
    out = tempfile.mkdtemp(prefix="report-")
    report = send_report(hist, out, NOW)
    assert report.count() > 0
    flags = history.mark_alerted(hist, read_or_empty(spark, f"{out}/acks", ACKS))
    after = hist.drop("alert_sent").join(flags, ["object_id", "version"])
    assert history.change_report(after).count() == 0
    assert spark.read.parquet(f"{out}/outbox").count() == 1


def test_jobs_continue_from_their_stored_state(spark, small_dir):
    state = tempfile.mkdtemp(prefix="state-")
    for job in (export_wait_documents, report_config_changes):
        first = job(spark, small_dir, state_dir=state).count()
        assert first == job(spark, small_dir).count() > 0
        assert job(spark, small_dir, state_dir=state).count() == 0
