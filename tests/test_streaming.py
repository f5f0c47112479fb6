"""Streams equal their batch forms, whatever the split of the input and across a restart."""

import tempfile

from pyspark.sql import functions as F

from fleetlens.operators import configs
from fleetlens.operators.analytics import cluster_wait_series
from fleetlens.operators.registry import enrich_with_cluster
from fleetlens.plans import fleet as fleet_jobs
from fleetlens.sources.tables import read_table, stream_path
from fleetlens.streaming import jobs
from tests.helpers import rows_of


def test_consolidate_stream_equals_batch(spark, small_dir):
    fleet = read_table(spark, small_dir, "fleet_waits")
    servers = read_table(spark, small_dir, "db_servers")
    expected, _ = rows_of(fleet_jobs.consolidate_fleet_waits(spark, small_dir))
    got, _ = rows_of(jobs.stream_consolidate(spark, stream_path(small_dir, "server_deltas"), fleet, servers,
                                             tempfile.mkdtemp(prefix="stream-")))
    assert got == expected


def test_export_stream_equals_batch(spark, small_dir):
    import datetime as dt
    servers = read_table(spark, small_dir, "db_servers")
    meta = read_table(spark, small_dir, "meta_config")
    root = tempfile.mkdtemp(prefix="stream-")
    now = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)
    got = jobs.stream_bulk_export(spark, stream_path(small_dir, "fleet_waits"), servers, meta, root, now)
    expected = fleet_jobs.export_wait_documents(spark, small_dir)
    a, _ = rows_of(got.select("id", "index_line", "record_line"))
    b, _ = rows_of(expected.select("id", "index_line", "record_line"))
    assert a == b
    rerun = jobs.stream_bulk_export(spark, stream_path(small_dir, "fleet_waits"), servers, meta, root, now)
    assert rerun.count() == got.count()


def test_config_stream_equals_batch(spark, small_dir):
    history = read_table(spark, small_dir, "config_history")
    polls = read_table(spark, small_dir, "config_polls")
    expected, _ = rows_of(configs.capture_config_versions(polls, history))
    root = tempfile.mkdtemp(prefix="stream-")
    got, _ = rows_of(jobs.stream_config_changes(spark, stream_path(small_dir, "config_polls"), history, root))
    assert got == expected
    again, _ = rows_of(jobs.stream_config_changes(spark, stream_path(small_dir, "config_polls"), history, root))
    assert again == expected


def test_series_stream_equals_batch(spark, small_dir):
    fleet = read_table(spark, small_dir, "fleet_waits")
    servers = read_table(spark, small_dir, "db_servers")
    expected, _ = rows_of(cluster_wait_series(enrich_with_cluster(fleet, servers)))
    got, _ = rows_of(jobs.stream_cluster_series(spark, stream_path(small_dir, "fleet_waits"), servers,
                                                tempfile.mkdtemp(prefix="stream-")))
    assert got == expected


def test_continuous_trigger_keeps_running_until_stopped(spark, small_dir):
    import time
    root = tempfile.mkdtemp(prefix="stream-")
    servers = read_table(spark, small_dir, "db_servers")
    jobs.stream_cluster_series(spark, stream_path(small_dir, "fleet_waits"), servers, root,
                               trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 60
        while jobs.read_stream_series(spark, root).count() == 0 and time.time() < deadline:
            time.sleep(1)
        assert len(spark.streams.active) == 1
        assert jobs.read_stream_series(spark, root).count() > 0
    finally:
        for q in spark.streams.active:
            q.stop()


def test_consolidate_stream_split_and_restart(spark, small_dir):
    fleet = read_table(spark, small_dir, "fleet_waits")
    servers = read_table(spark, small_dir, "db_servers")
    deltas = read_table(spark, small_dir, "server_deltas")
    expected = {(r.server_name, r.collect_time, r.wait_type, r.wait_sec, r.wait_count)
                for r in fleet_jobs.consolidate_fleet_waits(spark, small_dir).collect()}
    base_max = fleet.agg(F.max("id")).first()[0]
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    keyed = deltas.withColumn("_part", F.abs(F.hash("source_server", "collect_time")) % 3)
    for k in (0, 1):
        keyed.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_consolidate(spark, landing, fleet, servers, root, max_files_per_trigger=1)
    keyed.where(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    out = jobs.stream_consolidate(spark, landing, fleet, servers, root, max_files_per_trigger=1)
    rows = out.collect()
    assert {(r.server_name, r.collect_time, r.wait_type, r.wait_sec, r.wait_count) for r in rows} == expected
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids)) == len(expected) and min(ids) > base_max
    again = jobs.stream_consolidate(spark, landing, fleet, servers, root, max_files_per_trigger=1)
    assert again.count() == len(rows)


def test_only_ticks_are_held_to_find_their_samples(spark):
    samples = spark.range(8).selectExpr("'s' server_name", "timestamp_seconds(id div 2) collect_time", "id")
    ticks = samples.where("id in (2, 7)").select("server_name", "collect_time")
    found = jobs.rows_of_ticks(samples, ticks)
    assert sorted(r["id"] for r in found.collect()) == [2, 3, 6, 7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_newest_complete_row_counts(spark):
    rows = [(1, "s", "W", 10, 1), (3, "s", "W", None, 9), (2, "s", "W", 30, 2), (1, "s", "V", 5, 5)]
    frame = spark.createDataFrame(rows, "file_no long, server_name string, wait_type string, wait_time_ms long, waiting_tasks_count long")
    got = jobs.newest_rows(frame.withColumn("collect_time", F.timestamp_seconds(F.lit(0)))).collect()
    assert {(r["wait_type"], r["wait_time_ms"], r["waiting_tasks_count"]) for r in got} == {("W", 30, 2), ("V", 5, 5)}
