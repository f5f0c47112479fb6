"""Jobs lose and repeat nothing when input is split, a run fails or nothing is left to keep."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import analytics, consolidate, export, history
from fleetlens.plans import fleet as fleet_jobs
from fleetlens.plans import waits
from fleetlens.sources.tables import read_table, table_path
from fleetlens.streaming import jobs

NOW = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)


def test_export_stream_with_interleaved_ids_and_restart(spark, small_dir):
    fleet, servers, meta = (read_table(spark, small_dir, t) for t in ("fleet_waits", "db_servers", "meta_config"))
    expected = {tuple(r) for r in fleet_jobs.export_wait_documents(spark, small_dir).select("id", "record_line").collect()}
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    dated = fleet.withColumn("collect_date", F.date_trunc("month", "collect_time").cast("date"))
    for k in range(4):
        dated.where(F.col("id") % 4 == k).coalesce(1).write.mode("append").partitionBy("collect_date").parquet(landing)
        if k == 1:
            first = jobs.stream_bulk_export(spark, landing, servers, meta, root, NOW, max_files_per_trigger=1)
            # The interleaved ids of two files leave together: in id order and in full pages.
            pages = [r["batch_no"] for r in first.orderBy("id").collect()]
            assert pages == [i // 1000 for i in range(len(pages))]
            settings = spark.read.parquet(f"{root}/settings")
            assert export.cursor_value(settings.where("gen = 0")) == first.agg(F.max("id")).first()[0]
    rows = jobs.stream_bulk_export(spark, landing, servers, meta, root, NOW, max_files_per_trigger=1).collect()
    assert len(rows) == len(expected) and {(r["id"], r["record_line"]) for r in rows} == expected


def test_append_after_a_run_that_failed_between_its_writes(spark, small_dir, monkeypatch):
    deltas, servers = (read_table(spark, small_dir, t) for t in ("server_deltas", "db_servers"))
    path = tempfile.mkdtemp(prefix="central-") + "/fleet_waits"
    base = [table_path(small_dir, "fleet_waits")]
    early = deltas.where("collect_time < '2026-04-05'")
    fleet_jobs.append_pulled(spark, early.where("collect_time < '2026-04-01'"), servers, base, path)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(consolidate, "advance_marks", fail)
        with pytest.raises(RuntimeError):
            fleet_jobs.append_pulled(spark, early, servers, base, path)
    table = fleet_jobs.append_pulled(spark, deltas, servers, base, path)
    whole = fleet_jobs.append_fleet_waits(spark, small_dir)
    assert table.count() == table.select("id").distinct().count() == whole.count()


def test_long_report_is_one_message(spark):
    rows = spark.range(1, 2501).select(F.col("id").cast("int").alias("position"), F.concat(F.lit("<tr>"), "id", F.lit(";")).alias("html"))
    (message,) = history.report_messages(rows.repartition(5)).collect()
    assert "".join(f"<tr>{i};" for i in range(1, 2501)) in message["body"]
    assert history.report_messages(rows.where("false")).count() == 0


def test_silent_wait_type_has_a_forecast(spark):
    rows = [("a", "OLD", NOW - dt.timedelta(days=40), 5.0), ("a", "NEW", NOW, 5.0)]
    frame = spark.createDataFrame(rows, "cluster_group string, wait_type string, collect_time timestamp, wait_sec double")
    found = {r["wait_type"]: r["forecast_wait_sec"] for r in analytics.wait_forecast(frame).collect()}
    assert found["OLD"] == 0 and found["NEW"] > 0


def test_nothing_retained_gives_an_empty_table(spark, small_dir):
    assert waits.collect_wait_deltas(spark, small_dir, now=NOW + dt.timedelta(days=100)).count() == 0


def test_cluster_without_shared_folder_is_an_error():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: "yarn" if key == "spark.master" else default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError):
        session.shared_dir(Session)
