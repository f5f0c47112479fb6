"""Jobs that continue from their last run: whole results, repeats and runs that stopped half-way."""

import datetime as dt
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import configs, history
from fleetlens.plans import daily
from fleetlens.sinks.run_store import RunStore
from fleetlens.sources.tables import read_table

UTC = dt.timezone.utc


def day(month, number):
    return dt.datetime(2026, month, number, tzinfo=UTC)


def instants(frame, *columns):
    """``frame`` with times as whole microseconds, which do not depend on a time zone."""
    return frame.select(*[F.unix_micros(c).alias(c) if dict(frame.dtypes)[c] == "timestamp" else c
                          for c in columns or frame.columns])


def micros(moment):
    return int(moment.timestamp()) * 1_000_000


class Stopped(RuntimeError):
    pass


def run_with_stops(spark, root, run, monkeypatch, at):
    """Run ``run`` with a stop before its write number n, for each n in ``at``, and then to its end."""
    for stop in at:
        left, write = [stop], RunStore.write

        def failing(store, *args, left=left, write=write):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            write(store, *args)

        with monkeypatch.context() as patched:
            patched.setattr(RunStore, "write", failing)
            with pytest.raises(Stopped):
                run(RunStore(spark, root))
    run(RunStore(spark, root))


def test_last_ticks_are_found_without_shuffling_samples(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour, tzinfo=UTC)
    rows = [("a", at(1), "W", 1, 1), ("a", at(2), "W", 2, 1), ("a", at(2), "W", 2, 1), ("a", at(2), "L", None, 1),
            ("b", at(1), "W", 3, 1), ("b", None, "W", 4, 1), (None, at(3), "W", 5, 1)]
    found = daily.last_ticks_of(spark.createDataFrame(rows, daily.WAIT_SAMPLES))
    assert sorted((r["server_name"], r["wait_type"], r["wait_time_ms"]) for r in found.collect()) == [
        ("a", "L", None), ("a", "W", 2), ("b", "W", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "strategy=broadcast" in plan


def test_collector_deletes_files_of_expired_days(spark, small_dir):
    samples = read_table(spark, small_dir, "wait_samples")
    store = RunStore(spark, tempfile.mkdtemp(prefix="collector-"))
    for now in (day(3, 10), day(3, 22)):
        daily.collect_once(store, samples, now)
    left = spark.read.parquet(f"{store.root}/deltas").select("part", F.col("collect_date").cast("string")).distinct().collect()
    assert left and all(d > "2026-03-08" or (d == "2026-03-08" and part == store.parts[-1]) for part, d in left)


def test_every_row_is_exported_once(spark, small_dir, monkeypatch):
    deltas, fleet, servers, meta = (read_table(spark, small_dir, t)
                                    for t in ("server_deltas", "fleet_waits", "db_servers", "meta_config"))
    key = lambda name: name.rstrip(" ").lower()
    registered = {key(r["server_name"]): r["server_name"].rstrip(" ") for r in servers.orderBy(F.desc("id")).collect()}
    cursor = max(r["long_value"] or 0 for r in meta.collect() if r["sub_key_name"] and key(r["sub_key_name"]) == "lastexportedid_waitsstatistics")
    runs, marks, expected = [day(3, 31), day(4, 4), day(4, 12)], defaultdict(int), set()
    for r in instants(fleet).collect():
        marks[key(r["server_name"])] = max(marks[key(r["server_name"])], r["collect_time"])
        if r["id"] > cursor and key(r["server_name"]) in registered:
            expected.add((micros(runs[0]), r["server_name"], r["collect_time"], r["wait_type"], r["wait_sec"]))
    for r in instants(deltas).collect():
        name, at = key(r["source_server"]), r["collect_time"]
        if name in registered and name == key(r["server_name"]) and at > marks[name]:
            if run := next((micros(t) for t in runs if at < micros(t)), None):
                expected.add((run, registered[name], at, r["wait_type"], r["wait_sec"]))

    root = tempfile.mkdtemp(prefix="export-")
    for now in runs:
        stops = range(4) if now == runs[1] else []
        run_with_stops(spark, root, lambda store: daily.export_once(store, deltas, fleet, servers, meta, now), monkeypatch, stops)
    store = RunStore(spark, root)
    got = instants(store.read("exported", daily.EXPORT_LOG)).collect()
    assert {(r["run_time"], r["server_name"], r["collect_time"], r["wait_type"], r["wait_sec"]) for r in got} == expected
    assert len(got) == len(expected) == len({r["id"] for r in got})
    ids = [[r["id"] for r in got if r["run_time"] == micros(now)] for now in runs]
    assert max(ids[0]) < min(ids[1]) and max(ids[1]) < min(ids[2])
    payload = sum(spark.read.text(store.folder("payloads", part)).count() for part in store.parts)
    assert payload == 2 * len(got)


def test_every_change_is_reported_once(spark, small_dir, monkeypatch):
    polls, stored = (read_table(spark, small_dir, t) for t in ("config_polls", "config_history"))
    runs = [day(3, 20), day(3, 21), day(4, 12)]
    versions = stored.unionByName(configs.capture_config_versions(polls, stored).withColumn("alert_sent", F.lit(None).cast("boolean")))
    log = {(r["object_id"], r["version"]): r for r in instants(history.config_change_log(versions)).collect()}
    pending = {(r["object_id"], r["version"]) for r in history.pending_changes(stored).collect()}
    known = {(r["object_id"], r["version"]) for r in stored.collect()}
    expected, before = {}, 0
    for now in runs:
        due = {k for k, r in log.items() if k not in known and before <= r["change_time"] < micros(now)} | pending
        for object_id in {o for o, _ in due}:
            last = log[object_id, max(v for o, v in due if o == object_id)]
            expected[micros(now), object_id] = (last["version"], last["previous_version"], last["added"], last["removed"])
        before, pending = micros(now), set()

    root = tempfile.mkdtemp(prefix="control-")
    for now in runs:
        stops = [1, 4] if now == runs[1] else []
        run_with_stops(spark, root, lambda store: daily.control_once(store, polls, stored, now), monkeypatch, stops)
    store = RunStore(spark, root)
    got = instants(store.read("reports", daily.REPORTS)).collect()
    columns = ("current_version", "previous_version", "added", "removed")
    assert {(r["run_time"], r["object_id"]): tuple(r[c] for c in columns) for r in got} == expected
    assert len(got) == len(expected)
    assert store.read("outbox", "subject string, body string").count() == len({r["run_time"] for r in got})


def test_polls_of_all_due_runs_are_read_and_checked_once(spark, small_dir, monkeypatch):
    """Each run gets the polls since the run before, from a table of its days; one table serves all runs."""
    seen, once = [], daily.control_once

    def noting(store, polls, stored, now):
        rows = daily._since_last_run(polls, "observed_at", store, now)
        seen.append((set(polls.inputFiles()), {r["poll_id"] for r in rows.collect()}, "problem" in rows.columns, "day" in rows.columns))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan
        once(store, polls, stored, now)

    monkeypatch.setattr(daily, "control_once", noting)
    daily.run_change_control(spark, small_dir, None, day(4, 9), day(4, 11))
    files, polls, checked, dated = zip(*seen)
    raw = read_table(spark, small_dir, "config_polls")
    expected = [r["poll_id"] for r in raw.where(F.col("observed_at") < F.lit(day(4, 11))).collect()]
    assert sorted(p for ids in polls for p in ids) == sorted(expected) and len(seen) == 3
    assert all(checked) and not any(dated)
    assert files[0] == files[1] == files[2] and not files[0] & set(raw.inputFiles())


def test_second_call_adds_nothing(spark, small_dir):
    for job, first in ((daily.run_wait_collector, day(4, 10)), (daily.run_fleet_export, day(4, 11)),
                       (daily.run_change_control, day(4, 11))):
        state = tempfile.mkdtemp(prefix="state-")
        once = job(spark, small_dir, state, first, day(4, 11)).count()
        assert once == job(spark, small_dir, state, first, day(4, 11)).count() > 0
