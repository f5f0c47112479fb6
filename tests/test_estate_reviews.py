"""Level shifts, reconciliation, headroom and net changes against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import analytics, configs, consolidate, history
from fleetlens.sources.tables import read_table

UTC = dt.timezone.utc
FLEET = "id long, server_name string, collect_time timestamp, wait_type string, wait_sec decimal(16,2), wait_count long"
START = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)


def best_split(values):
    """The first day with the smallest squared distances, and the share explained, in exact fractions."""
    def scatter(part):
        return sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part))

    if len(values) < 14 or not scatter(values):
        return None
    i = min(range(7, len(values) - 6), key=lambda d: (scatter(values[:d]) + scatter(values[d:]), d))
    return i, float(1 - (scatter(values[:i]) + scatter(values[i:])) / scatter(values))


def test_level_shifts_with_ties(spark):
    """Made-up series: noisy steps, symmetrical ones with equal splits, short, constant and single ones."""
    rng = random.Random(2)
    series = {("a", "STEP"): [rng.randrange(900) + 5000 * (d > 20) for d in range(40)],
              ("a", "ONCE"): [0] * 20 + [7] + [0] * 19, ("a", "EDGE"): [5] + [0] * 39,
              ("b", "TIE"): [1] * 7 + [2] * 8 + [1] * 7, ("b", "FLAT"): [3] * 22,
              ("c", "SHORT"): [1, 2] * 6, ("d", "HUGE"): [10**13 + rng.randrange(3) for _ in range(15)]}
    rows = [(0, s, START + dt.timedelta(days=d), w, Decimal(v) / 100, 1)
            for (s, w), values in series.items() for d, v in enumerate(values) if v]
    got = {(r["server_name"], r["wait_type"]): r for r in analytics.wait_shift_days(spark.createDataFrame(rows, FLEET)).collect()}
    expected = {k: best_split([Fraction(v) for v in values]) for k, values in series.items()}
    assert set(got) == {k for k, split in expected.items() if split}
    for key, row in got.items():
        day, explained = expected[key]
        assert row["shift_day"] == START.date() + dt.timedelta(days=day)
        assert row["explained"] == pytest.approx(explained, rel=1e-9)
        assert row["before_per_day"] == pytest.approx(sum(series[key][:day]) / day / 100)
    assert analytics.wait_shift_days(spark.createDataFrame([], FLEET)).count() == 0


def test_reconciliation(spark):
    """Made-up rows: each issue, two at once, repeats on both sides, foreign and unregistered rows."""
    at = lambda days: dt.datetime(2026, 4, 12, tzinfo=UTC) - dt.timedelta(days=days)
    one, two = Decimal("1.00"), Decimal("2.00")
    fleet = [("A ", 3, "OK", one), ("a", 3, "DIFF", one), ("a", 3, "TWICE", one), ("a", 3, "TWICE", two), ("a", 3, "BOTH", one),
             ("a", 3, "BOTH", one), ("a", 13, "NEW", one), ("a", 14, "OLD", one), ("z", 1, "GONE", one)]
    local = [("a", "a", 3, "OK", one), ("a", "A", 3, "OK", one), ("a", "a", 3, "DIFF", two), ("a", "a", 3, "TWICE", two),
             ("a", "a", 3, "BOTH", two), ("a", "a", 5, "LOST", one), ("a", "a", 2, "NEXT", one), ("a", "b", 6, "FOREIGN", one),
             ("b", "b", 5, "FIRST", one), ("z", "z", 5, "GONE", one)]
    fleet = spark.createDataFrame([(i, s, at(d), w, v, 1) for i, (s, d, w, v) in enumerate(fleet)], FLEET)
    local = spark.createDataFrame([(a, b, at(d), w, v, 1) for a, b, d, w, v in local], "source_server string, " + FLEET[9:])
    servers = spark.createDataFrame([(1, "A", None), (2, "b", None)], "id long, server_name string, cluster_group string")
    got = consolidate.reconcile_fleet_waits(local, fleet, servers, at(0))
    assert sorted((r["server_name"], r["wait_type"], r["issue"], r["central_rows"]) for r in got.collect()) == [
        ("A", "BOTH", "different", 2), ("A", "BOTH", "repeated", 2), ("A", "DIFF", "different", 1), ("A", "LOST", "missing", 0),
        ("A", "NEW", "unmatched", 1), ("A", "TWICE", "repeated", 2)]


def test_headroom(spark):
    enriched = spark.createDataFrame([("x", START, Decimal(3)), ("x", START, Decimal(1)), (None, START, Decimal(1)),
                                      ("y", START + dt.timedelta(hours=1), Decimal(0))],
                                     "cluster_group string, collect_time timestamp, wait_sec decimal(16,2)")
    setting = "key_name string, sub_key_name string, float_value double"
    meta = spark.createDataFrame([("dashboard ", "HEADROOM", 0.75), ("Dashboard", "Headroom", float("nan")),
                                  ("Dashboard", "Headroom", None), ("Dashboard", None, 2.0)], setting)
    got = {(r["cluster_group"], r["share"], r["exceeded"]) for r in analytics.cluster_headroom(enriched, meta).collect()}
    assert got == {("x", 0.8, True), (None, 0.2, False), ("y", None, None)}
    unset = analytics.cluster_headroom(enriched, meta.where("false"))
    assert unset.where("headroom is not null or exceeded is not null").count() == 0


def test_net_changes_sum_up_all_versions(spark, small_dir):
    """Equal to replaying every version's own added and removed entries from the change log."""
    stored = read_table(spark, small_dir, "config_history")
    versions = stored.unionByName(configs.capture_config_versions(read_table(spark, small_dir, "config_polls"), stored))
    start, end = dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 4, 5, tzinfo=UTC)
    states, numbers = defaultdict(lambda: ({}, {})), defaultdict(lambda: [None, None])
    log = history.config_change_log(versions).withColumn("at", F.unix_timestamp("change_time"))
    for r in sorted(log.collect(), key=lambda r: r["version"]):
        for i, moment in enumerate((start, end)):
            if r["at"] <= moment.timestamp():
                state = states[r["object_id"]][i]
                for entry in r["removed"]:
                    state.pop(entry.rstrip(" ").lower(), None)
                state.update({e.rstrip(" ").lower(): e for e in r["added"]})
                numbers[r["object_id"]][i] = r["version"]
    got = {r["object_id"]: r for r in history.net_config_changes(versions, start, end).collect()}
    assert set(got) == {o for o, (a, b) in states.items() if numbers[o][1] and a.keys() != b.keys()}
    for object_id, row in got.items():
        before, after = states[object_id]
        assert [row["from_version"], row["to_version"]] == numbers[object_id]
        assert {e.rstrip(" ").lower() for e in row["added"]} == after.keys() - before.keys()
        assert {e.rstrip(" ").lower() for e in row["removed"]} == before.keys() - after.keys()
        assert row["added"] == sorted(row["added"])
