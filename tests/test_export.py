"""Consolidation and export on small tables built here (server names are made up)."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.operators import consolidate, export, registry
from fleetlens.schemas import DB_SERVERS, FLEET_WAITS, META_CONFIG, SERVER_DELTAS
from fleetlens.sinks.settings import commit_export_cursor
from fleetlens.sinks.tables import write_bulk_files
from tests.helpers import ts

UTC = dt.timezone.utc


def servers_df(spark, rows=None):
    rows = rows or [(1, "db1\\A", "east"), (2, "db2", None), (3, "DB1\\A ", "west")]
    return spark.createDataFrame(rows, DB_SERVERS)


def fleet_df(spark, rows):
    return spark.createDataFrame(rows, FLEET_WAITS)


def test_formatting_fixture(spark):
    t = dt.datetime(2024, 3, 6, 2, 7, 9, 123000, tzinfo=UTC)
    fleet = fleet_df(spark, [(7, "db1\\A", t, "WRITELOG", Decimal("0.10"), 1)])
    enriched = registry.enrich_with_cluster(fleet, servers_df(spark))
    f = export.export_fields(enriched, "America/Los_Angeles").first()
    assert f.doc_id == "20240305071809_db1_A_WRITELOG"
    assert f.index_name == "wait-statistics-2024-03-05"
    assert f.collect_date == "2024-03-06T02:07:09.123Z"
    assert f.doc_type == "wait-statistics"
    line = export.bulk_lines(export.export_fields(enriched, "America/Los_Angeles")).first()
    assert json.loads(line.index_line) == {"index": {"_index": "wait-statistics-2024-03-05",
                                                     "_type": "wait-statistics",
                                                     "_id": "20240305071809_db1_A_WRITELOG"}}
    rec = json.loads(line.record_line)
    assert rec == {"CollectDate": "2024-03-06T02:07:09.123Z", "ServerName": "db1\\A", "ClusterGroup": "east",
                   "WaitType": "WRITELOG", "WaitSec": 0.1, "WaitCount": 1}
    assert '"WaitSec":0.10' in line.record_line
    assert list(json.loads(line.record_line)) == ["CollectDate", "ServerName", "ClusterGroup", "WaitType",
                                                 "WaitSec", "WaitCount"]


def test_null_cluster_is_written(spark):
    fleet = fleet_df(spark, [(1, "db2", ts(0), "W", Decimal("1.00"), 1)])
    line = export.bulk_lines(export.export_fields(registry.enrich_with_cluster(fleet, servers_df(spark)))).first()
    assert '"ClusterGroup":null' in line.record_line


def test_registry_keeps_lowest_id_and_never_doubles(spark):
    reg = {r.server_name: (r.id, r.cluster_group) for r in registry.read_servers(servers_df(spark)).collect()}
    assert reg == {"db1\\A": (1, "east"), "db2": (2, None)}
    fleet = fleet_df(spark, [(1, "DB1\\a", ts(0), "W", Decimal("1.00"), 1)])
    assert registry.enrich_with_cluster(fleet, servers_df(spark)).count() == 1


def test_pages_skip_unregistered_ids(spark):
    rows = [(i, "db1\\A" if i != 2 else "ghost", ts(i), "W", Decimal("1.00"), 1) for i in range(1, 7)]
    enriched = registry.enrich_with_cluster(fleet_df(spark, rows), servers_df(spark))
    pages = {}
    for r in export.plan_export_batches(enriched, 0, size=2).collect():
        pages.setdefault(r.batch_no, []).append(r.id)
    assert {k: sorted(v) for k, v in pages.items()} == {0: [1, 3], 1: [4, 5], 2: [6]}
    cursor, seen = 0, []
    while True:
        page = [r.id for r in export.next_export_batch(enriched, cursor, size=2).collect()]
        if not page:
            break
        seen.append(sorted(page))
        cursor = max(page)
    assert seen == [[1, 3], [4, 5], [6]]


def test_cursor_read_and_commit(spark):
    now = dt.datetime(2024, 1, 31, tzinfo=UTC)
    empty = spark.createDataFrame([], META_CONFIG)
    assert export.cursor_value(empty) == 0
    created = commit_export_cursor(empty, 6, now).collect()
    assert [(r.key_name, r.sub_key_name, r.long_value) for r in created] == [
        ("ElasticSearchIntegration", "LastExportedId_WaitsStatistics", 6)]
    meta = spark.createDataFrame([
        (3, "ElasticSearchIntegration", "LastExportedId_WaitsStatistics", None, 10, None, None, None),
        (5, "elasticsearchintegration", "lastexportedid_waitsstatistics ", None, 4, None, None, None),
        (6, "Other", "x", None, 99, None, None, None)], META_CONFIG)
    assert export.cursor_value(meta) == 10
    after = {r.id: r.long_value for r in commit_export_cursor(meta, 42, now).collect()}
    assert after == {3: 42, 5: 42, 6: 99}
    assert commit_export_cursor(meta, None, now) is meta


def test_pull_respects_marks_and_foreign_rows(spark):
    servers = servers_df(spark, [(1, "a", "east"), (2, "b", "east")])
    deltas = spark.createDataFrame([
        ("a", "a", ts(15), "L", Decimal("1.01"), 2), ("a", "a", ts(30), "W", Decimal("0.10"), 1),
        ("a", "a", ts(45), "L", Decimal("7.00"), 8), ("a", "a", ts(75), "W", Decimal("0.40"), 4),
        ("A ", "a", ts(75), "W", Decimal("0.40"), 4),      # same row read under another spelling
        ("a", "b", ts(90), "W", Decimal("0.40"), 4),       # foreign row
        ("b", "b", ts(15), "W", Decimal("0.50"), 5),
        ("c", "c", ts(15), "W", Decimal("0.50"), 5),       # unregistered
    ], SERVER_DELTAS)
    fleet = fleet_df(spark, [(100, "a", ts(30), "W", Decimal("0.10"), 1)])
    new = consolidate.consolidate_fleet_waits(deltas, fleet, servers).orderBy("id").collect()
    got = sorted((r.server_name, r.collect_time.replace(tzinfo=None), r.wait_type) for r in new)
    assert got == sorted([("a", ts(45).replace(tzinfo=None), "L"), ("a", ts(75).replace(tzinfo=None), "W"),
                          ("b", ts(15).replace(tzinfo=None), "W")])
    assert [r.id for r in new] == [101, 102, 103]
    a_ids = [r.id for r in new if r.server_name == "a"]
    assert a_ids == sorted(a_ids) and max(a_ids) - min(a_ids) == len(a_ids) - 1


def test_id_laws_at_scale(spark, mid_dir):
    from fleetlens.plans import fleet as jobs
    from fleetlens.sources.tables import read_table
    start = consolidate.greatest_id(read_table(spark, mid_dir, "fleet_waits"))
    rows = jobs.consolidate_fleet_waits(spark, mid_dir)
    n = rows.count()
    stats = rows.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert (stats[0], stats[1], stats[2]) == (start + 1, start + n, n)
    per = rows.groupBy("server_name").agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                                          F.count(F.lit(1)).alias("n")).collect()
    assert all(r.hi - r.lo + 1 == r.n for r in per)
    ordered = [r.id for r in rows.where(F.col("server_name") == per[0].server_name)
               .orderBy("collect_time", "wait_type").collect()]
    assert ordered == sorted(ordered)


def test_payload_files(spark):
    rows = [(i, "db1\\A", ts(i), "W", Decimal("1.00"), 1) for i in range(1, 6)]
    enriched = registry.enrich_with_cluster(fleet_df(spark, rows), servers_df(spark))
    pages = export.bulk_lines(export.export_fields(export.plan_export_batches(enriched, 0, size=2)))
    out = tempfile.mkdtemp(prefix="payload-")
    write_bulk_files(pages, out)
    write_bulk_files(pages, out)          # a replay replaces each page's folder
    folders = sorted(d for d in os.listdir(out) if d.startswith("batch_no="))
    assert folders == ["batch_no=0", "batch_no=1", "batch_no=2"]
    for folder in folders:
        lines = []
        for name in sorted(os.listdir(os.path.join(out, folder))):
            if name.startswith("part-"):
                lines += open(os.path.join(out, folder, name)).read().splitlines()
        assert len(lines) in (2, 4)
        assert all("index" in json.loads(x) for x in lines[0::2])
        ids = [json.loads(x)["CollectDate"] for x in lines[1::2]]
        assert ids == sorted(ids)


def test_lines_are_built_after_pages_are_brought_together(spark):
    rows = [(i, "db1\\A", ts(i), "W", Decimal("1.00"), 1) for i in range(1, 6)]
    planned = export.plan_export_batches(registry.enrich_with_cluster(fleet_df(spark, rows), servers_df(spark)), 0, size=2)
    moved = []

    def lines(paged):
        moved.append(paged.columns)
        return export.bulk_lines(export.export_fields(paged))

    late, early = (tempfile.mkdtemp(prefix="payload-") for _ in range(2))
    write_bulk_files(planned, late, lines)
    write_bulk_files(export.bulk_lines(export.export_fields(planned)), early)
    assert len(moved) == 1 and "record_line" not in moved[0]
    late, early = (sorted(map(tuple, spark.read.text(path).collect())) for path in (late, early))
    assert late == early and len(late) == 10
