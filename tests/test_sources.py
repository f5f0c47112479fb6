import tempfile
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.operators.consolidate import read_fleet_deltas
from fleetlens.plans.common import tables
from fleetlens.schemas import DB_SERVERS, WAIT_DELTAS, WAIT_SAMPLES
from fleetlens.sources.samples import quarantine_samples, read_counter_snapshots
from fleetlens.sources.tables import read_server_tables
from tests.helpers import ts


def test_counter_snapshots_from_csv_and_zone(spark):
    rows = [("s", ts(0), "W", 10, 1), ("s", ts(0), "W", 10, 1), ("s", ts(15), "W", None, 1),
            ("s", ts(30), "W", -5, 1)]
    df = spark.createDataFrame(rows, WAIT_SAMPLES)
    folder = tempfile.mkdtemp(prefix="csv-")
    df.write.mode("overwrite").option("header", "true").csv(folder)
    got = read_counter_snapshots(spark, folder, "csv").collect()
    assert len(got) == 1 and got[0].wait_time_ms == 10
    shifted = read_counter_snapshots(spark, folder, "csv", "America/New_York").first()
    assert (shifted.collect_time - got[0].collect_time).total_seconds() == 5 * 3600
    assert quarantine_samples(df).count() == 2


def test_server_tables_in_one_scan(spark):
    root = tempfile.mkdtemp(prefix="local-")
    for server in ("a", "b", "ghost"):
        df = spark.createDataFrame([(server, ts(15), "W", Decimal("1.00"), 1)], WAIT_DELTAS)
        df.write.parquet(f"{root}/source_server={server}")
    tables = read_server_tables(spark, root)
    assert sorted(r.source_server for r in tables.collect()) == ["a", "b", "ghost"]
    servers = spark.createDataFrame([(1, "A", None), (2, "b ", "x")], DB_SERVERS)
    kept = read_fleet_deltas(tables, servers)
    assert sorted(r.source_server for r in kept.collect()) == ["a", "b"]
    assert kept.where(F.col("server_name") != F.col("source_server")).count() == 0


def test_schema_check_reports_missing_and_retyped_columns(spark):
    import os

    import pytest

    from fleetlens.sources.tables import SchemaMismatch, read_table
    folder = tempfile.mkdtemp(prefix="tables-")
    # A made-up table that lost a counter column and stores the other as text.
    spark.createDataFrame([("s", ts(0), "W", "12")], "server_name string, collect_time timestamp, "
                          "wait_type string, wait_time_ms string") \
        .write.parquet(os.path.join(folder, "wait_samples.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, folder, "wait_samples")
    assert "missing column waiting_tasks_count" in str(err.value)
    assert "wait_time_ms is string" in str(err.value)


def test_unregistered_servers_are_pruned_before_reading(spark):
    root = tempfile.mkdtemp(prefix="local-")
    for server in ("a", "ghost"):
        spark.createDataFrame([(server, ts(15), "W", Decimal("1.00"), 1)], WAIT_DELTAS).write.parquet(f"{root}/source_server={server}")
    servers = spark.createDataFrame([(1, "A", None)], DB_SERVERS)
    kept = read_fleet_deltas(read_server_tables(spark, root), servers)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "source_server" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.source_server for r in kept.collect()] == ["a"]


def test_python_functions_get_a_few_megabytes_at_a_time(spark, tmp_path):
    polls = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("poll_id"), F.lit("instance").alias("object_kind"), F.lit(ts(0)).alias("observed_at"),
        F.repeat(F.lit("x"), 10_000).alias("payload"))
    polls.write.parquet(str(tmp_path / "config_polls.parquet"))

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    (read,) = tables(spark, str(tmp_path), "config_polls")
    assert read.select(batch_bytes("payload").alias("b")).agg(F.max("b")).first()[0] < 8_000_000
