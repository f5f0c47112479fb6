"""Consolidating every server's local delta table into the central fleet table.

Each server is pulled up to its own high-water mark: the latest central
``collect_time`` of that server.  Only rows strictly newer than the mark are
pulled, only from registered servers, and only rows a server stamped with its
own name (a server's table can hold foreign rows).  New central rows get
increasing ids: one contiguous range per server, increasing with
``(collect_time, wait_type)``, all above the current greatest id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.functions.names import name_key
from fleetlens.functions.sequence import with_running_count
from fleetlens.operators.counters import samples_after, wait_deltas
from fleetlens.operators.registry import registry
from fleetlens.session import cut_lineage

# Mark of a server that has no central rows yet.
NO_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

# More registered names than this are joined instead of written into the filter.
FILTER_MAX_NAMES = 10_000

DELTA_COLS = ["source_server", "server_name", "collect_time", "wait_type", "wait_sec", "wait_count"]
FLEET_COLS = ["id", "server_name", "collect_time", "wait_type", "wait_sec", "wait_count"]


def own_server_rows(deltas: DataFrame) -> DataFrame:
    """Local rows stamped with the name of the server they were read from."""
    return deltas.where(name_key("server_name") == name_key("source_server"))


def read_fleet_deltas(deltas: DataFrame, db_servers: DataFrame) -> DataFrame:
    """Local delta rows of registered servers only (foreign rows and repeats kept).

    Up to ``FILTER_MAX_NAMES`` registered names become a literal filter.  Where each server's table is
    a folder of its own, that prunes the folders of all others before a file is opened.
    """
    keys = registry(db_servers).select("name_key")
    names = [r[0] for r in keys.limit(FILTER_MAX_NAMES + 1).collect()]
    if len(names) <= FILTER_MAX_NAMES:
        return deltas.where(name_key("source_server").isin(names))
    return (deltas.withColumn("name_key", name_key("source_server"))
            .join(sized_broadcast(keys), "name_key", "left_semi").drop("name_key"))


def server_watermarks(fleet: DataFrame, db_servers: DataFrame) -> DataFrame:
    """Per registry entry, the latest central collect_time, or 1900-01-01 without rows."""
    return registry_marks(central_marks(fleet), db_servers)


def central_marks(fleet: DataFrame) -> DataFrame:
    """The central table summarised for pulling: per name key its latest collect_time,
    and the greatest id.  A job that appends keeps this small table up to date, so
    later pulls need not scan the central table."""
    return fleet.groupBy(name_key("server_name").alias("name_key")).agg(
        F.max("collect_time").alias("latest"), F.max("id").alias("last_id"))


def advance_marks(marks: DataFrame, appended: DataFrame) -> DataFrame:
    """Marks after ``appended`` rows were added to the central table."""
    return (marks.unionByName(central_marks(appended)).groupBy("name_key")
            .agg(F.max("latest").alias("latest"), F.max("last_id").alias("last_id")))


def registry_marks(marks: DataFrame, db_servers: DataFrame) -> DataFrame:
    """Per registry entry, the mark to pull after (1900-01-01 when it has no central rows)."""
    reg = registry(db_servers).select("name_key", "server_name")
    return reg.join(marks.select("name_key", "latest"), "name_key", "left").select(
        "server_name", F.coalesce("latest", F.lit(NO_MARK)).alias("mark"), "name_key")


def incremental_pull(deltas: DataFrame, fleet: DataFrame, db_servers: DataFrame,
                     marks: DataFrame | None = None) -> DataFrame:
    """Registered servers' local rows strictly newer than their own server's mark.

    ``marks`` (from ``central_marks``) replaces the scan of the central table."""
    if marks is None:
        marks = cut_lineage(central_marks(fleet))   # one scan of the central table
    marks = sized_broadcast(registry_marks(marks, db_servers).select("name_key", "mark"))
    floor = marks.agg(F.min("mark")).first()[0]
    rows = deltas
    if floor is not None:
        # A literal bound the Parquet scan can use; the per-server bound follows.
        rows = rows.where(F.col("collect_time") > F.lit(floor))
    return (rows.withColumn("name_key", name_key("source_server"))
            .join(marks, "name_key", "inner")
            .where(F.col("collect_time") > F.col("mark"))
            .select(*DELTA_COLS))


def greatest_id(fleet: DataFrame) -> int:
    """The greatest central id, 0 for an empty table."""
    return fleet.agg(F.max("id")).first()[0] or 0


def assign_ids(rows: DataFrame, start: int) -> DataFrame:
    """Ids ``start+1 .. start+n``: one contiguous range per server, increasing with
    (collect_time, wait_type); servers follow each other in name order.

    Rows are numbered inside (server, day) chunks so a busy server spreads over many
    tasks; a small per-chunk summary supplies each chunk's offset.
    """
    numbered = with_running_count(
        rows, keys=[], order=["server_name", "collect_time", "wait_type"],
        bucket=[F.col("server_name"), F.to_date("collect_time")], out="_rank")
    return numbered.withColumn("id", (F.lit(start) + F.col("_rank")).cast("long")).drop("_rank")


def pulled_rows(deltas: DataFrame, fleet: DataFrame, db_servers: DataFrame,
                marks: DataFrame | None = None) -> DataFrame:
    """New central rows without ids: pulled, own rows only, each key once, registry spelling."""
    reg = sized_broadcast(registry(db_servers).select("name_key", F.col("server_name").alias("reg_name")))
    pulled = own_server_rows(incremental_pull(deltas, fleet, db_servers, marks))
    keyed = (pulled.withColumn("name_key", name_key("source_server"))
             .dropDuplicates(["name_key", "collect_time", "wait_type"]))
    return keyed.join(reg, "name_key", "inner").select(
        F.col("reg_name").alias("server_name"), "collect_time", "wait_type", "wait_sec", "wait_count")


def consolidate_fleet_waits(deltas: DataFrame, fleet: DataFrame, db_servers: DataFrame,
                            start: int | None = None, marks: DataFrame | None = None) -> DataFrame:
    """Rows to append to the central table, with fresh increasing ids."""
    if start is None:
        start = (marks.agg(F.max("last_id")).first()[0] or 0) if marks is not None else greatest_id(fleet)
    return assign_ids(pulled_rows(deltas, fleet, db_servers, marks), start).select(*FLEET_COLS)


def lost_waits(samples: DataFrame, fleet: DataFrame, db_servers: DataFrame, until: dt.datetime) -> DataFrame:
    """Central rows, with fresh ids, that no pull can bring any more, recomputed from raw samples.

    Local tables have dropped their rows up to ``until``.  What a server waited between its mark and that time
    is missing from the central table if it was not pulled before.  Of several spellings of a server with
    the same time and wait type, the greatest wait counts.  Once the rows are appended the marks have moved,
    so there is nothing left to restore.
    """
    marks = cut_lineage(central_marks(fleet))
    behind = registry_marks(marks, db_servers).where(F.col("mark") < F.lit(until)).withColumnRenamed("server_name", "registered")
    behind = sized_broadcast(behind)
    rows = (samples.where(F.col("collect_time") <= F.lit(until)).withColumn("name_key", name_key("server_name"))
            .join(behind.select("name_key", "mark"), "name_key"))
    waits = wait_deltas(samples_after(rows, F.col("mark"))).withColumn("name_key", name_key("server_name"))
    greatest = waits.groupBy("name_key", "collect_time", "wait_type").agg(F.max(F.struct("wait_sec", "wait_count")).alias("w"))
    named = greatest.join(behind, "name_key").select(F.col("registered").alias("server_name"), "collect_time", "wait_type", "w.*")
    return assign_ids(cut_lineage(named), marks.agg(F.max("last_id")).first()[0] or 0).select(*FLEET_COLS)


def reconcile_fleet_waits(deltas: DataFrame, fleet: DataFrame, db_servers: DataFrame, now: dt.datetime,
                          days: int = 14) -> DataFrame:
    """Rows that a pull lost, changed or stored twice, for each registered server.

    ``missing``: local rows up to the server's mark without a central row.  ``unmatched``: central
    rows of the last ``days`` without a local row.  ``different``: no local row equals a central one.
    ``repeated``: several central rows.  Both sides are counted in one aggregation by key and values,
    then by key, so repeats on either side never multiply and no side is joined to the other.
    """
    key, values = ["name_key", "collect_time", "wait_type"], ["wait_sec", "wait_count"]
    local = own_server_rows(deltas).select(name_key("source_server").alias("name_key"), *key[1:], *values,
                                           F.lit(1).alias("local"), F.lit(0).alias("central"))
    central = fleet.select(name_key("server_name").alias("name_key"), *key[1:], *values,
                           F.lit(0).alias("local"), F.lit(1).alias("central"))
    same = local.unionByName(central).groupBy(*key, *values).agg(F.sum("local").alias("local"), F.sum("central").alias("central"))
    rows = same.groupBy(*key).agg(
        F.sum("local").alias("local"), F.sum("central").alias("central_rows"),
        F.max((F.col("local") > 0) & (F.col("central") > 0)).alias("agree"))
    marks = sized_broadcast(server_watermarks(fleet, db_servers))
    has_local, has_central = F.col("local") > 0, F.col("central_rows") > 0
    recent = F.col("collect_time") > F.lit(now - dt.timedelta(days=days))
    issues = F.filter(F.array(
        F.when(has_local & ~has_central & (F.col("collect_time") <= F.col("mark")), F.lit("missing")),
        F.when(has_central & ~has_local & recent, F.lit("unmatched")),
        F.when(has_local & has_central & ~F.col("agree"), F.lit("different")),
        F.when(F.col("central_rows") > 1, F.lit("repeated"))), lambda issue: issue.isNotNull())
    return rows.join(marks, "name_key").select("server_name", "collect_time", "wait_type", F.explode(issues).alias("issue"),
                                               "central_rows")
