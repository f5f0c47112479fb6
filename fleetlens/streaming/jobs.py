"""Structured Streaming forms of the collector, consolidation, export, capture and series jobs.

Each stream reads its landing table with ``readStream`` and a declared schema and
processes every micro-batch in ``foreachBatch``.  A batch's writes are keyed by
its batch id or filtered by an anti-join against what is already stored, so a
batch replayed after a failure, or a query restarted from its checkpoint,
neither loses nor repeats output.  State lives in tables in the shared folder,
never in driver memory: the stored samples (counter deltas), the central table
(consolidation), the settings snapshots (export cursor) and the version store
(configuration capture).  The series stream keeps Spark's own aggregation state
with a watermark.

``trigger`` defaults to ``availableNow``: process all available input and stop,
then return what was written.  A long-running deployment passes e.g.
``{"processingTime": "15 seconds"}``; the query is then left running (find it in
``spark.streams``) and its output is read at any time with the matching
``read_stream_*`` function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.joins import sized_broadcast
from fleetlens.operators import configs, consolidate, counters, export, registry
from fleetlens.functions.names import name_key
from fleetlens.schemas import (
    CONFIG_HISTORY, CONFIG_POLLS, FLEET_WAITS, META_CONFIG, SERVER_DELTAS, WAIT_DELTAS, WAIT_SAMPLES,
)
from fleetlens.schemas import with_field
from fleetlens.session import cut_lineage
from fleetlens.sinks.settings import commit_export_cursor
from fleetlens.sinks.tables import read_or_empty, write_bulk_files

AVAILABLE_NOW = {"availableNow": True}
EXPORTED = "id long, batch_no long, index_line string, record_line string"
EXPORT_COLS = ["id", "batch_no", "index_line", "record_line"]
SERIES = ("bucket_start timestamp, cluster_group string, wait_type string, wait_sec decimal(26,2), "
          "wait_count long, gen long")
TICK_GENERATIONS = "server_name string, collect_time timestamp, gen long"
TICKS = "server_name string, collect_time timestamp"
DATED_TICKS = "server_name string, collect_time timestamp, collect_date date"
DAY_LAST_TICK = "server_name string, collect_date date, last_tick timestamp"
PROGRESS = "batch_id long, last_id long"
# Dates whose files a task writes side by side; a task with more dates sorts the rest of its rows.
OPEN_DATES = 64
SAMPLE_KEY = ["server_name", "collect_time", "wait_type"]


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _run(stream: DataFrame, handler, checkpoint: str, trigger=None, output_mode: str = "append"):
    """Start the stream.  A trigger that ends by itself (availableNow, once) is waited for;
    a continuous one is left running and its query handle returned (see ``spark.streams``)."""
    trigger = trigger or AVAILABLE_NOW
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        return None
    return query


# Counter deltas -----------------------------------------------------------------

def _dates(df: DataFrame) -> list:
    """Distinct collect dates of a micro-batch (a handful), for partition pruning."""
    return [r[0] for r in df.select(F.to_date("collect_time")).distinct().collect()]


def newest_rows(landed: DataFrame) -> DataFrame:
    """Of complete rows with the same key, the one from the file with the highest number."""
    counters_of = F.struct("wait_time_ms", "waiting_tasks_count")
    return (counters.complete_counters(landed).groupBy(*SAMPLE_KEY).agg(F.max_by(counters_of, "file_no").alias("c"))
            .select(*SAMPLE_KEY, "c.*"))


def rows_of_ticks(samples: DataFrame, ticks: DataFrame) -> DataFrame:
    """The samples of the given ticks.  A task holds its few ticks and not its samples, which it need not sort."""
    tick_cols = ["server_name", "collect_time"]
    return samples.join(ticks.select(*tick_cols).hint("shuffle_hash"), tick_cols, "left_semi")


def stream_counter_deltas(spark: SparkSession, samples_path: str, root: str, trigger=None,
                          max_files_per_trigger: int | None = None, schema: StructType = WAIT_SAMPLES) -> DataFrame:
    """Continuous counter-delta capture.  Returns the significant deltas produced so far.

    Every batch first stores its samples and from then on reads them there, so the source is
    read once.  It then recomputes the ticks it brought and the tick that follows each of them,
    since a late tick changes its successor's baseline.  Neighbours come from the tick index (one
    row per tick, partitioned by date), read only from the batch's earliest date on, plus each
    server's latest earlier tick taken from a small per-(server, day) log of last ticks; so a batch
    reads in proportion to how late its ticks are, not to the history.  Sample rows are read only
    for the ticks involved, pruned to their dates.  Each recomputed tick's rows are written as a new
    generation, and the result is the newest generation of every tick, so deltas that a late tick
    or a correction has overtaken disappear, whatever the batch split.

    With ``schema`` LANDED_SAMPLES the files carry their number, and a row sent again in a later
    file replaces the earlier one.
    """
    store, index, day_log = f"{root}/samples", f"{root}/tick_index", f"{root}/day_last_tick"
    out, marks, quarantine = f"{root}/deltas", f"{root}/ticks", f"{root}/quarantine"
    tick_cols = ["server_name", "collect_time"]
    dated_schema = with_field(schema, "collect_date", "date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One open file per date; without this setting each task would first sort all its rows by date.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_DATES)
        (batch.withColumn("collect_date", F.to_date("collect_time"))
         .write.mode("overwrite").partitionBy("collect_date").parquet(f"{store}/batch={batch_id}"))
        rows = spark.read.schema(dated_schema).parquet(f"{store}/batch={batch_id}")
        dated = cut_lineage(rows.select(*tick_cols, "collect_date").distinct())
        start = dated.agg(F.min("collect_date")).first()[0]
        if start is None:
            return
        rows.where(F.col("wait_time_ms").isNull() | F.col("waiting_tasks_count").isNull()) \
            .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        dated.write.mode("overwrite").partitionBy("collect_date").parquet(f"{index}/batch={batch_id}")
        dated.groupBy("server_name", "collect_date").agg(F.max("collect_time").alias("last_tick")) \
            .write.mode("overwrite").parquet(f"{day_log}/batch={batch_id}")

        new_ticks = dated.select(*tick_cols)
        servers = new_ticks.select("server_name").distinct()
        recent = (read_or_empty(spark, index, DATED_TICKS).where(F.col("collect_date") >= F.lit(start))
                  .join(servers, "server_name", "left_semi").select(*tick_cols))
        earlier = (read_or_empty(spark, day_log, DAY_LAST_TICK).where(F.col("collect_date") < F.lit(start))
                   .join(servers, "server_name", "left_semi")
                   .groupBy("server_name").agg(F.max("last_tick").alias("collect_time")))
        paired = cut_lineage(counters.pair_ticks(recent.unionByName(earlier)))
        touched = paired.join(new_ticks, tick_cols, "left_semi")
        affected = cut_lineage(touched.select(*tick_cols)
                               .unionByName(touched.where(F.col("next_time").isNotNull())
                                            .select("server_name", F.col("next_time").alias("collect_time")))
                               .distinct())
        # Each affected tick with the one before it.  Both keep only the neighbour to compare with, so
        # that no other tick is recomputed.
        affected_pairs = paired.join(affected, tick_cols, "left_semi")
        none = F.lit(None).cast("timestamp")
        needed = cut_lineage(
            affected_pairs.select(*tick_cols, "prev_time", none.alias("next_time"))
            .unionByName(affected_pairs.where(F.col("prev_time").isNotNull())
                         .select("server_name", F.col("prev_time").alias("collect_time"), none.alias("prev_time"),
                                 F.col("collect_time").alias("next_time")))
            .groupBy(*tick_cols).agg(F.max("prev_time").alias("prev_time"), F.max("next_time").alias("next_time")))
        stored = spark.read.schema(dated_schema).parquet(store)
        window_rows = rows_of_ticks(stored.where(F.col("collect_date").isin(_dates(needed))).drop("collect_date"), needed)
        if "file_no" in schema.fieldNames():
            window_rows = newest_rows(window_rows)
        deltas = counters.significant_waits(counters.counter_deltas(window_rows, ticks=needed))
        gen = F.lit(batch_id).cast("long")
        deltas.withColumn("gen", gen).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        affected.select(*tick_cols, gen.alias("gen")).write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")

    _run(_reader(spark, schema, max_files_per_trigger).parquet(samples_path), handle,
         f"{root}/checkpoint", trigger)
    return read_stream_deltas(spark, root)


def read_stream_deltas(spark: SparkSession, root: str) -> DataFrame:
    """The counter-delta stream's output: per tick, the rows of its newest generation."""
    ticks = read_or_empty(spark, f"{root}/ticks", TICK_GENERATIONS)
    rows = read_or_empty(spark, f"{root}/deltas", with_field(WAIT_DELTAS, "gen", "long"))
    newest = ticks.groupBy("server_name", "collect_time").agg(F.max("gen").alias("gen"))
    return (rows.join(newest.hint("shuffle_hash"), ["server_name", "collect_time", "gen"], "inner")
            .select(*WAIT_DELTAS.fieldNames()))


# Consolidation -------------------------------------------------------------------

def stream_consolidate(spark: SparkSession, deltas_path: str, fleet: DataFrame, servers: DataFrame,
                       root: str, trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously pull new local deltas of registered servers into the central table.

    The marks come from the central table as it was when the stream started.  Rows
    already appended are skipped by key, reading only the appended partitions of
    the batch's dates; each batch's ids start above the last id recorded in a small
    progress log.  A replayed batch rewrites its own folder.  Returns the appended rows.
    """
    appended, progress = f"{root}/appended", f"{root}/progress"
    # The central table is summarised once; batches read the small marks table.
    marks = cut_lineage(consolidate.central_marks(fleet))
    base_start = marks.agg(F.max("last_id")).first()[0] or 0
    stored = with_field(with_field(FLEET_WAITS, "batch", "long"), "collect_date", "date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        done_progress = read_or_empty(spark, progress, PROGRESS).where(F.col("batch_id") < F.lit(batch_id))
        start = max(base_start, done_progress.agg(F.max("last_id")).first()[0] or 0)
        rows = consolidate.pulled_rows(batch, fleet, servers, marks)
        dates = _dates(rows)
        if not dates:
            return
        done = (read_or_empty(spark, appended, stored)
                .where(F.col("collect_date").isin(dates) & (F.col("batch") != F.lit(batch_id))))
        rows = rows.join(done.select("server_name", "collect_time", "wait_type"),
                         ["server_name", "collect_time", "wait_type"], "left_anti")
        new = cut_lineage(consolidate.assign_ids(rows, start).select(*consolidate.FLEET_COLS))
        new.withColumn("collect_date", F.to_date("collect_time")).write.mode("overwrite") \
            .partitionBy("collect_date").parquet(f"{appended}/batch={batch_id}")
        last = new.agg(F.max("id")).first()[0]
        spark.createDataFrame([(batch_id, last if last is not None else start)], PROGRESS) \
            .write.mode("overwrite").parquet(f"{progress}/batch={batch_id}")

    _run(_reader(spark, SERVER_DELTAS, max_files_per_trigger).parquet(deltas_path), handle,
         f"{root}/checkpoint", trigger)
    return read_stream_appended(spark, root)


def read_stream_appended(spark: SparkSession, root: str) -> DataFrame:
    """Central rows appended so far by the consolidation stream under ``root``."""
    return read_or_empty(spark, f"{root}/appended", FLEET_WAITS)


# Bulk export ---------------------------------------------------------------------

def stream_bulk_export(spark: SparkSession, fleet_path: str, servers: DataFrame, meta: DataFrame,
                       root: str, now: dt.datetime, trigger=None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Export everything new in the central table as payload files, then record the cursor;
    returns the exported rows (id, batch_no, index_line, record_line).

    Files may hold ids in any order.  Micro-batches therefore only set their rows aside, and once
    all available files are read, the waiting rows are exported in id order: the cursor never
    passes a row that has landed but is not exported.  A continuous stream exports after each
    micro-batch.  A row is new when its id is above the cursor as it was when the stream first
    ran; pages are numbered on from export to export.
    """
    settings, payloads, exported, waiting = (f"{root}/{t}" for t in ("settings", "payloads", "exported", "waiting"))
    if read_or_empty(spark, f"{root}/start", "cursor long").isEmpty():
        spark.range(1).select(F.lit(export.cursor_value(meta)).cast("long").alias("cursor")) \
            .write.mode("overwrite").parquet(f"{root}/start")
    start = spark.read.parquet(f"{root}/start").first()[0]

    def export_waiting() -> None:
        done = read_or_empty(spark, exported, f"{EXPORTED}, stream_batch long").agg(
            F.max("stream_batch").alias("batch"), F.max("batch_no").alias("page"), F.max("id").alias("id")).first()
        rows = read_or_empty(spark, waiting, with_field(FLEET_WAITS, "stream_batch", "long"))
        rows = rows.where(F.col("stream_batch") > (-1 if done["batch"] is None else done["batch"]))
        through, last = rows.agg(F.max("stream_batch")).first()[0], done["id"]
        if through is not None:
            enriched = registry.enrich_with_cluster(rows.select(*FLEET_WAITS.fieldNames()), servers)
            pages = export.plan_export_batches(enriched, start)
            pages = pages.withColumn("batch_no", F.col("batch_no") + (0 if done["page"] is None else done["page"] + 1))
            pages = cut_lineage(pages)

            def lines(planned: DataFrame) -> DataFrame:
                return export.bulk_lines(export.export_fields(planned)).select(*EXPORT_COLS)

            write_bulk_files(pages, f"{payloads}/stream_batch={through}", lines)
            lines(pages).write.mode("overwrite").parquet(f"{exported}/stream_batch={through}")
            last = max(filter(None, (last, pages.agg(F.max("id")).first()[0])), default=None)
        snapshots = read_or_empty(spark, settings, with_field(META_CONFIG, "gen", "long"))
        newest = snapshots.agg(F.max("gen")).first()[0]
        current = meta if newest is None else snapshots.where(F.col("gen") == newest).drop("gen")
        if last is not None and last > export.cursor_value(current):
            gen = 0 if newest is None else newest + 1
            commit_export_cursor(current, last, now).withColumn("gen", F.lit(gen).cast("long")) \
                .write.mode("overwrite").parquet(f"{settings}/snap={gen}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*FLEET_WAITS.fieldNames()).write.mode("overwrite").parquet(f"{waiting}/stream_batch={batch_id}")
        if trigger and trigger.get("processingTime"):
            export_waiting()

    running = _run(_reader(spark, FLEET_WAITS, max_files_per_trigger).parquet(fleet_path), handle,
                   f"{root}/checkpoint", trigger)
    if running is None:
        export_waiting()
    return read_stream_exports(spark, root)


def read_stream_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rows exported so far by the bulk-export stream under ``root``."""
    return read_or_empty(spark, f"{root}/exported", EXPORTED)


# Configuration capture ---------------------------------------------------------------

def stream_config_changes(spark: SparkSession, polls_path: str, history: DataFrame, root: str,
                          trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous version capture.  Returns the versions appended by the stream.

    The state is one row per object, its latest version with its leaf keys.  Each batch reads the
    state that the batch before left and writes its own, so its time does not grow with the history.
    """
    versions, rejected, objects = f"{root}/versions", f"{root}/rejected", f"{root}/objects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(configs.checked_polls(batch))   # each payload is checked once
        configs.rejected_config_polls(batch).write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}")
        if batch_id:
            latest = spark.read.schema(configs.LATEST).parquet(f"{objects}/batch={batch_id - 1}")
        else:
            latest = cut_lineage(configs.latest_stored(history))
        new = cut_lineage(configs.new_versions(batch, latest))
        configs.with_leaves(new.withColumn("alert_sent", F.lit(False))) \
            .write.mode("overwrite").parquet(f"{versions}/batch={batch_id}")
        configs.advance_latest(latest, new).write.mode("overwrite").parquet(f"{objects}/batch={batch_id}")

    _run(_reader(spark, CONFIG_POLLS, max_files_per_trigger).parquet(polls_path), handle,
         f"{root}/checkpoint", trigger)
    return read_stream_versions(spark, root)


def read_stream_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions stored so far by the configuration stream under ``root``."""
    return read_or_empty(spark, f"{root}/versions", CONFIG_HISTORY)


# Cluster series -------------------------------------------------------------------------

def stream_cluster_series(spark: SparkSession, fleet_path: str, servers: DataFrame, root: str,
                          lateness: str = "1 hour", bucket: str = "1 minute", trigger=None) -> DataFrame:
    """Per-cluster wait series in ``bucket`` windows, updated every trigger.

    Rows later than ``lateness`` behind the newest event time are dropped by the
    watermark.  Each trigger writes the buckets it changed as a new generation; the
    result is the newest generation of every bucket.
    """
    out = f"{root}/series"
    reg = sized_broadcast(registry.registry(servers).select("name_key", "cluster_group"))
    stream = (spark.readStream.schema(FLEET_WAITS).parquet(fleet_path)
              .withWatermark("collect_time", lateness)
              .withColumn("name_key", name_key("server_name"))
              .join(reg, "name_key", "inner"))
    series = (stream.groupBy(F.window("collect_time", bucket).alias("w"), "cluster_group", "wait_type")
              .agg(F.sum("wait_sec").alias("wait_sec"), F.sum("wait_count").alias("wait_count"))
              .select(F.col("w.start").alias("bucket_start"), "cluster_group", "wait_type", "wait_sec",
                      "wait_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("gen", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{out}/batch={batch_id}")

    _run(series, handle, f"{root}/checkpoint", trigger, output_mode="update")
    return read_stream_series(spark, root)


def read_stream_series(spark: SparkSession, root: str) -> DataFrame:
    """The cluster series maintained so far by the series stream under ``root``."""
    rows = read_or_empty(spark, f"{root}/series", SERIES)
    # A null cluster is its own group, so the newest generation is found with a
    # window (nulls partition together) rather than an equi-join.
    newest = F.max("gen").over(Window.partitionBy("bucket_start", "cluster_group", "wait_type"))
    return (rows.withColumn("newest", newest).where(F.col("gen") == F.col("newest"))
            .select("bucket_start", "cluster_group", "wait_type", "wait_sec", "wait_count"))


