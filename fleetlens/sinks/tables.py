"""Writing the fleet's tables.

Parquet files are immutable, so every table here only ever grows by appends,
and every write is made repeatable:

* a delta or central append first removes rows whose key the table already
  holds (an anti-join), so writing the same rows twice adds nothing;
* an export page is written to its own folder, and rewriting the page replaces
  that folder only (dynamic partition overwrite);
* settings and acknowledgements are small logs; each commit adds a snapshot or
  a log row instead of updating in place.

A write goes through Spark's output committer, so a failed job leaves no
visible files and the table stays as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetlens.schemas import WAIT_DELTAS
from fleetlens.session import cut_lineage, run_dir

OPEN_DAYS = 64
DELTA_KEY = ["server_name", "collect_time", "wait_type"]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` (StructType or DDL schema), or an empty frame when it does not exist yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key, schema: StructType, partition_by=None,
               materialise: bool = True) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet.

    When the table is partitioned by ``collect_date``, only the partitions of the
    incoming rows' dates are read for the comparison.  Pass ``materialise=False``
    when ``rows`` is already checkpointed.
    """
    spark = rows.sparkSession
    full_schema = schema
    if partition_by:
        full_schema = StructType(list(schema.fields) + [
            f for f in rows.schema.fields if f.name in partition_by and f.name not in schema.fieldNames()])
    existing = read_or_empty(spark, path, full_schema)
    if partition_by and "collect_date" in partition_by:
        # Materialise once, so listing the dates does not compute the rows twice.
        if materialise:
            rows = cut_lineage(rows)
        dates = [r[0] for r in rows.select("collect_date").distinct().collect()]
        existing = existing.where(F.col("collect_date").isin(dates))
    new = rows.join(existing.select(*key), list(key), "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_wait_deltas(deltas: DataFrame, path: str) -> DataFrame:
    """Append deltas to a local delta table partitioned by UTC collect date (created when
    absent); rows already stored are skipped.  Returns the table read back."""
    spark = deltas.sparkSession
    rows = deltas.select(*WAIT_DELTAS.fieldNames()).withColumn("collect_date", F.to_date("collect_time"))
    append_new(rows, path, DELTA_KEY, WAIT_DELTAS, partition_by=["collect_date"])
    return read_or_empty(spark, path, WAIT_DELTAS)


def retained(deltas: DataFrame, now: dt.datetime, days: int) -> DataFrame:
    """Rows strictly after ``now - days``; a row exactly at the boundary is removed.

    On a table partitioned by collect_date the date bound prunes every expired
    partition before any file is opened; only the boundary day is filtered row by row.
    """
    cutoff = now - dt.timedelta(days=days)
    cond = F.col("collect_time") > F.lit(cutoff)
    if "collect_date" in deltas.columns:
        cond = (F.col("collect_date") >= F.lit(cutoff.date())) & cond
    return deltas.where(cond)


def write_bulk_files(rows: DataFrame, path: str, lines: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """One newline-delimited payload folder per export page: for each row in id order, its
    action line and its document line.  Rewriting a page replaces its folder only.

    ``lines`` adds the two lines to rows that lack them.  They are several times as long as the row,
    so they are built only after the rows of a page have been brought together.
    """
    paged = rows.repartition("batch_no")
    payload = F.concat_ws("\n", "index_line", "record_line").alias("value")
    ((lines(paged) if lines else paged).sortWithinPartitions("batch_no", "id")
     .select("batch_no", payload)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_no").text(path))


@contextmanager
def stored_by_day(rows: DataFrame, time: str) -> Iterator[DataFrame]:
    """The rows with the UTC ``day`` of ``time``, stored in a folder per day while the context lasts.

    A task writes up to ``OPEN_DAYS`` days side by side; else it would first sort all its rows by day.
    """
    spark, setting = rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    dated, path, before = rows.withColumn("day", F.to_date(time)), run_dir(spark, "by_day"), spark.conf.get(setting)
    try:
        spark.conf.set(setting, OPEN_DAYS)
        try:
            dated.write.partitionBy("day").parquet(path)
        finally:
            spark.conf.set(setting, before)
        yield spark.read.schema(dated.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a whole small table as a new snapshot folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a log table."""
    df.write.mode("append").parquet(path)
