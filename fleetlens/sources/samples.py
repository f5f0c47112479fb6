"""Validating landed counter samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import WAIT_SAMPLES


def _bad() -> F.Column:
    ms, n = F.col("wait_time_ms"), F.col("waiting_tasks_count")
    return ms.isNull() | n.isNull() | (ms < 0) | (n < 0)


def valid_samples(samples: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Distinct rows with both counters present and not negative; ``collect_time`` read as
    wall-clock time in ``source_tz`` and returned as UTC (unchanged for UTC)."""
    rows = samples.where(~_bad()).distinct()
    if source_tz != "UTC":
        rows = rows.withColumn("collect_time", F.to_utc_timestamp("collect_time", source_tz))
    return rows


def quarantine_samples(samples: DataFrame, negatives: bool = True) -> DataFrame:
    """Rows with a null counter (and, when ``negatives``, a negative one), with the reason."""
    ms, n = F.col("wait_time_ms"), F.col("waiting_tasks_count")
    null = ms.isNull() | n.isNull()
    reason = F.when(null, F.lit("null_counter")).otherwise(F.lit("negative_counter"))
    return samples.where(_bad() if negatives else null).withColumn("reason", reason)


def read_counter_snapshots(spark: SparkSession, path: str, fmt: str = "parquet",
                           source_tz: str = "UTC") -> DataFrame:
    """Landed counter samples in Parquet, CSV (with header) or JSON lines, read with the
    declared schema and validated as in ``valid_samples``."""
    reader = spark.read.schema(WAIT_SAMPLES).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return valid_samples(reader.load(path), source_tz)
