"""Spark session helpers shared by every job.

All timestamps in the fleet tables are UTC instants.  Calendar days, minute
buckets and formatted times are therefore computed in a UTC session; jobs call
``use_utc`` before they build their plans.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Most rows, by size, that a Python function gets at a time.
PYTHON_BATCH = "4m"
_PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetlens") -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(_PYTHON_BATCH_SETTING, PYTHON_BATCH)
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Day, hour and minute boundaries are UTC boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Python functions hold a few megabytes of rows at a time, however many a partition has."""
    spark.conf.set(_PYTHON_BATCH_SETTING, PYTHON_BATCH)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster this is ``spark.checkpoint.dir``, and a session without it is an error, because
    executors cannot read each other's local folders.  With a local master a fresh temporary
    folder is created and registered instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            base = None
    if not base:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
