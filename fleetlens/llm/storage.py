"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.session import run_dir


#: Makes Spark delete a query's shuffle files as soon as the query ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    What was computed survives lost executors, and later steps read only the columns they need.
    The shuffle files behind it are not needed again, so they are deleted at once.
    """
    path, conf = run_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
