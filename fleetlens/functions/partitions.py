"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, target: int | None = None) -> DataFrame:
    """Spread rows over the cluster before per-row Python work when the input has fewer
    partitions than cores (a few large files); with many input files this is a no-op,
    so no shuffle is added at scale."""
    try:
        want = target or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without direct access to partitions (Spark Connect)
        return df
    return df.repartition(want) if have < want else df
