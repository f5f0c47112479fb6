"""Shared job plumbing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import use_small_batches, use_utc
from fleetlens.sources.tables import read_table

UTC = dt.timezone.utc

# The tables' as-of time: samples and polls run up to this instant.
AS_OF = dt.datetime(2026, 4, 12, tzinfo=UTC)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in a UTC session with small batches for Python functions."""
    use_utc(spark)
    use_small_batches(spark)
    return [read_table(spark, data_dir, n) for n in names]
