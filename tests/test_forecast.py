"""The next-day forecast: exact on simple series and accurate on held-out days."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.operators import analytics, registry
from fleetlens.schemas import FLEET_WAITS
from fleetlens.sources.tables import read_table
from tests.helpers import ts


def holt(y, a, b):
    level, trend = y[0], 0.0
    for v in y[1:]:
        prev = level
        level = a * v + (1 - a) * (level + trend)
        trend = b * (level - prev) + (1 - b) * trend
    return level + trend


def test_weights_equal_the_recursion():
    rng = random.Random(7)
    w = analytics.holt_weights(28, 0.5, 0.1)
    for _ in range(20):
        y = [rng.uniform(0, 100) for _ in range(28)]
        assert abs(sum(a * b for a, b in zip(w, y)) - holt(y, 0.5, 0.1)) < 1e-9


def test_constant_series_is_forecast_exactly(spark):
    rows = [(i, "s", ts(86400 * i), "W", Decimal("2.50"), 1) for i in range(28)]
    df = spark.createDataFrame(rows, FLEET_WAITS).withColumn("cluster_group", F.lit("c"))
    r = analytics.wait_forecast(df).first()
    assert abs(r.forecast_wait_sec - 2.5) < 1e-9
    assert str(r.forecast_day) == "2024-01-29"


def test_all_history_counts(spark):
    y = [5000.0] * 20 + [100.0] * 28
    rows = [(i, "s", ts(86400 * i), "W", Decimal(v), 1) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, FLEET_WAITS).withColumn("cluster_group", F.lit("c"))
    assert abs(analytics.wait_forecast(df).first().forecast_wait_sec - holt(y, 0.5, 0.1)) < 1e-6


def test_beats_the_flat_average_on_held_out_days(spark, mid_dir):
    enr = registry.enrich_with_cluster(read_table(spark, mid_dir, "fleet_waits"),
                                       read_table(spark, mid_dir, "db_servers"))
    last = enr.agg(F.max(F.to_date("collect_time"))).first()[0]
    ours_total, flat_total = 0.0, 0.0
    for back in range(3):
        day = F.date_sub(F.lit(last), back)
        train = enr.where(F.to_date("collect_time") < day)
        actual = (enr.where(F.to_date("collect_time") == day).groupBy("cluster_group", "wait_type")
                  .agg(F.sum("wait_sec").cast("double").alias("y")))
        flat = (train.where(F.to_date("collect_time") >= F.date_sub(day, 28))
                .groupBy("cluster_group", "wait_type").agg((F.sum("wait_sec") / 28).cast("double").alias("flat")))
        fc = analytics.wait_forecast(train).where(F.col("forecast_day") == day)
        keys = ["cluster_group", "wait_type"]
        j = fc.join(actual, keys, "left").join(flat, keys, "left").fillna(0.0, ["y", "flat"])
        r = j.agg(F.sum(F.abs(F.col("forecast_wait_sec") - F.col("y"))),
                  F.sum(F.abs(F.col("flat") - F.col("y")))).first()
        ours_total += r[0]
        flat_total += r[1]
    assert ours_total < 0.8 * flat_total
