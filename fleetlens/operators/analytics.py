"""Fleet wait analytics over the central table.

Dashboards graph each cluster's wait time per wait type.  These operators give
the series behind them and the usual questions asked of it: which waits
dominate a cluster's day, what a server waited on, which waits grew between two
periods, which hours were far above a server's own baseline, and what tomorrow
will probably look like.  Groups are small (cluster, day, wait type), so every
aggregate is partial-then-final and no window spans a fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.export import is_cursor_row as is_setting
from fleetlens.operators.registry import enrich_with_cluster

UTC = dt.timezone.utc


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def cluster_wait_series(enriched: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Wait seconds and counts per time bucket, cluster and wait type (buckets with rows only)."""
    return (enriched.groupBy(F.window("collect_time", bucket).start.alias("bucket_start"),
                             "cluster_group", "wait_type")
            .agg(F.sum("wait_sec").alias("wait_sec"), F.sum("wait_count").alias("wait_count")))


def daily_cluster_waits(deltas: DataFrame, db_servers: DataFrame) -> DataFrame:
    """Per UTC day, cluster and wait type: summed wait seconds and counts of registered servers."""
    rows = enrich_with_cluster(deltas, db_servers)
    return (rows.groupBy(F.to_date("collect_time").alias("day"), "cluster_group", "wait_type")
            .agg(F.sum("wait_sec").alias("wait_sec"), F.sum("wait_count").alias("wait_count")))


def top_waits_per_cluster_day(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` wait types with most wait time per UTC day and cluster (ties by name)."""
    daily = (enriched.groupBy(F.to_date("collect_time").alias("day"), "cluster_group", "wait_type")
             .agg(F.sum("wait_sec").alias("wait_sec")))
    w = Window.partitionBy("day", "cluster_group").orderBy(F.desc("wait_sec"), F.asc("wait_type"))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "cluster_group", F.col("rank").cast("int"), "wait_type", "wait_sec"))


def wait_share_by_server(fleet: DataFrame) -> DataFrame:
    """Per server, UTC day and wait type: wait seconds and share of the server's daily total."""
    daily = (fleet.groupBy("server_name", F.to_date("collect_time").alias("day"), "wait_type")
             .agg(F.sum("wait_sec").alias("wait_sec")))
    total = F.sum("wait_sec").over(Window.partitionBy("server_name", "day"))
    return daily.select(
        "server_name", "day", "wait_type", "wait_sec",
        F.when(total == 0, F.lit(None)).otherwise(F.col("wait_sec").cast("double") / total.cast("double"))
        .alias("share"))


def compare_wait_periods(fleet: DataFrame, before=("2026-03-15", "2026-03-29"),
                         after=("2026-03-29", "2026-04-12")) -> DataFrame:
    """Wait seconds per hour of each server and wait type in two half-open periods, and their ratio."""
    b0, b1 = _ts(before[0]), _ts(before[1])
    a0, a1 = _ts(after[0]), _ts(after[1])
    hours_b = (b1 - b0).total_seconds() / 3600.0
    hours_a = (a1 - a0).total_seconds() / 3600.0
    t = F.col("collect_time")
    in_b = (t >= F.lit(b0)) & (t < F.lit(b1))
    in_a = (t >= F.lit(a0)) & (t < F.lit(a1))
    rows = fleet.where(in_b | in_a)
    sums = rows.groupBy("server_name", "wait_type").agg(
        F.coalesce(F.sum(F.when(in_b, F.col("wait_sec"))), F.lit(0)).cast("double").alias("sb"),
        F.coalesce(F.sum(F.when(in_a, F.col("wait_sec"))), F.lit(0)).cast("double").alias("sa"))
    before_ph = F.col("sb") / F.lit(hours_b)
    after_ph = F.col("sa") / F.lit(hours_a)
    return sums.select(
        "server_name", "wait_type", before_ph.alias("before_per_hour"), after_ph.alias("after_per_hour"),
        F.when(before_ph == 0, F.lit(None)).otherwise(after_ph / before_ph).alias("ratio"))


def wait_shift_days(fleet: DataFrame, min_days: int = 7) -> DataFrame:
    """The day on which each server's wait type moved to a new level.

    A series has the summed wait seconds of each UTC day from the server's first to its last day.
    Split before a day, the two parts have n1 and n2 days and the sums s1 and s2.  The best split has
    the smallest squared distances to the two means, which is the greatest (s1 n2 - s2 n1)^2 / (n1 n2).
    Sums are whole hundredths, and quotients are compared as whole part and remainder, so equal
    splits are found to be equal and the earliest counts.  Series of fewer than ``2 * min_days`` days or
    with equal values throughout have no row.
    """
    key, number = ["server_name", "wait_type"], "decimal(38,0)"
    day = F.to_date("collect_time").alias("day")
    found = fleet.groupBy(*key, day).agg(F.sum(F.col("wait_sec") * 100).cast(number).alias("v"))
    span = fleet.groupBy("server_name").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    empty = (found.select(*key).distinct().join(span, "server_name")
             .select(*key, F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast(number).alias("v")))
    days = found.unionByName(empty).groupBy(*key, "day").agg(F.sum("v").cast(number).alias("v"))
    series = Window.partitionBy(*key)   # one row per day
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    squares = (F.col("v") * F.col("v")).cast(number)
    days = days.select(
        *key, "day", F.count("*").over(before).alias("n1"), F.count("*").over(series).alias("n"),
        F.sum("v").over(before).cast(number).alias("s1"), F.sum("v").over(series).cast(number).alias("s"),
        F.sum(squares).over(series).cast(number).alias("q"))
    whole = lambda c: c.cast(number)
    n1, n2, s1 = F.col("n1"), F.col("n") - F.col("n1"), F.col("s1")
    between = whole(s1 * n2) - whole((F.col("s") - s1) * n1)
    splits = (days.withColumn("spread", whole(F.col("n") * F.col("q")) - whole(F.col("s") * F.col("s")))
              .where((n1 >= min_days) & (n2 >= min_days) & (F.col("spread") > 0))
              .withColumn("d2", whole(whole(between) * whole(between))).withColumn("parts", whole(n1 * n2)))
    rest = F.col("d2") % F.col("parts")
    order = F.struct(whole((F.col("d2") - rest) / F.col("parts")), rest.cast("double") / F.col("parts").cast("double"),
                     -F.unix_date("day"))
    number_of = lambda c: c.cast("double")
    best = splits.select(*key, order.alias("order"), F.struct(
        F.col("day").alias("shift_day"), (number_of(s1) / n1 / 100).alias("before_per_day"),
        (number_of(F.col("s") - s1) / n2 / 100).alias("after_per_day"),
        (number_of(F.col("d2")) / number_of(F.col("parts")) / number_of(F.col("spread"))).alias("explained")).alias("split"))
    return best.groupBy(*key).agg(F.max_by("split", "order").alias("split")).select(*key, "split.*")


def cluster_headroom(enriched: DataFrame, meta: DataFrame, key: str = "Dashboard", sub_key: str = "Headroom") -> DataFrame:
    """Per hour and cluster, its share of the fleet's wait time and whether that exceeds the setting.

    The headroom is the greatest number stored under the setting's name, null without one.
    """
    numbers = meta.where(is_setting(key, sub_key) & ~F.isnan("float_value"))
    headroom = F.lit(numbers.agg(F.max("float_value")).first()[0]).cast("double")
    hours = (enriched.groupBy(F.date_trunc("hour", "collect_time").alias("hour"), "cluster_group")
             .agg(F.sum("wait_sec").cast("decimal(26,2)").alias("wait_sec")))
    total = F.sum("wait_sec").over(Window.partitionBy("hour"))   # one row per cluster
    share = F.when(total != 0, F.col("wait_sec").cast("double") / total.cast("double"))
    return (hours.withColumn("share", share).withColumn("headroom", headroom)
            .withColumn("exceeded", F.col("share") > F.col("headroom")))


def approx_wait_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate p50, p90 and p99 of wait seconds per cluster and wait type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy),
    merged across partitions, and always returns a value of the group.
    """
    q = F.percentile_approx("wait_sec", [0.5, 0.9, 0.99], accuracy)
    return (enriched.groupBy("cluster_group", "wait_type")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("cluster_group", "wait_type", "rows",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_active_servers(enriched: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct servers reporting per cluster and UTC hour.

    An HLL sketch per group; its list mode keeps small counts exact, and the
    sketches of partitions merge without moving the rows.
    """
    return (enriched.groupBy("cluster_group", F.date_trunc("hour", "collect_time").alias("hour"))
            .agg(F.hll_sketch_agg("server_name", lg_k).alias("sk"))
            .select("cluster_group", "hour",
                    F.round(F.hll_sketch_estimate("sk")).cast("long").alias("servers")))


def wait_anomalies(fleet: DataFrame, split="2026-03-29", min_training_hours: int = 24,
                   sigmas: float = 4.0) -> DataFrame:
    """Hours from ``split`` on where a server's wait type exceeds mean + sigmas * std of
    its own training hours (active hours before ``split``, a missing type counting 0)."""
    cut = _ts(split)
    hourly = (fleet.groupBy("server_name", "wait_type", F.date_trunc("hour", "collect_time").alias("hour"))
              .agg(F.sum("wait_sec").cast("double").alias("v")))
    active = fleet.select("server_name", F.date_trunc("hour", "collect_time").alias("hour")).distinct()
    train_hours = (active.where(F.col("hour") < F.lit(cut)).groupBy("server_name")
                   .agg(F.count(F.lit(1)).alias("h")).where(F.col("h") >= min_training_hours))
    train = hourly.where(F.col("hour") < F.lit(cut)).join(train_hours, "server_name", "inner")
    means = train.groupBy("server_name", "wait_type", "h").agg(
        F.sum("v").alias("s1"), F.count(F.lit(1)).alias("n"))
    means = means.withColumn("mean", F.col("s1") / F.col("h"))
    # Second pass around the mean: exact zero spread stays zero.
    spread = (train.join(means.select("server_name", "wait_type", "mean"), ["server_name", "wait_type"])
              .groupBy("server_name", "wait_type")
              .agg(F.sum((F.col("v") - F.col("mean")) ** 2).alias("ss")))
    stats = means.join(spread, ["server_name", "wait_type"]).select(
        "server_name", "wait_type", "mean",
        F.sqrt((F.col("ss") + (F.col("h") - F.col("n")) * F.col("mean") ** 2) / F.col("h")).alias("std"))
    scored = hourly.where(F.col("hour") >= F.lit(cut)).join(stats, ["server_name", "wait_type"], "inner")
    return scored.where((F.col("std") > 0) & (F.col("v") > F.col("mean") + F.lit(sigmas) * F.col("std"))).select(
        "server_name", "wait_type", "hour", F.col("v").alias("wait_sec"), "mean", "std")


def holt_responses(n: int, alpha: float, beta: float) -> list[tuple[float, float]]:
    """How much one unit, 0 to n - 1 days before the last day, adds to the forecast of Holt's
    level-and-trend smoothing: as a later observation, and as the first one, which sets the level."""
    responses, level, trend = [], 1.0, 1.0
    for _ in range(n):
        responses.append((alpha * (level + beta * trend), level))
        level, trend = ((1 - alpha) * level - alpha * beta * trend, (1 - alpha) * level + (1 - alpha * beta) * trend)
    return responses


def holt_weights(n: int, alpha: float, beta: float) -> list[float]:
    """Weights w such that Holt's level-and-trend smoothing of y_1..y_n (level started
    at y_1, trend at 0) forecasts sum(w_i * y_i) for the next step."""
    responses = holt_responses(n, alpha, beta)
    return [responses[-1][1]] + [later for later, _ in responses[-2::-1]]


def wait_forecast(enriched: DataFrame, alpha: float = 0.5, beta: float = 0.1) -> DataFrame:
    """Next-day wait seconds per cluster and wait type.

    Daily totals from the cluster's first to its last day with data (days without rows
    count 0) are smoothed with Holt's level-and-trend method; the forecast is the smoothed
    level plus trend, never below 0.  Because the method is linear, it runs as one weighted
    sum per series: no per-series loop and no UDF.
    """
    daily = (enriched.groupBy("cluster_group", "wait_type", F.to_date("collect_time").alias("day"))
             .agg(F.sum("wait_sec").cast("double").alias("y")))
    ends = daily.groupBy("cluster_group").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    day = F.to_date("collect_time")
    longest = enriched.agg(F.datediff(F.max(day), F.min(day))).first()[0] or 0
    responses = [(age, *r) for age, r in enumerate(holt_responses(longest + 1, alpha, beta))]
    weights = enriched.sparkSession.createDataFrame(responses, "age int, later double, first double")
    d = daily.join(ends, "cluster_group").withColumn("age", F.datediff("last_day", "day"))
    d = d.join(F.broadcast(weights), "age")
    weight = F.when(F.col("day") == F.col("first_day"), F.col("first")).otherwise(F.col("later"))
    g = d.groupBy("cluster_group", "wait_type", "first_day", "last_day").agg(
        F.sum(F.col("y") * weight).alias("holt"), F.sum("y").alias("sy"), F.count("*").alias("days_with_rows"))
    return g.select(
        "cluster_group", "wait_type", F.date_add("last_day", 1).alias("forecast_day"),
        F.greatest(F.lit(0.0), F.col("holt")).alias("forecast_wait_sec"),
        (F.col("sy") / (F.datediff("last_day", "first_day") + 1)).alias("mean_daily_wait_sec"), "days_with_rows")


def wait_family(col: str = "wait_type"):
    """Column: the wait family of a wait type (first matching rule), else 'other'."""
    from fleetlens.functions.waits import WAIT_FAMILIES
    name = F.upper(F.col(col))
    expr = None
    for family, patterns in WAIT_FAMILIES:
        cond = None
        for pat in patterns:
            c = name.startswith(pat) if pat.endswith("_") else (name == F.lit(pat))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))


def cluster_wait_categories(enriched: DataFrame) -> DataFrame:
    """Per UTC day, cluster and wait family: wait seconds, counts, and the family's share
    of the cluster's daily wait time."""
    daily = (enriched.groupBy(F.to_date("collect_time").alias("day"), "cluster_group",
                              wait_family().alias("wait_family"))
             .agg(F.sum("wait_sec").alias("wait_sec"), F.sum("wait_count").alias("wait_count")))
    total = F.sum("wait_sec").over(Window.partitionBy("day", "cluster_group"))
    return daily.select("day", "cluster_group", "wait_family", "wait_sec", "wait_count",
                        F.when(total == 0, F.lit(None))
                        .otherwise(F.col("wait_sec").cast("double") / total.cast("double")).alias("share"))


def sync_commit_overhead(fleet: DataFrame, sync_type: str = "HADR_SYNC_COMMIT",
                         log_type: str = "WRITELOG") -> DataFrame:
    """Per server and UTC day: seconds waited for synchronous replicas to harden commits
    against seconds waited for the local log write, and their ratio (null without log
    waits).  A ratio that jumps shows replica traffic slowing every commit."""
    rows = fleet.where(F.col("wait_type").isin(sync_type, log_type))
    per_day = rows.groupBy("server_name", F.to_date("collect_time").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("wait_type") == sync_type, F.col("wait_sec"))),
                   F.lit(0).cast("decimal(26,2)")).alias("sync_commit_sec"),
        F.coalesce(F.sum(F.when(F.col("wait_type") == log_type, F.col("wait_sec"))),
                   F.lit(0).cast("decimal(26,2)")).alias("log_write_sec"))
    return per_day.withColumn(
        "ratio", F.when(F.col("log_write_sec") == 0, F.lit(None))
        .otherwise(F.col("sync_commit_sec").cast("double") / F.col("log_write_sec").cast("double")))
