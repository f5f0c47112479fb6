"""The server registry and the rules for matching server names against it.

Names match when equal after lower-casing and removing trailing spaces.  A name
registered more than once counts once, with its lowest id, so joining to the
registry never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.functions.names import name_key


def registry(db_servers: DataFrame) -> DataFrame:
    """One entry per name key: lowest id, name without trailing spaces, its cluster, and ``name_key``."""
    entry = F.struct(F.col("id"), F.rtrim("server_name").alias("server_name"), F.col("cluster_group"))
    return (db_servers.where(F.col("server_name").isNotNull())
            .groupBy(name_key("server_name").alias("name_key"))
            .agg(F.min_by(entry, F.col("id")).alias("e"))
            .select(F.col("e.id").alias("id"), F.col("e.server_name").alias("server_name"),
                    F.col("e.cluster_group").alias("cluster_group"), "name_key"))


def read_servers(db_servers: DataFrame) -> DataFrame:
    """The registry as published: id, server_name, cluster_group."""
    return registry(db_servers).drop("name_key")


def enrich_with_cluster(fleet: DataFrame, db_servers: DataFrame) -> DataFrame:
    """Central rows of registered servers, each with its registry cluster (null kept)."""
    reg = sized_broadcast(registry(db_servers).select("name_key", "cluster_group"))
    return (fleet.withColumn("name_key", name_key("server_name"))
            .join(reg, "name_key", "inner").drop("name_key"))


def registry_gaps(db_servers: DataFrame, samples: DataFrame, deltas: DataFrame, fleet: DataFrame) -> DataFrame:
    """Registry quality issues per name key: unregistered, registered_twice, no_data."""
    seen = (samples.select(name_key("server_name").alias("name_key"))
            .unionByName(deltas.select(name_key("source_server").alias("name_key")))
            .unionByName(deltas.select(name_key("server_name").alias("name_key")))
            .unionByName(fleet.select(name_key("server_name").alias("name_key")))
            .where(F.col("name_key").isNotNull())
            .distinct().withColumn("has_data", F.lit(True)))
    regs = (db_servers.where(F.col("server_name").isNotNull())
            .groupBy(name_key("server_name").alias("name_key"))
            .agg(F.count(F.lit(1)).alias("registrations")))
    both = seen.join(regs, "name_key", "full_outer").select(
        "name_key", F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"))
    issues = F.filter(
        F.array(
            F.when(F.col("has_data") & (F.col("registrations") == 0), F.lit("unregistered")),
            F.when(F.col("registrations") >= 2, F.lit("registered_twice")),
            F.when(~F.col("has_data") & (F.col("registrations") > 0), F.lit("no_data")),
        ),
        lambda x: x.isNotNull(),
    )
    return both.select("name_key", F.explode(issues).alias("issue"), "registrations")
