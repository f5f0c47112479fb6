"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

WAIT_SAMPLES = StructType([
    StructField("server_name", StringType()),
    StructField("collect_time", TimestampType()),
    StructField("wait_type", StringType()),
    StructField("wait_time_ms", LongType()),
    StructField("waiting_tasks_count", LongType()),
])

# Samples with the number of the file they landed in.
LANDED_SAMPLES = StructType([StructField("file_no", LongType())] + list(WAIT_SAMPLES.fields))

SERVER_DELTAS = StructType([
    StructField("source_server", StringType()),
    StructField("server_name", StringType()),
    StructField("collect_time", TimestampType()),
    StructField("wait_type", StringType()),
    StructField("wait_sec", DecimalType(16, 2)),
    StructField("wait_count", LongType()),
])

WAIT_DELTAS = StructType([
    StructField("server_name", StringType()),
    StructField("collect_time", TimestampType()),
    StructField("wait_type", StringType()),
    StructField("wait_sec", DecimalType(16, 2)),
    StructField("wait_count", LongType()),
])

FLEET_WAITS = StructType([StructField("id", LongType())] + list(WAIT_DELTAS.fields))

DB_SERVERS = StructType([
    StructField("id", LongType()),
    StructField("server_name", StringType()),
    StructField("cluster_group", StringType()),
])

META_CONFIG = StructType([
    StructField("id", LongType()),
    StructField("key_name", StringType()),
    StructField("sub_key_name", StringType()),
    StructField("char_value", StringType()),
    StructField("long_value", LongType()),
    StructField("date_value", TimestampType()),
    StructField("float_value", DoubleType()),
    StructField("comment", StringType()),
])

CONFIG_POLLS = StructType([
    StructField("poll_id", LongType()),
    StructField("object_kind", StringType()),
    StructField("observed_at", TimestampType()),
    StructField("payload", StringType()),
])

CONFIG_HISTORY = StructType([
    StructField("object_id", StringType()),
    StructField("version", LongType()),
    StructField("change_time", TimestampType()),
    StructField("config_json", StringType()),
    StructField("alert_sent", BooleanType()),
])

# Acknowledgement log of sent change reports.
ACKS = StructType([
    StructField("object_id", StringType()),
    StructField("through_version", LongType()),
    StructField("acked_at", TimestampType()),
])

TABLES = {
    "wait_samples": WAIT_SAMPLES,
    "landed_samples": LANDED_SAMPLES,
    "server_deltas": SERVER_DELTAS,
    "fleet_waits": FLEET_WAITS,
    "db_servers": DB_SERVERS,
    "meta_config": META_CONFIG,
    "config_polls": CONFIG_POLLS,
    "config_history": CONFIG_HISTORY,
}


def with_field(schema: StructType, name: str, type_name: str) -> StructType:
    """A copy of ``schema`` with one more field (the original is left unchanged)."""
    return StructType(list(schema.fields) + [StructField(name, _parse_type(type_name))])


def _parse_type(type_name: str):
    return StructType.fromDDL(f"x {type_name}").fields[0].dataType
