"""Readers for the fleet tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import (
    ByteType, DataType, DecimalType, IntegerType, LongType, ShortType, StructType, TimestampNTZType,
    TimestampType,
)

from fleetlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with an incompatible type."""


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` when ``found`` lacks a declared column or types it differently
    (integer widths and timestamp flavours may differ; they are cast on read)."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _compatible(have: DataType, want: DataType) -> bool:
    if have == want:
        return True
    integral = (ByteType, ShortType, IntegerType, LongType)
    if isinstance(want, LongType) and isinstance(have, integral):
        return True
    if isinstance(want, TimestampType) and isinstance(have, (TimestampType, TimestampNTZType)):
        return True
    return isinstance(want, DecimalType) and isinstance(have, DecimalType) and have.scale == want.scale


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               validate: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    For Parquet the files' own schema (their footers only) is checked first, so a
    missing or retyped column fails loudly instead of reading as nulls.
    """
    path = table_path(data_dir, name)
    if validate and fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, TABLES[name], name)
    return spark.read.schema(TABLES[name]).format(fmt).load(path)


def stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``: a glob that matches the
    table whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_server_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every server's local delta table in one scan.

    Each server's table is the folder ``<root>/source_server=<name>``; the folder
    name becomes the ``source_server`` column, so a filter on registered names prunes
    the folders of all others before any file is read.
    """
    return spark.read.schema(TABLES["server_deltas"]).parquet(root).select(*TABLES["server_deltas"].fieldNames())
