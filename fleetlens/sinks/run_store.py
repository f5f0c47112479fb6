"""Tables that the runs of a recurring job keep between them.

Each run writes its rows into folders of its own and ends with a commit that names them.  Only
committed rows are read, so all changes of a run become visible together.  A run that stopped
half-way has changed nothing and can be repeated; a run that committed is not repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.schemas import with_field
from fleetlens.sinks.tables import read_or_empty

COMMITS = "part string, kept_from date"
RUN_TIME = "%Y%m%dT%H%M%S"


class RunStore:
    """The tables under ``root``.  Runs follow each other in time and never overlap."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        commits = sorted(map(tuple, read_or_empty(spark, f"{root}/commits", COMMITS).collect()))
        self.parts = [part for part, _ in commits]
        self.kept_from = max((day for _, day in commits if day), default=None)
        self.part: str | None = None
        self._made: list[str] = []

    @property
    def last_run(self) -> dt.datetime | None:
        """Time of the last committed run."""
        if not self.parts:
            return None
        return dt.datetime.strptime(self.parts[-1].split("-")[0], RUN_TIME).replace(tzinfo=dt.timezone.utc)

    def start(self, run_time: dt.datetime) -> None:
        """Begin the run at ``run_time`` with folders that no other attempt has used."""
        if self.last_run and run_time <= self.last_run:
            raise ValueError(f"the run at {self.last_run} has committed; {run_time} is not after it")
        self.part = f"{run_time.strftime(RUN_TIME)}-{uuid.uuid4().hex[:12]}"

    def folder(self, table: str, part: str | None = None) -> str:
        """Folder of the current run's rows of ``table``, or of those of run ``part``."""
        return f"{self.root}/{table}/part={part or self.part}"

    def write(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Write the current run's rows of ``table``."""
        rows.write.partitionBy(*partition_by).parquet(self.folder(table))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """All rows of ``table`` that runs have committed or the current run has written."""
        rows = read_or_empty(self.spark, f"{self.root}/{table}", _with_part(schema))
        return rows.where(F.col("part").isin(self.parts + [self.part or ""])).drop("part")

    def latest(self, table: str, schema: StructType | str) -> DataFrame | None:
        """The rows that the last committed run wrote to ``table``, or None before the first run."""
        return read_or_empty(self.spark, self.folder(table, self.parts[-1]), schema) if self.parts else None

    def read_kept(self, table: str, schema: StructType) -> DataFrame:
        """A table with retention: the committed rows that no run has expired.

        ``table`` is partitioned by ``collect_date``, so expired days are never opened.
        """
        rows = read_or_empty(self.spark, f"{self.root}/{table}", _with_part(with_field(schema, "collect_date", "date")))
        rows = rows.where(F.col("part").isin(self.parts))
        if self.kept_from:
            day, boundary = F.col("collect_date"), F.lit(self.kept_from)
            rows = rows.where((day > boundary) | ((day == boundary) & (F.col("part") == self.parts[-1])))
        return rows.drop("part")

    def commit(self, kept_from: dt.date | None = None) -> None:
        """Make the current run's rows visible.

        With ``kept_from``, tables with retention end at that day: earlier rows are gone, and of the
        day itself only what this run wrote is left.
        """
        record = self.spark.range(0, 1, 1, 1).select(F.lit(self.part).alias("part"),
                                                     F.lit(kept_from).cast("date").alias("kept_from"))
        record.write.parquet(f"{self.root}/commits/run={self.part}")
        self.parts.append(self.part)
        self._made.append(self.part)
        self.kept_from, self.part = kept_from or self.kept_from, None

    def expire(self, table: str, schema: StructType, cutoff: dt.datetime) -> None:
        """Commit the current run as one that deletes the rows of ``table`` at or before ``cutoff``."""
        boundary = self.read_kept(table, schema).where(F.col("collect_date") == F.lit(cutoff.date()))
        self.write(table, boundary.where(F.col("collect_time") > F.lit(cutoff)), "collect_date")
        self.commit(kept_from=cutoff.date())
        self.delete_expired(table)

    def delete_expired(self, table: str) -> int:
        """Delete the files of expired days that this object's own runs wrote; returns the number of days.

        Files of earlier processes are left to the storage's own clean-up; no table shows them.
        """
        deleted = 0
        for part in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder(table, part))
            files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            for day in [f.getPath() for f in files.listStatus(path)] if files.exists(path) else []:
                name, _, value = day.getName().partition("=")
                if name == "collect_date" and (value < str(self.kept_from) or value == str(self.kept_from) and part != self.parts[-1]):
                    deleted += files.delete(day, True)
        return deleted


def _with_part(schema: StructType | str) -> StructType:
    return with_field(StructType.fromDDL(schema) if isinstance(schema, str) else schema, "part", "string")
