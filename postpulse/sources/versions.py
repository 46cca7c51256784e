"""State tables with versions: what a job knows per key after each of its runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks
from .schemas import ddl_schema


@dataclass(frozen=True)
class VersionedTable:
    """One row per ``key`` as of every version, numbered from 0 without gaps.

    A version stores only the rows that it changed. Every ``full_every``-th version also stores all
    rows, so reading a version opens a bounded number of parts, however long the job has been running.
    A version written again, after a failed or repeated run, replaces itself and no other.
    """

    folder: str
    ddl: str
    key: str
    full_every: int = 32

    def write(self, changes: DataFrame, version: int) -> None:
        sinks.write_unit(changes, f"{self.folder}/changes", "version", version)
        if (version + 1) % self.full_every == 0:
            spark = changes.sparkSession
            sinks.write_unit(self._newest(spark, version - self.full_every, version), f"{self.folder}/full", "version", version)

    def as_of(self, spark: SparkSession, version: int) -> DataFrame:
        """All rows as the given version left them; an empty table before version 0."""
        return self._newest(spark, (version + 1) // self.full_every * self.full_every - 1, version)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every change, with its version."""
        return sinks.read_units(spark, f"{self.folder}/changes", self.ddl, "version", keep_unit=True)

    def _newest(self, spark: SparkSession, full: int, version: int) -> DataFrame:
        parts = [f"{self.folder}/full/version={full}"] if full >= 0 else []
        parts += [f"{self.folder}/changes/version={v}" for v in range(full + 1, version + 1)]
        schema = ddl_schema(self.ddl)
        if not parts:
            return spark.createDataFrame([], schema)
        if len(parts) == 1:
            return spark.read.schema(schema).parquet(parts[0])
        version_of = F.regexp_extract(F.input_file_name(), r"/version=(\d+)/", 1).cast("long")
        rows = spark.read.schema(schema).parquet(*parts).withColumn("_version", version_of)
        others = [c for c in schema.fieldNames() if c != self.key]
        return (rows.groupBy(self.key).agg(F.max_by(F.struct(*others), "_version").alias("newest"))
                .select(*[self.key if c == self.key else F.col(f"newest.{c}") for c in schema.fieldNames()]))
