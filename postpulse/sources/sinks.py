"""Idempotent writers: each unit of work (a micro-batch, a tick) owns one folder
that is overwritten when the unit is written again, so retries and restarts never
add rows twice while genuine repeats inside the input are kept."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from .schemas import ddl_schema

# Avro files through the built-in file format class, which works where the short name is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def file_format(name: str) -> str:
    """Spark format for a table format name: parquet (default), json, orc or avro."""
    return AVRO if name == "avro" else name


# How split tables are written. A task keeps four partitions open side by side, and only rows of further ones are
# sorted first; times are stored as whole microseconds, which takes half the time of Spark's older default format.
SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one write."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_unit(df: DataFrame, table_dir: str, unit_col: str, unit_value, fmt: str = "parquet") -> None:
    """Replace the rows of one unit (``unit_col=unit_value``) of a table folder."""
    df.write.mode("overwrite").format(file_format(fmt)).save(f"{table_dir.rstrip('/')}/{unit_col}={unit_value}")


def write_partitioned(df: DataFrame, table_dir: str, partition_cols: Iterable[str],
                      fmt: str = "parquet") -> None:
    """Write a whole table split into partition folders, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    with _settings(df.sparkSession, SPLIT_SETTINGS):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_cols)
           .format(file_format(fmt))
           .save(table_dir))


def read_units(spark: SparkSession, table_dir: str, ddl: str, unit_col: str,
               unit_type: str = "BIGINT", fmt: str = "parquet", keep_unit: bool = False) -> DataFrame:
    """Read back a table written unit by unit; an empty table when nothing was written."""
    schema = ddl_schema(f"{ddl}, {unit_col} {unit_type}")
    try:
        df = spark.read.schema(schema).format(file_format(fmt)).load(table_dir)
    except Exception as exc:  # a folder with no unit yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
    return df if keep_unit else df.drop(unit_col)
