"""Steps shared by the text operators: reading tables, working columns and scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_run_dir, ship_python_code


def read_parquet(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand on the executors."""
    ship_python_code(df.sparkSession)
    return df.mapInArrow(function, schema)


_PREPARED: dict = {}


def prepared(key: Hashable, build: Callable):
    """What tasks in this process share, such as a model or an automaton, built on first use.

    Only the latest is kept: a Python worker serves one step after another, and what an earlier
    step prepared would only take memory from the next.
    """
    if key not in _PREPARED:
        _PREPARED.clear()
        pa.default_memory_pool().release_unused()
        _PREPARED[key] = build()
    return _PREPARED[key]


def hash_bucket(column: str, buckets: int) -> Column:
    """crc32 of the value written as text, modulo ``buckets``; null for null."""
    return F.crc32(F.col(column).cast("string")) % buckets


def save_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared work folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing the table again, and several later steps read it at the price of one.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
