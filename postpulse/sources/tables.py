"""Readers for the input tables, in batch and as streams, always with declared schemas.

A table is addressed by a folder (``base``) and its name; ``base/name.parquet``
may be a single Parquet file or a folder of Parquet files. JSON lines are read
the same way with ``fmt="json"``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import schema_of


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def use_utc(spark: SparkSession) -> None:
    """All times of the jobs are UTC: days, ticks and display times are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table in batch with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schema_of(name)).format(fmt).load(table_path(base, name, fmt))


def read_stream(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read files of one input table as a stream with its declared schema.

    ``path`` is a folder (or a single file) holding the table's files; files that
    appear later are picked up by later micro-batches.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema_of(name)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        # A stream source watches a folder; a single file is read as the only match in its folder.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def raw_posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_posts")


def scored_posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_posts")


def gate_changelog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gate_changelog")


def score_snapshot_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_snapshots")


def sentiment_lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_lexicon")


def labelled_sentences(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_sentences")


def labelled_posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_posts")


def dead_letter_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dead_letters")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")
