"""Kafka-shaped records decode to the table shapes and back without loss."""

import os

from pyspark.sql import functions as F

from postpulse.sources import kafka, tables
from tests.support import assert_same_rows, spark_frame


def _source_rows(encoded):
    """Rows as the Kafka source yields them: the table's own offsets and record times."""
    return encoded.select("key", "value", "topic", "partition", F.col("kafka_offset").alias("offset"),
                          F.col("ingested_at").alias("timestamp"))


def test_raw_posts_round_trip(spark, data_root):
    raw = tables.raw_posts(spark, os.path.join(data_root, "odd"))
    encoded = kafka.encode_raw_posts(raw, keep=("kafka_offset", "ingested_at"))
    assert_same_rows(spark_frame(kafka.decode_raw_posts(_source_rows(encoded))), spark_frame(raw), "raw posts")


def test_scored_posts_round_trip(spark, data_root):
    scored = tables.scored_posts(spark, os.path.join(data_root, "odd"))
    encoded = kafka.encode_scored_posts(scored, keep=("kafka_offset", "ingested_at"))
    assert encoded.where(F.length("key") != 8).count() == 0
    back = kafka.decode_scored_posts(_source_rows(encoded))
    assert_same_rows(spark_frame(back), spark_frame(scored), "scored posts")
