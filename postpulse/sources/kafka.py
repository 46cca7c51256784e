"""Kafka topics as sources and sinks.

Spark's ``kafka`` format yields rows of (key, value, topic, partition, offset,
timestamp, ...). ``decode_*`` turns such rows into the table shapes the jobs
read (the post or scored-post JSON parsed with its declared schema, plus the
delivery columns), and ``encode_*`` does the reverse for writing. The readers
need the Kafka connector on the classpath; the decoders and encoders are plain
column expressions and work on any DataFrame of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import schema_of

DELIVERY = ["topic", "kafka_partition", "kafka_offset"]
JSON_READ = {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
             "allowNonNumericNumbers": "true"}
JSON_WRITE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_kafka(spark: SparkSession, servers: str, topics: str, stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Kafka records of ``topics`` (comma-separated), as a stream or, with ``stream=False``, a batch."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _post_fields(table: str) -> StructType:
    skip = {"topic", "kafka_partition", "kafka_offset", "record_key", "ingested_at"}
    return StructType([f for f in schema_of(table).fields if f.name not in skip])


def _delivery(df: DataFrame) -> list[Column]:
    return [F.col("topic"), F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("bigint").alias("kafka_offset")]


def decode_raw_posts(records: DataFrame) -> DataFrame:
    """Kafka rows carrying post JSON -> the raw_posts table shape (string key kept as record_key)."""
    fields = _post_fields("raw_posts")
    parsed = F.from_json(F.decode(F.col("value"), "UTF-8"), fields, JSON_READ)
    return records.select(*_delivery(records), F.decode(F.col("key"), "UTF-8").alias("record_key"),
                          F.col("timestamp").alias("ingested_at"), parsed.alias("_v")).select(
        "topic", "kafka_partition", "kafka_offset", "record_key", "ingested_at",
        *[F.col(f"_v.{f.name}").alias(f.name) for f in fields])


def decode_scored_posts(records: DataFrame) -> DataFrame:
    """Kafka rows keyed by 8-byte author id, carrying scored-post JSON -> the scored_posts shape.

    An empty or null value stays a null ``value`` (only the record time is known).
    """
    value_type = schema_of("scored_posts")["value"].dataType
    text = F.decode(F.col("value"), "UTF-8")
    parsed = F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit(None).cast(value_type)) \
        .otherwise(F.from_json(text, value_type, JSON_READ))
    key = F.conv(F.hex(F.col("key")), 16, -10).cast("bigint")
    return records.select(*_delivery(records), key.alias("record_key"), F.col("timestamp").alias("ingested_at"),
                          parsed.alias("value"))


def encode_raw_posts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw_posts shape -> (key, value, topic, partition) rows for a Kafka sink, plus ``keep`` columns."""
    fields = [f.name for f in _post_fields("raw_posts")]
    return raw.select(F.encode(F.col("record_key"), "UTF-8").alias("key"),
                      F.encode(F.to_json(F.struct(*fields), JSON_WRITE), "UTF-8").alias("value"),
                      "topic", F.col("kafka_partition").alias("partition"), *keep)


def encode_scored_posts(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The scored_posts shape -> Kafka rows: 8-byte big-endian author key, JSON value (empty when
    null), topic and partition, plus ``keep`` columns."""
    key = F.unhex(F.lpad(F.hex(F.col("record_key")), 16, "0"))
    value = F.when(F.col("value").isNull(), F.encode(F.lit(""), "UTF-8")).otherwise(
        F.encode(F.to_json(F.col("value"), JSON_WRITE), "UTF-8"))
    return scored.select(key.alias("key"), value.alias("value"), "topic",
                         F.col("kafka_partition").alias("partition"), *keep)


def write_kafka(df: DataFrame, servers: str, topic: str | None = None, checkpoint: str | None = None):
    """Write (key, value[, topic]) rows to Kafka, as a stream when ``df`` is streaming (at-least-once)."""
    if df.isStreaming:
        writer = df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        if topic:
            writer = writer.option("topic", topic)
        return writer.option("checkpointLocation", checkpoint).start()
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
    return None
