"""Record encoding of scored posts: 8-byte big-endian key, JSON value, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import SCORED_VALUE_DDL
from .posts import JSON_OPTIONS

VALUE_FIELDS = ["created_at", "post_id", "text", "user_id", "user_name", "followers", "score"]


def long_key(x: Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x), 16, "0"))


def key_to_long(b: Column) -> Column:
    return F.conv(F.hex(b), 16, -10).cast("bigint")


def encode_records(values: DataFrame) -> DataFrame:
    """key and value bytes of rows holding the seven value fields."""
    return values.select(
        long_key(F.col("user_id")).alias("key"),
        F.encode(F.to_json(F.struct(*VALUE_FIELDS), JSON_OPTIONS), "UTF-8").alias("value"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decoded fields beside the bytes; ``_decoded_ok`` is false for an undecodable value."""
    parsed = F.from_json(F.try_validate_utf8(F.col("value").cast("string")), SCORED_VALUE_DDL,
                         {"mode": "PERMISSIVE", "timestampFormat": JSON_OPTIONS["timestampFormat"],
                          "allowNonNumericNumbers": "true"})
    out = records.withColumn("_v", parsed)
    ok = F.col("_v").isNotNull() & F.col("_v.post_id").isNotNull() & F.col("_v.user_id").isNotNull()
    return out.select("key", "value", *[F.col(f"_v.{f}").alias(f) for f in VALUE_FIELDS],
                      ok.alias("_decoded_ok"))


def split_decoded(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded records, and dead letters of those whose value is missing or cannot be decoded."""
    decoded = decode_records(records)
    failed = decoded.where(~F.col("_decoded_ok")).select(
        F.lit("decode").alias("stage"), F.coalesce("value", F.encode(F.lit(""), "UTF-8")).alias("payload"),
        F.lit("unknown").alias("topic"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
        F.when(F.col("value").isNull(), "null value").otherwise("undecodable value").alias("exception"),
        F.lit(None).cast("string").alias("stacktrace"))
    return decoded.where(F.col("_decoded_ok")).drop("_decoded_ok"), failed


def transcode_scored_posts(scored: DataFrame) -> DataFrame:
    """Encode every scored-post value and decode it back; ``split_decoded`` also gives what fails to decode."""
    values = scored.where(F.col("value").isNotNull()).select(*[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS])
    return split_decoded(encode_records(values))[0]
