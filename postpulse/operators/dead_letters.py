"""Dead letters of the score job: records with no value or no usable score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .posts import JSON_OPTIONS
from .scores import invalid_reason


def score_dead_letters(scored: DataFrame) -> DataFrame:
    """One dead letter per scored-post row whose value is null or whose score is null or NaN."""
    reason = invalid_reason()
    payload = F.when(F.col("value").isNull(), F.encode(F.lit(""), "UTF-8")).otherwise(
        F.encode(F.to_json(F.col("value"), JSON_OPTIONS), "UTF-8"))
    return scored.where(reason.isNotNull()).select(
        F.lit("score").alias("stage"),
        payload.alias("payload"),
        F.coalesce(F.col("topic"), F.lit("unknown")).alias("topic"),
        F.coalesce(F.col("kafka_partition"), F.lit(-1)).cast("int").alias("partition"),
        F.coalesce(F.col("kafka_offset"), F.lit(-1)).cast("bigint").alias("offset"),
        reason.alias("exception"),
        F.lit(None).cast("string").alias("stacktrace"),
    )
