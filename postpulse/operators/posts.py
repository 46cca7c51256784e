"""Narrowing, validation, dead letters and scoring of raw post records (filter job input side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier, has_sentence, score_text

DELIVERY_COLS = ["topic", "kafka_partition", "kafka_offset"]
NARROW_COLS = ["post_id", "created_at", "text", "user_id", "user_name", "followers",
               "topic", "kafka_partition", "kafka_offset", "ingested_at"]

# Fields the filter job needs, in the order a missing one is reported.
REQUIRED_FIELDS = [
    ("post_id", "Id"),
    ("text", "Text"),
    ("user_id", "User.Id"),
    ("user_name", "User.Name"),
    ("created_at", "CreatedAt"),
]

# Timestamps in JSON payloads keep microseconds so a round trip is exact.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def narrow_posts(raw: DataFrame, *others: Column) -> DataFrame:
    """The six fields the jobs read plus the delivery position; nulls pass through, no row dropped.

    ``others`` are further columns to keep, such as the cashtags.

    Selecting nested leaves lets Parquet read only those columns of the large record.
    """
    return raw.select(
        F.col("Id").alias("post_id"),
        F.col("CreatedAt").alias("created_at"),
        F.col("Text").alias("text"),
        F.col("User.Id").alias("user_id"),
        F.col("User.Name").alias("user_name"),
        F.col("User.FollowersCount").alias("followers"),
        "topic", "kafka_partition", "kafka_offset", "ingested_at", *others,
    )


def latest_posts(raw: DataFrame, *others: str) -> DataFrame:
    """One row per post from its latest delivery, with its number of deliveries and the ``others`` among its columns.

    Rows with the same place in a topic are copies of one delivery. Posts without an id cannot be matched, so
    each of their deliveries stays.
    """
    once = narrow_posts(raw, *map(F.col, others)).dropDuplicates(DELIVERY_COLS)
    own = F.when(F.col("post_id").isNull(), F.struct(*DELIVERY_COLS))
    latest = once.groupBy("post_id", own.alias("_own")).agg(
        F.max_by(F.struct(*[c for c in NARROW_COLS if c != "post_id"], *others), F.struct("ingested_at", *DELIVERY_COLS)).alias("p"),
        F.count("*").alias("deliveries"))
    return latest.select("post_id", "p.*", "deliveries").select(*NARROW_COLS, "deliveries", *others)


def cashtags() -> Column:
    """The coins a raw post names by cashtag, each once, in upper case."""
    coins = F.filter(F.transform("SymbolEntities", lambda s: F.upper(s["Text"])), lambda c: c.isNotNull() & (c != ""))
    return F.array_distinct(coins).alias("coins")


def validation_error(df: DataFrame | None = None) -> Column:
    """Message naming the first missing required field of a narrowed post, null when valid."""
    err = F.lit(None).cast("string")
    for col, source in reversed(REQUIRED_FIELDS):
        err = F.when(F.col(col).isNull(), F.lit(f"missing required field {source}")).otherwise(err)
    return err


def is_valid() -> Column:
    """All required fields present, as a conjunction of null tests the Parquet scan can take as filters."""
    cond = F.lit(True)
    for col, _ in REQUIRED_FIELDS:
        cond = cond & F.col(col).isNotNull()
    return cond


def with_validation(narrowed: DataFrame) -> DataFrame:
    return narrowed.withColumn("error", validation_error()).withColumn("valid", is_valid())


def validate_posts(raw: DataFrame) -> DataFrame:
    v = with_validation(narrow_posts(raw))
    return v.select("topic", "kafka_partition", "kafka_offset", "post_id", "valid", "error")


def split_failures(raw: DataFrame) -> DataFrame:
    """Every narrowed row once, tagged 'valid' or 'failed' from a single read."""
    v = with_validation(narrow_posts(raw))
    return v.select(*NARROW_COLS, F.when(F.col("valid"), "valid").otherwise("failed").alias("branch"))


def dead_letter_rows(failed: DataFrame, stage: str = "filter", error_col: str = "error") -> DataFrame:
    """Dead letters for narrowed rows that failed validation: JSON payload of the
    six narrowed fields, origin of the delivery (defaults 'unknown', -1, -1)."""
    payload = F.encode(F.to_json(F.struct("post_id", "created_at", "text", "user_id", "user_name", "followers"),
                                 JSON_OPTIONS), "UTF-8")
    return failed.select(
        F.lit(stage).alias("stage"),
        payload.alias("payload"),
        F.coalesce(F.col("topic"), F.lit("unknown")).alias("topic"),
        F.coalesce(F.col("kafka_partition"), F.lit(-1)).cast("int").alias("partition"),
        F.coalesce(F.col("kafka_offset"), F.lit(-1)).cast("bigint").alias("offset"),
        F.col(error_col).alias("exception"),
        F.lit(None).cast("string").alias("stacktrace"),
    )


def filter_dead_letters(raw: DataFrame) -> DataFrame:
    v = with_validation(narrow_posts(raw))
    return dead_letter_rows(v.where(~F.col("valid")))


def scored_narrow_posts(raw: DataFrame, lexicon: SentenceClassifier) -> DataFrame:
    """All narrowed rows with validation and the lexicon score (null for no sentence)."""
    v = with_validation(narrow_posts(raw))
    return score_text(v, "text", lexicon)


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Valid rows that have a score (tested on the text, so the scorer runs once)."""
    return scored.where(F.col("valid") & has_sentence(F.col("text"))).select(*NARROW_COLS, "score")


def key_by_author(posts: DataFrame) -> DataFrame:
    """Prefix the author id as the key and hash-partition by it, so all of an
    author's posts sit in one partition for the ordered gate."""
    return posts.select(F.col("user_id").alias("key"), *posts.columns).repartition("key")


def gate_input(raw: DataFrame, lexicon: SentenceClassifier) -> DataFrame:
    """The posts the author gate sees: valid and scored, repeats kept."""
    return drop_unscored(scored_narrow_posts(raw, lexicon))
