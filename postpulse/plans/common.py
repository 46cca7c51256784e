"""Shared building blocks of the queries: prepared lexicon, gate input, gated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import Lexicon
from ..operators import gate as g
from ..operators import posts as p
from ..operators import scores as sc
from ..operators.classifier import LearnedClassifier
from ..sources import tables


def lexicon(spark: SparkSession, base: str) -> Lexicon:
    return Lexicon(tables.sentiment_lexicon(spark, base))


def learned_classifier(spark: SparkSession, base: str) -> LearnedClassifier:
    """The classifier learned from the training rows of labelled posts and sentences."""
    return LearnedClassifier.fit(tables.labelled_posts(spark, base), tables.labelled_sentences(spark, base))


def scored_raw(spark: SparkSession, base: str) -> DataFrame:
    """Narrowed raw posts with validation and lexicon score."""
    return p.scored_narrow_posts(tables.raw_posts(spark, base), lexicon(spark, base))


def gate_posts_input(spark: SparkSession, base: str) -> DataFrame:
    return p.drop_unscored(scored_raw(spark, base))


# Columns every gate run needs: identity, author, order and score.
GATE_INPUT = ["topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at", "ingested_at", "score"]
# Post content carried through the gate only when the result shows it.
CONTENT = ["text", "user_name", "followers"]


# An author with more posts than this is split into time buckets, so that no task holds all of them.
SPLIT_POSTS = 5_000_000
BUCKET_HOURS = 24.0


def author_buckets(raw: DataFrame, split_posts: int = SPLIT_POSTS) -> float | None:
    """Bucket length for ``gate_posts``: a day if any author is very active, else none. The result is the same."""
    most = raw.groupBy("User.Id").count().agg(F.max("count")).first()[0]
    return BUCKET_HOURS if (most or 0) > split_posts else None


def gated(spark: SparkSession, base: str, rule: g.GateRule = g.GateRule(), content: bool = False) -> DataFrame:
    """Gated posts. Without ``content`` only keys and scores go through the gate's
    shuffle and fold, which keeps the text of every post off the network."""
    cols = GATE_INPUT + (CONTENT if content else [])
    buckets = author_buckets(tables.raw_posts(spark, base))
    return g.gate_posts(gate_posts_input(spark, base).select(*cols), rule, bucket_hours=buckets)


def valid_scored(spark: SparkSession, base: str) -> DataFrame:
    return sc.valid_scored(tables.scored_posts(spark, base))
