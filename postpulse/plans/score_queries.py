"""Queries of the score job and the dashboard over scored posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import class_to_score as class_score_col
from ..functions.text import score_text
from ..operators import classifier as clf
from ..operators import codec
from ..operators import dashboard as d
from ..operators import gate as g
from ..operators import ingest as ing
from ..operators import posts as p
from ..operators import reach
from ..operators import scores as sc
from ..operators import snapshots
from ..sources import tables
from . import common


def read_scored_posts(spark: SparkSession, base: str) -> DataFrame:
    return tables.scored_posts(spark, base)


def event_time(spark: SparkSession, base: str) -> DataFrame:
    return sc.event_time(tables.scored_posts(spark, base))


def author_totals(spark: SparkSession, base: str) -> DataFrame:
    return sc.author_totals(common.valid_scored(spark, base))


def author_scores(spark: SparkSession, base: str) -> DataFrame:
    return sc.author_scores(common.valid_scored(spark, base))


def score_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return sc.score_snapshots(common.valid_scored(spark, base))


def changed_score_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return sc.changed_score_snapshots(common.valid_scored(spark, base))


def latest_score(spark: SparkSession, base: str) -> DataFrame:
    return sc.latest_score(common.valid_scored(spark, base))


def average_score_for_days(spark: SparkSession, base: str, days: int = 1,
                           as_of: dt.datetime = sc.DEFAULT_AS_OF) -> DataFrame:
    return sc.average_score_for_days(common.valid_scored(spark, base), days, as_of)


def posts_analyzed(spark: SparkSession, base: str) -> DataFrame:
    return sc.posts_analyzed(common.valid_scored(spark, base))


def daily_author_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return sc.daily_author_sentiment(common.valid_scored(spark, base))


def label_scores(spark: SparkSession, base: str) -> DataFrame:
    return sc.label_scores(tables.scored_posts(spark, base))


def sentiment_label_counts(spark: SparkSession, base: str) -> DataFrame:
    return sc.sentiment_label_counts(common.valid_scored(spark, base))


def read_score_state(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    return sc.read_score_state(tables.score_snapshot_log(spark, base), user_id)


def resume_author_scores(spark: SparkSession, base: str) -> DataFrame:
    saved = sc.read_score_state(tables.score_snapshot_log(spark, base))
    return sc.resume_author_scores(saved, common.valid_scored(spark, base))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sc.approx_score_quantiles(common.valid_scored(spark, base))


def transcode_records(spark: SparkSession, base: str) -> DataFrame:
    return codec.transcode_scored_posts(tables.scored_posts(spark, base))


def ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    return ing.ingest_progress(ing.deliveries(tables.raw_posts(spark, base), tables.scored_posts(spark, base)))


def ingest_rate(spark: SparkSession, base: str) -> DataFrame:
    return ing.ingest_rate(tables.raw_posts(spark, base))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    return ing.redelivery_report(ing.deliveries(tables.raw_posts(spark, base), tables.scored_posts(spark, base)))


def approx_active_authors(spark: SparkSession, base: str) -> DataFrame:
    v = p.with_validation(p.narrow_posts(tables.raw_posts(spark, base)))
    return ing.approx_active_authors(v.where(F.col("valid")))


def dashboard(spark: SparkSession, base: str) -> DataFrame:
    state = g.author_state(common.gated(spark, base))
    return d.dashboard(common.valid_scored(spark, base), state)


def format_report(spark: SparkSession, base: str) -> DataFrame:
    return d.format_report(dashboard(spark, base))


def daily_dashboard_series(spark: SparkSession, base: str) -> DataFrame:
    return d.daily_dashboard_series(common.valid_scored(spark, base), common.gated(spark, base))


def class_to_score(spark: SparkSession, base: str) -> DataFrame:
    ls = tables.labelled_sentences(spark, base)
    cs = class_score_col(F.col("label"))
    return ls.select("sentence_id", "label", cs.alias("class_score"), cs.isNotNull().alias("valid"))


def lexicon_from_labels(spark: SparkSession, base: str) -> DataFrame:
    return clf.lexicon_from_labels(tables.labelled_sentences(spark, base))


def train_sentence_classifier(spark: SparkSession, base: str) -> DataFrame:
    return clf.train_sentence_classifier(tables.labelled_sentences(spark, base))


def model_score_posts(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts scored by the classifier learned from labelled sentences instead of the lexicon."""
    narrowed = p.narrow_posts(tables.raw_posts(spark, base))
    scored = score_text(narrowed, "text", clf.LearnedClassifier.fit(tables.labelled_sentences(spark, base)))
    return scored.select("topic", "kafka_partition", "kafka_offset", "post_id", "sentences", "score")


def repair_score_state(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.repair_score_state(tables.score_snapshot_log(spark, base))


def daily_score_revisions(spark: SparkSession, base: str) -> DataFrame:
    return sc.daily_score_revisions(tables.scored_posts(spark, base))


def compare_post_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Held-out posts scored by the lexicon and by a learned classifier, next to their human labels."""
    posts = tables.labelled_posts(spark, base)
    return clf.compare_scorers(posts.where("split = 'test'"), common.lexicon(spark, base), common.learned_classifier(spark, base))


def reach_weighted_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean sentiment, plain and weighted by the followers that authors had as far as known at the time."""
    valid = sc.valid_scored(tables.scored_posts(spark, base), "value.followers")
    seen = reach.followers_seen(valid, tables.raw_posts(spark, base))
    return reach.daily_reach_sentiment(reach.with_reach(valid, seen))
