"""Saved score snapshots: periods of unchanged totals, scores at any time, and repair of spoilt totals.

A snapshot log repeats every author's totals each minute, changed or not. Stored as periods it grows
with the changes only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order of an author's snapshots.
LOG_ORDER = ["emitted_at", "kafka_offset", "kafka_partition", "topic"]

PERIODS_DDL = ("user_id BIGINT, period BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, snapshots BIGINT, scored_at TIMESTAMP, "
               "total_posts BIGINT, total_score DOUBLE, avg_score DOUBLE")


def score_periods(log: DataFrame) -> DataFrame:
    """One row per author and unbroken run of equal snapshots; replayed rows count once.

    Null equals null and NaN equals NaN. Values that come back after a change start a new period.
    """
    once = log.select("record_key", "value", *LOG_ORDER).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    by_author = Window.partitionBy("record_key").orderBy(*LOG_ORDER)
    before = F.lag("value").over(by_author)
    numbered = (once.withColumn("_new", (F.row_number().over(by_author) == 1) | ~before.eqNullSafe(F.col("value")))
                .withColumn("period", F.sum(F.col("_new").cast("long")).over(by_author)))
    periods = numbered.groupBy("record_key", "period").agg(
        F.min("emitted_at").alias("first_at"), F.max("emitted_at").alias("last_at"), F.count("*").alias("snapshots"),
        F.min_by("value", "emitted_at").alias("v"))
    return periods.select(
        F.col("record_key").alias("user_id"), "period", "first_at", "last_at", "snapshots", F.col("v.timeOfScore").alias("scored_at"),
        F.col("v.totalTweets").alias("total_posts"), F.col("v.totalScore").alias("total_score"),
        F.col("v.totalAvgScore").alias("avg_score"))


def scores_at(periods: DataFrame, at: dt.datetime) -> DataFrame:
    """Every author's score as of a time: the period that had begun by then. Authors unknown then are left out."""
    newest = F.max_by(F.struct("scored_at", "total_posts", "total_score", "avg_score"), "period")
    return periods.where(F.col("first_at") <= F.lit(at)).groupBy("user_id").agg(newest.alias("s")).select("user_id", "s.*")


def repair_score_state(log: DataFrame) -> DataFrame:
    """Each author's last sound totals, where a score that is no number has spoilt the later ones.

    A snapshot is sound when its count is present and its sum is a finite number. ``poisoned`` says that the
    latest one is not, ``lost_posts`` how many posts were counted since the last sound one. An author without
    any sound snapshot starts again from zero.
    """
    order, total = F.struct(*LOG_ORDER), F.col("value.totalScore")
    finite = total.isNotNull() & ~F.isnan(total) & (F.abs(total) != float("inf"))
    sound = F.coalesce(F.col("value.totalTweets").isNotNull() & finite, F.lit(False))
    state = log.groupBy("record_key").agg(
        F.max_by(F.struct(sound.alias("sound"), F.col("value.totalTweets").alias("posts")), order).alias("latest"),
        F.max_by(F.struct("value.totalTweets", "value.totalScore", "emitted_at"), F.when(sound, order)).alias("kept"))
    posts = F.coalesce(F.col("kept.totalTweets"), F.lit(0).cast("long"))
    score = F.coalesce(F.col("kept.totalScore"), F.lit(0.0))
    return state.select(
        F.col("record_key").alias("user_id"), (~F.col("latest.sound")).alias("poisoned"), posts.alias("total_posts"),
        score.alias("total_score"), F.when(posts != 0, score / posts).alias("avg_score"),
        F.col("kept.emitted_at").alias("sound_at"), (F.col("latest.posts") - posts).alias("lost_posts"))
