"""Sentiment weighted by reach: how many followers an author was known to have when they posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def followers_seen(valid: DataFrame, raw: DataFrame) -> DataFrame:
    """Every time at which an author's number of followers was seen: user_id, seen_at, followers."""
    scored = valid.select("user_id", F.col("event_time").alias("seen_at"), "followers")
    posted = raw.select(F.col("User.Id").alias("user_id"), F.col("CreatedAt").alias("seen_at"),
                        F.col("User.FollowersCount").alias("followers"))
    return scored.unionByName(posted).where("user_id IS NOT NULL AND seen_at IS NOT NULL AND followers >= 0")


def with_reach(valid: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``reach``: a row's own followers, else the author's latest number seen by its event time, else null.

    Authors are split by day, so a very active one is spread over tasks. What was last seen before a day is
    handed on through a small table with one row for each author and day.
    """
    posts = valid.select("user_id", "event_time", "score", F.when(F.col("followers") >= 0, F.col("followers")).alias("reach"))
    unknown = posts.where("reach IS NULL").select(
        "user_id", F.to_date("event_time").alias("day"), F.col("event_time").alias("seen_at"), "score", F.lit(True).alias("post"))
    seen = seen.withColumn("day", F.to_date("seen_at"))

    newest = seen.groupBy("user_id", "day").agg(F.max(F.struct("seen_at", "followers"))["followers"].alias("newest"))
    asked = unknown.select("user_id", "day").distinct().withColumn("asked", F.lit(True))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (newest.join(asked, ["user_id", "day"], "full_outer")
                 .withColumn("followers", F.last("newest", ignorenulls=True).over(earlier))
                 .where("asked AND followers IS NOT NULL").select("user_id", "day", "followers"))

    # Within a day: what was handed on (no time), then by time; at the same time the greatest number comes last, before posts.
    rows = (unknown.unionByName(seen, allowMissingColumns=True).unionByName(handed_on, allowMissingColumns=True)
            .withColumn("post", F.coalesce("post", F.lit(False))))
    so_far = (Window.partitionBy("user_id", "day").orderBy(F.col("seen_at").asc_nulls_first(), "post", "followers")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = rows.withColumn("reach", F.last("followers", ignorenulls=True).over(so_far)).where("post")
    return posts.where("reach IS NOT NULL").unionByName(
        filled.select("user_id", F.col("seen_at").alias("event_time"), "score", "reach"))


def daily_reach_sentiment(reached: DataFrame) -> DataFrame:
    """Per UTC day: posts, those with a known reach, their summed reach, and the plain and the weighted mean score."""
    reach = F.col("reach").cast("bigint")
    return (reached.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count("*").alias("posts"), F.count("reach").alias("reached_posts"),
                 F.coalesce(F.sum(reach), F.lit(0)).cast("bigint").alias("reach"), F.avg("score").alias("avg_score"),
                 F.sum(F.col("score") * reach).alias("_weighted"))
            .withColumn("reach_avg_score", F.try_divide("_weighted", F.col("reach").cast("double"))).drop("_weighted"))
