"""Dashboard figures: recent averages, posts analysed, blocked authors and the latest score.

The one-row dashboard reads the score job's valid rows and the gate's author
state. Both are tagged and unioned so that all figures come from one
aggregation, with no join between one-row frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import grouped_count, labelled_score, plain_decimal, score_band
from .scores import DEFAULT_AS_OF, _first_tick_us, _ts_literal

WINDOW_FIRST_DAY = dt.date(2026, 11, 2)
WINDOW_LAST_DAY = dt.date(2026, 11, 15)


def dashboard(valid: DataFrame, state: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
              monthly_days: int = 30, daily_days: int = 1) -> DataFrame:
    end = _ts_literal(as_of)
    scores = valid.select(F.lit(True).alias("_is_score"), "score", "event_time", "kafka_partition",
                          F.lit(None).cast("boolean").alias("should_ignore"))
    authors = state.select(F.lit(False).alias("_is_score"), F.lit(None).cast("double").alias("score"),
                           F.lit(None).cast("timestamp").alias("event_time"),
                           F.lit(None).cast("int").alias("kafka_partition"), "should_ignore")
    rows = scores.unionByName(authors)
    is_score = F.col("_is_score")
    et = F.col("event_time")

    def in_days(days: int):
        return is_score & (et > end - F.make_dt_interval(days=F.lit(days))) & (et <= end)

    agg = rows.agg(
        F.avg(F.when(in_days(monthly_days), F.col("score"))).alias("avg_monthly_score"),
        F.avg(F.when(in_days(daily_days), F.col("score"))).alias("avg_daily_score"),
        F.count_if(is_score).alias("posts_analyzed"),
        F.count_if(~is_score & F.col("should_ignore")).alias("blocked_authors"),
        F.sum(F.when(is_score, F.col("score"))).alias("_sum"),
        F.max(F.when(is_score, et)).alias("_max"),
        F.count_distinct(F.when(is_score, F.col("kafka_partition"))).alias("_parts"),
    )
    return agg.select(
        "avg_monthly_score", "avg_daily_score",
        F.col("posts_analyzed").cast("bigint"), F.col("blocked_authors").cast("bigint"),
        F.try_divide(F.col("_sum"), F.col("posts_analyzed").cast("double")).alias("latest_score"),
        F.col("_parts").cast("int").alias("latest_partitions_received"),
        F.col("posts_analyzed").cast("bigint").alias("latest_posts"),
        F.timestamp_micros(_first_tick_us(F.col("_max"))).alias("latest_scored_at"),
    )


def format_report(dash: DataFrame) -> DataFrame:
    """Display text of the dashboard row."""
    return dash.select(
        labelled_score(F.col("avg_monthly_score")).alias("monthly_text"),
        labelled_score(F.col("avg_daily_score")).alias("daily_text"),
        grouped_count(F.col("posts_analyzed")).alias("posts_text"),
        grouped_count(F.col("blocked_authors")).alias("blocked_text"),
        score_band(F.col("latest_score")).alias("latest_text"),
        plain_decimal(F.col("latest_score")).alias("latest_score_text"),
        F.date_format("latest_scored_at", "yyyy-MM-dd HH:mm:ss").alias("scored_at_text"),
    )


def _day_lit(d: dt.date):
    return F.lit(d).cast("date")


def daily_dashboard_series(valid: DataFrame, gated: DataFrame, first_day: dt.date = WINDOW_FIRST_DAY,
                           last_day: dt.date = WINDOW_LAST_DAY, monthly_days: int = 30) -> DataFrame:
    """Dashboard figures at the end (next midnight) of each UTC day of the window.

    Scores are summed per day bucket first — a row at exactly midnight belongs to
    the day it ends — and each bucket is then spread over the few series days it
    counts for. The blocked count follows each author's flag after their last
    post of a day until their next posting day; because the gate runs in
    creation-time order, the gate over rows created before a day's end is a
    prefix of the full gate.
    """
    first, last = _day_lit(first_day), _day_lit(last_day)
    bucket = F.to_date(F.col("event_time") - F.expr("INTERVAL 1 MICROSECOND"))
    buckets = valid.groupBy(bucket.alias("_b")).agg(F.count("*").alias("_n"), F.sum("score").alias("_s"))

    def spread(lo, hi, name):
        return (buckets.where(F.greatest(lo, first) <= F.least(hi, last))
                .select(F.explode(F.sequence(F.greatest(lo, first), F.least(hi, last))).alias("day"),
                               "_n", "_s")
                .groupBy("day").agg(F.sum("_n").alias(f"{name}_n"), F.sum("_s").alias(f"{name}_s")))

    daily = spread(F.col("_b"), F.col("_b"), "d")
    monthly = spread(F.col("_b"), F.date_add(F.col("_b"), monthly_days - 1), "m")
    cumulative = spread(F.col("_b"), last, "c")

    per_day = gated.groupBy("user_id", F.to_date("created_at").alias("_d")).agg(
        F.max_by("flagged", "gate_seq").alias("_flag"))
    w = Window.partitionBy("user_id").orderBy("_d")
    until = F.coalesce(F.date_sub(F.lead("_d").over(w), 1), last)
    spans = per_day.withColumn("_until", until).where(F.col("_flag"))
    blocked = (spans.where(F.greatest(F.col("_d"), first) <= F.least(F.col("_until"), last))
               .select(F.explode(F.sequence(F.greatest(F.col("_d"), first), F.least(F.col("_until"), last)))
                            .alias("day"))
               .groupBy("day").agg(F.count("*").alias("blocked_authors")))

    days = valid.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    out = (days.join(daily, "day", "left").join(monthly, "day", "left").join(cumulative, "day", "left")
           .join(blocked, "day", "left"))
    return out.select(
        "day",
        F.try_divide(F.col("d_s"), F.col("d_n").cast("double")).alias("avg_daily_score"),
        F.try_divide(F.col("m_s"), F.col("m_n").cast("double")).alias("avg_monthly_score"),
        F.coalesce(F.col("c_n"), F.lit(0)).cast("bigint").alias("posts_analyzed"),
        F.coalesce(F.col("blocked_authors"), F.lit(0)).cast("bigint").alias("blocked_authors"),
    )
