"""The score job: per-author totals of scored posts, minute snapshots and overall figures.

Totals are plain distributive aggregates (count, sum, max), so every query here
aggregates partially on the map side before its shuffle and a very active
author costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import score_band

MINUTE = dt.timedelta(minutes=1)
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000
UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 11, 16, tzinfo=UTC)


def event_time_col() -> Column:
    """Creation time of the post, else the record time (null value or null creation time)."""
    return F.coalesce(F.col("value.created_at"), F.col("ingested_at"))


def event_time(scored: DataFrame) -> DataFrame:
    return scored.select("topic", "kafka_partition", "kafka_offset", event_time_col().alias("event_time"))


def invalid_reason() -> Column:
    score = F.col("value.score")
    return (F.when(F.col("value").isNull(), F.lit("record has no value"))
            .when(score.isNull(), F.lit("post has no score"))
            .when(F.isnan(score), F.lit("post score is NaN")))


def valid_scored(scored: DataFrame, *others: str) -> DataFrame:
    """Rows with a value and a score that is neither null nor NaN; repeats kept. ``others`` names further columns to keep."""
    score = F.col("value.score")
    return (scored
            .where(F.col("value").isNotNull() & score.isNotNull() & ~F.isnan(score))
            .select(F.col("value.user_id").alias("user_id"), score.alias("score"),
                    event_time_col().alias("event_time"), F.col("value.post_id").alias("post_id"),
                    "topic", "kafka_partition", "kafka_offset", *others))


def author_totals(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("user_id")
            .agg(F.count("*").alias("total_posts"), F.sum("score").alias("total_score"),
                 F.max("event_time").alias("last_at")))


def author_scores(valid: DataFrame) -> DataFrame:
    t = author_totals(valid)
    return t.select("user_id", F.col("last_at").alias("scored_at"), "total_posts", "total_score",
                    (F.col("total_score") / F.col("total_posts")).alias("avg_score"))


def _first_tick_us(ts: Column, interval: dt.timedelta = MINUTE) -> Column:
    """The first whole ``interval`` since 1970 strictly after ``ts``, in microseconds."""
    step = interval // dt.timedelta(microseconds=1)
    return (F.floor(F.unix_micros(ts) / step) + 1).cast("bigint") * step


def tick_changes(valid: DataFrame, interval: dt.timedelta = MINUTE, clock: Column | str = "event_time",
                 *others: str) -> DataFrame:
    """New rows summed per author and the first tick after ``clock``, the time at which a row counts.

    ``others`` names further columns to group by. Changes of several batches may be united: the sums add up.
    """
    return (valid.withColumn("tick_us", _first_tick_us(F.col(clock) if isinstance(clock, str) else clock, interval))
            .groupBy("user_id", "tick_us", *others)
            .agg(F.count("*").alias("posts"), F.sum("score").alias("score"), F.max("event_time").alias("last_at")))


def score_spans(changes: DataFrame, until_us: int | None, interval: dt.timedelta = MINUTE) -> DataFrame:
    """Each author's running totals with the first and last tick at which they held (µs); the newest hold until ``until_us``.

    One row per change, so a table of spans does not grow with the ticks at which nothing happened.
    """
    step = interval // dt.timedelta(microseconds=1)
    by_author = Window.partitionBy("user_id").orderBy("tick_us")
    w = by_author.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.groupBy("user_id", "tick_us").agg(
        F.sum("posts").alias("posts"), F.sum("score").alias("score"), F.max("last_at").alias("last_at"))
    return totals.select(
        "user_id", F.col("tick_us").alias("first_tick_us"),
        F.coalesce(F.lead("tick_us").over(by_author) - step, F.lit(until_us).cast("bigint")).alias("last_tick_us"),
        F.sum("posts").over(w).alias("total_posts"), F.sum("score").over(w).alias("total_score"),
        F.max("last_at").over(w).alias("last_at"))


def _snapshot_columns(tick_us: Column) -> list[Column | str]:
    return [F.timestamp_micros(tick_us).alias("tick"), "user_id", "total_posts", "total_score",
            (F.col("total_score") / F.col("total_posts")).alias("avg_score"), "last_at"]


def expand_spans(spans: DataFrame, interval: dt.timedelta = MINUTE) -> DataFrame:
    """Every author's totals at every tick, changed or not.

    A single span can stand for thousands of rows. Spans are therefore cut at midnight and dealt out by day to as many
    tasks as ``spark.sql.shuffle.partitions`` says before they are expanded; by their own size they would fit into one task.
    """
    step = interval // dt.timedelta(microseconds=1)
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, last, day = F.col("first_tick_us"), F.col("last_tick_us"), F.col("_day")
    days = F.sequence(F.floor(first / DAY_US), F.floor(last / DAY_US))
    by_day = (spans.where(first <= last).withColumn("_day", F.explode(days))
              .withColumn("first_tick_us", F.greatest(first, F.ceil(day * DAY_US / step) * step))
              .withColumn("last_tick_us", F.least(last, (F.ceil((day + 1) * DAY_US / step) - 1) * step))
              .where(first <= last)
              .repartitionByRange(tasks, "_day", "user_id", "first_tick_us"))
    ticks = F.sequence(first, last, F.lit(step).cast("bigint"))
    return by_day.withColumn("_t", F.explode(ticks)).select(*_snapshot_columns(F.col("_t")))


def changed_score_snapshots(valid: DataFrame, interval: dt.timedelta = MINUTE) -> DataFrame:
    """Per author, one row at each tick (every minute by default) before which new rows came in."""
    return score_spans(tick_changes(valid, interval), None, interval).select(*_snapshot_columns(F.col("first_tick_us")))


def snapshot_spans(valid: DataFrame, interval: dt.timedelta = MINUTE) -> DataFrame:
    """The spans of all valid rows, up to the first tick after the newest row."""
    last = valid.agg(_first_tick_us(F.max("event_time"), interval)).first()[0]
    return score_spans(tick_changes(valid, interval), last, interval)


def score_snapshots(valid: DataFrame, interval: dt.timedelta = MINUTE) -> DataFrame:
    """Every known author's cumulative totals at every tick (each minute by default), changed or not.

    Output size is authors x ticks, as the job emits it; the work before the expansion is per change.
    """
    return expand_spans(snapshot_spans(valid, interval), interval)


def latest_score(valid: DataFrame) -> DataFrame:
    """Overall mean at the newest tick, post count, tick time and partitions that contributed."""
    agg = valid.agg(F.sum("score").alias("_s"), F.count("*").alias("posts"),
                    F.max("event_time").alias("_max"),
                    F.count_distinct("kafka_partition").cast("int").alias("partitions_received"))
    return agg.select(
        F.try_divide(F.col("_s"), F.col("posts").cast("double")).alias("score"),
        F.coalesce(F.col("partitions_received"), F.lit(0)).cast("int").alias("partitions_received"),
        F.col("posts").cast("bigint").alias("posts"),
        F.timestamp_micros(_first_tick_us(F.col("_max"))).alias("scored_at"),
    )


def _ts_literal(ts: dt.datetime) -> Column:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(int(ts.timestamp() * 1_000_000)).cast("bigint"))


def average_score_for_days(valid: DataFrame, days: int = 1, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean score of rows with event time in (as_of - days x 24 h, as_of]."""
    end = _ts_literal(as_of)
    start = end - F.make_dt_interval(days=F.lit(days))
    scoped = valid.where((F.col("event_time") > start) & (F.col("event_time") <= end))
    return scoped.agg(F.avg("score").alias("avg_score"), F.count("*").alias("posts")).select(
        F.lit(days).cast("int").alias("days"), end.alias("as_of"), "avg_score", "posts")


def posts_analyzed(valid: DataFrame) -> DataFrame:
    return valid.agg(F.count("*").cast("bigint").alias("posts_analyzed"))


def daily_author_sentiment(valid: DataFrame) -> DataFrame:
    return (valid.withColumn("day", F.to_date("event_time"))
            .groupBy("user_id", "day")
            .agg(F.count("*").alias("posts"), F.avg("score").alias("avg_score"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score")))


def daily_score_revisions(scored: DataFrame) -> DataFrame:
    """How each day's mean score changed as late posts came in: one row per day and arrival date that added posts."""
    rows = valid_scored(scored, "ingested_at")
    added = (rows.groupBy(F.to_date("event_time").alias("day"), F.to_date("ingested_at").alias("known_on"))
             .agg(F.count("*").alias("new_posts"), F.sum("score").alias("_score")))
    by_day = Window.partitionBy("day").orderBy("known_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = added.withColumn("posts", F.sum("new_posts").over(so_far)).withColumn(
        "avg_score", F.sum("_score").over(so_far) / F.col("posts"))
    return known.select("day", "known_on", "new_posts", "posts", "avg_score", F.lag("avg_score").over(by_day).alias("previous_avg_score"))


def label_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("value").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", F.col("value.post_id").alias("post_id"),
        F.col("value.score").alias("score"), score_band(F.col("value.score")).alias("label"))


def sentiment_label_counts(valid: DataFrame) -> DataFrame:
    return (valid.select(F.to_date("event_time").alias("day"), score_band(F.col("score")).alias("label"))
            .groupBy("day", "label").agg(F.count("*").alias("posts")))


def read_score_state(snapshot_log: DataFrame, user_id: int | None = None) -> DataFrame:
    """Newest saved score per author (emitted_at, then offset); NaN totals stay NaN."""
    src = snapshot_log if user_id is None else snapshot_log.where(F.col("record_key") == F.lit(user_id))
    latest = F.max_by(F.struct("value", "emitted_at"), F.struct("emitted_at", "kafka_offset"))
    return (src.groupBy("record_key").agg(latest.alias("s"))
            .select(F.col("record_key").alias("user_id"),
                    F.col("s.value.totalTweets").alias("total_posts"),
                    F.col("s.value.totalScore").alias("total_score"),
                    F.col("s.value.totalAvgScore").alias("avg_score"),
                    F.col("s.value.timeOfScore").alias("scored_at"),
                    F.col("s.emitted_at").alias("emitted_at")))


def resume_author_scores(saved: DataFrame, valid: DataFrame) -> DataFrame:
    """Saved totals plus the totals of new valid rows, per author in either input."""
    added = author_totals(valid)
    s = saved.select("user_id", F.col("total_posts").alias("_sp"), F.col("total_score").alias("_ss"),
                     F.col("scored_at").alias("_sa"))
    j = s.join(added, "user_id", "full_outer")
    total_posts = F.coalesce(F.col("_sp"), F.lit(0)) + F.coalesce(F.col("total_posts"), F.lit(0))
    total_score = F.coalesce(F.col("_ss"), F.lit(0.0)) + F.coalesce(F.col("total_score"), F.lit(0.0))
    return (j.select("user_id", F.greatest(F.col("_sa"), F.col("last_at")).alias("scored_at"),
                     total_posts.cast("bigint").alias("total_posts"), total_score.alias("total_score"))
            .withColumn("avg_score", F.try_divide(F.col("total_score"), F.col("total_posts").cast("double"))))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_score_quantiles(valid: DataFrame, quantiles: list[float] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Quantiles of valid scores from a mergeable rank sketch (relative rank error 1 / accuracy)."""
    qs = quantiles or QUANTILES
    est = valid.agg(F.percentile_approx("score", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def author_scores_stream(valid: DataFrame) -> DataFrame:
    """Per-author totals as a streaming aggregation (state kept in the checkpoint)."""
    return (valid.groupBy("user_id")
            .agg(F.max("event_time").alias("scored_at"), F.count("*").alias("total_posts"),
                 F.sum("score").alias("total_score"))
            .withColumn("avg_score", F.col("total_score") / F.col("total_posts")))
