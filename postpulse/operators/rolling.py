"""The rolling five-post rule: flag a post when it and the author's previous four
posts all fall within a day of it and their scores average at or beyond ±1.

Unlike the coded gate it has no reset, so it is a bounded window frame
(``rowsBetween(-4, 0)``) and runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .gate import GATE_ORDER, ACCEPTED_COLUMNS

# Tolerance on the five-score sum, so a mean of exactly ±1 counts despite rounding.
SUM_TOLERANCE = 1e-9


def _window_columns(df: DataFrame, w, size: int, horizon_hours: float, threshold: float,
                    clock: str = "created_at") -> DataFrame:
    n = F.count(F.lit(1)).over(w)
    oldest = F.min("created_at").over(w)
    total = F.sum("score").over(w)
    horizon = F.make_dt_interval(secs=F.lit(horizon_hours * 3600.0))
    full = n == size
    bound = size * threshold
    flagged = (full & (oldest >= F.col(clock) - horizon)
               & ((total >= bound - SUM_TOLERANCE) | (total <= -bound + SUM_TOLERANCE)))
    return (df.withColumn("window_mean", F.when(full, total / size))
            .withColumn("rolling_flagged", F.coalesce(flagged, F.lit(False))))


def rolling_flags(posts: DataFrame, order: list[str] | None = None, size: int = 5,
                  horizon_hours: float = 24.0, threshold: float = 1.0) -> DataFrame:
    """Add window_mean (null with fewer than ``size`` posts) and rolling_flagged.

    One window per author; an author's posts are evaluated in one task.
    """
    order = order or GATE_ORDER
    w = Window.partitionBy("user_id").orderBy(*order).rowsBetween(-(size - 1), Window.currentRow)
    return _window_columns(posts, w, size, horizon_hours, threshold)


def rolling_flags_split(posts: DataFrame, size: int = 5, horizon_hours: float = 24.0, threshold: float = 1.0,
                        bucket_minutes: int = 60, order: list[str] | None = None,
                        bucket: Column | None = None, clock: str = "created_at") -> DataFrame:
    """The rolling rule with every author split into creation-time buckets.

    The rule only looks back ``size - 1`` posts, so a bucket can be evaluated on
    its own once it is given the last ``size - 1`` posts before it (its halo).
    Those come from a small table of each bucket's last posts: in that table the
    ``size - 1`` rows before a bucket's first entry are exactly the posts the
    bucket needs. Windows then run per (author, bucket), so a very active author
    spreads over as many tasks as it has buckets.

    By default posts are in creation-time order and bucketed by ``bucket_minutes``
    of creation time; another ``order`` needs a ``bucket`` column that never
    decreases along it. ``clock`` names the time at which a post is judged.
    """
    order = order or GATE_ORDER
    if bucket is None:
        bucket = F.floor(F.unix_micros("created_at") / (bucket_minutes * 60_000_000))
    keyed = posts.withColumn("_bucket", bucket.cast("bigint"))
    last_first = Window.partitionBy("user_id", "_bucket").orderBy(*[F.col(c).desc() for c in order])
    carried = list(dict.fromkeys(["_bucket", *order, "created_at", "score"]))
    tail = (keyed.select("user_id", *carried)
            .withColumn("_rank", F.row_number().over(last_first))
            .where(F.col("_rank") <= size - 1)
            .drop("_rank"))
    by_author = Window.partitionBy("user_id").orderBy("_bucket", *order)
    before = F.collect_list(F.struct(*carried)).over(by_author.rowsBetween(-(size - 1), -1))
    halos = (tail.withColumn("_before", before)
             .withColumn("_previous_bucket", F.lag("_bucket").over(by_author))
             .where(F.col("_previous_bucket").isNull() | (F.col("_previous_bucket") != F.col("_bucket")))
             .select("user_id", F.col("_bucket").alias("_for_bucket"), F.explode("_before").alias("h"))
             .where(F.col("h._bucket") < F.col("_for_bucket"))
             .select("user_id", F.col("_for_bucket").alias("_bucket"),
                     *[F.col(f"h.{c}").alias(c) for c in carried[1:]])
             .withColumn("_halo", F.lit(True)))
    rows = keyed.withColumn("_halo", F.lit(False)).unionByName(halos, allowMissingColumns=True)
    w = Window.partitionBy("user_id", "_bucket").orderBy(*order).rowsBetween(-(size - 1), Window.currentRow)
    return (_window_columns(rows, w, size, horizon_hours, threshold, clock)
            .where(~F.col("_halo")).drop("_halo", "_bucket"))


ROLLING_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at", "score",
                   "window_mean", "flagged"]


def rolling_gate(posts: DataFrame) -> DataFrame:
    return rolling_flags_split(posts).withColumnRenamed("rolling_flagged", "flagged").select(*ROLLING_COLUMNS)


def rolling_gate_accepted_posts(posts: DataFrame) -> DataFrame:
    return rolling_flags_split(posts).where(~F.col("rolling_flagged")).select(*ACCEPTED_COLUMNS)


# Posts per bucket when the comparison splits an author by position in the gate's sequence.
COMPARISON_BUCKET_POSTS = 10_000


def gate_rule_comparison(gated: DataFrame) -> DataFrame:
    """Per author: posts, coded-gate flags, rolling-rule flags and posts both flag.

    The rolling window runs over the gate's own per-author sequence, so identical
    replayed rows are matched by position.
    """
    both = rolling_flags_split(gated, order=["gate_seq"], bucket=F.floor(F.col("gate_seq") / COMPARISON_BUCKET_POSTS))
    return (both.groupBy("user_id")
            .agg(F.count("*").alias("posts"),
                 F.count_if("flagged").alias("flagged_coded"),
                 F.count_if("rolling_flagged").alias("flagged_rolling"),
                 F.count_if(F.col("flagged") & F.col("rolling_flagged")).alias("flagged_both")))
