"""The author gate: drop posts from authors whose running sentiment bias is extreme.

Per author, in a fixed order, each post updates three numbers — how many post
times are remembered, the oldest remembered time and the lifetime bias (running
sum of score / 5, never reset). A post is flagged when at least ``min_posts``
times are remembered, none is older than ``horizon`` before the post, and the
bias is at or beyond ``±threshold``. A flag forgets the remembered times but keeps
the bias. Flagged posts are dropped; each post is judged by the state right after
its own update, so a later flag never withdraws earlier posts.

The reset makes this a recurrence, not a window aggregate, and the bias must be
added one post at a time in double precision. Posts are therefore
hash-partitioned by author, sorted by Spark's external sort and folded batch by
batch (``gate_fold``), so memory per task is one Arrow batch, whatever an author's
size.

An author with a large share of all posts need not pass through one task whole:
with ``bucket_hours`` a first pass folds only times and scores, and notes the
author's state at the border of each time bucket. All buckets, with whatever the
posts carry, are then folded side by side from these states.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from ..session import ship_python_code
from .gate_fold import border_rows, fold_batches, post_rows

# Order of an author's posts in the batch gate.
GATE_ORDER = ["created_at", "post_id", "ingested_at", "topic", "kafka_partition", "kafka_offset"]
# Order in which a stream sees an author's posts.
ARRIVAL_ORDER = ["ingested_at", "topic", "kafka_partition", "kafka_offset"]

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class GateRule:
    """Parameters of the coded gate; the defaults are its standard settings (5 posts, 24 hours, ±1, score / 5)."""

    min_posts: int = 5
    horizon_hours: float = 24.0
    threshold: float = 1.0
    bias_divisor: float = 5.0

    @property
    def horizon_us(self) -> int:
        return int(round(self.horizon_hours * MICROS_PER_HOUR))


GATE_FIELDS = [
    StructField("gate_seq", LongType()),
    StructField("bias", DoubleType()),
    StructField("window_posts", LongType()),
    StructField("_window_oldest_us", LongType()),
    StructField("enough", BooleanType()),
    StructField("fresh", BooleanType()),
    StructField("extreme", BooleanType()),
    StructField("flagged", BooleanType()),
]


_SEED_DDL = "_seed_count long, _seed_oldest long, _seed_bias double, _seed_seen long"


def _fold(posts: DataFrame, keys: list[str], order: list[str], seeds: DataFrame | None, clock: str, rule: GateRule,
          output, schema: StructType | str) -> DataFrame:
    """Fold posts grouped by ``keys`` in ``order``, each group from its seed."""
    rows = posts
    if seeds is not None:
        rows = posts.withColumn("_seed", F.lit(False)).unionByName(seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True)
    seeded = [] if seeds is None else [F.col("_seed").desc()]
    return (rows.repartition(*keys).sortWithinPartitions(*keys, *seeded, *order)
            .mapInArrow(fold_batches(keys, clock, rule, output), schema))


def gate_posts(posts: DataFrame, rule: GateRule = GateRule(), order: list[str] | None = None,
               seeds: DataFrame | None = None, clock: str = "created_at", bucket_hours: float | None = None) -> DataFrame:
    """Run the gate over ``posts`` (needs user_id, created_at, score and the order columns).

    Adds gate_seq (position within the author), bias, window_posts and
    window_oldest_at (remembered count and oldest time after the post's update and
    before any reset), enough, fresh, extreme, flagged, and recent_posts /
    oldest_at (the state after the post: 0 and null after a flag). Every other
    input column passes through unchanged.

    ``seeds`` (user_id, recent_posts, oldest_at, bias and, if known, total_posts) gives authors
    a starting state saved by an earlier run; gate_seq goes on from total_posts.

    ``clock`` names the time column at which a post is judged: its remembered times are
    fresh if none is older than the horizon then. With ``ingested_at``, posts that arrive
    late are judged by their arrival. Where that column is null, the creation time counts.

    ``bucket_hours`` splits each author into buckets of the first order column, a time, so that one
    author's posts run in several tasks; the result is the same. ``posts`` is then read twice.
    """
    ship_python_code(posts.sparkSession)
    order, passthrough, keys = order or GATE_ORDER, posts.columns, ["user_id"]
    if clock != "created_at":
        posts, clock = posts.withColumn("_clock", F.coalesce(clock, "created_at")), "_clock"
    if seeds is not None:
        total = F.col("total_posts") if "total_posts" in seeds.columns else F.lit(0)
        seeds = seeds.select("user_id", F.col("recent_posts").cast("long").alias("_seed_count"),
                             F.unix_micros("oldest_at").alias("_seed_oldest"), F.col("bias").cast("double").alias("_seed_bias"),
                             total.cast("long").alias("_seed_seen"))
    if bucket_hours is not None:
        posts = posts.withColumn("_bucket", F.floor(F.unix_micros(order[0]) / (bucket_hours * MICROS_PER_HOUR)).cast("long"))
        narrow = posts.select(*dict.fromkeys(["user_id", "_bucket", "created_at", "score", clock, *order]))
        seeds = _fold(narrow, keys, order, seeds, clock, rule, border_rows, f"user_id long, _bucket long, {_SEED_DDL}")
        keys = ["user_id", "_bucket"]
    schema = StructType([f for f in posts.schema.fields if f.name in passthrough] + GATE_FIELDS)
    return finish_gate(_fold(posts, keys, order, seeds, clock, rule, lambda: post_rows(passthrough), schema), passthrough)


def finish_gate(folded: DataFrame, passthrough: list[str]) -> DataFrame:
    """Derive the after-post state columns from the fold's raw output."""
    flagged = F.col("flagged")
    return (folded
            .withColumn("window_oldest_at", F.timestamp_micros("_window_oldest_us"))
            .withColumn("recent_posts", F.when(flagged, F.lit(0).cast("bigint")).otherwise(F.col("window_posts")))
            .withColumn("oldest_at", F.when(flagged, F.lit(None).cast("timestamp"))
                        .otherwise(F.col("window_oldest_at")))
            .select(*passthrough, "gate_seq", "bias", "window_posts", "window_oldest_at",
                    "enough", "fresh", "extreme", "flagged", "recent_posts", "oldest_at"))


GATE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at", "score",
                "bias", "recent_posts", "flagged"]

ACCEPTED_COLUMNS = ["created_at", "post_id", "text", "user_id", "user_name", "followers", "score",
                    "topic", "kafka_partition", "kafka_offset"]


def author_gate(gated: DataFrame) -> DataFrame:
    return gated.select(*GATE_COLUMNS)


def accepted_posts(gated: DataFrame) -> DataFrame:
    return gated.where(~F.col("flagged")).select(*ACCEPTED_COLUMNS)


def flagged_posts(gated: DataFrame) -> DataFrame:
    return gated.where(F.col("flagged")).select(
        "topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "user_name", "created_at",
        "text", "score", "bias")


def burst_check(gated: DataFrame) -> DataFrame:
    return gated.select(
        "topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at",
        F.col("window_posts").alias("recent_posts"), F.col("window_oldest_at").alias("oldest_at"),
        "bias", "enough", "fresh", "extreme", "flagged")


def running_bias(posts: DataFrame, order: list[str] | None = None, divisor: float = 5.0) -> DataFrame:
    """Lifetime running sum of score / divisor per author, as a running window frame.

    A rows frame from the start of the partition adds rows one at a time in
    order, so the sums equal the gate's sequential bias.
    """
    order = order or GATE_ORDER
    w = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return posts.select("topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at", "score",
                        F.sum(F.col("score") / F.lit(divisor)).over(w).alias("bias"))


def author_state_full(gated: DataFrame) -> DataFrame:
    """State after each author's last post, with that post's time (last_at).

    ``max_by`` over the order key is a partial aggregate, so a very active
    author is reduced map-side before the shuffle.
    """
    last = F.max_by(F.struct("recent_posts", "oldest_at", "bias", "flagged", "created_at"), F.col("gate_seq"))
    return (gated.groupBy("user_id")
            .agg(last.alias("s"), F.max("gate_seq").alias("total_posts"))
            .select("user_id", F.col("s.recent_posts").alias("recent_posts"), F.col("s.oldest_at").alias("oldest_at"),
                    "total_posts", F.col("s.bias").alias("bias"), F.col("s.flagged").alias("should_ignore"),
                    F.col("s.created_at").alias("last_at")))


def author_state(gated: DataFrame) -> DataFrame:
    return author_state_full(gated).drop("last_at")


def valid_authors(state: DataFrame) -> DataFrame:
    return state.where(~F.col("should_ignore")).select("user_id", "recent_posts", "oldest_at", "bias")


def blocked_authors(state: DataFrame) -> DataFrame:
    return state.agg(F.coalesce(F.count_if(F.col("should_ignore")), F.lit(0)).cast("bigint").alias("blocked_authors"))


def exempt_authors(state_full: DataFrame, rule: GateRule = GateRule()) -> DataFrame:
    """Authors whose remembered oldest time is already stale at their last post.

    Only a flag clears remembered times and a stale time prevents flags, so in
    creation-time order such an author can never be blocked again.
    """
    horizon = F.make_dt_interval(secs=F.lit(rule.horizon_us / 1e6))
    return (state_full
            .where(F.col("oldest_at").isNotNull() & (F.col("oldest_at") < F.col("last_at") - horizon))
            .select("user_id", "oldest_at", "last_at", "recent_posts", "bias"))


def restore_gate_state(changelog: DataFrame) -> DataFrame:
    """Current gate state per author from a change log: the newest version per key
    (written_at, then offset); a null value is a deletion."""
    latest = F.max_by(F.col("value"), F.struct("written_at", "kafka_offset"))
    current = changelog.groupBy("record_key").agg(latest.alias("v")).where(F.col("v").isNotNull())
    times = F.col("v.latestTweetsTimes")
    return current.select(
        F.col("record_key").alias("user_id"),
        times.alias("recent_times"),
        F.coalesce(F.size(times), F.lit(0)).cast("bigint").alias("recent_posts"),
        F.timestamp_millis(F.array_min(times)).alias("oldest_at"),
        F.col("v.avgLatestScore").alias("bias"),
        F.col("v.shouldIgnore").alias("should_ignore"),
    )


def verdict_changes(posts: DataFrame, bucket_hours: float | None = None) -> DataFrame:
    """Posts whose verdict differs between the gate in creation order and the gate as posts arrived.

    The live gate takes posts in arrival order and judges them by their arrival time. Copies of a delivery are
    told apart by their turn: the first in one order is compared with the first in the other. ``posts`` is
    read twice.
    """
    copy = ["topic", "kafka_partition", "kafka_offset", "_turn"]
    turn = F.row_number().over(Window.partitionBy(*copy[:3]).orderBy("gate_seq"))
    replayed = gate_posts(posts, bucket_hours=bucket_hours).withColumn("_turn", turn)
    live = gate_posts(posts, order=ARRIVAL_ORDER, clock="ingested_at", bucket_hours=bucket_hours).withColumn("_turn", turn)
    both = replayed.withColumnRenamed("flagged", "replay_flagged").join(live.select(*copy, F.col("flagged").alias("live_flagged")), copy)
    return both.where("live_flagged <> replay_flagged").select(
        *copy[:3], "post_id", "user_id", "created_at", "ingested_at", "score", "live_flagged", "replay_flagged")
