"""Queries of the filter job: raw posts to accepted posts through validation, scoring and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import has_sentence, score_text, sentence_rows
from ..operators import gate as g
from ..operators import posts as p
from ..operators import rolling as r
from ..operators.backtest import backtest_gate, gate_settings
from ..operators.threads import reply_threads as threads_of
from ..session import new_run_dir
from ..sources import tables
from . import common


def narrow_posts(spark: SparkSession, base: str) -> DataFrame:
    return p.narrow_posts(tables.raw_posts(spark, base))


def validate_posts(spark: SparkSession, base: str) -> DataFrame:
    return p.validate_posts(tables.raw_posts(spark, base))


def split_failures(spark: SparkSession, base: str) -> DataFrame:
    return p.split_failures(tables.raw_posts(spark, base))


def dead_letter_rows(spark: SparkSession, base: str) -> DataFrame:
    return p.filter_dead_letters(tables.raw_posts(spark, base))


def split_sentences(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.raw_posts(spark, base).select("topic", "kafka_partition", "kafka_offset",
                                               F.col("Id").alias("post_id"), "Text")
    return sentence_rows(raw, "Text", ["topic", "kafka_partition", "kafka_offset", "post_id"])


def classify_sentences(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.raw_posts(spark, base).select("topic", "kafka_partition", "kafka_offset",
                                               F.col("Id").alias("post_id"), "Text")
    rows = sentence_rows(raw, "Text", ["topic", "kafka_partition", "kafka_offset", "post_id"],
                         common.lexicon(spark, base))
    return rows.select("topic", "kafka_partition", "kafka_offset", "post_id", "position", "value", "label")


def score_posts(spark: SparkSession, base: str) -> DataFrame:
    s = common.scored_raw(spark, base)
    return s.select("topic", "kafka_partition", "kafka_offset", "post_id", "sentences", "score")


def drop_unscored(spark: SparkSession, base: str) -> DataFrame:
    return common.gate_posts_input(spark, base)


def key_by_author(spark: SparkSession, base: str) -> DataFrame:
    return p.key_by_author(common.gate_posts_input(spark, base))


def author_gate(spark: SparkSession, base: str) -> DataFrame:
    return g.author_gate(common.gated(spark, base))


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    return g.accepted_posts(common.gated(spark, base, content=True))


def flagged_posts(spark: SparkSession, base: str) -> DataFrame:
    return g.flagged_posts(common.gated(spark, base, content=True))


def running_bias(spark: SparkSession, base: str) -> DataFrame:
    """Each author's running bias, as the gate adds it up; very active authors are spread over tasks."""
    return common.gated(spark, base).select("topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at",
                                            "score", "bias")


def burst_check(spark: SparkSession, base: str) -> DataFrame:
    return g.burst_check(common.gated(spark, base))


def author_state(spark: SparkSession, base: str) -> DataFrame:
    return g.author_state(common.gated(spark, base))


def valid_authors(spark: SparkSession, base: str) -> DataFrame:
    return g.valid_authors(g.author_state(common.gated(spark, base)))


def blocked_authors(spark: SparkSession, base: str) -> DataFrame:
    return g.blocked_authors(g.author_state(common.gated(spark, base)))


def exempt_authors(spark: SparkSession, base: str) -> DataFrame:
    return g.exempt_authors(g.author_state_full(common.gated(spark, base)))


def rolling_gate(spark: SparkSession, base: str) -> DataFrame:
    return r.rolling_gate(common.gate_posts_input(spark, base))


def rolling_gate_accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    return r.rolling_gate_accepted_posts(common.gate_posts_input(spark, base))


def gate_rule_comparison(spark: SparkSession, base: str) -> DataFrame:
    return r.gate_rule_comparison(common.gated(spark, base))


def restore_gate_state(spark: SparkSession, base: str) -> DataFrame:
    return g.restore_gate_state(tables.gate_changelog(spark, base))


def resume_author_gate(spark: SparkSession, base: str) -> DataFrame:
    seeds = g.restore_gate_state(tables.gate_changelog(spark, base))
    return g.author_gate(g.gate_posts(common.gate_posts_input(spark, base).select(*common.GATE_INPUT), seeds=seeds))


def accepted_author_averages(spark: SparkSession, base: str) -> DataFrame:
    """Each author's average sentiment once their flagged posts are removed."""
    acc = common.gated(spark, base).where(~F.col("flagged"))
    return (acc.groupBy("user_id")
            .agg(F.count("*").alias("accepted_posts"), F.sum("score").alias("total_score"))
            .withColumn("avg_score", F.col("total_score") / F.col("accepted_posts")))


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw post with its outcome: dead letter, unscored, flagged or accepted.

    Invalid and unscored rows never reach the gate; the gate's rows are unioned
    back so every input row appears exactly once.
    """
    scored = common.scored_raw(spark, base)
    early = scored.where(~F.col("valid") | ~has_sentence(F.col("text"))).select(
        "topic", "kafka_partition", "user_id", "score",
        F.when(~F.col("valid"), "dead_letter").otherwise("unscored").alias("outcome"))
    gated = g.gate_posts(p.drop_unscored(scored).select(*common.GATE_INPUT))
    late = gated.select("topic", "kafka_partition", "user_id", "score",
                        F.when(F.col("flagged"), "flagged").otherwise("accepted").alias("outcome"))
    return early.unionByName(late)


def _outcome_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    o = F.col("outcome")
    return df.groupBy(*keys).agg(
        F.count("*").alias("input_rows"),
        F.count_if(o == "dead_letter").alias("dead_letters"),
        F.count_if(o == "unscored").alias("unscored"),
        F.count_if(o == "flagged").alias("flagged"),
        F.count_if(o == "accepted").alias("accepted"),
        F.avg(F.when(o == "accepted", F.col("score"))).alias("accepted_avg_score"),
    )


def post_accounting(spark: SparkSession, base: str) -> DataFrame:
    return _outcome_counts(_outcomes(spark, base), ["topic", "kafka_partition"]).drop("accepted_avg_score")


def author_filter_report(spark: SparkSession, base: str) -> DataFrame:
    scored = common.scored_raw(spark, base)
    early = scored.where(~F.col("valid") | ~has_sentence(F.col("text"))).select(
        "user_id", "score", F.lit(None).cast("bigint").alias("gate_seq"),
        F.lit(None).cast("boolean").alias("flagged"),
        F.when(~F.col("valid"), "dead_letter").otherwise("unscored").alias("outcome"))
    gated = g.gate_posts(p.drop_unscored(scored).select(*common.GATE_INPUT))
    late = gated.select("user_id", "score", "gate_seq", "flagged",
                        F.when(F.col("flagged"), "flagged").otherwise("accepted").alias("outcome"))
    rows = early.unionByName(late)
    o = F.col("outcome")
    return rows.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.count_if(o == "dead_letter").alias("dead_letters"),
        F.count_if(o == "unscored").alias("unscored"),
        F.count_if(o == "flagged").alias("flagged"),
        F.count_if(o == "accepted").alias("accepted"),
        F.avg(F.when(o == "accepted", F.col("score"))).alias("accepted_avg_score"),
        F.max_by("flagged", "gate_seq").alias("should_ignore"),
    )


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = tables.documents(spark, base).select("doc_id", "text")
    return score_text(docs, "text", common.lexicon(spark, base)).select("doc_id", "sentences", "score")


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per author: posts the gate sees, their share of all gate posts, and the rank by volume.

    The gate folds each author's posts in one task, so the largest share is the
    largest single task of the filter job; this sizes it before a run.
    """
    posts = common.gate_posts_input(spark, base)
    per_author = posts.groupBy("user_id").agg(F.count("*").alias("posts"))
    # Rank = 1 + authors with more posts, from a histogram of post counts: distinct
    # counts are few (at most about sqrt(2 x rows)), so no global sort of authors is needed.
    histogram = per_author.groupBy("posts").agg(F.count("*").alias("_authors"))
    above = F.sum("_authors").over(Window.orderBy(F.col("posts").desc())
                                   .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum(F.col("posts") * F.col("_authors")).over(Window.partitionBy())
    ranks = histogram.select("posts", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("volume_rank"),
                             total.alias("_total"))
    # Most authors share the count 1, so the small histogram is broadcast instead of shuffling on the count.
    return per_author.join(F.broadcast(ranks), "posts").select(
        "user_id", "posts", (F.col("posts") / F.col("_total")).alias("share"), "volume_rank")


def accepted_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC creation day: accepted posts, their mean score and distinct authors."""
    acc = common.gated(spark, base).where(~F.col("flagged"))
    return (acc.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count("*").alias("accepted_posts"), F.avg("score").alias("avg_score"),
                 F.count_distinct("user_id").alias("authors")))


def latest_posts(spark: SparkSession, base: str) -> DataFrame:
    return p.latest_posts(tables.raw_posts(spark, base))


def coin_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day and coin named by cashtag: accepted posts, their authors and their mean score."""
    raw = tables.raw_posts(spark, base)
    posts = p.with_validation(p.narrow_posts(raw, p.cashtags())).where(F.col("valid") & has_sentence(F.col("text")))
    scored = score_text(posts, "text", common.lexicon(spark, base)).select(*common.GATE_INPUT, "coins")
    accepted = g.gate_posts(scored, bucket_hours=common.author_buckets(raw)).where("NOT flagged")
    named = accepted.select(F.to_date("created_at").alias("day"), F.explode("coins").alias("coin"), "user_id", "score")
    return named.groupBy("day", "coin").agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"),
                                            F.avg("score").alias("avg_score"))


def live_gate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose gate verdict changes when history is replayed in creation order."""
    path = f"{new_run_dir(spark, 'gate-audit')}/posts"
    common.gate_posts_input(spark, base).select(*common.GATE_INPUT).write.parquet(path)  # scored once for both judgements
    return g.verdict_changes(spark.read.parquet(path), common.author_buckets(tables.raw_posts(spark, base)))


def backtest_gate_settings(spark: SparkSession, base: str) -> DataFrame:
    """What the author gate would flag under other minimum counts, horizons and thresholds."""
    path = f"{new_run_dir(spark, 'gate-backtest')}/posts"
    common.gate_posts_input(spark, base).select(*common.GATE_INPUT).write.parquet(path)
    return backtest_gate(spark.read.parquet(path), gate_settings())


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """Threads of replies: their size, depth and authors, and the sentiment of the opening post and of its answers."""
    latest = p.latest_posts(tables.raw_posts(spark, base), "InReplyToStatusId").where("post_id IS NOT NULL")
    answered = F.when(F.col("InReplyToStatusId") != -1, F.col("InReplyToStatusId"))
    return threads_of(score_text(latest, "text", common.lexicon(spark, base)).withColumn("answered", answered))
