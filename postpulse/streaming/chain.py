"""Streams that build on the filter job's tables: scores of accepted posts, and the log of blocked authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier
from ..operators import gate as g
from ..operators import posts as p
from ..operators import scores as sc
from ..operators.blocks import block_log
from ..operators.rolling import COMPARISON_BUCKET_POSTS
from ..plans.filter_runs import FilterTables
from ..sources import sinks
from .jobs import CHANGES_DDL, StreamRun, records


def start_accepted_scores(spark: SparkSession, filtered: StreamRun, run: StreamRun):
    """Start the score job on the accepted posts that a filter stream writes to ``filtered``.

    The filter job ends each of its batches with a row in ``accepted_flow``; that table is this job's input
    stream. The posts of a finished batch are then summed per author and minute into a part of their own. A
    batch that the filter job repeats is announced again and replaces its part, so either job may stop and
    start at any point. Read the result with ``read_minute_scores`` or ``accepted_scores``.
    """
    finished = filtered.table("accepted_flow")
    spark.createDataFrame([], "rows BIGINT, mean_score DOUBLE").write.mode("ignore").parquet(finished)  # this job may start first
    news = spark.readStream.schema("rows BIGINT, mean_score DOUBLE").option("recursiveFileLookup", "true")
    if run.max_files_per_trigger:
        news = news.option("maxFilesPerTrigger", str(run.max_files_per_trigger))
    batches = news.parquet(finished).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/batch_id=(\d+)/", 1).cast("long").alias("batch_id"))

    def add_scores(batch: DataFrame, _: int) -> None:
        ids = [r["batch_id"] for r in batch.distinct().collect()]  # one number for each batch of the filter job
        if ids:
            posts = FilterTables(filtered.folder).gated_posts(batch.sparkSession).where(F.col("batch_id").isin(ids) & ~F.col("flagged"))
            changes = sc.tick_changes(posts.withColumn("event_time", F.col("created_at")), sc.MINUTE, "event_time", "batch_id")
            sinks.write_partitioned(changes, run.table("score_changes"), ["batch_id"])

    return run.start(batches.writeStream.foreachBatch(add_scores), "accepted_scores")


def accepted_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each author's totals over all accepted posts so far."""
    changes = sinks.read_units(spark, run.table("score_changes"), CHANGES_DDL, "batch_id")
    totals = changes.groupBy("user_id").agg(F.max("last_at").alias("scored_at"), F.sum("posts").alias("total_posts"),
                                            F.sum("score").alias("total_score"))
    return totals.withColumn("avg_score", F.col("total_score") / F.col("total_posts"))


def start_block_stream(spark: SparkSession, source: str | DataFrame, scorer: SentenceClassifier, run: StreamRun,
                       rule: g.GateRule = g.GateRule(), clock: str = "ingested_at"):
    """Start the query that judges posts by the gate and by the rolling rule, both by the time in ``clock``."""
    tables = FilterTables(run.folder)

    def judge(batch: DataFrame, batch_id: int) -> None:
        gated = tables.gate(batch, batch_id, rule, g.ARRIVAL_ORDER, clock)
        # The rolling rule takes the posts in the places that the gate gave them, so copies keep their order.
        posts = gated.select("user_id", "gate_seq", "created_at", "ingested_at", "score")
        tables.roll(posts, batch_id, ["gate_seq"], clock, bucket=F.floor(F.col("gate_seq") / COMPARISON_BUCKET_POSTS))

    posts = p.gate_input(records(spark, source, "raw_posts", run), scorer)
    return run.start(posts.writeStream.foreachBatch(judge), "author_blocks")


def read_block_log(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every block of an author so far, by the coded and by the rolling rule."""
    posts = FilterTables(run.folder).gated_posts(spark)
    rolled = spark.read.parquet(run.table("rolling_posts"))
    flagged = lambda df, rule: df.where("flagged").select(F.lit(rule).alias("rule"), "user_id", "gate_seq", "ingested_at")
    return block_log(flagged(posts, "coded").unionByName(flagged(rolled, "rolling")), posts)
