"""Streaming queries over the input tables: each runs its stream to the end of the
available input (``availableNow``) and returns the tables it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gate as g
from ..operators.rolling import ROLLING_COLUMNS
from ..session import new_run_dir
from ..sources.tables import table_path
from ..streaming import chain
from ..streaming import jobs as sj
from . import common


def _run(spark: SparkSession, name: str) -> sj.StreamRun:
    return sj.StreamRun(new_run_dir(spark, name))


def filter_posts_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "filter-stream")
    sj.run_filter_stream(spark, table_path(base, "raw_posts"), common.lexicon(spark, base), run)
    return sj.read_stream_accepted(spark, run)


def stream_author_gate(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "gate-stream")
    sj.run_filter_stream(spark, table_path(base, "raw_posts"), common.lexicon(spark, base), run)
    return g.author_gate(sj.read_gate_rows(spark, run))


def stream_rolling_gate(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "rolling-stream")
    sj.run_filter_stream(spark, table_path(base, "raw_posts"), common.lexicon(spark, base), run, rolling=True)
    return sj.read_rolling_rows(spark, run).select(*ROLLING_COLUMNS)


def author_scores_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "score-stream")
    sj.run_score_stream(spark, table_path(base, "scored_posts"), run)
    return sj.latest_stream_scores(spark, run)


def stream_author_scores(spark: SparkSession, base: str) -> DataFrame:
    return author_scores_stream(spark, base)


def stream_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "dead-letter-stream")
    sj._await([sj.start_filter_dead_letters(spark, table_path(base, "raw_posts"), run),
               sj.start_score_dead_letters(spark, table_path(base, "scored_posts"), run)])
    return sj.read_stream_dead_letters(spark, run)


def stream_ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "ingest-stream")
    sj._await(sj.start_ingest_progress_stream(spark, table_path(base, "raw_posts"),
                                              table_path(base, "scored_posts"), run))
    return sj.read_ingest_progress(spark, run)


def stream_score_snapshots_by_minute(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, "minute-scores")
    sj._await([sj.start_minute_scores(spark, table_path(base, "scored_posts"), run)])
    return sj.read_minute_scores(spark, run)


def stream_posts_to_scores(spark: SparkSession, base: str) -> DataFrame:
    """Both jobs as a chain of streams: raw posts are filtered, and the accepted ones feed each author's score."""
    filtered, scored = _run(spark, "chain-filter"), _run(spark, "chain-scores")
    sj.run_filter_stream(spark, table_path(base, "raw_posts"), common.lexicon(spark, base), filtered)
    sj._await([chain.start_accepted_scores(spark, filtered, scored)])
    return chain.accepted_scores(spark, scored)


def stream_author_blocks(spark: SparkSession, base: str) -> DataFrame:
    """When each author was blocked and released, by the coded and by the rolling rule, as posts arrived."""
    run = _run(spark, "author-blocks")
    sj._await([chain.start_block_stream(spark, table_path(base, "raw_posts"), common.lexicon(spark, base), run)])
    return chain.read_block_log(spark, run)
