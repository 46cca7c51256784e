"""Streams equal their batch forms, whatever the batch boundaries, across a restart."""

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import Lexicon
from postpulse.operators import gate as g
from postpulse.operators import posts as p
from postpulse.operators import scores as sc
from postpulse.operators.dead_letters import score_dead_letters
from postpulse.operators.rolling import SUM_TOLERANCE
from postpulse.session import new_run_dir
from postpulse.sources import tables
from postpulse.sources.schemas import schema_of
from postpulse.streaming import jobs as sj
from tests.support import assert_same_rows, spark_frame


def _split_by_arrival(src: str, dest: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival order, with rising modification times."""
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[("ingested_at", "ascending"), ("topic", "ascending"),
                                              ("kafka_partition", "ascending"), ("kafka_offset", "ascending")])
    table = table.take(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def stream_inputs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    work = new_run_dir(spark, "stream-input")
    staged = {}
    for name in ["raw_posts", "scored_posts"]:
        staged[name] = _split_by_arrival(os.path.join(base, f"{name}.parquet"), f"{work}/all/{name}", 4)
    return base, work, staged


def _stage(work: str, name: str, files: list[str], upto: int) -> str:
    dest = f"{work}/live/{name}"
    os.makedirs(dest, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(dest, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (os.stat(path).st_mtime,) * 2)
    return dest


def test_filter_stream_equals_batch_in_arrival_order_across_restart(spark, stream_inputs):
    base, work, staged = stream_inputs
    lexicon = Lexicon(tables.sentiment_lexicon(spark, base))
    run = sj.StreamRun(new_run_dir(spark, "filter-stream-test"), max_files_per_trigger=1)
    source = _stage(work, "raw_posts", staged["raw_posts"], 2)
    sj.run_filter_stream(spark, source, lexicon, run)
    _stage(work, "raw_posts", staged["raw_posts"], 4)
    sj.run_filter_stream(spark, source, lexicon, run)

    batch = g.gate_posts(p.gate_input(tables.raw_posts(spark, base), lexicon), order=g.ARRIVAL_ORDER)
    assert_same_rows(spark_frame(g.author_gate(sj.read_gate_rows(spark, run))),
                     spark_frame(g.author_gate(batch)), "stream gate")
    assert_same_rows(spark_frame(sj.read_stream_accepted(spark, run)), spark_frame(g.accepted_posts(batch)),
                     "stream accepted")
    state = spark_frame(sj.current_author_state(spark, run).select(
        "user_id", "recent_posts", "oldest_at", "total_posts", "bias", "should_ignore"))
    assert_same_rows(state, spark_frame(g.author_state(batch)), "author state")
    dead = spark_frame(sj.read_stream_dead_letters(spark, run))
    assert_same_rows(dead, spark_frame(p.filter_dead_letters(tables.raw_posts(spark, base))), "dead letters")


def test_rolling_stream_equals_window_in_arrival_order(spark, stream_inputs):
    base, work, staged = stream_inputs
    lexicon = Lexicon(tables.sentiment_lexicon(spark, base))
    run = sj.StreamRun(new_run_dir(spark, "rolling-stream-test"), max_files_per_trigger=1)
    source = _stage(work, "raw_posts", staged["raw_posts"], 4)
    sj.run_filter_stream(spark, source, lexicon, run, rolling=True)
    got = sj.read_rolling_rows(spark, run).select("topic", "kafka_partition", "kafka_offset", "flagged")
    from postpulse.operators.rolling import rolling_flags
    want = rolling_flags(p.gate_input(tables.raw_posts(spark, base), lexicon), order=g.ARRIVAL_ORDER).select(
        "topic", "kafka_partition", "kafka_offset", F.col("rolling_flagged").alias("flagged"))
    assert_same_rows(spark_frame(got), spark_frame(want), "rolling stream")
    assert SUM_TOLERANCE > 0


def test_score_stream_equals_batch_across_restart(spark, stream_inputs):
    base, work, staged = stream_inputs
    run = sj.StreamRun(new_run_dir(spark, "score-stream-test"), max_files_per_trigger=1)
    source = _stage(work, "scored_posts", staged["scored_posts"], 3)
    sj.run_score_stream(spark, source, run)
    _stage(work, "scored_posts", staged["scored_posts"], 4)
    sj.run_score_stream(spark, source, run)
    scored = tables.scored_posts(spark, base)
    assert_same_rows(spark_frame(sj.latest_stream_scores(spark, run)),
                     spark_frame(sc.author_scores(sc.valid_scored(scored))), "stream scores")
    dead = spark_frame(sj.read_stream_dead_letters(spark, run))
    assert_same_rows(dead, spark_frame(score_dead_letters(scored)), "score dead letters")


def test_accepted_flow_adds_up(spark, stream_inputs):
    base, work, staged = stream_inputs
    lexicon = Lexicon(tables.sentiment_lexicon(spark, base))
    run = sj.StreamRun(new_run_dir(spark, "observe-stream-test"), max_files_per_trigger=1)
    source = _stage(work, "raw_posts", staged["raw_posts"], 4)
    sj.run_filter_stream(spark, source, lexicon, run)
    seen = sj.read_accepted_flow(spark, run).collect()
    accepted = sj.read_stream_accepted(spark, run)
    total = sum(o["rows"] for o in seen)
    assert len(seen) == 4 and total == accepted.count()
    weighted = sum(o["rows"] * o["mean_score"] for o in seen if o["rows"])
    assert abs(weighted / total - accepted.agg(F.avg("score")).first()[0]) < 1e-9


def test_state_read_from_checkpoints(spark, stream_inputs):
    base, work, staged = stream_inputs
    run = sj.StreamRun(new_run_dir(spark, "state-read-test"))
    sj.run_score_stream(spark, _stage(work, "scored_posts", staged["scored_posts"], 4), run)
    want = spark_frame(sc.author_scores(sc.valid_scored(tables.scored_posts(spark, base))))
    got = spark_frame(sj.read_checkpoint_scores(spark, run).select(
        "user_id", "scored_at", "total_posts", "total_score", "avg_score"))
    assert_same_rows(got, want, "checkpoint scores")


def test_scheduled_scores_are_emitted_without_new_input(spark, stream_inputs):
    base, work, staged = stream_inputs
    run = sj.StreamRun.every(new_run_dir(spark, "idle-stream-test"), "2 seconds")
    queries = sj.start_score_stream(spark, _stage(work, "scored_posts", staged["scored_posts"], 4), run)
    totals, deadline = queries[-1], time.monotonic() + 120
    try:
        while not any(x["batchId"] >= 2 for x in totals.recentProgress) and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    authors = sc.author_scores(sc.valid_scored(tables.scored_posts(spark, base))).count()
    emitted = (spark.read.parquet(run.table("score_snapshots")).where("batch_id BETWEEN 1 AND 2")
               .groupBy("batch_id").agg(F.count("*"), F.count_distinct("user_id"), F.max("tick").alias("tick")).orderBy("batch_id").collect())
    assert [tuple(r)[:3] for r in emitted] == [(1, authors, authors), (2, authors, authors)]
    assert emitted[0]["tick"] < emitted[1]["tick"]


def test_scheduled_run_settings():
    run = sj.StreamRun.every("/shared/jobs/score", "1 minute")
    assert (run.available_now, run.processing_time) == (False, "1 minute")
    assert run.checkpoint("author_scores") == "/shared/jobs/score/checkpoints/author_scores"


@pytest.mark.parametrize("parts,reverse", [(1, False), (4, False), (3, True)])
def test_minute_scores_equal_snapshots_however_batches_are_cut(spark, stream_inputs, parts, reverse):
    base, _, _ = stream_inputs
    source = new_run_dir(spark, "minute-input")
    files = _split_by_arrival(f"{base}/scored_posts.parquet", f"{source}/all", parts)[::-1 if reverse else 1]
    run = sj.StreamRun(new_run_dir(spark, "minute-scores-test"), max_files_per_trigger=1)
    os.makedirs(f"{source}/live")
    for path in files:  # the job is started anew for every file, the oldest posts last in one case
        os.link(path, f"{source}/live/{os.path.basename(path)}")
        sj._await([sj.start_minute_scores(spark, f"{source}/live", run)])
    want = sc.score_snapshots(sc.valid_scored(tables.scored_posts(spark, base)))
    keys = ["tick", "user_id", "total_posts", "last_at"]
    got = sj.read_minute_scores(spark, run)
    assert got.count() == want.count() and got.select(keys).exceptAll(want.select(keys)).isEmpty()
    worst = got.join(want.select("tick", "user_id", F.col("total_score").alias("s")), ["tick", "user_id"]).agg(F.max(F.abs(F.col("total_score") - F.col("s"))))
    assert worst.first()[0] < 1e-9


def test_minute_scores_of_few_authors_are_read_by_several_tasks(spark):
    # Two made-up posts three days apart: two stored changes that stand for 4,321 rows.
    run, first = sj.StreamRun(new_run_dir(spark, "few-authors-test")), dt.datetime(2026, 11, 3, 12)
    rows = [("t", 0, i, 1, at, (at, i, "x", 1, "n", None, 1.0)) for i, at in enumerate([first, first + dt.timedelta(days=3)])]
    source = new_run_dir(spark, "few-authors-input")
    spark.createDataFrame(rows, schema_of("scored_posts")).write.parquet(source)
    sj._await([sj.start_minute_scores(spark, source, run)])
    sizes = [r["count"] for r in sj.read_minute_scores(spark, run).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * 1440 + 1 and max(sizes) <= 2 * 1440


def test_minutes_pass_without_new_input(spark, stream_inputs):
    base, work, staged = stream_inputs
    run = sj.StreamRun(new_run_dir(spark, "idle-minutes-test"))
    sj._await([sj.start_minute_scores(spark, _stage(work, "scored_posts", staged["scored_posts"], 4), run)])
    last = sj.read_minute_scores(spark, run).agg(F.max("tick")).first()[0]
    later = sj.read_minute_scores(spark, run, now=last + dt.timedelta(minutes=3, seconds=59)).where(F.col("tick") > F.lit(last))
    authors = sc.author_scores(sc.valid_scored(tables.scored_posts(spark, base))).count()
    assert [r[1] for r in later.groupBy("tick").count().orderBy("tick").collect()] == [authors] * 3
    early = sj.read_minute_scores(spark, run, now=last - dt.timedelta(days=2))
    assert early.agg(F.max("tick")).first()[0] == last - dt.timedelta(days=2)
