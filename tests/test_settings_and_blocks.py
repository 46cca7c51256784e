"""The gate under many settings, and the log of blocks, against plain models over an author's posts."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from postpulse.functions.text import Lexicon
from postpulse.operators.backtest import backtest_gate, gate_settings
from postpulse.operators.gate import ARRIVAL_ORDER, GATE_ORDER
from postpulse.plans import common
from postpulse.plans.reference_sql import REFERENCE_SQL
from postpulse.session import new_run_dir
from postpulse.sources import tables
from postpulse.streaming import chain
from postpulse.streaming import jobs as sj
from tests.support import assert_same_rows, duck, duck_frame, spark_frame
from tests.test_streaming import _split_by_arrival, _stage

DAY = dt.timedelta(days=1)


def _by_author(spark, base, order):
    authors = defaultdict(list)
    for r in common.gate_posts_input(spark, base).select(*common.GATE_INPUT).collect():
        authors[r["user_id"]].append(r)
    for posts in authors.values():
        posts.sort(key=lambda r: tuple(r[c] for c in order))
    return authors


def _coded(posts, min_posts=5, horizon=DAY, threshold=1.0, clock="created_at"):
    times, bias, flags = [], 0.0, []
    for r in posts:
        times.append(r["created_at"])
        bias += r["score"] / min_posts
        flags.append(len(times) >= min_posts and min(times) >= r[clock] - horizon and abs(bias) >= threshold)
        if flags[-1]:
            times = []
    return flags


def _rolling(posts, clock):
    flags = []
    for i, r in enumerate(posts):
        last = posts[max(0, i - 4):i + 1]
        flags.append(len(last) == 5 and min(x["created_at"] for x in last) >= r[clock] - DAY
                     and abs(sum(x["score"] for x in last)) >= 5 - 1e-9)
    return flags


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settings_equal_one_gate_each(spark, data_root, folder):
    base, want = os.path.join(data_root, folder), {}
    authors = _by_author(spark, base, GATE_ORDER)
    for rule in gate_settings():
        flags = {u: _coded(posts, rule.min_posts, dt.timedelta(hours=rule.horizon_hours), rule.threshold) for u, posts in authors.items()}
        kept = [r["score"] for u, posts in authors.items() for r, f in zip(posts, flags[u]) if not f]
        want[rule.min_posts, rule.horizon_hours, rule.threshold] = (
            sum(map(len, flags.values())), sum(map(sum, flags.values())), sum(map(any, flags.values())), sum(kept) / len(kept))
    posts = common.gate_posts_input(spark, base).select(*common.GATE_INPUT)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in backtest_gate(posts, gate_settings()).collect()}
    assert got.keys() == want.keys() and any(w[1] for w in want.values())
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures), key


def test_settings_without_posts(spark, data_root):
    posts = common.gate_posts_input(spark, os.path.join(data_root, "sf0.001")).select(*common.GATE_INPUT).where("false")
    assert [tuple(r)[3:] for r in backtest_gate(posts, gate_settings([5], [24], [1.0])).collect()] == [(0, 0, 0, None)]


def _blocks(rule, user, posts, flags):
    out, i = [], 0
    while i < len(posts):
        if flags[i]:
            j = i
            while j < len(posts) and flags[j]:
                j += 1
            out.append((rule, user, len(out) + 1, posts[i]["ingested_at"], j - i, posts[j]["ingested_at"] if j < len(posts) else None))
            i = j
        i += 1
    return out


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """The feed as four files in arrival order."""
    base, work = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "chain-input")
    return base, work, _split_by_arrival(os.path.join(base, "raw_posts.parquet"), f"{work}/all/raw_posts", 4)


def test_blocks_across_a_restart(spark, arrivals):
    base, work, files = arrivals
    lexicon, run = Lexicon(tables.sentiment_lexicon(spark, base)), sj.StreamRun(new_run_dir(spark, "blocks-test"), max_files_per_trigger=1)
    for upto in (2, 4):
        source = _stage(f"{work}/blocks", "raw_posts", files, upto)
        chain.start_block_stream(spark, source, lexicon, run).awaitTermination()
    want = []
    for user, posts in _by_author(spark, base, ARRIVAL_ORDER).items():
        want += _blocks("coded", user, posts, _coded(posts, clock="ingested_at"))
        want += _blocks("rolling", user, posts, _rolling(posts, "ingested_at"))
    assert {r[0] for r in want} == {"coded", "rolling"}
    key = lambda r: tuple(r)[:3]
    assert sorted(map(tuple, chain.read_block_log(spark, run).collect()), key=key) == sorted(want, key=key)


def test_chained_scores_across_restarts_and_a_repeated_batch(spark, arrivals):
    base, work, files = arrivals
    lexicon = Lexicon(tables.sentiment_lexicon(spark, base))
    filtered, scored = (sj.StreamRun(new_run_dir(spark, n), max_files_per_trigger=1) for n in ("chain-a", "chain-b"))
    chain.start_accepted_scores(spark, filtered, scored).awaitTermination()  # the score job starts before any post is filtered
    assert chain.accepted_scores(spark, scored).count() == 0
    for upto in (1, 3, 4):
        sj.run_filter_stream(spark, _stage(f"{work}/chain", "raw_posts", files, upto), lexicon, filtered)
        if upto != 3:
            chain.start_accepted_scores(spark, filtered, scored).awaitTermination()
    # A batch that the filter job writes again, as after a stop before its commit, is announced again.
    flow = f"{filtered.folder}/accepted_flow/batch_id=1"
    again = spark.createDataFrame(spark.read.parquet(flow).collect(), "rows BIGINT, mean_score DOUBLE")
    again.write.mode("overwrite").parquet(flow)
    chain.start_accepted_scores(spark, filtered, scored).awaitTermination()
    assert_same_rows(spark_frame(chain.accepted_scores(spark, scored)),
                     duck_frame(duck(base), REFERENCE_SQL["stream_posts_to_scores"]), "scores of accepted posts")
    minutes = sj.read_minute_scores(spark, scored)
    assert minutes.groupBy("tick", "user_id").count().where("count > 1").isEmpty()
    assert sj.read_accepted_flow(spark, filtered).where("batch_id IS NOT NULL").count() == 4
