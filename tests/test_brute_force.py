"""Queries without reference SQL, checked against direct definitions on the given tables."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from postpulse.operators import gate as g
from postpulse.operators import scores as sc
from postpulse.operators.dashboard import daily_dashboard_series, format_report
from postpulse.plans import common, filter_queries, score_queries
from postpulse.sources import tables

UTC = dt.timezone.utc


def test_ingest_rate_at_sampled_polls(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {(r["topic"], r["polled_at"]): (r["progress"], r["rate"])
           for r in score_queries.ingest_rate(spark, base).collect()}
    rows = [(r["topic"], r["kafka_partition"], r["kafka_offset"], r["ingested_at"])
            for r in tables.raw_posts(spark, base).select("topic", "kafka_partition", "kafka_offset",
                                                          "ingested_at").collect()]

    def progress(topic, poll):
        best = {}
        for t, p, o, ts in rows:
            if t == topic and ts <= poll:
                best[p] = max(best.get(p, -1), o)
        return sum(v + 1 for v in best.values())

    for topic in {r[0] for r in rows}:
        times = [ts for t, _, _, ts in rows if t == topic]
        first = dt.datetime.fromtimestamp(-(-min(times).timestamp() // 5) * 5)
        last = dt.datetime.fromtimestamp(-(-max(times).timestamp() // 5) * 5)
        n_polls = int((last - first).total_seconds() // 5) + 1
        assert sum(1 for k in got if k[0] == topic) == n_polls
        assert got[(topic, first)][1] is None
        rng = random.Random(3)
        for _ in range(40):
            poll = first + dt.timedelta(seconds=5 * rng.randrange(1, n_polls))
            prog, rate = got[(topic, poll)]
            before = progress(topic, poll - dt.timedelta(seconds=5))
            assert prog == progress(topic, poll) and abs(rate - (prog - before) / 5) < 1e-12


def test_dead_letter_payloads(spark, data_root):
    base = os.path.join(data_root, "odd")
    dead = filter_queries.dead_letter_rows(spark, base).collect()
    narrow = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r
              for r in filter_queries.narrow_posts(spark, base).collect()}
    invalid = [k for k, r in narrow.items() if None in (r["post_id"], r["text"], r["user_id"], r["user_name"],
                                                         r["created_at"])]
    assert len({(d["topic"], d["partition"], d["offset"]) for d in dead}) == len(invalid)
    for d in dead:
        src = narrow[(d["topic"], d["partition"], d["offset"])]
        payload = json.loads(bytes(d["payload"]).decode("utf-8"))
        assert set(payload) == {"post_id", "created_at", "text", "user_id", "user_name", "followers"}
        assert (payload["post_id"], payload["text"], payload["user_id"]) == (src["post_id"], src["text"],
                                                                              src["user_id"])
        assert d["stage"] == "filter" and d["exception"] and d["stacktrace"] is None


def test_format_report_text(spark):
    dash = spark.createDataFrame(
        [(0.8125, None, 1234567, 0, -1.5, 3, 10, dt.datetime(2026, 11, 15, 23, 55))],
        "avg_monthly_score DOUBLE, avg_daily_score DOUBLE, posts_analyzed BIGINT, blocked_authors BIGINT, "
        "latest_score DOUBLE, latest_partitions_received INT, latest_posts BIGINT, latest_scored_at TIMESTAMP")
    r = format_report(dash).collect()[0]
    assert tuple(r) == ("Positive (0.8125)", None, "1,234,567", "0", "Very negative", "-1.5", "2026-11-15 23:55:00")


def test_daily_series_sampled_days(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    valid = common.valid_scored(spark, base)
    gated = common.gated(spark, base)
    series = {r["day"]: r for r in daily_dashboard_series(valid, gated).collect()}
    assert len(series) == 14
    for day in sorted(series):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=UTC)
        daily = sc.average_score_for_days(valid, 1, end).collect()[0]
        monthly = sc.average_score_for_days(valid, 30, end).collect()[0]
        assert series[day]["avg_daily_score"] == daily["avg_score"] or abs(
            series[day]["avg_daily_score"] - daily["avg_score"]) < 1e-12
        assert abs(series[day]["avg_monthly_score"] - monthly["avg_score"]) < 1e-12
        assert series[day]["posts_analyzed"] == valid.where(F.col("event_time") <= F.lit(end)).count()
        prefix = g.gate_posts(common.gate_posts_input(spark, base).where(F.col("created_at") < F.lit(end)))
        blocked = g.author_state(prefix).where("should_ignore").count()
        assert series[day]["blocked_authors"] == blocked


def test_resumed_gate_law(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    seeds = g.restore_gate_state(tables.gate_changelog(spark, base))
    resumed = g.gate_posts(common.gate_posts_input(spark, base), seeds=seeds)
    first = resumed.groupBy("user_id").agg(F.min("created_at").alias("first_at"))
    stale = (seeds.join(first, "user_id")
             .where(F.col("oldest_at") < F.col("first_at") - F.expr("INTERVAL 24 HOURS")).select("user_id"))
    assert stale.count() > 0
    assert resumed.join(stale, "user_id").where("flagged").count() == 0
    assert resumed.count() == common.gate_posts_input(spark, base).count()


def test_model_scores_are_sentence_means(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = score_queries.model_score_posts(spark, base)
    lex = filter_queries.score_posts(spark, base)
    keys = ["topic", "kafka_partition", "kafka_offset", "post_id"]
    joined = got.alias("m").join(lex.alias("l"), keys)
    assert joined.where("m.sentences != l.sentences").count() == 0
    assert got.where("score < -2 OR score > 2 OR (sentences = 0 AND score IS NOT NULL)").count() == 0
    assert got.count() == lex.count()
