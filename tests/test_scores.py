"""Score job: totals, snapshots and dashboard figures against brute-force definitions."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import scores as sc
from postpulse.operators.dashboard import daily_dashboard_series, dashboard
from postpulse.operators.gate import author_state, gate_posts
from tests.builders import posts

T = dt.datetime(2026, 11, 14, 10, 0, 0)
M = dt.timedelta(minutes=1)

SCORED_DDL = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key BIGINT, ingested_at TIMESTAMP, "
              "value STRUCT<created_at: TIMESTAMP, post_id: BIGINT, text: STRING, user_id: BIGINT, "
              "user_name: STRING, followers: INT, score: DOUBLE>")


def scored(spark):
    nan = float("nan")
    rows = [  # (user, created_at or None, score, partition); made-up records for the test
        (1, T, 1.0, 0), (1, T + dt.timedelta(seconds=30), -0.5, 0), (1, T + 3 * M, 2.0, 1),
        (2, T + M, 0.5, 2), (2, None, 1.5, 2), (2, T + M, 0.5, 2), (3, T, nan, 3), (3, T, None, 3),
        (4, T + 2 * M, 0.0, 0),
    ]
    out = [("posts.scored", p, i, u, T + 5 * M, (c, 100 + i, "t", u, "n", None, s)) for i, (u, c, s, p) in
           enumerate(rows)]
    out.append(("posts.scored", 1, 99, 7, T + 6 * M, None))
    return spark.createDataFrame(out, SCORED_DDL)


def brute_snapshots(valid_rows, step=M):
    first = min(r["event_time"] for r in valid_rows)
    last = max(r["event_time"] for r in valid_rows)
    tick = first - (first - dt.datetime(1970, 1, 1)) % step + step
    out = set()
    while tick <= last + step:
        for u in {r["user_id"] for r in valid_rows}:
            mine = [r for r in valid_rows if r["user_id"] == u and r["event_time"] < tick]
            if mine:
                s = sum(r["score"] for r in mine)
                out.add((tick, u, len(mine), round(s, 9), max(r["event_time"] for r in mine)))
        tick += step
    return out


def test_snapshots_at_other_intervals(spark):
    valid = sc.valid_scored(scored(spark))
    for step in (dt.timedelta(seconds=20), 2 * M):
        got = {(r["tick"], r["user_id"], r["total_posts"], round(r["total_score"], 9), r["last_at"])
               for r in sc.score_snapshots(valid, step).collect()}
        assert got == brute_snapshots(valid.collect(), step)


def test_snapshots_at_intervals_that_do_not_divide_a_day(spark):
    # Made-up posts over nine days.
    rows = [("t", 0, i, i % 2, at, (at, i, "x", i % 2, "n", None, 0.5 * i)) for i, at in enumerate(T + dt.timedelta(days=d) for d in (0, 1, 4, 9))]
    valid = sc.valid_scored(spark.createDataFrame(rows, SCORED_DDL))
    for step in (dt.timedelta(hours=7), dt.timedelta(hours=36)):
        got = {(r["tick"], r["user_id"], r["total_posts"], round(r["total_score"], 9), r["last_at"])
               for r in sc.score_snapshots(valid, step).collect()}
        assert got == brute_snapshots(valid.collect(), step)


def test_snapshots_against_definition(spark):
    valid = sc.valid_scored(scored(spark))
    rows = valid.collect()
    assert len(rows) == 7
    got = {(r["tick"], r["user_id"], r["total_posts"], round(r["total_score"], 9), r["last_at"])
           for r in sc.score_snapshots(valid).collect()}
    assert got == brute_snapshots(rows)
    changed = {(r["tick"], r["user_id"]) for r in sc.changed_score_snapshots(valid).collect()}
    assert changed <= {(t, u) for t, u, *_ in got}
    last_tick = max(t for t, *_ in got)
    final = {(u, n, s) for t, u, n, s, _ in got if t == last_tick}
    assert final == {(r["user_id"], r["total_posts"], round(r["total_score"], 9))
                     for r in sc.author_scores(valid).collect()}


def test_snapshots_of_few_authors_are_made_by_several_tasks(spark):
    # Two made-up posts three days apart: two changes that stand for 4,321 snapshots.
    rows = [("t", 0, i, 1, at, (at, i, "x", 1, "n", None, 1.0)) for i, at in enumerate([T, T + dt.timedelta(days=3)])]
    snapshots = sc.score_snapshots(sc.valid_scored(spark.createDataFrame(rows, SCORED_DDL)))
    sizes = [r["count"] for r in snapshots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * 1440 + 1 and max(sizes) <= 2 * 1440


def test_latest_score_and_empty_input(spark):
    valid = sc.valid_scored(scored(spark))
    r = sc.latest_score(valid).collect()[0]
    assert r["posts"] == 7 and abs(r["score"] - 5.0 / 7) < 1e-12 and r["partitions_received"] == 3
    empty = sc.latest_score(valid.limit(0)).collect()[0]
    assert (empty["score"], empty["posts"], empty["scored_at"], empty["partitions_received"]) == (None, 0, None, 0)


def test_average_for_days_window_edges(spark):
    valid = sc.valid_scored(scored(spark))
    r = sc.average_score_for_days(valid, days=1, as_of=T + 3 * M).collect()[0]
    assert r["posts"] == 7 - 1 + 1 - 1  # the row at exactly as_of counts, the record-time row (T+5m) does not
    r = sc.average_score_for_days(valid, days=1, as_of=T).collect()[0]
    assert r["posts"] == 1 and r["avg_score"] == 1.0


def test_resume_totals_keep_nan(spark):
    saved = spark.createDataFrame([(1, 10, 5.0, None), (9, 3, float("nan"), None)],
                                  "user_id BIGINT, total_posts BIGINT, total_score DOUBLE, scored_at TIMESTAMP")
    got = {r["user_id"]: r for r in sc.resume_author_scores(saved, sc.valid_scored(scored(spark))).collect()}
    assert got[1]["total_posts"] == 13 and abs(got[1]["total_score"] - 7.5) < 1e-12
    assert got[9]["total_posts"] == 3 and got[9]["total_score"] != got[9]["total_score"]
    assert got[4]["total_posts"] == 1


def test_dashboard_series_last_day_equals_dashboard(spark):
    base = dt.datetime(2026, 11, 15, 8, 0)
    gated = gate_posts(posts(spark, [(1, base, 1.0)] * 5 + [(2, base, -1.0)] * 3))
    valid = sc.valid_scored(scored(spark))
    dash = dashboard(valid, author_state(gated)).collect()[0]
    series = daily_dashboard_series(valid, gated).orderBy("day").collect()
    last = series[-1]
    assert last["day"] == dt.date(2026, 11, 15)
    assert (last["posts_analyzed"], last["blocked_authors"]) == (dash["posts_analyzed"], dash["blocked_authors"])
    assert abs(last["avg_monthly_score"] - dash["avg_monthly_score"]) < 1e-12
    assert series[0]["blocked_authors"] == 0
