"""The coded author gate and the rolling five-post rule on hand-made vectors and random input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.operators.gate import GATE_ORDER, GateRule, gate_posts
from postpulse.operators.rolling import rolling_flags
from tests.builders import T0, one_author, posts

H = dt.timedelta(hours=1)

# (scores, times or None, flagged by the coded gate, flagged by the rolling rule), positions from 1
VECTORS = {
    "inclusive threshold, one-post block": ([1] * 6, None, {5}, {5, 6}),
    "negative side": ([-1] * 5, None, {5}, {5}),
    "bias never decays": ([1] * 5 + [0] * 10, None, {5, 10, 15}, {5}),
    "rounding of ten halves": ([0.5] * 12, None, {11}, set()),
    "one stale time exempts": ([2] * 10, [T0] + [T0 + 25 * H] * 9, set(), {6, 7, 8, 9, 10}),
    "exactly a day old is fresh": ([1] * 5, [T0] + [T0 + 24 * H] * 4, {5}, {5}),
    "just stale": ([1] * 5, [T0] + [T0 + 24 * H + dt.timedelta(milliseconds=1)] * 4, set(), set()),
    "extremes cancel": ([2, -2] * 5, None, set(), set()),
    "old bias hides a swing": ([1] * 5 + [-1] * 5, None, {5}, {5, 10}),
}


def _flag_positions(df, col):
    rows = df.select("post_id", col).collect()
    return {r["post_id"] - 999 for r in rows if r[col]}


def test_edge_vectors_both_rules(spark):
    for name, (scores, times, coded, rolling) in VECTORS.items():
        df = posts(spark, one_author(scores, times))
        assert _flag_positions(gate_posts(df), "flagged") == coded, name
        assert _flag_positions(rolling_flags(df), "rolling_flagged") == rolling, name


def test_state_after_flag_and_counts(spark):
    df = posts(spark, one_author([1] * 6))
    rows = {r["post_id"] - 999: r for r in gate_posts(df).collect()}
    assert rows[5]["recent_posts"] == 0 and rows[5]["oldest_at"] is None and rows[5]["window_posts"] == 5
    assert rows[6]["recent_posts"] == 1 and rows[6]["bias"] == 1.2
    assert [rows[i]["gate_seq"] for i in range(1, 7)] == list(range(1, 7))


def test_late_posts_can_be_judged_by_arrival(spark):
    late = F.when(F.col("post_id") == 1004, F.col("created_at") + F.expr("INTERVAL 2 DAYS"))
    df = posts(spark, one_author([1] * 6)).withColumn("ingested_at", late)
    assert _flag_positions(gate_posts(df), "flagged") == {5}
    assert _flag_positions(gate_posts(df, clock="ingested_at"), "flagged") == {6}


def test_seeded_state_continues(spark):
    seeds = spark.createDataFrame([(1, 4, T0, 0.8)], "user_id BIGINT, recent_posts BIGINT, oldest_at TIMESTAMP, bias DOUBLE")
    df = posts(spark, one_author([1]))
    row = gate_posts(df, seeds=seeds).collect()[0]
    assert row["flagged"] and abs(row["bias"] - 1.0) < 1e-12


def model_gate(seq, rule=GateRule()):
    """Plain model of the coded gate: list of (created µs, score) in order -> flags."""
    count, oldest, bias, out = 0, None, 0.0, []
    for t, s in seq:
        count += 1
        oldest = t if oldest is None else min(oldest, t)
        bias += s / 5
        flag = count >= 5 and oldest >= t - rule.horizon_us and (bias <= -1 or bias >= 1)
        out.append(flag)
        if flag:
            count, oldest = 0, None
    return out


def exact(df):
    """Rows of a gate result with every bit of the bias."""
    return sorted((tuple(map(str, r.asDict().values())) for r in df.collect()))


def test_split_authors_keep_every_bit(spark, data_root):
    from postpulse.functions.text import Lexicon
    from postpulse.operators.gate import ARRIVAL_ORDER
    from postpulse.operators.posts import gate_input
    from postpulse.sources import tables

    base = f"{data_root}/sf0.001"
    real = gate_input(tables.raw_posts(spark, base), Lexicon(tables.sentiment_lexicon(spark, base))).drop("text")
    seeds = real.groupBy("user_id").agg(F.lit(3).alias("recent_posts"), F.min("created_at").alias("oldest_at"),
                                        F.lit(0.7).alias("bias"), F.lit(40).alias("total_posts")).where("user_id % 2 = 0")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)  # authors and buckets cross many batches
    try:
        for options in ({}, {"seeds": seeds}, {"order": ARRIVAL_ORDER, "clock": "ingested_at", "seeds": seeds}):
            assert exact(gate_posts(real, **options, bucket_hours=6)) == exact(gate_posts(real, **options)), options
        whole = exact(gate_posts(real, seeds=seeds))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole == exact(gate_posts(real, seeds=seeds))


post_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 72), st.sampled_from([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0])),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(post_strategy)
def test_gate_matches_plain_model(spark, raw):
    rows = [(u, T0 + h * H, s) for u, h, s in raw]
    df = posts(spark, rows)
    got = {r["post_id"]: r["flagged"] for r in gate_posts(df).collect()}
    expected = {}
    for user in {u for u, _, _ in rows}:
        mine = sorted(((t, 1000 + i, s) for i, (u, t, s) in enumerate(rows) if u == user))
        flags = model_gate([(int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6), s) for t, _, s in mine])
        expected.update({pid: f for (_, pid, _), f in zip(mine, flags)})
    assert got == expected
    assert got == {r["post_id"]: r["flagged"] for r in gate_posts(df, bucket_hours=5).collect()}


def test_gate_order_is_creation_then_id(spark):
    assert GATE_ORDER[:2] == ["created_at", "post_id"]


def test_bucketed_rolling_rule_equals_single_window(spark, data_root):
    import os

    from postpulse.functions.text import Lexicon
    from postpulse.operators.posts import gate_input
    from postpulse.operators.rolling import rolling_flags_split
    from postpulse.sources import tables
    from tests.support import assert_same_rows, spark_frame

    base = os.path.join(data_root, "sf0.01")
    posts_df = gate_input(tables.raw_posts(spark, base), Lexicon(tables.sentiment_lexicon(spark, base)))
    cols = ["topic", "kafka_partition", "kafka_offset", "window_mean", "rolling_flagged"]
    want = spark_frame(rolling_flags(posts_df).select(*cols))
    for minutes in (1, 60 * 24):
        assert_same_rows(spark_frame(rolling_flags_split(posts_df, bucket_minutes=minutes).select(*cols)), want,
                         f"buckets of {minutes} minutes")


def test_comparison_split_by_sequence(spark):
    from pyspark.sql import functions as F

    from postpulse.operators.rolling import rolling_flags_split

    rows = [(u, T0 + (i % 7) * H, s) for i, (u, s) in enumerate(
        [(1, 1.0)] * 23 + [(2, -1.0)] * 9 + [(1, 0.5)] * 11 + [(2, 2.0)] * 6)]
    gated = gate_posts(posts(spark, rows))
    cols = ["post_id", "window_mean", "rolling_flagged"]
    want = sorted(map(tuple, rolling_flags(gated, order=["gate_seq"]).select(*cols).collect()))
    got = sorted(map(tuple, rolling_flags_split(gated, order=["gate_seq"], bucket=F.floor(F.col("gate_seq") / 3))
                     .select(*cols).collect()))
    assert got == want
