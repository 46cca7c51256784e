"""Replayed dead letters and gate verdicts against plain Python models."""

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postpulse.functions.text import Lexicon
from postpulse.operators import gate as g
from postpulse.operators import posts as p
from postpulse.plans.replay import DeadLetterReplay
from postpulse.session import new_run_dir
from postpulse.sources import tables
from postpulse.sources.schemas import schema_of
from tests.support import assert_same_rows, spark_frame

T = dt.datetime(2026, 10, 25, 12)
GOOD = {"post_id": 1, "created_at": 1792804509843, "text": "good", "user_id": 7, "user_name": "n", "followers": None}


def letters(spark, payloads, start=0):
    """Made-up dead letters for the tests, some deliberately corrupted."""
    rows = [("dead", 0, start + i, T + dt.timedelta(seconds=i), "filter", x if x is None or isinstance(x, str) else json.dumps(x),
             "posts.raw", 0, i, "e", None) for i, x in enumerate(payloads)]
    return spark.createDataFrame(rows, schema_of("dead_letters"))


def test_each_letter_has_one_outcome(spark):
    lexicon = Lexicon(spark.createDataFrame([("good", 2, "en")], "term STRING, weight INT, lang STRING"))
    cases = [(GOOD, "accepted"), (GOOD | {"followers": "12"}, "undecodable"), (GOOD | {"post_id": 1.0}, "undecodable"),
             (GOOD | {"text": 5}, "undecodable"), (GOOD | {"text": None}, "invalid"), (GOOD | {"text": "!"}, "unscored"),
             ({k: v for k, v in GOOD.items() if k != "user_name"}, "invalid"), ({}, "invalid"), (None, "undecodable"),
             ("", "undecodable"), ('{"post_id": 1, "te', "undecodable"), ("[1]", "undecodable"), ("null", "undecodable"),
             (GOOD | {"created_at": 10**18}, "invalid"), (GOOD, "accepted"), (GOOD, "accepted"), (GOOD, "flagged"), (GOOD, "accepted")]
    log = letters(spark, [c for c, _ in cases])
    seeds = spark.createDataFrame([(7, 1, T - dt.timedelta(hours=20), -0.2, False)],
                                  "user_id BIGINT, recent_posts BIGINT, oldest_at TIMESTAMP, bias DOUBLE, should_ignore BOOLEAN")
    replay = DeadLetterReplay(new_run_dir(spark, "replay-test"), lexicon)
    replay.run(log.union(log.limit(3)), seeds)
    first = spark_frame(replay.outcomes(spark))
    assert [r.outcome for r in first.sort_values("kafka_offset").itertuples()] == [o for _, o in cases]
    assert set(first[first.outcome == "undecodable"].post_id) == {None} and set(first[first.outcome == "unscored"].user_id) == {7}
    replay.run(log)
    assert_same_rows(spark_frame(replay.outcomes(spark)), first, "a second replay adds nothing")
    replay.run(log.union(letters(spark, [GOOD], start=100)))
    assert replay.outcomes(spark).count() == len(cases) + 1
    state = replay.tables.author_state.as_of(spark, 1).collect()
    assert [(r.user_id, r.total_posts, r.recent_posts) for r in state] == [(7, 6, 2)]
    quarantined = spark.read.parquet(f"{replay.folder}/quarantine").groupBy("outcome").count().collect()
    assert dict(map(tuple, quarantined)) == {k: n for k, n in Counter(o for _, o in cases).items() if k in ("invalid", "undecodable")}


def plain_flags(rows, order, clock):
    """Row number -> flagged, each author's rows judged in order at their clock."""
    by_author, out = defaultdict(list), {}
    for i, r in enumerate(rows):
        by_author[r["user_id"]].append((tuple(r[c] for c in order), i, r))
    for mine in by_author.values():
        times, bias = [], 0.0
        for _, i, r in sorted(mine, key=lambda x: x[:2]):
            times.append(r["created_at"])
            bias += r["score"] / 5
            out[i] = len(times) >= 5 and min(times) >= r[clock] - dt.timedelta(days=1) and abs(bias) >= 1
            if out[i]:
                times = []
    return out


def test_verdict_changes_equal_a_plain_model(spark, data_root):
    base = f"{data_root}/sf0.001"
    posts = p.gate_input(tables.raw_posts(spark, base), Lexicon(tables.sentiment_lexicon(spark, base))).drop("text", "user_name")
    rows = [r.asDict() for r in posts.collect()]
    replayed, live = plain_flags(rows, g.GATE_ORDER, "created_at"), plain_flags(rows, g.ARRIVAL_ORDER, "ingested_at")
    key = lambda r: (r["topic"], r["kafka_partition"], r["kafka_offset"])
    want = Counter((*key(r), live[i], replayed[i]) for i, r in enumerate(rows) if live[i] != replayed[i])
    found = g.verdict_changes(posts).collect()
    assert want and Counter((*key(r), r["live_flagged"], r["replay_flagged"]) for r in found) == want
