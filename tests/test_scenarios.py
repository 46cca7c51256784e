"""End-to-end scenarios of the filter and score jobs on records built in the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from postpulse.functions.text import Lexicon
from postpulse.operators import gate as g
from postpulse.operators import posts as p
from postpulse.operators import scores as sc
from postpulse.sources.schemas import RAW_POSTS_DDL, schema_of
from tests.test_scores import SCORED_DDL

T = dt.datetime(2026, 11, 3, 9, 0, 0)


def raw_posts(spark, texts_and_times, user=1):
    """Raw records carrying only the fields the jobs read (made-up posts for the test)."""
    schema = schema_of("raw_posts")
    rows = []
    for i, (text, created) in enumerate(texts_and_times):
        rows.append({"topic": "posts.raw", "kafka_partition": 0, "kafka_offset": i, "ingested_at": created,
                     "CreatedAt": created, "Id": 5000 + i, "Text": text,
                     "User": {"Id": user, "Name": "test user", "FollowersCount": 100, "FavouritesCount": 21},
                     "Contributors": [], "WithheldInCountries": []})
    return spark.createDataFrame(rows, schema)


def lexicon(spark):
    return Lexicon(spark.createDataFrame([("awesome", 2, "en"), ("bad", -1, "en")], "term STRING, weight INT, lang STRING"))


def test_single_negative_post_passes(spark):
    out = g.accepted_posts(g.gate_posts(p.gate_input(raw_posts(spark, [("This is bad.", T)]), lexicon(spark))))
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["score"] == -1.0


def test_fifth_positive_post_dropped_then_sixth_passes(spark):
    texts = [("Awesome!", T)] * 4 + [("Awesome", T), ("Awesome", T + dt.timedelta(hours=24))]
    gated = g.gate_posts(p.gate_input(raw_posts(spark, texts), lexicon(spark))).orderBy("gate_seq").collect()
    assert [r["flagged"] for r in gated] == [False, False, False, False, True, False]
    state = g.author_state(g.gate_posts(p.gate_input(raw_posts(spark, texts[:5]), lexicon(spark)))).collect()[0]
    assert state["should_ignore"] and state["recent_posts"] == 0 and state["total_posts"] == 5


def test_average_of_five_scores(spark):
    rng = random.Random(7)
    scores = [rng.uniform(0, 2) for _ in range(5)]
    rows = [("posts.scored", 0, i, 1, T, (T, 12, "text", 1, "Name", None, s)) for i, s in enumerate(scores)]
    got = sc.author_scores(sc.valid_scored(spark.createDataFrame(rows, SCORED_DDL))).collect()[0]
    assert got["total_posts"] == 5 and abs(got["avg_score"] - sum(scores) / 5) < 1e-12


def test_every_input_row_accounted_for(spark):
    texts = [("Awesome!", T), ("", T), ("!!!", T), (None, T), ("bad bad", None), ("Awesome", T)] * 3
    raw = raw_posts(spark, texts)
    scored = p.scored_narrow_posts(raw, lexicon(spark))
    dead = p.dead_letter_rows(scored.where(~F.col("valid"))).count()
    unscored = scored.where(F.col("valid") & F.col("score").isNull()).count()
    gated = g.gate_posts(p.drop_unscored(scored))
    flagged = gated.where("flagged").count()
    accepted = gated.where("NOT flagged").count()
    assert (dead, unscored) == (6, 6)
    assert dead + unscored + flagged + accepted == raw.count()


def test_declared_schema_is_used(spark):
    assert RAW_POSTS_DDL.startswith("topic STRING")
