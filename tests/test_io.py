"""Sinks, dead letters and record encoding: round trips and idempotent rewrites."""

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse.operators.codec import key_to_long, split_decoded, transcode_scored_posts
from postpulse.operators.dead_letters import score_dead_letters
from postpulse.operators.scores import score_snapshots, valid_scored
from postpulse.plans.jobs import (read_accepted, read_dead_letters, read_snapshots, write_accepted,
                                  write_dead_letters, write_snapshots)
from postpulse.session import new_run_dir
from tests.test_scores import SCORED_DDL, scored

T = dt.datetime(2026, 11, 5, 1, 2, 3, 456789)

ACCEPTED_ROWS = [(T, 1, "a", 10, "n", None, 0.5, "posts.raw", 0, 1), (T, 1, "a", 10, "n", None, 0.5, "posts.raw", 0, 1),
                 (T + dt.timedelta(days=1), 2, "b", 11, "m", 3, -1.0, "posts.raw", 1, 7)]
ACCEPTED_DDL = ("created_at TIMESTAMP, post_id BIGINT, text STRING, user_id BIGINT, user_name STRING, followers INT, "
                "score DOUBLE, topic STRING, kafka_partition INT, kafka_offset BIGINT")


def test_accepted_rewrite_is_idempotent(spark):
    folder = new_run_dir(spark, "test-accepted")
    df = spark.createDataFrame(ACCEPTED_ROWS, ACCEPTED_DDL)
    write_accepted(df, folder)
    write_accepted(df, folder)
    assert read_accepted(spark, folder).count() == len(ACCEPTED_ROWS)


def test_accepted_batches_of_one_day_both_stay(spark):
    folder = new_run_dir(spark, "test-batches")
    df = spark.createDataFrame(ACCEPTED_ROWS, ACCEPTED_DDL)
    write_accepted(df.limit(1), folder, batch_id=1)
    write_accepted(df.limit(2), folder, batch_id=2)
    write_accepted(df.limit(2), folder, batch_id=2)
    assert read_accepted(spark, folder).count() == 3


def test_snapshot_rewrite_replaces_its_ticks(spark):
    folder = new_run_dir(spark, "test-snapshots")
    rows = [(dt.datetime(2026, 11, 5, 0, m), 1, m + 1, 1.0 * m, 1.0, T) for m in range(3)]
    df = spark.createDataFrame(rows, "tick TIMESTAMP, user_id BIGINT, total_posts BIGINT, total_score DOUBLE, "
                                     "avg_score DOUBLE, last_at TIMESTAMP")
    write_snapshots(df, folder)
    write_snapshots(df, folder)
    write_snapshots(df.where("total_posts = 2").withColumn("total_posts", df["total_posts"] + 5), folder)
    assert sorted(r["total_posts"] for r in read_snapshots(spark, folder).collect()) == [1, 3, 7]


def test_snapshots_of_few_authors_are_written_by_several_tasks(spark):
    # Two made-up posts six days apart stand for 8,642 snapshots.
    rows = [("t", 0, i, 1, at, (at, i, "x", 1, "n", None, 1.0)) for i, at in enumerate([T, T + dt.timedelta(days=6)])]
    snapshots = score_snapshots(valid_scored(spark.createDataFrame(rows, SCORED_DDL)))
    folder = new_run_dir(spark, "test-spread")
    write_snapshots(snapshots, folder)
    back = read_snapshots(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, snapshots.collect())) and back.count() == 6 * 1440 + 1
    writers = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert back.select(writers.alias("task")).distinct().count() > 1
    days = F.regexp_extract(F.input_file_name(), r"tick_date=([\d-]+)", 1)
    assert back.where(days != F.to_date("tick").cast("string")).isEmpty()


def test_dead_letters_by_stage(spark):
    folder = new_run_dir(spark, "test-dead")
    dead = score_dead_letters(scored(spark))
    write_dead_letters(dead, folder)
    back = read_dead_letters(spark, folder).collect()
    assert len(back) == 3 and {r["stage"] for r in back} == {"score"}
    empty = [r for r in back if r["payload"] == bytearray()]
    assert len(empty) == 1 and empty[0]["offset"] == 99
    nan_row = [r for r in back if r["exception"] == "post score is NaN"][0]
    assert json.loads(bytes(nan_row["payload"]).decode("utf-8"))["user_id"] == 3


def test_transcode_round_trip(spark):
    # Made-up records for the test: extreme ids, NaN and null scores, mixed scripts and escapes.
    rows = [("t", 0, i, u, T, (T, p, txt, u, "ü名", f, s)) for i, (u, p, txt, f, s) in enumerate([
        (-1, -5, 'quote " and \\ and \n newline', None, float("nan")),
        (9223372036854775807, 2, "😂 最悪 Bön", 7, None),
        (-9223372036854775808, 3, "", 0, -2.0),
    ])]
    df = spark.createDataFrame(rows, SCORED_DDL.replace("ingested_at TIMESTAMP", "ingested_at TIMESTAMP"))
    out = transcode_scored_posts(df).withColumn("key_back", key_to_long(F.col("key"))).collect()
    assert len(out) == 3
    for r, src in zip(sorted(out, key=lambda r: r["post_id"]), sorted(rows, key=lambda x: x[5][1])):
        v = src[5]
        assert len(r["key"]) == 8 and r["key_back"] == v[3]
        assert (r["created_at"], r["post_id"], r["text"], r["user_id"], r["user_name"], r["followers"]) == v[:6]
        assert (r["score"] == v[6]) or (r["score"] is None and v[6] is None) or (r["score"] != r["score"])


def test_avro_tables_round_trip(spark):
    folder = new_run_dir(spark, "test-avro")
    df = spark.createDataFrame(ACCEPTED_ROWS, ACCEPTED_DDL)
    write_accepted(df, f"{folder}/accepted", fmt="avro")
    write_accepted(df, f"{folder}/accepted", fmt="avro")
    assert sorted(map(tuple, read_accepted(spark, f"{folder}/accepted", fmt="avro").collect())) == sorted(ACCEPTED_ROWS)
    dead = score_dead_letters(scored(spark))
    write_dead_letters(dead, f"{folder}/dead", fmt="avro")
    assert sorted(map(tuple, read_dead_letters(spark, f"{folder}/dead", fmt="avro").collect())) == sorted(
        map(tuple, dead.collect()))


def test_undecodable_records_become_dead_letters(spark):
    # Values deliberately corrupted for this test, beside one good record.
    good = b'{"post_id": 7, "user_id": 9007199254740993, "text": "ok", "score": 0.5}'
    values = [good, b"{not json", b"\xff\xfe\x00", b"{}", None]
    records = spark.createDataFrame([(b"k", v) for v in values], "key BINARY, value BINARY")
    decoded, failed = split_decoded(records)
    assert [(r["post_id"], r["user_id"]) for r in decoded.collect()] == [(7, 9007199254740993)]
    assert sorted((bytes(r["payload"]), r["exception"]) for r in failed.collect()) == sorted(
        [(v or b"", "null value" if v is None else "undecodable value") for v in values[1:]])
