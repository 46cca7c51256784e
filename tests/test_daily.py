"""Daily filter runs: state handed on, stops and repeats, and state tables with many versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import Lexicon
from postpulse.operators import gate as g
from postpulse.operators import posts as p
from postpulse.plans import filter_runs
from postpulse.session import new_run_dir
from postpulse.sources import tables
from postpulse.sources.versions import VersionedTable
from tests.support import assert_same_rows, spark_frame


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """Four arrival days of the feed, the lexicon, and the gate over all of them at once."""
    base = f"{data_root}/sf0.001"
    raw = tables.raw_posts(spark, base).where("ingested_at < '2026-11-06'").cache()
    lexicon = Lexicon(tables.sentiment_lexicon(spark, base))
    return raw, lexicon, g.gate_posts(p.gate_input(raw, lexicon), order=g.ARRIVAL_ORDER).cache()


def test_days_equal_one_gate_across_a_stop(spark, feed, monkeypatch):
    raw, lexicon, whole = feed
    daily = filter_runs.DailyFilter(new_run_dir(spark, "daily-test"), lexicon)
    days = sorted(r[0] for r in raw.select(F.to_date("ingested_at")).distinct().collect())
    daily.run_day(spark, raw, days[0])
    before = spark_frame(daily.accepted_posts(spark))

    write_state = VersionedTable.write

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(VersionedTable, "write", stopped)
    with pytest.raises(RuntimeError):  # the second day's posts are written, its state is not
        daily.run_day(spark, raw, days[1])
    monkeypatch.setattr(VersionedTable, "write", write_state)
    assert_same_rows(spark_frame(daily.accepted_posts(spark)), before, "a half-finished day shows nothing")

    daily.run_new_days(spark, raw)
    daily.run_day(spark, raw, days[-1])  # the latest day again
    with pytest.raises(ValueError):
        daily.run_day(spark, raw, days[0])
    accepted = daily.accepted_posts(spark)
    assert_same_rows(spark_frame(accepted.drop("run_day")), spark_frame(g.accepted_posts(whole)), "accepted posts")
    assert {r[0] for r in accepted.select("run_day").distinct().collect()} == set(days)
    newest = daily.state_history(spark).groupBy("user_id").agg(F.max_by(F.struct("*"), "run_day").alias("s")).select("s.*")
    assert_same_rows(spark_frame(newest.drop("run_day")), spark_frame(g.author_state(whole)), "state of the newest day")
    dead = spark.read.parquet(daily.tables.dead_letters)
    assert dead.count() == p.filter_dead_letters(raw).count()


def test_versions_hold_the_newest_row_of_each_key(spark):
    table = VersionedTable(new_run_dir(spark, "versions-test"), "k BIGINT, v BIGINT, w STRING", "k", full_every=3)
    assert table.as_of(spark, -1).count() == 0
    want = {}
    for version in range(8):
        changed = {k: version for k in range(0, 20, version + 1)} | {100 + version: 0}
        for _ in range(1 + version % 2):  # some versions are written twice
            table.write(spark.createDataFrame([(k, v, None) for k, v in changed.items()], "k long, v long, w string"), version)
        want |= changed
        assert {r.k: r.v for r in table.as_of(spark, version).collect()} == want


def test_days_start_at_midnight_utc(spark, feed):
    raw, lexicon, _ = feed
    edge = dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)
    rows = raw.limit(2).withColumn("ingested_at", F.lit(edge)).union(
        raw.limit(2).withColumn("ingested_at", F.lit(edge - dt.timedelta(microseconds=1))))
    daily = filter_runs.DailyFilter(new_run_dir(spark, "midnight-test"), lexicon)
    daily.run_new_days(spark, rows)
    assert [r["run_day"] for r in daily.ledger(spark).orderBy("batch_id").collect()] == [dt.date(2026, 11, 3), dt.date(2026, 11, 4)]


def test_each_day_reads_its_own_records_only(spark, feed, data_root, monkeypatch):
    raw = tables.raw_posts(spark, f"{data_root}/sf0.001").where("ingested_at < '2026-11-05'")
    gate, read = filter_runs.FilterTables.gate, []

    def noted(self, scored, *args):
        read.append(set(scored.inputFiles()))
        return gate(self, scored, *args)

    monkeypatch.setattr(filter_runs.FilterTables, "gate", noted)
    filter_runs.DailyFilter(new_run_dir(spark, "own-day-test"), feed[1]).run_new_days(spark, raw)
    assert len(read) > 1 and all(read)
    assert len(set().union(*read)) == sum(map(len, read)), "no file is read for two days"


def test_days_together_equal_days_one_by_one(spark, feed):
    raw, lexicon, _ = feed
    nth = F.col("kafka_offset") % 11  # rows made odd for this test
    odd = (raw.where("ingested_at < '2026-11-05'")
           .withColumn("Text", F.when(nth == 1, None).when(nth == 2, "...").otherwise(F.col("Text")))
           .withColumn("User", F.col("User").withField("Id", F.when(nth != 3, F.col("User.Id"))))
           .withColumn("ingested_at", F.when(nth != 4, F.col("ingested_at"))))
    odd = odd.unionByName(odd.where(nth < 6)).cache()
    together, single = (filter_runs.DailyFilter(new_run_dir(spark, f"{name}-test"), lexicon) for name in ("together", "single"))
    together.run_new_days(spark, odd)
    for day in sorted(r[0] for r in odd.select(F.to_date("ingested_at")).distinct().collect() if r[0]):
        single.run_day(spark, odd, day)
    for part in (lambda d: d.accepted_posts(spark), lambda d: d.state_history(spark), lambda d: spark.read.parquet(d.tables.dead_letters)):
        got, want = spark_frame(part(together)), spark_frame(part(single))
        assert len(want)
        assert_same_rows(got, want, "days together and one by one")
