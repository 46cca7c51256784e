"""The two jobs in batch form, with their side outputs written as tables.

Expensive intermediate results (the gate's output) are written once to the
job's folder and read back, which cuts lineage: a lost executor recomputes
from the written table, not from the raw posts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier
from ..operators import dead_letters as dl
from ..operators import gate as g
from ..operators import posts as p
from ..operators import scores as sc
from ..operators import snapshots as snap
from ..session import new_run_dir
from ..sources import schemas, sinks, tables
from . import common
from .filter_runs import DailyFilter, FilterTables, write_dead_letters
from .replay import DeadLetterReplay


def write_accepted(accepted: DataFrame, table_dir: str, fmt: str = "parquet", batch_id: int = 0) -> None:
    """Write one batch of accepted posts; a batch written again replaces its own rows and no others."""
    sinks.write_unit(accepted, table_dir, "batch_id", batch_id, fmt)


def read_accepted(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Accepted posts of a table, which may hold flagged ones in partitions of their own."""
    rows = sinks.read_units(spark, table_dir, f"{schemas.ACCEPTED_POSTS_DDL}, flagged BOOLEAN", "batch_id", "BIGINT", fmt)
    return rows.where("flagged IS NOT TRUE").drop("flagged")


def read_dead_letters(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    df = sinks.read_units(spark, table_dir, schemas.DEAD_LETTERS_DDL.replace("stage STRING, ", ""), "stage",
                          "STRING", fmt, keep_unit=True).drop("batch_id")
    return df.select(*[f.name for f in schemas.ddl_schema(schemas.DEAD_LETTERS_DDL).fields])


def run_filter_job(spark: SparkSession, raw: DataFrame, scorer: SentenceClassifier, folder: str,
                   rule: g.GateRule = g.GateRule()) -> FilterTables:
    """Raw posts to accepted posts, with dead letters, flagged posts and author state.

    Every input row ends in exactly one of: dead letter, unscored (valid, no
    sentence), flagged, accepted.
    """
    out = FilterTables(folder)
    scored = p.scored_narrow_posts(raw, scorer)
    write_dead_letters(p.dead_letter_rows(scored.where(~F.col("valid"))), out.dead_letters)
    out.gate(p.drop_unscored(scored), 0, rule, bucket_hours=common.author_buckets(raw))
    return out


def filter_posts_batch(spark: SparkSession, base: str) -> DataFrame:
    out = run_filter_job(spark, tables.raw_posts(spark, base), common.lexicon(spark, base),
                         new_run_dir(spark, "filter-posts"))
    return read_accepted(spark, out.posts)


def filter_posts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Run the filter job for every arrival day in turn; accepted posts with the day they arrived."""
    daily = DailyFilter(new_run_dir(spark, "filter-daily"), common.lexicon(spark, base))
    daily.run_new_days(spark, tables.raw_posts(spark, base))
    return daily.accepted_posts(spark)


def gate_state_history(spark: SparkSession, base: str) -> DataFrame:
    """Each author's gate state after every arrival day on which they had a gated post."""
    daily = DailyFilter(new_run_dir(spark, "gate-history"), common.lexicon(spark, base))
    daily.run_new_days(spark, tables.raw_posts(spark, base))
    return daily.state_history(spark)


def filter_posts_learned(spark: SparkSession, base: str) -> DataFrame:
    """The filter job with a learned sentence classifier as its scorer: every gated post with its verdict."""
    out = run_filter_job(spark, tables.raw_posts(spark, base), common.learned_classifier(spark, base),
                         new_run_dir(spark, "filter-learned"))
    return out.gated_posts(spark).select("topic", "kafka_partition", "kafka_offset", "post_id", "user_id", "created_at", "score",
                                         "bias", "flagged")


def dead_letter_replay(spark: SparkSession, base: str) -> DataFrame:
    """Judge an earlier run's dead letters again and feed the valid ones back into the gate."""
    replay = DeadLetterReplay(new_run_dir(spark, "dead-letter-replay"), common.lexicon(spark, base))
    replay.run(tables.dead_letter_log(spark, base), g.restore_gate_state(tables.gate_changelog(spark, base)))
    return replay.outcomes(spark)


def write_accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted posts in batches of a week of creation time and read the table back.

    Batches follow the gate's own order, so each goes on from the author state of the one before. Run
    again on the same folder, the job continues after the last completed batch.
    """
    weekly = DailyFilter(new_run_dir(spark, "accepted-posts"), common.lexicon(spark, base), order=tuple(g.GATE_ORDER),
                         day_of="created_at", days_per_run=7)
    weekly.run_new_days(spark, tables.raw_posts(spark, base))
    return weekly.accepted_posts(spark).drop("run_day")


def write_dead_letters_query(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters of both jobs in one table split by stage, read back."""
    folder = new_run_dir(spark, "dead-letters")
    dead = p.filter_dead_letters(tables.raw_posts(spark, base)).unionByName(
        dl.score_dead_letters(tables.scored_posts(spark, base)))
    write_dead_letters(dead, folder)
    return read_dead_letters(spark, folder)


@dataclass
class ScoreJobOutput:
    folder: str

    @property
    def snapshots(self) -> str:
        return f"{self.folder}/score_snapshots"

    @property
    def dead_letters(self) -> str:
        return f"{self.folder}/dead_letters"

    @property
    def author_scores(self) -> str:
        return f"{self.folder}/author_scores"


def write_snapshots(snapshots: DataFrame, table_dir: str) -> None:
    """Snapshot rows grouped by tick, stored one partition per tick day.

    A tick written again replaces its own rows: the other stored ticks of its day
    are written back with it. Day partitions keep the file count proportional to
    days, not minutes.
    """
    stored = read_snapshots(snapshots.sparkSession, table_dir)
    if not stored.isEmpty():
        ticks = snapshots.select("tick").distinct()
        days = ticks.select(F.to_date("tick").alias("tick_date")).distinct()
        others = (stored.join(ticks, "tick", "left_anti").withColumn("tick_date", F.to_date("tick"))
                  .join(days, "tick_date", "left_semi").drop("tick_date"))
        snapshots = snapshots.unionByName(others.select(*snapshots.columns))
    sinks.write_partitioned(snapshots.withColumn("tick_date", F.to_date("tick")), table_dir, ["tick_date"])


def read_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_units(spark, table_dir, schemas.SNAPSHOT_DDL, "tick_date", "DATE")


SPANS_DDL = ("user_id BIGINT, first_tick_us BIGINT, last_tick_us BIGINT, total_posts BIGINT, total_score DOUBLE, "
             "last_at TIMESTAMP")


def read_snapshot_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every author's totals at every tick, from a table that holds one row per change."""
    return sc.expand_spans(spark.read.schema(schemas.ddl_schema(SPANS_DDL)).parquet(table_dir))


def run_score_job(spark: SparkSession, scored: DataFrame, folder: str) -> ScoreJobOutput:
    out = ScoreJobOutput(folder)
    write_dead_letters(dl.score_dead_letters(scored), out.dead_letters)
    valid = sc.valid_scored(scored)
    sc.snapshot_spans(valid).write.mode("overwrite").parquet(out.snapshots)
    sc.author_scores(valid).write.mode("overwrite").parquet(out.author_scores)
    return out


def author_scores_batch(spark: SparkSession, base: str) -> DataFrame:
    out = run_score_job(spark, tables.scored_posts(spark, base), new_run_dir(spark, "score-job"))
    return spark.read.schema(schemas.ddl_schema(schemas.AUTHOR_SCORES_DDL)).parquet(out.author_scores)


def write_score_snapshots(spark: SparkSession, base: str) -> DataFrame:
    folder = new_run_dir(spark, "score-snapshots")
    write_snapshots(sc.score_snapshots(common.valid_scored(spark, base)), folder)
    return read_snapshots(spark, folder)


FLOW_METRICS = ("rows", "mean_score")


def observe_flow(df: DataFrame, observation: Observation | str) -> DataFrame:
    """Pass rows through unchanged while publishing their count and mean score.

    In batch the metrics land in the ``Observation`` once an action runs; on a
    stream a named observation is reported in every trigger's progress.
    """
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"))


def observe_accepted_flow(spark: SparkSession, base: str) -> DataFrame:
    obs = Observation("accepted_flow")
    df = observe_flow(g.accepted_posts(common.gated(spark, base, content=True)), obs)
    df.flow_observation = obs
    return df


def compact_score_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Store a snapshot log as periods of unchanged totals and read them back."""
    folder = f"{new_run_dir(spark, 'score-periods')}/periods"
    snap.score_periods(tables.score_snapshot_log(spark, base)).write.parquet(folder)
    return spark.read.schema(schemas.ddl_schema(snap.PERIODS_DDL)).parquet(folder)
