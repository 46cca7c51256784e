"""Restartable streaming jobs and their read-back results.

Each job takes a source folder (or file) of input records, a job folder for its
tables and a checkpoint, and a trigger. Run it again with the same folder and
it resumes from the last committed batch.

The gate and the rolling rule keep their per-author state in versioned tables, one
version per batch. Spark sorts each batch by author and arrival, and posts are folded
in pieces, so memory does not grow with an author's posts. Score totals are kept in the
checkpoint.

Layout of a job folder::

    checkpoints/<query>/              stream checkpoints
    posts/batch_id=N/flagged=F/       every gated post of batch N with its verdict
    author_state/                     each author's gate state as of every batch
    accepted_flow/batch_id=N/         number and mean score of the posts accepted in batch N
    dead_letters/stage=S/batch_id=N/  dead letters by stage and batch
    score_snapshots/batch_id=N/       every author's totals at the end of batch N
    score_changes/batch_id=N/         what batch N adds to each author's totals, by minute
    ingest_offsets/batch_id=N/        greatest offset per topic and partition so far
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier
from ..operators import dead_letters as dl
from ..operators import gate as g
from ..operators import posts as p
from ..operators import scores as sc
from ..sources import schemas, sinks
from ..plans.filter_runs import FilterTables
from ..sources.tables import read_stream


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoints and tables, and how it is triggered."""

    folder: str
    available_now: bool = True
    processing_time: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def every(cls, folder: str, interval: str = "1 minute", max_files_per_trigger: int | None = None) -> "StreamRun":
        """A continuously running job triggered every ``interval`` of processing time.

        For the score job this is its emission schedule: every trigger writes a
        snapshot of every known author's totals, with or without new input. Its checkpoint
        holds one more source for that, so a score job keeps to scheduled or to one-off runs.
        """
        return cls(folder, available_now=False, processing_time=interval, max_files_per_trigger=max_files_per_trigger)

    def checkpoint(self, query: str) -> str:
        return f"{self.folder}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(self, writer, query: str):
        writer = writer.option("checkpointLocation", self.checkpoint(query)).queryName(
            f"{query}_{abs(hash(self.folder)) % 10**8}")
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        elif self.processing_time:
            writer = writer.trigger(processingTime=self.processing_time)
        return writer.start()


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def records(spark: SparkSession, source: str | DataFrame, table: str, run: StreamRun) -> DataFrame:
    """The input stream: as given, or read from a folder of the table's files."""
    return source if isinstance(source, DataFrame) else read_stream(
        spark, source, table, max_files_per_trigger=run.max_files_per_trigger)


def _unit_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_unit(batch, table_dir, "batch_id", batch_id)
    return write


# ---- filter job -------------------------------------------------------------------------------

def start_filter_dead_letters(spark: SparkSession, source: str | DataFrame, run: StreamRun):
    """Start only the query that writes posts the filter job cannot use."""
    dead = p.filter_dead_letters(records(spark, source, "raw_posts", run))
    return run.start(dead.writeStream.foreachBatch(_unit_writer(run.table("dead_letters/stage=filter"))),
                     "filter_dead_letters")


def start_filter_stream(spark: SparkSession, source: str | DataFrame, lexicon: SentenceClassifier, run: StreamRun,
                        rule: g.GateRule = g.GateRule(), rolling: bool = False, clock: str = "created_at"):
    """Start the filter job's queries: gate (or rolling rule) with its outputs, and dead letters.

    ``source`` is a folder of raw post files, or a streaming DataFrame already in
    the raw_posts shape (for example Kafka records through ``kafka.decode_raw_posts``).
    ``clock`` names the time at which posts are judged; with ``ingested_at`` that is their arrival.
    """
    q_dead = start_filter_dead_letters(spark, source, run)
    posts, tables = p.gate_input(records(spark, source, "raw_posts", run), lexicon), FilterTables(run.folder)
    if rolling:
        q_roll = posts.writeStream.foreachBatch(lambda batch, batch_id: tables.roll(batch, batch_id, clock=clock) and None)
        return [q_dead, run.start(q_roll, "rolling_gate")]

    def gate_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = tables.gate(batch, batch_id, rule, g.ARRIVAL_ORDER, clock).where("NOT flagged")
        flow = accepted.agg(F.count("*").alias("rows"), F.avg("score").alias("mean_score"))
        sinks.write_unit(flow, run.table("accepted_flow"), "batch_id", batch_id)

    return [q_dead, run.start(posts.writeStream.foreachBatch(gate_batch), "author_gate")]


def run_filter_stream(spark: SparkSession, source: str, lexicon: SentenceClassifier, run: StreamRun,
                      rule: g.GateRule = g.GateRule(), rolling: bool = False, clock: str = "created_at") -> None:
    _await(start_filter_stream(spark, source, lexicon, run, rule, rolling, clock))


def read_gate_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    return FilterTables(run.folder).gated_posts(spark).drop("batch_id")


def read_rolling_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.table("rolling_posts")).drop("batch_id")


def read_stream_accepted(spark: SparkSession, run: StreamRun) -> DataFrame:
    return g.accepted_posts(read_gate_rows(spark, run))


def read_accepted_flow(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Per batch the number of accepted posts and their mean score."""
    return sinks.read_units(spark, run.table("accepted_flow"), "rows BIGINT, mean_score DOUBLE", "batch_id", keep_unit=True)


def current_author_state(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each author's gate state after the newest batch."""
    state = FilterTables(run.folder).author_state
    newest = state.changes(spark).agg(F.max("version")).first()[0]
    return state.as_of(spark, -1 if newest is None else newest)


def read_stream_dead_letters(spark: SparkSession, run: StreamRun) -> DataFrame:
    ddl = schemas.DEAD_LETTERS_DDL.replace("stage STRING, ", "") + ", stage STRING"
    df = sinks.read_units(spark, run.table("dead_letters"), ddl, "batch_id")
    return df.select(*[f.name for f in schemas.ddl_schema(schemas.DEAD_LETTERS_DDL).fields])


# ---- score job --------------------------------------------------------------------------------

def _heartbeat(spark: SparkSession, like: DataFrame) -> DataFrame:
    """A stream of the given shape that never has a row but always has news, so that every trigger runs."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return clock.where("value < 0").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema])


def start_score_dead_letters(spark: SparkSession, source: str | DataFrame, run: StreamRun):
    """Start only the query that writes records the score job cannot use."""
    dead = dl.score_dead_letters(records(spark, source, "scored_posts", run))
    return run.start(dead.writeStream.foreachBatch(_unit_writer(run.table("dead_letters/stage=score"))),
                     "score_dead_letters")


def start_score_stream(spark: SparkSession, source: str | DataFrame, run: StreamRun):
    """Start the score job's queries: per-author totals (complete output each trigger) and dead letters.

    ``source`` is a folder of scored-post files or a streaming DataFrame in the
    scored_posts shape (for example through ``kafka.decode_scored_posts``). A scheduled run
    emits every author's totals at each trigger, also when no post has arrived.
    """
    q_dead = start_score_dead_letters(spark, source, run)
    valid = sc.valid_scored(records(spark, source, "scored_posts", run))
    if not run.available_now:
        valid = valid.unionByName(_heartbeat(spark, valid))
    totals = sc.author_scores_stream(valid)
    snapshots = run.table("score_snapshots")

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # Complete output: every known author, changed or not, stamped with the trigger time.
        sinks.write_unit(batch.withColumn("tick", F.current_timestamp()), snapshots, "batch_id", batch_id)

    q_totals = run.start(totals.writeStream.outputMode("complete").foreachBatch(write_snapshot), "author_scores")
    return [q_dead, q_totals]


def run_score_stream(spark: SparkSession, source: str, run: StreamRun) -> None:
    _await(start_score_stream(spark, source, run))


def latest_stream_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Author scores as of the newest committed snapshot."""
    ddl = schemas.AUTHOR_SCORES_DDL + ", tick TIMESTAMP"
    snaps = sinks.read_units(spark, run.table("score_snapshots"), ddl, "batch_id", keep_unit=True)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return snaps.drop("batch_id", "tick")
    return snaps.where(F.col("batch_id") == newest).drop("batch_id", "tick")


# ---- score job under a clock of the caller's ----------------------------------------------------

CHANGES_DDL = "user_id BIGINT, tick_us BIGINT, posts BIGINT, score DOUBLE, last_at TIMESTAMP"


def start_minute_scores(spark: SparkSession, source: str | DataFrame, run: StreamRun, interval: dt.timedelta = sc.MINUTE,
                        clock: Column | str = "event_time"):
    """Start the query behind ``read_minute_scores``.

    ``clock`` is the time at which a row counts: its event time by default, or for example
    ``F.current_timestamp()``. Each batch stores what it adds to the totals of each author and tick, so
    neither the cut of the batches nor a restart matters, and a late row corrects the ticks after it.
    """
    valid = sc.valid_scored(records(spark, source, "scored_posts", run))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        sinks.write_unit(sc.tick_changes(batch, interval, clock), run.table("score_changes"), "batch_id", batch_id)

    return run.start(valid.writeStream.foreachBatch(write_changes), "minute_scores")


def read_minute_scores(spark: SparkSession, run: StreamRun, interval: dt.timedelta = sc.MINUTE,
                       now: dt.datetime | None = None) -> DataFrame:
    """Every author's totals at every tick that the clock has reached, changed or not.

    ``now`` is what the clock shows; by default it stopped at the first tick after the newest row.
    """
    changes = sinks.read_units(spark, run.table("score_changes"), CHANGES_DDL, "batch_id")
    if now is None:
        until = changes.agg(F.max("tick_us")).first()[0]
    else:
        step = interval // dt.timedelta(microseconds=1)
        since = (now if now.tzinfo else now.replace(tzinfo=sc.UTC)) - dt.datetime(1970, 1, 1, tzinfo=sc.UTC)
        until = since // dt.timedelta(microseconds=1) // step * step
        changes = changes.where(F.col("tick_us") <= until)
    return sc.expand_spans(sc.score_spans(changes, until, interval), interval)


# ---- ingest progress --------------------------------------------------------------------------

def start_ingest_progress_stream(spark: SparkSession, raw_source: str, scored_source: str, run: StreamRun):
    cols = ["topic", "kafka_partition", "kafka_offset"]
    raw = read_stream(spark, raw_source, "raw_posts", max_files_per_trigger=run.max_files_per_trigger)
    scored = read_stream(spark, scored_source, "scored_posts", max_files_per_trigger=run.max_files_per_trigger)
    offsets = (raw.select(*cols).unionByName(scored.select(*cols))
               .groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("max_offset")))
    return [run.start(offsets.writeStream.outputMode("complete").foreachBatch(
        _unit_writer(run.table("ingest_offsets"))), "ingest_progress")]


def read_ingest_progress(spark: SparkSession, run: StreamRun) -> DataFrame:
    offs = sinks.read_units(spark, run.table("ingest_offsets"),
                            "topic STRING, kafka_partition INT, max_offset BIGINT", "batch_id", keep_unit=True)
    newest = offs.agg(F.max("batch_id")).first()[0]
    latest = offs.where(F.col("batch_id") == F.lit(newest if newest is not None else -1))
    return latest.groupBy("topic").agg(F.count("*").cast("int").alias("partitions"),
                                       F.sum(F.col("max_offset") + 1).cast("bigint").alias("next_offset_sum"))


# ---- state read straight from the checkpoints --------------------------------------------------

def read_checkpoint_scores(spark: SparkSession, run: StreamRun, user_id: int | None = None) -> DataFrame:
    """Per-author score totals as held in the score query's checkpointed state.

    Uses Spark's state data source, so it needs no output table; optionally one author.
    """
    state = spark.read.format("statestore").load(run.checkpoint("author_scores"))
    fields = state.schema["value"].dataType.fieldNames()  # buffers of max(event_time), count, sum
    df = state.select(F.col("key.user_id").alias("user_id"),
                      F.col(f"value.{fields[0]}").alias("scored_at"),
                      F.col(f"value.{fields[1]}").alias("total_posts"),
                      F.col(f"value.{fields[2]}").alias("total_score"))
    if user_id is not None:
        df = df.where(F.col("user_id") == F.lit(user_id))
    return df.withColumn("avg_score", F.col("total_score") / F.col("total_posts"))
