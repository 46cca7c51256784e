"""The filter job in numbered runs that hand the author gate's state on to the next.

A run is a batch of a stream, a day, or a whole table. It owns one part of each table and writes it
anew when it is repeated, so a run that stopped halfway or was started twice leaves nothing behind.
The text of a post is written once: accepted and flagged posts are two partitions of one table.

Layout of a job folder::

    posts/batch_id=N/flagged=F/       every gated post of run N with its verdict
    dead_letters/stage=S/batch_id=N/  rejected records
    author_state/                     each author's gate state as of every run
    rolling_posts/, latest_posts/     the same for the rolling rule
    ledger/batch_id=N/                the day that run N completed (daily runs only)
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier
from ..operators import gate as g
from ..operators import posts as p
from ..operators.rolling import rolling_flags_split
from ..session import new_run_dir
from ..sources import schemas, sinks
from ..sources.versions import VersionedTable


@dataclass(frozen=True)
class FilterTables:
    folder: str

    @property
    def posts(self) -> str:
        return f"{self.folder}/posts"

    @property
    def accepted_posts(self) -> str:
        """Folder for ``read_accepted``, which leaves out the flagged posts."""
        return self.posts

    @property
    def dead_letters(self) -> str:
        return f"{self.folder}/dead_letters"

    @property
    def author_state(self) -> VersionedTable:
        return VersionedTable(f"{self.folder}/author_state", schemas.AUTHOR_STATE_DDL, "user_id")

    def gate(self, scored: DataFrame, run: int, rule: g.GateRule = g.GateRule(), order: list[str] | None = None,
             clock: str = "created_at", bucket_hours: float | None = None, seeds: DataFrame | None = None) -> DataFrame:
        """Gate one run's posts, going on from the state that the run before left; returns the stored posts.

        ``seeds`` is the state to start from in the first run.
        """
        spark = scored.sparkSession
        before = self.author_state.as_of(spark, run - 1) if run else seeds
        gated = g.gate_posts(scored, rule, order, before, clock, bucket_hours)
        gated.write.mode("overwrite").partitionBy("flagged").parquet(f"{self.posts}/batch_id={run}")
        stored = spark.read.schema(gated.schema).parquet(f"{self.posts}/batch_id={run}")
        state = g.author_state(stored)
        if run == 0 and seeds is not None:  # authors without a new post keep what they started from
            state = state.unionByName(_as_state(seeds).join(state, "user_id", "left_anti"))
        self.author_state.write(state, run)
        return stored

    def gated_posts(self, spark: SparkSession) -> DataFrame:
        """Every gated post of all runs, with batch_id and the gate's columns."""
        return spark.read.parquet(self.posts).withColumn("flagged", F.col("flagged").cast("boolean"))

    def roll(self, scored: DataFrame, run: int, order: list[str] | None = None, clock: str = "created_at",
             size: int = 5, bucket: Column | None = None) -> DataFrame:
        """Judge one run's posts by the rolling rule, given each author's last posts of earlier runs; returns them.

        Authors are split by ``bucket``, which must not decrease along ``order``: by default the hour of its first column.
        """
        spark, order = scored.sparkSession, order or g.ARRIVAL_ORDER
        earlier = self.latest_posts.as_of(spark, run - 1).select("user_id", F.explode("latest").alias("p")).select(
            "user_id", "p.*", F.lit(True).alias("_earlier"))
        bucket = F.floor(F.unix_micros(order[0]) / g.MICROS_PER_HOUR) if bucket is None else bucket
        rows = (scored.withColumns({"_place": F.lit(0), "_earlier": F.lit(False), "_clock": F.coalesce(clock, "created_at")})
                .unionByName(earlier, allowMissingColumns=True))
        along = ["_place", *order]  # earlier posts count up to -1
        judged = rolling_flags_split(rows, size, order=along, bucket=F.when(F.col("_earlier"), -(1 << 40)).otherwise(bucket),
                                     clock="_clock")
        path = f"{self.folder}/rolling_posts/batch_id={run}"
        (judged.where(~F.col("_earlier")).select(*scored.columns, "window_mean", F.col("rolling_flagged").alias("flagged"))
         .write.mode("overwrite").parquet(path))
        last = Window.partitionBy("user_id").orderBy(*[F.col(c).desc() for c in along])
        kept = (rows.withColumn("_back", F.row_number().over(last)).where(F.col("_back") < size)
                .groupBy("user_id").agg(F.collect_list(F.struct((-F.col("_back")).alias("_place"), "created_at", "score")).alias("latest")))
        self.latest_posts.write(kept, run)
        return spark.read.parquet(path)

    @property
    def latest_posts(self) -> VersionedTable:
        return VersionedTable(f"{self.folder}/latest_posts",
                              "user_id BIGINT, latest ARRAY<STRUCT<_place INT, created_at TIMESTAMP, score DOUBLE>>", "user_id")


def _as_state(seeds: DataFrame) -> DataFrame:
    total = F.col("total_posts") if "total_posts" in seeds.columns else F.lit(0)
    return seeds.select("user_id", "recent_posts", "oldest_at", total.cast("long").alias("total_posts"), "bias", "should_ignore")


def write_dead_letters(dead: DataFrame, table_dir: str, fmt: str = "parquet", batch_id: int = 0) -> None:
    """Write one batch of rejects, split by stage; a batch written again replaces its own rows and no others."""
    sinks.write_partitioned(dead.withColumn("batch_id", F.lit(batch_id)), table_dir, ["stage", "batch_id"], fmt)


_LEDGER_DDL = "run_day DATE"


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


@dataclass(frozen=True)
class DailyFilter:
    """The filter job run once per day, in day order, into one set of tables.

    ``day_of`` names the time column whose UTC date decides the day, and ``order`` the order in which an
    author's posts are judged; its first column must be that time, so that days follow one another.
    """

    folder: str
    scorer: SentenceClassifier
    rule: g.GateRule = g.GateRule()
    order: tuple[str, ...] = tuple(g.ARRIVAL_ORDER)
    day_of: str = "ingested_at"
    days_per_run: int = 1

    @property
    def tables(self) -> FilterTables:
        return FilterTables(self.folder)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Completed runs: batch_id and run_day. A run is entered after everything else is written."""
        return sinks.read_units(spark, f"{self.folder}/ledger", _LEDGER_DDL, "batch_id", keep_unit=True)

    def _finished(self, spark: SparkSession) -> list[dt.date]:
        return sorted(r["run_day"] for r in self.ledger(spark).collect())

    def run_day(self, spark: SparkSession, raw: DataFrame, day: dt.date) -> None:
        """Filter one day's records, which ``raw`` may hold among others.

        The latest day may be run again and then replaces its rows; an earlier one may not, as later days
        were judged by the state it left.
        """
        self._run(spark, self._scored(raw), day, self._finished(spark))

    def _scored(self, raw: DataFrame) -> DataFrame:
        return p.scored_narrow_posts(raw, self.scorer)

    def _run(self, spark: SparkSession, scored: DataFrame, day: dt.date, finished: list[dt.date]) -> None:
        if finished and day < finished[-1]:
            raise ValueError(f"{day} comes before {finished[-1]}, which is already filtered")
        run = sum(d < day for d in finished)
        start, when = _midnight(day), F.col(self.day_of)
        rows = scored.where((when >= F.lit(start)) & (when < F.lit(start + dt.timedelta(days=self.days_per_run))))
        write_dead_letters(p.dead_letter_rows(rows.where(~F.col("valid"))), self.tables.dead_letters, batch_id=run)
        self.tables.gate(p.drop_unscored(rows), run, self.rule, list(self.order))
        sinks.write_unit(spark.range(1).select(F.lit(day).alias("run_day")), f"{self.folder}/ledger", "batch_id", run)

    def _first_day(self) -> Column:
        """The first day (UTC) of the run that a record belongs to."""
        day_no = F.floor(F.unix_seconds(self.day_of) / (86_400 * self.days_per_run)) * self.days_per_run
        return F.date_from_unix_date(day_no.cast("int"))

    def run_new_days(self, spark: SparkSession, raw: DataFrame) -> None:
        """Run every day of ``raw`` that comes after the latest completed one; a stopped run is resumed by this."""
        finished = self._finished(spark)
        span = dt.timedelta(days=self.days_per_run)
        days = p.narrow_posts(raw).where(F.col(self.day_of).isNotNull()).select(self._first_day().alias("day")).distinct()
        new = sorted(r["day"] for r in days.collect() if not finished or r["day"] >= finished[-1] + span)
        scored = self._scored(raw)
        split = self._split_by_day(scored, new) if len(new) > 1 else None
        for day in new:
            rows = spark.read.schema(scored.schema).parquet(f"{split}/run_day={day}") if split else scored
            self._run(spark, rows, day, finished)
            finished.append(day)

    def _split_by_day(self, scored: DataFrame, days: list[dt.date]) -> str:
        """Write the records of ``days`` to a work folder of their own, valid and rejected ones apart; returns the folder.

        Each run then reads its own day only, so the input is not read again for every day. The folder is kept.
        """
        folder = new_run_dir(scored.sparkSession, "posts-by-day")
        rows = scored.where(F.col(self.day_of) >= F.lit(_midnight(days[0]))).withColumn("run_day", self._first_day())
        sinks.write_partitioned(rows, folder, ["run_day", "valid"])
        return folder

    def accepted_posts(self, spark: SparkSession) -> DataFrame:
        """Accepted posts of completed runs with their run_day."""
        posts = self.tables.gated_posts(spark).where("NOT flagged")
        return posts.join(self.ledger(spark), "batch_id").select("run_day", *g.ACCEPTED_COLUMNS)

    def state_history(self, spark: SparkSession) -> DataFrame:
        """The state in which each completed run left every author that it saw."""
        changes = self.tables.author_state.changes(spark).withColumnRenamed("version", "batch_id")
        return changes.join(self.ledger(spark), "batch_id").select(
            "run_day", "user_id", "recent_posts", "oldest_at", "total_posts", "bias", "should_ignore")
