"""Replaying dead letters of the filter job: rejected records are judged again by today's rules.

Payloads are JSON text. A missing member and a null one are both null, while a member of another type
makes the letter undecodable, so ``"12"`` never passes for the number 12.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SentenceClassifier, has_sentence, score_text
from .filter_runs import FilterTables
from ..sources import sinks
from ..operators.gate import GateRule
from ..operators.posts import DELIVERY_COLS, with_validation

# Members of a payload: the JSON type each must have and its SQL type.
MEMBERS = {
    "post_id": ("BIGINT", "bigint"), "created_at": ("BIGINT", "bigint"), "text": ("STRING", "string"),
    "user_id": ("BIGINT", "bigint"), "user_name": ("STRING", "string"), "followers": ("BIGINT", "bigint"),
}
# Order in which letters come back to the gate.
LETTER_ORDER = ["written_at", *DELIVERY_COLS]
# Milliseconds beyond which a number is no time (the year 10000).
_LAST_MS = 253_402_300_800_000

OUTCOMES_DDL = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, outcome STRING, post_id BIGINT, user_id BIGINT, "
                "score DOUBLE, bias DOUBLE")


def _well_typed(parsed: Column) -> Column:
    ok = F.schema_of_variant(parsed).startswith("OBJECT<")
    for name, (kind, _) in MEMBERS.items():
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        ok = ok & F.coalesce(found.isin(kind, "VOID"), F.lit(True))
    return F.coalesce(ok, F.lit(False))


def decode_letters(letters: DataFrame) -> DataFrame:
    """Letters with ``decodable``, the members of their payload, and the checks of the filter job.

    Members are null where the payload is no JSON object or has a member of the wrong type. Follower counts
    beyond 32 bits and times beyond the year 9999 count as missing.
    """
    parsed = F.when(F.rtrim("payload").endswith("}"), F.try_parse_json("payload"))
    rows = letters.select(*LETTER_ORDER, "payload", parsed.alias("_v")).withColumn("decodable", _well_typed(F.col("_v")))
    value = lambda name: F.when(F.col("decodable"), F.try_variant_get("_v", f"$.{name}", MEMBERS[name][1]))
    ms = value("created_at")
    return with_validation(rows.select(
        *LETTER_ORDER, "payload", "decodable", *[value(n).alias(n) for n in ("post_id", "text", "user_id", "user_name")],
        F.when(F.abs(ms) < _LAST_MS, F.timestamp_millis(F.when(F.abs(ms) < _LAST_MS, ms))).alias("created_at"),
        value("followers").try_cast("int").alias("followers")))


@dataclass(frozen=True)
class DeadLetterReplay:
    """Feeds valid letters back into the gate, each letter once, however often the replay runs.

    The job folder holds the tables of a filter run (accepted and flagged posts, author state), the outcome
    of every letter, and letters that stay in quarantine.
    """

    folder: str
    scorer: SentenceClassifier
    rule: GateRule = GateRule()

    @property
    def tables(self) -> FilterTables:
        return FilterTables(self.folder)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """One row per replayed letter: undecodable, invalid, unscored, flagged or accepted."""
        return self._runs(spark).drop("batch_id")

    def _runs(self, spark: SparkSession) -> DataFrame:
        return sinks.read_units(spark, f"{self.folder}/outcomes", OUTCOMES_DDL, "batch_id", keep_unit=True)

    def run(self, letters: DataFrame, author_state: DataFrame | None = None) -> None:
        """Replay the letters of the filter stage that no earlier replay has judged.

        Copies of a letter count once. Authors start from ``author_state`` in the first replay and later from
        the state that the one before left. A replay stopped halfway is repeated as a whole.
        """
        spark = letters.sparkSession
        known = self._runs(spark)
        run = known.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
        new = letters.where("stage = 'filter'").dropDuplicates(DELIVERY_COLS).join(known, DELIVERY_COLS, "left_anti")
        if new.isEmpty():
            return
        rows = decode_letters(new)
        scored = F.col("valid") & has_sentence(F.col("text"))
        posts = score_text(rows.where(scored), "text", self.scorer).drop("payload", "decodable", "valid", "error", "sentences")
        gated = self.tables.gate(posts, run, self.rule, LETTER_ORDER, seeds=author_state)
        reason = F.when(~F.col("decodable"), "undecodable").when(~F.col("valid"), "invalid").otherwise("unscored")
        early = rows.where(~scored).withColumn("outcome", reason)
        sinks.write_unit(early.where("outcome <> 'unscored'").select(*LETTER_ORDER, "payload", "outcome", "error"),
                         f"{self.folder}/quarantine", "batch_id", run)
        none = F.lit(None).cast("double")
        judged = early.select(*DELIVERY_COLS, "outcome", "post_id", "user_id", none.alias("score"), none.alias("bias")).union(
            gated.select(*DELIVERY_COLS, F.when(F.col("flagged"), "flagged").otherwise("accepted"), "post_id", "user_id", "score", "bias"))
        sinks.write_unit(judged, f"{self.folder}/outcomes", "batch_id", run)
