"""The author gate under many settings at once, to choose how strict it should be."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_python_code
from .gate import GATE_ORDER, GateRule
from .gate_fold import FoldState, fold_groups

#: Authors with more than this share of all posts are judged in one task per setting; there are at most 1 / share of them.
BUSY_SHARE = 0.01

_COUNTS_DDL = "setting int, posts long, flagged long, flagged_authors long, accepted_score double"


def gate_settings(min_posts: Sequence[int] = (3, 5, 10), horizon_hours: Sequence[float] = (6, 24, 72),
                  thresholds: Sequence[float] = (0.5, 1.0, 2.0)) -> list[GateRule]:
    """Every combination of the given values. As in the gate's standard setting, scores are divided by ``min_posts``."""
    return [GateRule(m, h, t, bias_divisor=float(m)) for m in min_posts for h in horizon_hours for t in thresholds]


def _count_flags(rules: list[GateRule]) -> Callable:
    """Body for ``mapInArrow`` over posts sorted by author: each rule's counts over the task's posts.

    A row's ``setting`` is the only rule that judges it, or -1 for all of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(rules)
        last, states, caught = [None] * n, [FoldState() for _ in rules], [False] * n
        counts, accepted = np.zeros((n, 3), np.int64), np.zeros(n)
        for batch in batches:
            setting, users, created, scores = (batch.column(c).to_numpy() for c in ("setting", "user_id", "created_us", "score"))
            for i, rule in enumerate(rules):
                rows = np.flatnonzero((setting < 0) | (setting == i))
                if not len(rows):
                    continue
                user, at, score = users[rows], created[rows], scores[rows]
                first = np.flatnonzero(np.append(True, user[1:] != user[:-1]))
                groups, goes_on = [FoldState() for _ in first], last[i] == user[0]
                if goes_on:
                    groups[0] = states[i]
                flagged = fold_groups(first, groups, at, at, score, rule.min_posts, rule.horizon_us, rule.threshold,
                                      rule.bias_divisor).flagged
                hit = np.logical_or.reduceat(flagged, first)
                before = goes_on and caught[i]  # this author is already counted
                counts[i] += len(rows), flagged.sum(), hit.sum() - (before and hit[0])
                accepted[i] += score[~flagged].sum()
                caught[i] = bool(hit[-1] or (before and len(first) == 1))
                last[i], states[i] = user[-1], groups[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), *map(pa.array, counts.T.copy()), pa.array(accepted)],
                                         ["setting", "posts", "flagged", "flagged_authors", "accepted_score"])

    return run


def backtest_gate(posts: DataFrame, rules: list[GateRule]) -> DataFrame:
    """One row per rule: posts judged, posts and authors flagged, and the mean score of the accepted posts.

    ``posts`` is read twice. It is sorted once for all rules; only authors with a large share of all posts are
    copied for each rule, so that no task folds their posts under every rule.
    """
    spark = posts.sparkSession
    ship_python_code(spark)
    per_author = posts.groupBy("user_id").count()
    total = per_author.agg(F.sum("count").alias("total"))
    busy = [r["user_id"] for r in per_author.join(F.broadcast(total), F.col("count") > F.col("total") * BUSY_SHARE).collect()]
    settings = F.when(F.col("user_id").isin(busy), F.sequence(F.lit(0), F.lit(len(rules) - 1))).otherwise(F.array(F.lit(-1)))
    keys = ["user_id", "setting"]
    rows = posts.select("user_id", "score", F.explode(settings).alias("setting"), *GATE_ORDER)
    counts = (rows.repartition(*keys).sortWithinPartitions(*keys, *GATE_ORDER)
              .select(*keys, F.unix_micros("created_at").alias("created_us"), "score")
              .mapInArrow(_count_flags(rules), _COUNTS_DDL)
              .groupBy("setting").agg(*[F.sum(c).alias(c) for c in ("posts", "flagged", "flagged_authors", "accepted_score")]))
    given = spark.createDataFrame([(i, r.min_posts, float(r.horizon_hours), float(r.threshold)) for i, r in enumerate(rules)],
                                  "setting int, min_posts int, horizon_hours double, threshold double")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return given.join(counts, "setting", "left").select(
        "min_posts", "horizon_hours", "threshold", count("posts"), count("flagged"), count("flagged_authors"),
        F.try_divide("accepted_score", (F.col("posts") - F.col("flagged")).cast("double")).alias("accepted_avg_score"))
