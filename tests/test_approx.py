"""Approximate queries stay within their stated error on the given tables."""

import os

from pyspark.sql import functions as F

from postpulse.plans import score_queries


def test_active_authors_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    est = {r["day"]: r["est_authors"] for r in score_queries.approx_active_authors(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/raw_posts.parquet").where(
        "Id IS NOT NULL AND Text IS NOT NULL AND User.Id IS NOT NULL AND User.Name IS NOT NULL AND CreatedAt IS NOT NULL")
    exact = {r[0]: r[1] for r in raw.groupBy(F.to_date("CreatedAt")).agg(F.countDistinct("User.Id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = score_queries.approx_score_quantiles(spark, base).orderBy("q").collect()
    scores = sorted(r[0] for r in spark.read.parquet(f"{base}/scored_posts.parquet").where(
        "value IS NOT NULL AND value.score IS NOT NULL AND NOT isnan(value.score)").select("value.score").collect())
    n = len(scores)
    values = [r["value"] for r in got]
    assert values == sorted(values)
    for r in got:
        ranks = [i + 1 for i, s in enumerate(scores) if s == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n
