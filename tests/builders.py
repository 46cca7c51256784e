"""Small post tables built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2026, 11, 3, 12, 0, 0)

POST_DDL = ("user_id BIGINT, created_at TIMESTAMP, post_id BIGINT, ingested_at TIMESTAMP, topic STRING, "
            "kafka_partition INT, kafka_offset BIGINT, score DOUBLE, text STRING, user_name STRING, followers INT")


def posts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, created_at, score); ids and offsets follow the list order."""
    out = []
    for i, (user, created, score) in enumerate(rows):
        out.append((user, created, 1000 + i, created + dt.timedelta(seconds=1), "posts.raw", 0, i, float(score),
                    f"post {i}", f"user {user}", 10))
    return spark.createDataFrame(out, POST_DDL)


def one_author(scores: list[float], times: list[dt.datetime] | None = None, user: int = 1) -> list[tuple]:
    times = times or [T0] * len(scores)
    return [(user, t, s) for s, t in zip(scores, times)]
