"""Threads of posts and their answers.

Every answer points to one post, so the way up from each post is found by pointer doubling: after k rounds a
post knows the post 2^k steps above it. Long threads take few rounds, and no thread is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def _save(df: DataFrame) -> DataFrame:
    """Keep a table in the work folder, so that later rounds do not compute it again."""
    path = f"{new_run_dir(df.sparkSession, 'threads')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _climb(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``answers`` (post_id, answered) upwards: (ways that end at a root, ways that lead into a circle).

    A way has post_id, top (the highest post reached), steps, least (the least id passed on the way) and ended.
    If not more posts than steps are still climbing after a round, one more round brings all but circles to their end.
    """
    ways = _save(answers.select("post_id", F.col("answered").alias("top"), F.lit(1).cast("long").alias("steps"),
                                F.col("post_id").alias("least"), F.lit(False).alias("ended")))
    length, climbing = 1, ways.count()
    while climbing:
        last_round = climbing <= length
        above = ways.select(F.col("post_id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"),
                            F.col("least").alias("lower"), F.col("ended").alias("known"))
        further = ways.where("NOT ended").join(above, "top", "left").select(
            "post_id", F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("least", "lower").alias("least"), F.coalesce("known", F.lit(True)).alias("ended"))
        ways = _save(ways.where("ended").unionByName(further))
        length, climbing = 2 * length, ways.where("NOT ended").count()
        if last_round:
            break
    return ways.where("ended"), ways.where("NOT ended")


def thread_roots(answers: DataFrame) -> DataFrame:
    """The root that each answer leads to and the steps up to it: post_id, root_id, depth.

    ``answers`` holds (post_id, answered), each post once. A root answers nothing, or is an id that no post has.
    In a circle of answers the least id is the root and its own answer is ignored, as is an answer to itself.
    """
    answers = answers.where("answered IS NOT NULL AND post_id <> answered")
    ended, circling = _climb(answers)
    if not circling.isEmpty():
        # The top of such a way lies on the circle, and the way on from there passes all of it.
        on_circle = circling.select(F.col("top").alias("post_id")).distinct()
        roots = circling.join(on_circle, "post_id").select(F.col("least").alias("post_id")).distinct()
        cut = answers.join(circling.select("post_id"), "post_id", "left_semi").join(roots, "post_id", "left_anti")
        ended = ended.unionByName(_climb(cut)[0])
    return ended.select("post_id", F.col("top").alias("root_id"), F.col("steps").cast("int").alias("depth"))


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per root with replies; ``posts`` has post_id (unique), answered, user_id and score."""
    posts = _save(posts.select("post_id", "answered", "user_id", "score"))
    replies = thread_roots(posts.select("post_id", "answered")).join(posts, "post_id")
    threads = replies.groupBy("root_id").agg(
        F.count("*").alias("replies"), F.max("depth").alias("depth"), F.count_distinct("user_id").alias("authors"),
        F.avg("score").alias("reply_avg_score"))
    opening = posts.select(F.col("post_id").alias("root_id"), F.col("score").alias("root_score"))
    return threads.join(opening, "root_id", "left").select(
        "root_id", "replies", "depth", "authors", "root_score", "reply_avg_score")
