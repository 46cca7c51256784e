"""When authors were blocked and released: runs of flagged posts in an author's sequence of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_log(flagged: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per rule, author and run of flagged posts, with the arrival of its first post and of the next unflagged one.

    ``flagged`` has rule, user_id, gate_seq (the post's place among its author's posts) and ingested_at;
    ``posts`` has the last three for every post. Only flagged posts are put in order.
    """
    of = ["rule", "user_id"]
    # Along a run the place and the number of flagged posts so far grow together.
    place = F.row_number().over(Window.partitionBy(*of).orderBy("gate_seq"))
    blocks = (flagged.withColumn("_run", F.col("gate_seq") - place).groupBy(*of, "_run")
              .agg(F.min_by("ingested_at", "gate_seq").alias("blocked_at"), F.count("*").alias("dropped_posts"),
                   (F.max("gate_seq") + 1).alias("gate_seq"))
              .withColumn("block", F.row_number().over(Window.partitionBy(*of).orderBy("_run")).cast("long")))
    after = posts.select("user_id", "gate_seq", F.col("ingested_at").alias("released_at"))
    return blocks.join(after, ["user_id", "gate_seq"], "left").select(*of, "block", "blocked_at", "dropped_posts", "released_at")
