"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import save_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Least node reachable from every node of ``links(a, b)``: columns node, component.

    Each round points every node to its least neighbour, follows the pointers to their ends, and
    goes on with the links between those ends, at most half as many nodes as before. All tables stay
    distributed and are kept in the shared work folder.
    """
    ordered = lambda df: df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = save_and_read(ordered(links), "links")
    rounds = []
    while not rounds or not left.isEmpty():
        both = left.select(F.col("a").alias("node"), "b").union(left.select("b", "a"))
        ends = _follow(save_and_read(both.groupBy("node").agg(F.least("node", F.min("b")).alias("component")), "ends"))
        rounds.append(ends)
        of = lambda name: ends.select(F.col("node").alias(name), F.col("component").alias(f"{name}_end"))
        left = save_and_read(ordered(left.join(of("a"), "a").join(of("b"), "b").select(
            F.col("a_end").alias("a"), F.col("b_end").alias("b"))), "links")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = rounds.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer by the end of its chain, doubling the distance each time."""
    while True:
        beyond = pointers.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        step = save_and_read(pointers.join(beyond, "component"), "ends")
        if step.where("component <> beyond").isEmpty():
            return pointers
        pointers = step.select("node", F.col("beyond").alias("component"))
