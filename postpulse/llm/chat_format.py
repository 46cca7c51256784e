"""Chat transcripts from reply trees.

Messages point to the message they answer. Every leaf ends one path from the root. Self-joins
that double their reach each time collect the paths, however deep the tree. The paths of a tree are
ranked by the mean score of their messages, and each chosen one becomes one formatted conversation.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. Inside roles and
texts one backslash is put between ``<`` and ``|`` (and before any that stand there), so no text can
open or close a turn, and reading takes it out again. Line feeds in roles are written as ``<n|``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import map_arrow, save_and_read

START, STOP = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<([\\n]*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\([\\n]*)\|", r"<\1|", text)


def leaf_paths(messages: DataFrame) -> DataFrame:
    """The path of every leaf of ``messages(tree, id, parent)``: tree, leaf, id, up (steps above the leaf).

    Leaves above which there is no root have no path: those below messages that answer each other or
    themselves, and those below an answer to a message that does not exist.
    """
    answered = messages.select("tree", F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    leaves = messages.select("tree", "id").join(answered, ["tree", "id"], "left_anti")
    largest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    # From each message to the one 1, 2, 4 ... steps above it.
    jumps = [save_and_read(messages.select("tree", "id", F.col("parent").alias("above")).where("above IS NOT NULL"), "jumps")]
    while not jumps[-1].isEmpty() and 1 << len(jumps) - 1 <= largest:
        second = jumps[-1].select("tree", F.col("id").alias("above"), F.col("above").alias("beyond"))
        jumps.append(save_and_read(jumps[-1].join(second, ["tree", "above"]).select("tree", "id", F.col("beyond").alias("above")), "jumps"))
    # More steps than the tree has messages: the way up runs in a circle.
    circular = jumps.pop()
    if not circular.isEmpty():
        leaves = leaves.join(circular.select("tree", "id").distinct(), ["tree", "id"], "left_anti")
    paths = save_and_read(leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up")), "paths")
    for i, jump in enumerate(jumps):
        further = paths.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("above").alias("id"),
                                                          (F.col("up") + (1 << i)).cast("int").alias("up"))
        paths = save_and_read(paths.union(further), "paths")
    roots = messages.where("parent IS NULL").select("tree", "id")
    return paths.join(paths.join(roots, ["tree", "id"], "left_semi").select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path of ``messages(tree, id, parent, role, text, score)``: tree, leaf, formatted, loss_spans.

    ``branches`` best paths of each tree are taken, by mean score, then least leaf; all if None.
    ``loss_spans`` are the character ranges of ``formatted`` that hold the text of assistant turns, in order. A null
    text or role is empty, a null score counts as 0. ``tree`` and ``id`` identify a message; messages without
    a tree, and those above which there is no root, have no path. Other columns are ignored.
    """
    paths = leaf_paths(messages.where("tree IS NOT NULL").select("tree", "id", "parent"))
    texts = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    if branches is not None:
        rank = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
        best = (paths.join(texts.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf")
                .agg(F.avg("score").alias("mean")).withColumn("rank", F.row_number().over(rank))
                .where(F.col("rank") <= branches).select("tree", "leaf"))
        paths = paths.join(best, ["tree", "leaf"])
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<n|"))
    turns = texts.select("tree", "id", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"),
                         (F.col("role") == "assistant").alias("loss"))
    turn = F.struct((-F.col("up")).alias("order"), "head", "body", "loss")
    whole = paths.join(turns, ["tree", "id"]).groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    tail = len(STOP) + 1
    # Running end of each turn's text, then the ranges of the assistant's.
    ends = F.aggregate("turns", F.array().cast("array<struct<start: long, end: long, next: long, loss: boolean>>"), lambda done, t: _with_next(
        done, t, tail))
    return whole.select("tree", "leaf",
                        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(STOP + "\n"))), "")
                        .alias("formatted"),
                        F.transform(F.filter(ends, lambda e: e["loss"]), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end")))
                        .alias("loss_spans"))


def _with_next(done: Column, turn: Column, tail: int) -> Column:
    start = F.coalesce(F.get(done, F.size(done) - 1)["next"], F.lit(0)) + F.length(turn["head"])
    end = start + F.length(turn["body"])
    return F.concat(done, F.array(F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"),
                                           (end + tail).cast("long").alias("next"), turn["loss"].alias("loss"))))


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each row answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def read_formatted(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role.replace("<n|", "\n")), unescape(body)) for role, body in _TURN.findall(text)]


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read conversations back: tree, leaf, turns, loss_text (all text under the loss mask), formatted_chars."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            spans = batch.column("loss_spans").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("leaf"),
                 pa.array([[{"role": r, "text": t} for r, t in read_formatted(x)] for x in texts], kind),
                 pa.array(["".join(unescape(x[s["start"]:s["end"]]) for s in own) for x, own in zip(texts, spans)], pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())],
                ["tree", "leaf", "turns", "loss_text", "formatted_chars"])

    return map_arrow(formatted.select(F.col("tree").cast("long"), F.col("leaf").cast("long"), "formatted", "loss_spans"), read,
                     "tree long, leaf long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
