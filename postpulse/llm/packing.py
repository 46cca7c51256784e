"""Packing documents into as few fixed-length token sequences as possible.

Lengths are whole numbers up to the sequence length, so the whole instance is a
histogram with that many entries, however large the table is. The histogram is
reduced first: sets of one or two pieces that provably dominate every other way to
place their largest piece are fixed for good (the reduction of Martello and Toth).
What is left is packed best-fit, longest pieces first. The resulting plan speaks of
"the pieces of length L ranked i to j"; ranks are then counted per task and length,
and every piece finds its sequence by a join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_arrow, save_and_read
from .tokenizing import encoder

Pattern = tuple[tuple[int, ...], int]


def reduce_by_dominance(counts: Counter, capacity: int) -> list[Pattern]:
    """Fix dominating sets of at most two pieces; ``counts`` keeps the rest.

    A piece goes alone if nothing fits beside it. It goes with another if the two fill
    the sequence exactly, or if the other is the longest that fits and at least as long as
    any two that would fit together (and no three would): whatever another packing puts
    beside the piece could move to where its partner was.
    """
    fixed: list[Pattern] = []

    def fix(pieces: tuple[int, ...]) -> None:
        times = min(counts[x] // pieces.count(x) for x in pieces)
        fixed.append((pieces, times))
        for x in pieces:
            counts[x] -= times
            if not counts[x]:
                del counts[x]

    for length in sorted(counts, reverse=True):
        while counts[length]:
            counts[length] -= 1  # the piece itself cannot be its own partner
            rest = sorted(x for x in counts if counts[x] and x <= capacity - length)
            room = capacity - length
            least = [x for x in rest[:3] for _ in range(min(3, counts[x]))][:3]
            counts[length] += 1
            if not rest:
                fix((length,))
            elif rest[-1] == room or len(least) < 2 or least[0] + least[1] > room:
                fix((length, rest[-1]))
            elif len(least) == 3 and sum(least) <= room:
                break
            else:
                pair = max((x + rest[bisect_right(rest, room - x) - 1] for x in rest if room - x >= rest[0]), default=0)
                if rest[-1] < pair:
                    break
                fix((length, rest[-1]))
        if not counts[length]:
            del counts[length]
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """Best-fit decreasing on a histogram: equal sequences are kept as one pattern and its count."""
    open_bins: dict[int, list[Pattern]] = {}  # by room left
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        if times:
            room = capacity - sum(pattern)
            if room not in open_bins:
                rooms.insert(bisect_left(rooms, room), room)
                open_bins[room] = []
            open_bins[room].append((pattern, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                pattern, times, each = (), left, capacity // length
            else:
                room = rooms[at]
                pattern, times = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
                each = room // length
            full = min(times, left // each)
            put(pattern + (length,) * each, full)
            left -= full * each
            if full < times:
                if 0 < left < each:
                    put(pattern + (length,) * left, 1)
                    full, left = full + 1, 0
                if pattern:
                    put(pattern, times - full)
    return [x for bins in open_bins.values() for x in bins]


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, offset)."""
    left = Counter({k: v for k, v in counts.items() if v})
    plan, used, sequence = [], Counter(), 0
    for pattern, times in reduce_by_dominance(left, capacity) + best_fit(left, capacity):
        offset = 0
        for length in pattern:
            plan.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  tokenizer_folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32, part, rank, ids.

    An end id follows each document. Documents longer than ``capacity`` are cut into full
    pieces from the end, so only the first piece may be shorter. ``rank`` counts the pieces of
    the same length within the task ``part``. ``ids`` is null without ``with_ids``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids, before = encoder(tokenizer, tokenizer_folder).encode(rows.column("text"))
                ids = np.insert(ids, before[1:], end_id).astype("<u4")
                ends = before[1:] + np.arange(1, len(before))
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                length = np.where(piece == 0, first[row], capacity)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                raw, begin = memoryview(ids.tobytes()), (start + (ends - sizes)[row]) * 4
                cuts = [raw[a:b] for a, b in zip(begin, begin + length * 4)]
                order = np.argsort(length, kind="stable")
                new = np.diff(length[order], prepend=-1) != 0
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array([zlib.crc32(x) for x in cuts], pa.int64()),
                     pa.array(np.full(len(row), part, np.int32)), pa.array(rank),
                     pa.array([bytes(x) for x in cuts] if with_ids else [None] * len(cuts), pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"])

    return map_arrow(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   tokenizer_folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """Place every piece of every document: sequence_id and offset beside what ``cut_documents`` returns.

    A null or empty text is one piece with only the end id; repeated rows are packed each;
    other columns are ignored; an empty table gives no rows.
    """
    pieces = save_and_read(cut_documents(docs, tokenizer, end_id, capacity, tokenizer_folder, with_ids), "pieces")
    spark = pieces.sparkSession
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    # The driver sees one number for each length, at most ``capacity`` of them.
    counts = {r["length"]: r["total"] for r in by_part.groupBy("length").agg(F.sum("pieces").alias("total")).collect()}
    plan = spark.createDataFrame(plan_packing(counts, capacity),
                                 "length long, low long, high long, first_sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part")
    bases = by_part.select("part", "length", (F.sum("pieces").over(earlier) - F.col("pieces")).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("place", F.col("base") + F.col("rank"))
    # Bounded by the capacity, not by the table: a few rows for each length.
    plan = F.broadcast(plan.withColumnRenamed("length", "of_length"))
    return (ranked.join(plan, (F.col("length") == F.col("of_length")) & (F.col("place") >= F.col("low"))
                        & (F.col("place") < F.col("high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("place") - F.col("low")).alias("sequence_id"), "offset", "ids"))
