"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Benchmark items are cut into windows of consecutive words. All windows form one
automaton, and each normalised text passes through it once. Matches are mapped back to
word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, prepared, save_and_read

#: Digits, letters A-Z (as a-z) and every character beyond ASCII form words.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
#: Characters of benchmark text in one automaton, about 500 bytes of memory each; larger benchmarks take several passes.
AUTOMATON_CHARS = 1_000_000


def normalise(text: str | None) -> str:
    """The words of a text, lower-cased, each between single spaces; one character for each byte of UTF-8."""
    line = b" " + (text or "").encode("utf-8", "replace").translate(_NORMAL) + b" "
    while b"  " in line:
        line = line.replace(b"  ", b" ")
    return line.decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int):
    """Automaton over the windows of (item id, text); None if no item has a word."""
    import ahocorasick

    owners: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normalise(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            owners.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    if not owners:
        return None
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged word ranges inside a window, and the items whose windows occur."""
    line = normalise(text)
    found = list(automaton.iter(line)) if automaton else []
    if not found:
        return line.count(" ") - 1, [], set()
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    ranges: list[tuple[int, int]] = []
    ends = np.searchsorted(spaces, [end for end, _ in found])
    for first, end in sorted((int(e) - n, int(e)) for e, (_, (n, _)) in zip(ends, found)):
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
        else:
            ranges.append((first, end))
    return len(spaces) - 1, ranges, set().union(*(items for _, (_, items) in found))


def _scan_block(docs: DataFrame, items: Broadcast, window: int) -> DataFrame:
    """Add one block's findings to the columns ranges and item_ids."""
    name = uuid.uuid4().hex

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = prepared(name, lambda: build_automaton(items.value, window))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                found = [scan(text, automaton) for text in rows.column("text").to_pylist()]
                earlier = zip(rows.column("ranges").to_pylist(), rows.column("item_ids").to_pylist())
                ranges, ids = [], []
                for (_, new, items_here), (old, old_ids) in zip(found, earlier):
                    ranges.append([{"first": a, "end": b} for a, b in new] + (old or []))
                    ids.append(sorted({x for x in items_here if x is not None} | set(old_ids or [])))
                kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text"), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array(ranges, kind), pa.array(ids, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "ranges", "item_ids"])

    return map_arrow(docs, find, "doc_id long, text string, n_words long, "
                                 "ranges array<struct<first: long, end: long>>, item_ids array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """One row per document: doc_id, text, n_words, n_hit, item_ids, spans.

    ``n_hit`` counts the words inside any occurrence of a window, ``item_ids`` lists (as
    strings) the benchmark items whose windows occur, and ``spans`` are the character ranges of
    the hit passages in the original text. An item shorter than ``window`` words is one window.
    Null and empty texts have no words; an item without an id counts for hits only; repeated
    rows are judged each; other columns are ignored.

    Items travel to the executors in blocks of at most ``automaton_chars`` characters (or one
    item), so memory does not grow with the benchmark; each further block is one more pass.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(total // automaton_chars)
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("long").alias("n_words"),
                      F.lit(None).cast("array<struct<first: long, end: long>>").alias("ranges"),
                      F.lit(None).cast("array<string>").alias("item_ids"))
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        out = _scan_block(save_and_read(out, "scanned") if i else out, shared, window)
    return map_arrow(out, _locate, "doc_id long, text string, n_words long, n_hit long, item_ids array<string>, "
                                   "spans array<struct<start: long, end: long>>")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges of all blocks to hit counts and character spans."""
    for batch in batches:
        hits, spans = [], []
        for i, ranges in enumerate(batch.column("ranges").to_pylist()):
            merged: list[list[int]] = []
            for r in sorted(ranges, key=lambda r: r["first"]):
                if merged and r["first"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["end"])
                else:
                    merged.append([r["first"], r["end"]])
            hits.append(sum(b - a for a, b in merged))
            where = [m.span() for m in _WORD.finditer(batch.column("text")[i].as_py())] if merged else []
            spans.append([{"start": where[a][0], "end": where[b - 1][1]} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), batch.column("n_words"), pa.array(hits, pa.int64()),
             batch.column("item_ids"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "text", "n_words", "n_hit", "item_ids", "spans"])
