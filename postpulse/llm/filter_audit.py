"""How quality filters interact: what each removes, repeats and loses in every order of application.

Every document gets a mask of the filters it fails. Documents are counted by part and mask, so at
most 2 to the number of filters rows are left of a part, whatever its size. A decision diagram holds
these counts: each level asks one filter, and equal parts of the diagram are stored once. An order of
filters is an order of levels; the next order follows by swapping two neighbouring levels. The path
on which every filter is passed gives what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_python_code
from .common import map_arrow, save_and_read
from .exact_duplicates import content_digests
from .words import EXACT_VALUES, hash_words, row_slices, string_buffers

#: Filters in the order of their bits: short text, few distinct words, many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "#$%&*|"

_SLICE_BYTES = 16 << 20
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_CONTINUES = np.arange(256) & 0xC0 == 0x80  # further bytes of a code point

Counts = tuple[int, ...]


class FailureDiagram:
    """Decision diagram of counts by failure mask.

    A node is (counts below it, node of those that pass, node of those that fail). Nodes are shared:
    two with the same branches are one.
    """

    def __init__(self, counts: dict[int, Counts], filters: int):
        self.order = list(range(filters))
        self.zero = (0,) * len(next(iter(counts.values())))
        self._nodes: dict = {}
        layer = [self._leaf(counts.get(self._mask(i, filters), self.zero)) for i in range(1 << filters)]
        while len(layer) > 1:
            layer = [self._node(a, b) for a, b in zip(layer[::2], layer[1::2])]
        self.root = layer[0]

    @staticmethod
    def _mask(path: int, filters: int) -> int:
        """The failure mask at the end of a path whose first step is the highest bit."""
        return sum(1 << i for i in range(filters) if path >> (filters - 1 - i) & 1)

    def _leaf(self, counts: Counts) -> tuple:
        return self._nodes.setdefault(counts, (counts, None, None))

    def _node(self, passed: tuple, failed: tuple) -> tuple:
        total = tuple(a + b for a, b in zip(passed[0], failed[0]))
        return self._nodes.setdefault((id(passed), id(failed)), (total, passed, failed))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay as they are."""
        done: dict[int, tuple] = {}

        def rebuilt(node: tuple, depth: int) -> tuple:
            if id(node) not in done:
                _, passed, failed = node
                if depth == level:
                    done[id(node)] = self._node(self._node(passed[1], failed[1]), self._node(passed[2], failed[2]))
                else:
                    done[id(node)] = self._node(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
            return done[id(node)]

        self.root = rebuilt(self.root, 0)
        self.order[level:level + 2] = self.order[level:level + 2][::-1]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Along the path that passes every filter: filter, counts kept, counts removed."""
        node = self.root
        for number in self.order:
            _, passed, failed = node
            yield number, passed[0], failed[0]
            node = passed


def neighbour_swaps(n: int) -> list[int]:
    """Positions to swap with the next one, so that n things pass through each of their orders once."""
    if n < 2:
        return []
    swaps, last_is_right = [], True
    for inner in [*neighbour_swaps(n - 1), None]:
        swaps += range(n - 2, -1, -1) if last_is_right else range(n - 1)
        if inner is not None:
            swaps.append(inner + last_is_right)
        last_is_right = not last_is_right
    return swaps


def _audit_part(table: pa.Table) -> pa.Table:
    rows, n = table.to_pylist(), len(FILTERS)
    counts = {r["mask"]: (r["documents"], r["good"], r["toxic"]) for r in rows}
    fails = [sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i in range(n)]
    diagram, out, removed_by = FailureDiagram(counts, n), [], [0] * n
    for swap in [None, *neighbour_swaps(n)]:
        if swap is not None:
            diagram.swap(swap)
        name = "".join(FILTERS[i] for i in diagram.order)
        for step, (i, kept, removed) in enumerate(diagram.steps(), 1):
            removed_by[i] += removed[0]
            out.append({"part": rows[0]["part"], "filter_order": name, "step": step, "kept": kept[0], "removed": removed[0],
                        "redundant": fails[i] - removed[0], "unique_fails": counts.get(1 << i, diagram.zero)[0],
                        "good_lost": removed[1], "toxic_lost": removed[2], "filter": i})
    for row in out:
        row["shapley"] = removed_by[row.pop("filter")]
    return pa.Table.from_pylist(out, _AUDIT)


_AUDIT = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [
    (name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")])
_AUDIT_DDL = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")


def _bytes_in(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(kind[data]), offsets, "left"))


def text_failures(texts: pa.Array) -> np.ndarray:
    """Mask of the filters that each text fails by itself (all but the last one)."""
    data, offsets = string_buffers(texts)
    words, before = hash_words(texts, values=EXACT_VALUES)
    n_words = np.diff(before)
    row = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row[new], minlength=len(n_words))
    points = np.diff(offsets) - _bytes_in(data, offsets, _CONTINUES)
    return ((n_words < MIN_WORDS) * 1 + (100 * distinct < MIN_DISTINCT_PERCENT * n_words) * 2
            + (100 * _bytes_in(data, offsets, _CAPITAL) > MAX_CAPITALS_PERCENT * points) * 4
            + (_bytes_in(data, offsets, _SYMBOL) > 0) * 8)


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices(batch.column("text"), _SLICE_BYTES):
            rows = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array(content_digests(rows.column("text")), pa.binary()),
                 pa.array(text_failures(rows.column("text")).astype(np.int32))], ["doc_id", "part", "digest", "mask"])


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part and failure mask of every row of ``docs(doc_id, source, text)``; bit i stands for ``FILTERS[i]``."""
    rows = save_and_read(map_arrow(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string")), _masks, "doc_id long, part string, digest binary, mask int"), "failure-masks")
    # The least id of each text, joined on id and text: no key has more than a document's own rows.
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("mask") + (1 << 4)).otherwise(F.col("mask")).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five text filters keep, remove, repeat and lose in each of their 120 orders, per source.

    A document fails A with under 50 words, B if under 65 % of its words are distinct, C if over 5 % of
    its code points are A-Z, D if it holds one of ``#$%&*|``, and E if a row with a smaller doc_id has the
    same text. Null texts count as empty, a null source as the empty string; a null doc_id is neither
    smaller nor greater than another, so it never fails E. ``labels(doc_id, quality, toxic)`` may lack
    documents and repeat ids, where 1 outweighs 0. An empty table has no parts. Other columns are ignored.
    """
    ship_python_code(docs.sparkSession)
    label = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("int")).alias(name)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(label("quality"), label("toxic"))
    counts = (document_failures(docs).join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("documents"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInArrow(_audit_part, _AUDIT_DDL)
