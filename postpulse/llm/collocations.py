"""The strongest collocations of every language by best-first branch and bound.

A phrase of two or three words scores by how much more often it occurs than its parts would suggest,
at its weakest cut. Counting every three-word run of a corpus would cost more than everything else, so
phrases grow only where they can still matter:

1. Words and word pairs are counted. Pairs are scored.
2. No phrase of three words can score above (count of its first pair) / (count of its first word), nor
   above the same ratio of its last pair and last word. With the pairs in order of their score, a line is
   drawn below the best of them. Only runs whose bounds reach the line, or that may replace a pair above
   it, are counted in a further pass.
3. All phrases above the line are then known exactly. If enough of them survive, the language is settled,
   ties included; otherwise the line is lowered and the frontier grows.

Tasks recognise frontier pairs by a table of one byte per slot, of fixed size. Two pairs in one slot
only mean that more is counted than needed; no count is ever lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_python_code
from .common import map_arrow, save_and_read
from .words import hash_words, mix, row_slices, string_buffers

TOP = 2000
MIN_COUNT = 10
#: A phrase goes where a longer one around it has at least this share of its occurrences.
REPLACED_PERCENT = 50
SCALE = 1_000_000
#: Words of the corpus for each bucket in which runs are added up; bounds the memory of a task.
BUCKET_WORDS = 3_000_000

_PIECE_END = np.isin(np.arange(256), [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)])
_SEPARATOR = _PIECE_END | np.isin(np.arange(256), [0x20, 0x09])
_SLICE_BYTES = 8 << 20
_SLOTS = 1 << 22
#: What a slot says of its pairs: above the line; may begin, or end, a phrase above it.
_ABOVE, _BEGINS, _ENDS = 1, 2, 4


class WordRuns:
    """Words of a slice of texts, with the language of each and whether the next word follows in the same piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, _ = string_buffers(texts)
        self.hashes, before, self.starts, self.ends = hash_words(texts, _SEPARATOR, spans=True)
        encoded = langs.dictionary_encode()
        self.langs = encoded.dictionary.to_pylist()
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(before))
        self.lang = encoded.indices.to_numpy()[row]
        piece = np.searchsorted(np.flatnonzero(_PIECE_END[self.data]), self.starts).astype(np.int32)
        self.follows = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])

        encoded = pa.array(self.hashes).dictionary_encode()
        self.ids, self.vocabulary = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()

    def count(self, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs of ``width`` words among those starting at ``at``: languages, word numbers (a row each), occurrences."""
        size, lang = len(self.vocabulary), self.lang[at].astype(np.int64)
        if len(self.langs) * size ** width >= 1 << 63:  # too many for one 64-bit code
            rows, n = _merge(np.column_stack([lang] + [self.ids[at + i] for i in range(width)]), np.ones(len(at), np.int64))
            return rows[:, 0], rows[:, 1:], n
        code = lang
        for i in range(width):
            code = code * size + self.ids[at + i]
        code, n = np.unique(code, return_counts=True)
        words = np.empty((len(code), width), np.int64)
        for i in range(width - 1, -1, -1):
            code, words[:, i] = np.divmod(code, max(size, 1))
        return code, words, n

    def words(self) -> pa.RecordBatch:
        """Every word of every language with its occurrences; a row without a word counts all of a language."""
        everywhere = np.arange(len(self.ids))
        lang, words, n = self.count(everywhere, 1)
        first = np.empty(len(self.vocabulary), np.int64)
        first[self.ids[::-1]] = everywhere[::-1]
        at = first[words[:, 0]]
        view = self.data.tobytes()
        text = pa.array([view[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())], pa.binary())
        total = np.bincount(self.lang, minlength=len(self.langs))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.langs, pa.string()).take(pa.array(np.concatenate([lang, np.arange(len(total))]))),
             pa.array(np.concatenate([self.hashes[at].view(np.int64), np.zeros(len(total), np.int64)])),
             pa.concat_arrays([pc.ascii_lower(text.cast(pa.string())), pa.nulls(len(total), pa.string())]),
             pa.array(np.concatenate([n, total]))], ["lang", "a", "word", "n"])


def _merge(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` and the sum of ``n`` for each."""
    if not len(keys):
        return keys, n
    order = np.lexsort(keys.T)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
    return keys[first], np.add.reduceat(n[order], first)


def _slices(docs: DataFrame, output: Callable[[WordRuns], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column("text"), _SLICE_BYTES):
                part = batch.slice(start, end - start)
                yield from output(WordRuns(part.column("text"), part.column("lang")))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return map_arrow(texts, run, schema)


def _frequent_runs(docs: DataFrame, width: int, places: Callable[[WordRuns], np.ndarray], buckets: int) -> DataFrame:
    """Runs of ``width`` words with enough occurrences among the places chosen: lang, hashes a, b (and c), n.

    Most runs of a corpus are rare, so they travel as packed arrays, dealt into buckets by their hashes,
    and only frequent ones become rows.
    """
    names = list("abc"[:width])

    def pack(runs: WordRuns) -> Iterator[pa.RecordBatch]:
        lang, words, n = runs.count(places(runs), width)
        hashes = runs.vocabulary[words]
        group = lang * buckets + (mix(hashes.sum(1, dtype=np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        group, hashes, n = group[order], hashes[order], n[order].astype(np.int32)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
        ends = np.append(first[1:], len(group))
        lang, bucket = np.divmod(group[first], buckets)
        parts = list(zip(first.tolist(), ends.tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs.langs, pa.string()).take(pa.array(lang)), pa.array(bucket),
             pa.array([hashes[a:b].tobytes() for a, b in parts], pa.binary()),
             pa.array([n[a:b].tobytes() for a, b in parts], pa.binary())], ["lang", "bucket", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys, counts = (b"".join(table.column(x).to_pylist()) for x in ("keys", "counts"))
        runs, n = _merge(np.frombuffer(keys, np.uint64).reshape(-1, width), np.frombuffer(counts, np.int32).astype(np.int64))
        runs, n = runs[n >= MIN_COUNT], n[n >= MIN_COUNT]
        found = {"lang": pa.array([table.column("lang")[0].as_py()] * len(n), pa.string())}
        return pa.table(found | {x: runs[:, i].copy().view(np.int64) for i, x in enumerate(names)} | {"n": n})

    packed = _slices(docs, pack, "lang string, bucket long, keys binary, counts binary")
    return packed.groupBy("lang", "bucket").applyInArrow(add_up, f"lang string, {', '.join(x + ' long' for x in names)}, n long")


def _slots(langs: list[str], lang: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    salt = np.array([zlib.crc32(x.encode()) for x in langs], np.uint64)[lang]
    return (mix(mix(a ^ salt) + b) & np.uint64(_SLOTS - 1)).astype(np.int64)


def _frontier_table(frontier: DataFrame) -> np.ndarray:
    """One byte per slot for the pairs of ``frontier(lang, a, b, marks)``; at most ``_SLOTS`` rows reach the driver."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            a, b = (batch.column(x).to_numpy().view(np.uint64) for x in "ab")
            slot = _slots(lang.dictionary.to_pylist(), lang.indices.to_numpy(), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(slot), batch.column("marks")], ["slot", "marks"])

    found = (map_arrow(frontier.select("lang", "a", "b", "marks"), place, "slot long, marks int")
             .groupBy("slot").agg(F.bit_or("marks").alias("marks"))).toArrow()
    table = np.zeros(_SLOTS, np.uint8)
    table[found.column("slot").to_numpy()] = found.column("marks").to_numpy()
    return table


def _frequent_triples(docs: DataFrame, frontier: DataFrame, buckets: int) -> DataFrame:
    """The frequent three-word runs that the frontier asks for: all occurrences of a run are counted, or none."""
    shared = docs.sparkSession.sparkContext.broadcast(_frontier_table(frontier))

    def wanted(runs: WordRuns) -> np.ndarray:
        marks = np.zeros(len(runs.follows), np.uint8)
        at = np.flatnonzero(runs.follows)
        marks[at] = shared.value[_slots(runs.langs, runs.lang[at], runs.hashes[at], runs.hashes[at + 1])]
        first, last = marks[:-1], marks[1:]
        return np.flatnonzero((((first | last) & _ABOVE > 0) | ((first & _BEGINS > 0) & (last & _ENDS > 0)))
                              & runs.follows[:-1] & runs.follows[1:])

    return _frequent_runs(docs, 3, wanted, buckets)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts up to 10^15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def _line(scored: DataFrame, reach: int) -> DataFrame:
    """Per language the score of its ``reach``-th best pair, or 0 where there are fewer; by counts of each score."""
    best_first = Window.partitionBy("lang").orderBy(F.col("score").desc())
    counted = scored.groupBy("lang", "score").agg(F.count("*").alias("pairs")).withColumn("above", F.sum("pairs").over(best_first))
    return counted.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= reach, F.col("score"))), F.lit(0)).alias("line"))


def find_collocations(docs: DataFrame, top: int = TOP, reach: int | None = None) -> DataFrame:
    """The best ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts (null: empty) are cut at ``.,;:!?`` and line breaks into pieces, those at spaces and tabs into
    words, with A-Z as a-z; a null lang is ``und``. ``n`` counts all words of the language. Candidates are
    phrases of two or three words with ``a`` >= 10 occurrences, overlaps included. Cut into parts that occur
    ``l`` and ``r`` times, a phrase scores floor(1,000,000 a² / (l r)); the lowest cut counts, the first
    of equal ones. A pair goes if a three-word candidate around it has at least half as many occurrences.
    Order: score and ``a`` descending, then the phrase by its bytes. Repeated rows count again; a language
    without candidates has no rows. ``reach`` is the number of pairs above the first line (default:
    twice ``top``); it changes the work, never the result. Other columns are ignored.
    """
    ship_python_code(docs.sparkSession)
    counted = save_and_read(_slices(docs, lambda runs: iter([runs.words()]), "lang string, a long, word string, n long")
                            .groupBy("lang", "a", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= MIN_COUNT) | F.col("word").isNull()),
                            "word-counts")
    totals, words = counted.where("word IS NULL").select("lang", F.col("n").alias("words")), counted.where("word IS NOT NULL")
    buckets = 1 + (totals.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS
    word = lambda place, text, n: words.select("lang", F.col("a").alias(place), F.col("word").alias(text), F.col("n").alias(n))
    pairs = save_and_read(
        _frequent_runs(docs, 2, lambda runs: np.flatnonzero(runs.follows), buckets)
        .join(word("a", "first", "l"), ["lang", "a"]).join(word("b", "second", "r"), ["lang", "b"])
        .withColumn("score", _score(F.col("n"), F.col("l"), F.col("r"))), "scored-pairs")
    reach = reach or 2 * top
    while True:
        line = save_and_read(_line(pairs, reach), "lines")
        bound = lambda part: F.floor(SCALE * F.col("n") / F.col(part)) + 1  # one more than the quotient may lose by rounding
        marks = (F.when(F.col("score") >= F.col("line"), _ABOVE).otherwise(0)
                 + F.when(bound("l") >= F.col("line"), _BEGINS).otherwise(0) + F.when(bound("r") >= F.col("line"), _ENDS).otherwise(0))
        frontier = pairs.join(line, "lang").withColumn("marks", marks.cast("int"))
        triples = save_and_read(_frequent_triples(docs, frontier.where("marks > 0"), buckets), "triples")
        survivors = save_and_read(_surviving_pairs(frontier.where("score >= line"), triples).union(
            _scored_triples(triples, pairs).join(line, "lang").where("score >= line").drop("line")), "survivors")
        found = survivors.groupBy("lang").agg(F.count("*").alias("found"))
        if line.join(found, "lang", "left").where((F.col("line") > 0) & (F.coalesce("found", F.lit(0)) < top)).isEmpty():
            break
        reach *= 4
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (survivors.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def _surviving_pairs(above: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs above the line that no frequent phrase of three words replaces."""
    around = (triples.select("lang", "a", "b", "n").union(triples.select("lang", "b", "c", "n"))
              .groupBy("lang", "a", "b").agg(F.max("n").alias("longer")))
    kept = F.coalesce(100 * F.col("longer") < REPLACED_PERCENT * F.col("n"), F.lit(True))
    return above.join(around, ["lang", "a", "b"], "left").where(kept).select(
        "lang", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("n").alias("a"), "l", "r", "score")


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    begin = pairs.select("lang", "a", "b", "first", F.col("second").alias("middle"), F.col("l").alias("n_first"), F.col("n").alias("n_begin"))
    end = pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("second").alias("last"),
                       F.col("r").alias("n_last"), F.col("n").alias("n_end"))
    cut = lambda left, right: F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(left).alias("at"),
                                       F.col(left).alias("l"), F.col(right).alias("r"))
    both = triples.join(begin, ["lang", "a", "b"]).join(end, ["lang", "b", "c"]).withColumns(
        {"early": cut("n_first", "n_end"), "late": cut("n_begin", "n_last")})
    weakest = F.when(F.col("early.score") <= F.col("late.score"), F.struct("early.l", "early.r", "early.score")).otherwise(
        F.struct("late.l", "late.r", "late.score"))
    return both.withColumn("cut", weakest).select(
        "lang", F.concat_ws(" ", "first", "middle", "last").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
