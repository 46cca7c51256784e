"""Exact duplicates by recursive (Grace) hash partitioning.

1. Texts are folded to lower case (A-Z only) and digested. Within each stretch of rows, copies
   collapse into one record with their number, so a text that fills a third of all rows leaves
   a few records, not millions.
2. Records are dealt into buckets by the bits of their digest. A bucket that fits the memory of
   a task is settled there by an open-addressing table that compares complete contents.
3. A bucket that does not fit is dealt again by more bits. Where bits cannot split it, as all its
   texts are equal, pieces of it collapse side by side. This goes on until every bucket fits.

Every level is a table in the shared work folder, so a lost executor repeats single tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_python_code
from .common import map_arrow, save_and_read
from .words import row_slices, string_buffers

#: Text that one task compares at once.
BUCKET_BYTES = 32 << 20
#: A bucket of so few records is settled whatever the length of its texts.
FEW_RECORDS = 8

_RECORD = pa.schema([("row", pa.int64()), ("holder", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()),
                     ("hash", pa.int64()), ("copies", pa.int64()), ("text", pa.string())])
_RECORD_DDL = "row long, holder long, doc_id long, digest binary, hash long, copies long, text string"
_GROUP_DDL = "at long, holder long, keep_id long, group_size long"
_NO_ID = np.iinfo(np.int64).min


def content_digests(texts: pa.Array) -> list[bytes]:
    """SHA-256 of every text in UTF-8; a null is an empty text."""
    data, offsets = string_buffers(texts)
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.sha256(view[a:b]).digest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def equal_contents(texts: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """For every text the place of the one in the table whose content is exactly the same.

    Texts probe an open-addressing table together. Equal texts have equal hashes, so they take the
    same way through it and end at the same entry; texts that only share a hash move on.
    """
    slots = np.full(1 << (2 * len(hashes)).bit_length(), -1, np.int64)
    at, left = (hashes & np.uint64(len(slots) - 1)).astype(np.int64), np.arange(len(hashes))
    entry = np.empty(len(hashes), np.int64)
    while len(left):
        free = slots[at] < 0
        slots[at[free]] = left[free]
        held = slots[at]
        same = held == left
        compare = np.flatnonzero(~same & (hashes[held] == hashes[left]))
        if len(compare):
            same[compare] = pc.equal(texts.take(pa.array(left[compare])), texts.take(pa.array(held[compare]))).to_numpy(
                zero_copy_only=False)
        entry[left[same]] = held[same]
        left, at = left[~same], (at[~same] + 1) & (len(slots) - 1)
    return entry


def _holders(row: np.ndarray, doc_id: pa.Array, hashes: np.ndarray, copies: np.ndarray,
             texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every record the place of the equal one with the greatest doc_id, and the copies of the whole group."""
    entry, ids = equal_contents(texts, hashes.view(np.uint64)), pc.fill_null(doc_id, _NO_ID).to_numpy()
    order = np.lexsort((row, ids, entry))
    last = np.ones(len(order), bool)
    last[:-1] = entry[order[1:]] != entry[order[:-1]]
    holder_of, total = np.empty(len(order), np.int64), np.zeros(len(order), np.int64)
    holder_of[entry[order[last]]] = order[last]
    np.add.at(total, entry, copies)
    return holder_of[entry], total[entry]


def _collapse(row: np.ndarray, doc_id: pa.Array, digest: pa.Array, hashes: np.ndarray, copies: np.ndarray,
              texts: pa.Array) -> pa.Table:
    """The records, where of equal texts only the holder keeps its text and counts the copies."""
    holder, total = _holders(row, doc_id, hashes, copies, texts)
    holds = holder == np.arange(len(row))
    return pa.Table.from_arrays(
        [pa.array(row), pa.array(row[holder]), doc_id, digest, pa.array(hashes), pa.array(total, mask=~holds),
         pc.if_else(pa.array(holds), texts, None).cast(pa.string())], schema=_RECORD)


def _first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for a, b in row_slices(batch.column("text"), BUCKET_BYTES):
            part = batch.slice(a, b - a)
            texts = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
            digests = content_digests(texts)
            yield from _collapse(np.arange(number, number + b - a), part.column("doc_id"), pa.array(digests, pa.binary()),
                                 np.frombuffer(b"".join(x[:8] for x in digests), "<i8"), np.ones(b - a, np.int64),
                                 texts).to_batches()
            number += b - a


def _columns(table: pa.Table, *names: str) -> list:
    columns = [table.column(name).combine_chunks() for name in names]
    return [x.to_numpy() if name in ("row", "hash", "copies") else x for name, x in zip(names, columns)]


def _collapse_piece(table: pa.Table) -> pa.Table:
    return _collapse(*_columns(table, "row", "doc_id", "digest", "hash", "copies", "text"))


def _settle_bucket(table: pa.Table) -> pa.Table:
    row, doc_id, hashes, copies, texts = _columns(table, "row", "doc_id", "hash", "copies", "text")
    holder, total = _holders(row, doc_id, hashes, copies, texts)
    return pa.table({"at": row, "holder": row[holder], "keep_id": doc_id.take(pa.array(holder)), "group_size": total})


def exact_duplicate_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z only; null counts as empty. Of
    equal texts the row with the greatest doc_id stays: ``keep_id`` is its id and ``kept`` marks it.
    Of rows that also share that id exactly one stays; a null id is less than any other.
    ``text_sha256`` is the digest of the lower-cased text. Other columns are ignored.
    """
    ship_python_code(docs.sparkSession)
    level = save_and_read(map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                    _first_records, _RECORD_DDL), "duplicate-records")
    rows = level.select("row", "doc_id", "digest", F.col("holder").alias("at"))
    size = F.sum(F.octet_length("text"))
    bits, settled = (2 * (level.agg(size).first()[0] or 0) // bucket_bytes).bit_length(), []
    while True:
        records = level.where("text IS NOT NULL").withColumn("bucket", F.col("hash").bitwiseAND((1 << min(bits, 62)) - 1))
        large = (records.groupBy("bucket").agg(size.alias("held"), F.count("*").alias("records"))
                 .where((F.col("held") > bucket_bytes) & (F.col("records") > FEW_RECORDS)))
        done = large.isEmpty()
        fits = records if done else records.join(large, "bucket", "left_anti")
        settled.append(save_and_read(fits.groupBy("bucket").applyInArrow(_settle_bucket, _GROUP_DDL), "duplicate-groups"))
        if done:
            break
        # Pieces hold some records each, so copies of one text collapse even where it alone fills a bucket.
        pieces = F.ceil(F.least(F.col("held") / bucket_bytes, F.col("records") / (FEW_RECORDS // 2)))
        rest = records.join(large, "bucket").withColumn("piece", F.pmod(F.xxhash64("row"), pieces))
        level = save_and_read(rest.groupBy("bucket", "piece").applyInArrow(_collapse_piece, _RECORD_DDL), "duplicate-records")
        moved = level.select(F.col("row").alias("at"), "holder")
        rows = rows.join(moved, "at", "left").select("row", "doc_id", "digest", F.coalesce("holder", "at").alias("at"))
        bits += 4
    groups = functools.reduce(DataFrame.union, settled)
    return rows.join(groups, "at").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("holder")).alias("kept"),
                                          F.lower(F.hex("digest")).alias("text_sha256"))
