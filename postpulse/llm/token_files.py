"""Token files with direct access to any token.

A file holds the token ids of consecutive documents as directly addressable codes.
Ids are cut into chunks of eight bits. The first level has the lowest chunk of every
id and a bitmap saying which ids continue; the second level has the next chunk of
those that do, and so on. A rank directory counts the set bits before every 512
positions, so the k-th token is found with one lookup per level and no decoding of
its neighbours. All parts are plain little-endian arrays, so a file can be memory-mapped.

Layout: magic ``TOKD``, then unsigned 32-bit part, number in part, levels; unsigned
64-bit number of documents and of tokens; document ids (signed 64-bit, the least
value stands for null); document ends (unsigned 64-bit); then per level its length
(unsigned 64-bit), chunks, bitmap words (unsigned 64-bit) and directory (unsigned
64-bit). What follows the last level is ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_arrow
from .tokenizing import encoder

MAGIC = b"TOKD"
_HEAD = struct.Struct("<4sIIIQQ")
_NULL_ID = np.iinfo(np.int64).min
_RANK_WORDS = 8  # bitmap words per directory entry


def pack_tokens(ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray, part: int = 0, number: int = 0) -> bytes:
    """One file's bytes."""
    levels, left = [], ids.astype(np.uint32)
    while True:
        more = left > 0xFF
        bits = np.zeros(-(-len(left) // 64) * 64, bool)
        bits[:len(left)] = more
        words = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1))])[:-1:_RANK_WORDS]
        levels.append(struct.pack("<Q", len(left)) + (left & 0xFF).astype(np.uint8).tobytes() + words.tobytes()
                      + ones.astype("<u8").tobytes())
        left = left[more] >> 8
        if not len(left):
            break
    head = _HEAD.pack(MAGIC, part, number, len(levels), len(doc_ids), len(ids))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), doc_ends.astype("<u8").tobytes(), *levels])


class TokenFile:
    """A view of one file's bytes (or of a memory map of the file)."""

    def __init__(self, data):
        magic, self.part, self.number, levels, docs, self.n_tokens = _HEAD.unpack_from(data, 0)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, _HEAD.size
        self.doc_ids, self.doc_ends = self._take("<i8", docs), self._take("<u8", docs)
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            words = -(-n // 64)
            self.levels.append((self._take(np.uint8, n), self._take("<u8", words),
                                self._take("<u8", -(-words // _RANK_WORDS))))

    def _take(self, kind, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes
        return found

    def __len__(self) -> int:
        return self.n_tokens

    def token(self, position: int) -> int:
        """The id at a position, by one bitmap rank per level."""
        value = shift = 0
        for chunks, words, ranks in self.levels:
            value |= int(chunks[position]) << shift
            word, bit = divmod(position, 64)
            if not int(words[word]) >> bit & 1:
                break
            first = word - word % _RANK_WORDS
            before = sum(int(x).bit_count() for x in words[first:word])
            position = int(ranks[word // _RANK_WORDS]) + before + (int(words[word]) & ((1 << bit) - 1)).bit_count()
            shift += 8
        return value

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        value = np.zeros(0, np.uint32)
        for chunks, words, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            more = np.unpackbits(words.view(np.uint8), bitorder="little", count=len(chunks)).astype(bool)
            here[more] |= value << np.uint32(8)
            value = here
        return value


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, tokenizer_folder: str | None = None,
                      file_tokens: int = 4_000_000) -> None:
    """Encode ``text`` and write it in ascending ``doc_id`` order, an end id after each document.

    Documents are dealt to tasks by ranges of their ids, so files need no global sort and no
    task sees more than its range; a file is closed at the first document end after
    ``file_tokens`` tokens. A null text is empty; null ids come first; rows with the same id
    stand next to each other, ordered by a hash of their text; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, doc_ids, ends, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            content = pack_tokens(np.concatenate(ids), np.concatenate(doc_ids), np.concatenate(ends), part, number)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                found, before = encoder(tokenizer, tokenizer_folder).encode(rows.column("text"))
                ids.append(np.insert(found, before[1:], end_id))
                doc_ids.append(rows.column("doc_id").fill_null(_NULL_ID).to_numpy(zero_copy_only=False))
                ends.append(before[1:] + np.arange(1, len(before)) + held)
                held += len(ids[-1])
                if held >= file_tokens:
                    yield close()
                    number, ids, doc_ids, ends, held = number + 1, [], [], [], 0
        if ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    # The text writer copies the bytes as they are and adds a line feed after the last level.
    (map_arrow(ordered, encode, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                ids, ends = file.tokens(), file.doc_ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for a in range(0, len(ends), 2048):
                    b = min(len(ends), a + 2048)
                    cut = (np.append(starts[a:b], ends[b - 1]) - starts[a]) * 4
                    raw = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), b - a, [None, pa.py_buffer(cut.astype(np.int64)),
                                                   pa.py_buffer(ids[starts[a]:ends[b - 1]].tobytes())])
                    own = file.doc_ids[a:b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(b - a, file.part, np.int32)), pa.array(np.full(b - a, file.number, np.int32)),
                         pa.array(own, mask=own == _NULL_ID), pa.array(starts[a:b]), pa.array(ends[a:b] - starts[a:b]),
                         raw.cast(pa.binary())],
                        ["part", "number", "doc_id", "at", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").load(folder)
    docs = map_arrow(
        files.select("content"), decode, "part int, number int, doc_id long, at long, n_tokens long, ids binary")
    # Tokens before each file, from the file heads alone: one short row per file. These go to the ids, as
    # moving the ids to them would write every token to disk once more.
    heads = files.select(_little_endian(5, 4).alias("part"), _little_endian(9, 4).alias("number"),
                         _little_endian(25, 8).alias("tokens"))
    parts = heads.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before_part = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))
    in_part = Window.partitionBy("part").orderBy("number")
    before = (heads.withColumn("inner", F.sum("tokens").over(in_part) - F.col("tokens"))
              .join(before_part, "part").select("part", "number", (F.col("base") + F.col("inner")).alias("before")))
    return docs.join(F.broadcast(before), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def _little_endian(first: int, size: int):
    """An unsigned integer from the bytes of ``content`` that begin at ``first`` (from 1)."""
    byte = lambda i: F.conv(F.hex(F.substring("content", first + i, 1)), 16, 10).cast("long")
    total = byte(0)
    for i in range(1, size):
        total = total + byte(i) * F.lit(1 << 8 * i)
    return total
