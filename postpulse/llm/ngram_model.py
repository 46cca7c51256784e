"""Language-model scores from an n-gram trie in Elias-Fano levels.

The corpus is read once into blocks of documents that hold word hashes. Every block
sends its distinct words and word pairs, with their training counts, to the parts of the
model. A hash of the whole pair decides the part, so frequent words load no part more than
others, and the number of parts follows the corpus. A part adds up what it is sent and keeps
the pairs as a trie: contexts, a pointer from each context to its successors, and the successors,
all monotone and in Elias-Fano code, with one byte for each pair's quantised, discounted count.

Each part then answers the blocks: it finds the context, searches the successor only within
that context's range, and returns one byte per pair and the exact count of each word. A block
turns the answers into probabilities. After a context seen n times, a word has

    (discounted pair count + PRIOR * share of the word in the corpus) / (n + PRIOR)

where the share is add-one smoothed, so unseen pairs and words keep some probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_python_code
from .common import map_arrow, save_and_read
from .words import hash_words, mix

#: What ends a text; it is a token like any other, and the context of a first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens in one block of documents, and tokens for which the model has one part.
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 3_000_000
PRIOR = 20.0
#: Bytes stand for logarithms of pair counts in steps of this size; 0 stands for an unseen pair.
_STEP = 0.1
_NULL_ID = np.iinfo(np.int64).min


class EliasFano:
    """A non-decreasing sequence of unsigned integers: low bits as they are, high bits in unary.

    ``access`` and ``successor`` work on the compact arrays, which may be views of a memory map.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int, low_bits: int):
        self.low, self.size, self.low_bits = low, size, low_bits
        self.ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))[:size]

    @staticmethod
    def encode(values: np.ndarray, universe_bits: int) -> bytes:
        n = len(values)
        low_bits = max(0, universe_bits - max(n, 1).bit_length())
        low_bits = -(-low_bits // 8) * 8  # whole bytes, so the low parts can be read in place
        wide = values.astype("<u8")
        low = wide.view(np.uint8).reshape(n, 8)[:, :low_bits // 8]
        high = (wide >> np.uint64(low_bits)) if low_bits < 64 else np.zeros(n, np.uint64)
        bits = np.zeros((int(high[-1]) if n else 0) + n + 1, np.uint8)
        bits[high.astype(np.int64) + np.arange(n)] = 1
        packed = np.packbits(bits, bitorder="little")
        return np.array([n, low_bits, len(packed)], "<u8").tobytes() + low.tobytes() + packed.tobytes()

    @classmethod
    def read(cls, data, at: int) -> tuple[EliasFano, int]:
        n, low_bits, high = (int(x) for x in np.frombuffer(data, "<u8", 3, at))
        low = np.frombuffer(data, np.uint8, n * low_bits // 8, at + 24).reshape(n, low_bits // 8)
        end = at + 24 + low.nbytes + high
        return cls(low, np.frombuffer(data, np.uint8, high, end - high), n, low_bits), end

    def access(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, :self.low_bits // 8] = self.low[at]
        high = (self.ones[at] - at).astype(np.uint64)
        return wide.view("<u8")[:, 0] | (high << np.uint64(self.low_bits) if self.low_bits < 64 else np.uint64(0))

    def successor(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position of the first element that is at least the value, within [first, end) of each search."""
        first, end = first.copy(), end.copy()
        while len(open_ := np.flatnonzero(first < end)):
            middle = (first[open_] + end[open_]) // 2
            less = self.access(middle) < values[open_]
            first[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        return first


class PairTrie:
    """Two trie levels over sorted keys whose upper half is the context and lower half the successor."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, key_bits: int):
        self.half = np.uint64(key_bits // 2)
        context = keys >> self.half
        first = np.flatnonzero(np.diff(context, prepend=np.uint64(1 << 63)))
        successor = keys & ((np.uint64(1) << self.half) - np.uint64(1))
        # Successors grow within a context; adding the context's number times the range keeps the whole monotone.
        number = np.cumsum(np.diff(context, prepend=context[:1]) != 0).astype(np.uint64)
        code = lambda x, bits: EliasFano.read(EliasFano.encode(x, bits), 0)[0]
        self.contexts = code(context[first], key_bits - key_bits // 2)
        self.pointers = code(np.append(first, len(keys)), max(len(keys), 1).bit_length())
        self.successors = code(successor + (number << self.half), int(self.half) + max(len(first), 1).bit_length())
        self.codes = np.clip(np.rint(np.log(counts) / _STEP) + 1, 1, 255).astype(np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Code of each key, 0 if it is not in the trie."""
        out = np.zeros(len(keys), np.uint8)
        if not self.contexts.size or not len(keys):
            return out
        context, successor = keys >> self.half, keys & ((np.uint64(1) << self.half) - np.uint64(1))
        n = len(keys)
        at = np.minimum(self.contexts.successor(context, np.zeros(n, np.int64), np.full(n, self.contexts.size)),
                        self.contexts.size - 1)
        known = np.flatnonzero(self.contexts.access(at) == context)
        at = at[known]
        end = self.pointers.access(at + 1).astype(np.int64)
        wanted = successor[known] + (at.astype(np.uint64) << self.half)
        place = self.successors.successor(wanted, self.pointers.access(at).astype(np.int64), end)
        hit = place < end
        hit[hit] = self.successors.access(place[hit]) == wanted[hit]
        out[known[hit]] = self.codes[place[hit]]
        return out


def _pair_hashes(tokens: np.ndarray, part_bits: int) -> np.ndarray:
    """Part, context and successor of each token after the one before it, in one number."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64) if len(tokens) else tokens
    half = (64 - part_bits) // 2
    context = mix(before) >> np.uint64(part_bits + half)
    successor = mix(tokens ^ np.uint64(0xA5A5A5A5)) >> np.uint64(64 - half)
    part = mix(before * np.uint64(3) + tokens) >> np.uint64(64 - part_bits)
    return part << np.uint64(64 - part_bits) | context << np.uint64(half) | successor


def read_blocks(docs: DataFrame, allowed: Column) -> DataFrame:
    """Documents in blocks: block, tokens, doc_ids, sizes, learn, words, places.

    ``words`` are the distinct word hashes of the block in order, ``places`` the number of each token's
    word, stored by byte significance because that compresses well.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def close() -> pa.RecordBatch:
            tokens = np.concatenate([x[0] for x in held])
            words, places = np.unique(tokens, return_inverse=True)
            row = [(part << 32) + number, len(tokens), *(np.concatenate([x[i] for x in held]).tobytes() for i in (1, 2, 3)),
                   words.tobytes(), places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()]
            kinds = [pa.int64(), pa.int64()] + [pa.binary()] * 5
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)],
                                              ["block", "tokens", "doc_ids", "sizes", "learn", "words", "places"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                words, before = hash_words(rows.column("text"))
                held.append((np.insert(words, before[1:], END),
                             rows.column("doc_id").fill_null(_NULL_ID).to_numpy(zero_copy_only=False),
                             np.diff(before) + 1, rows.column("learn").to_numpy(zero_copy_only=False)))
                if sum(len(x[0]) for x in held) >= BLOCK_TOKENS:
                    yield close()
                    number, held = number + 1, []
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(allowed, F.lit(False)).alias("learn"))
    return save_and_read(map_arrow(rows, read, "block long, tokens long, doc_ids binary, sizes binary, learn binary, "
                                               "words binary, places binary"), "blocks")


def _tokens(words: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.frombuffer(words, np.uint64)
    places = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
    return words, places, words[places]


def _cut(values: np.ndarray, part_bits: int) -> np.ndarray:
    """Where each part's share of sorted hashes begins, and the end of the last."""
    parts = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)
    return np.append(np.searchsorted(values, parts), len(values))


def _messages(blocks: DataFrame, part_bits: int) -> DataFrame:
    """What each block tells each part: its distinct words and pairs, with their training counts."""
    inside = (np.uint64(1) << np.uint64(64 - part_bits)) - np.uint64(1)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                words, places, tokens = _tokens(r["words"], r["places"])
                learn = np.repeat(np.frombuffer(r["learn"], bool), np.frombuffer(r["sizes"], np.int64))
                pairs, pair = np.unique(_pair_hashes(tokens, part_bits), return_inverse=True)
                sent = []
                for keys, counts in ((words, np.bincount(places[learn], minlength=len(words))),
                                     (pairs, np.bincount(pair[learn], minlength=len(pairs)))):
                    cut = _cut(keys, part_bits)
                    ranges = list(zip(cut[:-1], cut[1:]))
                    sent.append([EliasFano.encode(keys[a:b] & inside, 64 - part_bits) for a, b in ranges])
                    sent.append([counts[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in ranges])
                n = 1 << part_bits
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, r["block"]))]
                    + [pa.array(x, pa.binary()) for x in sent],
                    ["part", "block", "words", "word_counts", "pairs", "pair_counts"])

    return map_arrow(blocks.select("block", "sizes", "learn", "words", "places"), tell,
                     "part int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")


def _answers(messages: DataFrame, part_bits: int) -> DataFrame:
    """Each part's replies: exact counts of a block's words and codes of its pairs, in the order they were sent.

    One more row per part, with block -1, has the part's number of distinct and of all training words.
    """
    def unpack(column: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        lists = []
        for x in column:
            sequence, _ = EliasFano.read(x.as_buffer(), 0)
            lists.append(sequence.access(np.arange(sequence.size)))
        each = [np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T for x in counts]
        amounts = np.ascontiguousarray(np.concatenate(each)).view("<u4")[:, 0]
        known = amounts > 0
        keys, at = np.unique(np.concatenate(lists)[known], return_inverse=True)
        return lists, keys, np.bincount(at, weights=amounts[known], minlength=len(keys)).astype(np.int64)

    def answer(table: pa.Table) -> pa.Table:
        words, known, counts = unpack(table.column("words"), table.column("word_counts"))
        padded, tail = np.append(known, np.uint64(0)), np.append(counts, 0)
        replies = []
        for x in words:
            at = np.searchsorted(known, x)
            replies.append(np.where((at < len(known)) & (padded[at] == x), tail[at], 0).astype("<i8")
                           .view(np.uint8).reshape(-1, 8).T.tobytes())
        pairs, keys, amounts = unpack(table.column("pairs"), table.column("pair_counts"))
        trie = PairTrie(keys, amounts, 64 - part_bits - part_bits % 2)
        codes = [trie.find(x).tobytes() for x in pairs]
        return pa.table({"block": pa.array(table.column("block").to_pylist() + [-1], pa.int64()),
                         "part": pa.array(table.column("part").to_pylist() + [0], pa.int32()),
                         "counts": pa.array(replies + [None], pa.binary()), "codes": pa.array(codes + [None], pa.binary()),
                         "distinct": pa.array([None] * len(words) + [len(known)], pa.int64()),
                         "total": pa.array([None] * len(words) + [int(counts.sum())], pa.int64())})

    return save_and_read(messages.groupBy("part").applyInArrow(
        answer, "block long, part int, counts binary, codes binary, distinct long, total long"), "answers")


def score_texts(docs: DataFrame, allowed: Column) -> DataFrame:
    """Learn from the documents for which ``allowed`` holds and score all of them.

    Tokens are white-space words (A-Z as a-z) and one end for each text; a null or empty text is just its
    end. One row per document: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one word frequencies) and score (log10 probability under
    the pair model). Repeated rows are learned from and scored each; other columns are ignored. With nothing
    to learn from, every token is unknown.
    """
    ship_python_code(docs.sparkSession)
    blocks = read_blocks(docs, allowed)
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    part_bits = 2 * -(-max(2, (tokens // PART_TOKENS).bit_length()) // 2)
    answers = _answers(_messages(blocks, part_bits), part_bits)
    totals = answers.where("block = -1").agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = totals[0] or 0, totals[1] or 0

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        r = block.to_pylist()[0]
        _, places, tokens = _tokens(r["words"], r["places"])
        order = np.argsort(replies.column("part").to_numpy())
        join = lambda name: [replies.column(name)[int(i)].as_buffer() for i in order]
        counts = np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view("<i8")[:, 0]
                                 for x in join("counts")])[places]
        codes = np.concatenate([np.frombuffer(x, np.uint8) for x in join("codes")])
        pair = np.unique(_pair_hashes(tokens, part_bits), return_inverse=True)[1]
        code = codes[pair].astype(float)
        share = (counts + 1) / (total + distinct + 1)
        end_count = int(counts[tokens == END][0])
        context = np.concatenate([[end_count], counts[:-1]])
        seen = np.where(code > 0, np.exp((code - 1) * _STEP), 0.0)
        # A context cannot be followed more often than it occurs; rounding must not say otherwise.
        probability = (np.minimum(seen, context) + PRIOR * share) / (context + PRIOR)
        sizes = np.frombuffer(r["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, starts)
        ids = np.frombuffer(r["doc_ids"], np.int64)
        return pa.table({"doc_id": pa.array(ids, mask=ids == _NULL_ID), "n_tokens": pa.array(sizes),
                         "n_known": pa.array(add((counts > 0).astype(np.int64))),
                         "train_tokens": pa.array(np.full(len(ids), total, np.int64)),
                         "base_score": pa.array(add(np.log10(share))), "score": pa.array(add(np.log10(probability)))})

    return (blocks.select("block", "sizes", "doc_ids", "words", "places").groupBy("block")
            .cogroup(answers.where("block >= 0").select("block", "part", "counts", "codes").groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, "
                                 "score double"))
