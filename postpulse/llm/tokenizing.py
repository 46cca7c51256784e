"""Token ids of whole texts with a public tokenizer, encoding each distinct part once.

Byte-pair tokenizers first split a text by a pattern and never merge across those
splits. Some splits are certain from neighbouring bytes alone: before a single
space between visible characters, between a letter and a punctuation mark, after a
line break before a letter. A text's ids are those of the parts between certain
splits, in order. Parts repeat often, so they are looked up by 64-bit hash in a
table of ids, and only new parts go through the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from .common import prepared
from .words import EXACT_VALUES, HashTable, hash_ranges, string_buffers

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
_MARK = np.isin(np.arange(256), [ord(c) for c in ",.!?;:"])
#: First byte of the letters U+00C0 to U+00FF in UTF-8, and the second bytes of the two signs among them.
_LATIN, _SIGNS = 0xC3, (0x97, 0xB7)
BLOCK_BYTES = 1 << 20


def _part_starts(data: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """First byte of each part: every row start and every certain split."""
    n = len(data)
    latin_end = np.zeros(n, bool)  # last byte of a Latin letter beyond ASCII
    latin_end[1:] = (data[:-1] == _LATIN) & ~np.isin(data[1:], _SIGNS)
    letter_end = _LETTER[data] | latin_end
    solid_end = _VISIBLE[data] | latin_end
    solid_start = _VISIBLE[data] | (data == _LATIN)
    split = np.zeros(n, bool)
    split[1:-1] |= (data[1:-1] == 0x20) & solid_end[:-2] & solid_start[2:]
    split[1:] |= _MARK[data[1:]] & letter_end[:-1]
    split[2:] |= _LETTER[data[2:]] & (data[1:-1] == 0x0A) & solid_end[:-2]
    split[row_starts[row_starts < n]] = True
    return np.flatnonzero(split)


class _PartIds:
    """Token ids of parts by number, one run after another."""

    def __init__(self):
        self.numbers = HashTable()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def add(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        """Add distinct new parts."""
        first = len(self.starts) - 1
        ends = self.starts[-1] + np.cumsum([len(x) for x in ids])
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
        self.numbers.add(hashes, np.arange(first, first + len(hashes), dtype=np.int32))

    def runs(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts one after another, and the number of ids of each part."""
        begin, length = self.starts[parts], self.starts[parts + 1] - self.starts[parts]
        before = np.cumsum(length) - length
        return self.ids[np.repeat(begin - before, length) + np.arange(int(length.sum()))], length


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file; strings of special tokens are ordinary text.

    ``folder`` defaults to the environment variable TOKENIZER_DIR of the process.
    The table of parts starts anew when it holds ``most_parts``; this bounds memory only.
    """

    def __init__(self, file: str, folder: str | None = None, most_parts: int = 1_000_000):
        # A task has one core; the tokenizer's own threads would only add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        self.tokenizer.encode_special_tokens = True
        self.table, self.most_parts = _PartIds(), most_parts

    def _encode_new(self, texts: list[str]) -> list[list[int]]:
        encode = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        return [x.ids for x in encode(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the number of ids before each row (one more than rows).

        Null and empty texts have no ids.
        """
        data, offsets = string_buffers(column)
        ids, counts, row = [np.zeros(0, np.uint32)], np.zeros(len(offsets), np.int64), 0
        while row < len(offsets) - 1:  # blocks of whole rows
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
            found, per_row = self._encode_rows(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            ids.append(found)
            counts[row + 1:end + 1] = per_row
            row = end
        return np.concatenate(ids), np.cumsum(counts)

    def _encode_rows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = _part_starts(data, offsets[:-1])
        ends = np.append(starts[1:], len(data))
        hashes = hash_ranges(data, starts, ends, EXACT_VALUES)
        if len(self.table.starts) > self.most_parts:
            self.table = _PartIds()
        parts = self.table.numbers.find(hashes)
        new = np.flatnonzero(parts < 0)
        if len(new):
            keys, at = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            self.table.add(keys, self._encode_new([raw[starts[i]:ends[i]].decode() for i in new[at]]))
            parts[new] = self.table.numbers.find(hashes[new])
        ids, length = self.table.runs(parts)
        before = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(before[np.searchsorted(starts, offsets, "left")])


def encoder(file: str, folder: str | None = None) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    return prepared((file, folder), lambda: TextEncoder(file, folder))
