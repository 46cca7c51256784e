"""Words of many texts at once: vectorised splitting and 64-bit hashing on Arrow buffers.

Texts are read as UTF-8 bytes straight from an Arrow string column. A word is a
run of bytes that are not separators; A-Z count as a-z. Every word gets a
64-bit polynomial hash, so later steps compare numbers instead of strings. Work
proceeds in blocks of bytes that end between words, so memory does not depend
on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space and the control characters tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_VALUES = _byte_values(fold_case=True)
EXACT_VALUES = _byte_values(fold_case=False)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``n`` positions."""
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length())
    if size not in _TABLES:
        found = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        if size > BLOCK_BYTES:
            return found
        _TABLES[size] = found
    return _TABLES[size]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets (one more than rows) of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def row_slices(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes each; a longer text stands alone."""
    _, offsets = string_buffers(column)
    start, n = 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def _blocks(data: np.ndarray, separator: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of the buffer that end after a separator, or at its end."""
    start, n = 0, len(data)
    while start < n:
        reach = size
        while True:
            end = min(n, start + reach)
            if end == n:
                break
            last = np.flatnonzero(separator[data[max(start, end - 4096):end]])
            if len(last):
                end = max(start, end - 4096) + int(last[-1]) + 1
                break
            reach *= 2
        yield start, end
        start = end


def hash_ranges(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """64-bit hash of each byte range of a block; equal strings hash alike wherever they stand."""
    up, down = _tables(max(len(part), 1))
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * up[:len(part)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_words(column: pa.Array, separator: np.ndarray = WHITE_SPACE, block_bytes: int = BLOCK_BYTES,
               spans: bool = False, values: np.ndarray = _VALUES) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the number of words before each row (one more than rows).

    With ``spans`` also the first byte and the end byte of each word in the column's buffer.
    ``values=EXACT_VALUES`` tells upper from lower case.
    """
    data, offsets = string_buffers(column)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _blocks(data, separator, block_bytes):
        part = data[a:b]
        inside = ~separator[part]
        cut = np.zeros(len(part) + 1, bool)  # where a row begins, a word does too
        lo, hi = np.searchsorted(offsets, (a, b), "left")
        cut[offsets[lo:hi] - a] = True
        cut[0] = cut[-1] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(hash_ranges(part, s, e, values))
        starts.append(s + a)
        if spans:
            ends.append(e + a)
    start = np.concatenate(starts)
    found = np.concatenate(hashes), np.searchsorted(start, offsets, "left")
    return (*found, start, np.concatenate(ends)) if spans else found


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the number of runs before each row.

    A row with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(before[-1]) + np.repeat(rows[:-1] - before[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        inside = i < length
        word = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else np.zeros(0, np.uint64)
        out = np.where(inside, mix(out * np.uint64(_BASE) + word + np.uint64(i + 1)), out)
    return out, before


class HashTable:
    """Open-addressing table from 64-bit hashes to whole numbers, looked up for many hashes at once."""

    def __init__(self, slots: int = 1 << 16):
        self.keys, self.values, self.size = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), 0

    def __len__(self) -> int:
        return self.size

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Value of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        hashes = np.maximum(hashes, np.uint64(1))  # 0 marks a free slot
        at, out = hashes & mask, np.full(len(hashes), -1, np.int32)
        left = np.arange(len(hashes))
        while len(left):
            key = self.keys[at]
            hit = key == hashes[left]
            out[left[hit]] = self.values[at[hit]]
            more = ~hit & (key != 0)
            left, at = left[more], (at[more] + np.uint64(1)) & mask
        return out

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Add distinct hashes that the table does not hold yet."""
        hashes = np.maximum(hashes, np.uint64(1))
        self.size += len(hashes)
        if 2 * self.size > len(self.keys):
            used = self.keys != 0
            hashes, values = np.concatenate([self.keys[used], hashes]), np.concatenate([self.values[used], values])
            slots = len(self.keys)
            while 3 * self.size > slots:
                slots *= 2
            self.keys, self.values = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        mask = np.uint64(len(self.keys) - 1)
        at = hashes & mask
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            placed = free & (self.keys[at] == hashes)
            self.values[at[placed]] = values[placed]
            hashes, values, at = hashes[~placed], values[~placed], (at[~placed] + np.uint64(1)) & mask
