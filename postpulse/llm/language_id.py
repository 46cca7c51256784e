"""Language of whole texts by a string kernel.

Two texts are compared by the byte n-grams both contain: for each order the kernel is
the number of shared n-grams over the root of the product of their numbers, and the
orders add up (a blended spectrum). A few training texts of each language serve as
landmarks (Nyström), and kernel ridge regression learns one score per language against
the rest. The kernel is linear in normalised presence vectors, so landmarks and
coefficients multiply into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_arrow
from .words import string_buffers

#: Slots of the presence vector for n-grams of one, two and three bytes.
ORDER_SLOTS = (1 << 8, 1 << 13, 1 << 14)
SLOTS = sum(ORDER_SLOTS)
_BLOCK_BYTES = 1 << 18
#: A-Z as a-z, every other byte below 128 that is no letter as a space.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)
_SHARPNESS = 6.0


def presence(column: pa.Array) -> np.ndarray:
    """Which n-gram slots each text touches (rows x slots, 0 or 1), over its whole length."""
    data, offsets = string_buffers(column)
    out = np.zeros((len(offsets) - 1, SLOTS), np.uint8)
    flat = out.reshape(-1)
    for a in range(0, len(data), _BLOCK_BYTES):
        part = _FOLD[data[a:a + _BLOCK_BYTES + len(ORDER_SLOTS) - 1]]
        row = np.searchsorted(offsets, np.arange(a, a + len(part)), "right") - 1
        code, base = np.zeros(len(part), np.uint64), 0
        for n, slots in enumerate(ORDER_SLOTS):
            code = code[:len(part) - n] * np.uint64(256) + part[n:]
            inside = row[:len(code)] == row[n:]
            slot = code if n == 0 else (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slots.bit_length() + 1)
            flat[(row[:len(code)] * SLOTS + base + slot.astype(np.int64))[inside]] = 1
            base += slots
    return out


def normalised(present: np.ndarray) -> np.ndarray:
    """Presence vectors whose products are kernel values."""
    out, base = present.astype(np.float32), 0
    for slots in ORDER_SLOTS:
        part = out[:, base:base + slots]
        part /= np.sqrt(np.maximum(part.sum(1, keepdims=True), 1))
        base += slots
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for a text without a letter."""
        names, scores = [], np.zeros(len(column))
        present = presence(column)
        letters = present[:, 97:123].any(1)
        for i in np.flatnonzero(~letters & present[:, 128:256].any(1)):
            letters[i] = any(map(str.isalpha, column[int(i)].as_py()))
        values = np.exp(_SHARPNESS * (normalised(present) @ self.weights)) if self.languages else np.zeros((len(column), 0))
        for i, known in enumerate(letters & bool(self.languages)):
            best = int(values[i].argmax()) if known else 0
            names.append(self.languages[best] if known else "und")
            scores[i] = values[i, best] / values[i].sum() if known else 0.0
        return names, scores


def fit(present: np.ndarray, labels: list[str], landmarks: int, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the first ``landmarks`` texts of each language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    labels = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(labels == x)[:landmarks] for x in languages])
    marks = normalised(present[chosen])
    kernel = np.concatenate([normalised(present[i:i + 256]) @ marks.T for i in range(0, len(present), 256)]).astype(float)
    targets = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    weight = 1 / np.array([(labels == x).sum() for x in labels])[:, None]  # each language counts alike
    left = kernel.T @ (kernel * weight) + ridge * (marks @ marks.T) / len(chosen) + 1e-6 * np.eye(len(chosen))
    coefficients = np.linalg.solve(left, kernel.T @ (targets * weight))
    return LanguageModel(languages, (marks.T @ coefficients).astype(np.float32))


def train_language_model(docs: DataFrame, allowed: Column, per_language: int = 400, landmarks: int = 60) -> LanguageModel:
    """Learn from about ``per_language`` documents of every non-null ``lang`` for which ``allowed`` holds.

    The sample is drawn by a hash of the rows, so every language is covered however rare. A text
    that many rows repeat counts once, in the sample and in the share that is drawn; the driver receives only
    the sample's presence bits, about 3 kB a document.
    """
    rows = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["texts"] for r in
              rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return fit(np.zeros((0, SLOTS), np.uint8), [], landmarks)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    drawn = drawn.dropDuplicates(["lang", "text"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                packed = np.packbits(presence(part.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())],
                                                 ["lang", "bits"])

    sample = sorted(tuple(r) for r in map_arrow(drawn, bits, "lang string, bits binary").collect())
    present = np.unpackbits(np.frombuffer(b"".join(x for _, x in sample), np.uint8).reshape(len(sample), -1), axis=1)
    return fit(present, [x for x, _ in sample], landmarks)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1), from the whole text alone.

    A null text or one without letters is ``und`` with score 0. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                names, scores = model.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), predict,
                     "doc_id long, lang_pred string, score double")
