"""Exact duplicates against a plain grouping of small made-up texts."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.exact_duplicates import equal_contents, exact_duplicate_groups

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made up for the tests: nulls, empty texts, letters beyond A-Z, a long text, and one text many times.
ROWS = ([(i, t) for i, t in enumerate([None, "", "Écho", "écho", "ECHO", "echo", "echo ", "a" * 5000, "A" * 5000])]
        + [(None, "echo"), (None, None), (20, "twice"), (20, "twice")] + [(100 + i, "The same text everywhere.") for i in range(200)]
        + [(400 + i, f"text {i % 40}") for i in range(120)])


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str), len(groups)


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 600])  # one level, and several with pieces of one text
def test_groups_equal_plain_grouping(spark, bucket_bytes):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, keep_id string, row int").repartition(24)
    got = exact_duplicate_groups(docs, bucket_bytes).collect()
    want, groups = expected(ROWS)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_a_hash_stay_apart():
    texts = ["a", "b", "a", "c", "b", "a"]
    entry = equal_contents(pa.array(texts), np.zeros(len(texts), np.uint64))
    assert [texts[i] for i in entry] == texts and len(set(entry.tolist())) == 3
