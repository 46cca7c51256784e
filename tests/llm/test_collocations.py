"""Collocations against plain counting of all phrases in small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm.collocations import find_collocations

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Random words with a few phrases planted in them, separators of every kind, and odd rows."""
    rng, out = np.random.default_rng(5), []
    words = ["the", "old", "New", "york", "city", "Été", "été", "a\x0bb", "of", "hall", "x", "日本", "don't"]
    planted = ["new york city", "old town hall", "of the", "x x x x", "Été indien"]
    breaks = [" ", "  ", "\t", " ", " ", " ", ", ", ". ", "\n", "!", " ; "]
    for i in range(260):
        parts = [planted[rng.integers(5)] if rng.random() < 0.3 else words[rng.integers(13)] for _ in range(rng.integers(1, 25))]
        out.append((["en", "fr", None, "und"][i % 4], "".join(p + breaks[rng.integers(11)] for p in parts)))
    return out + [("en", None), ("en", ""), (None, " , "), ("de", "only once here"), ("en", "new york " * 300)]


def expected(rows, top):
    total, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 10}
    found = []
    for (lang, phrase), a in candidates.items():
        if any(lang == other and phrase in (longer[:2], longer[1:]) and len(longer) > len(phrase) and 100 * n >= 50 * a
               for (other, longer), n in candidates.items()):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("top,reach", [(2000, None), (12, 1), (5, 5)])  # everything, and frontiers that grow
def test_phrases_equal_plain_counting(spark, top, reach):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(6)
    assert sorted(map(tuple, find_collocations(docs, top, reach).collect())) == expected(rows, top)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
