"""Near-duplicate groups against a comparison of all pairs, with chunks small enough to cut every group."""

import re

import numpy as np

from postpulse.llm import near_duplicates


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", text or "")
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_of_all_pairs(texts: list[str | None], width: int, percent: int) -> list[int]:
    sets, group = [shingle_set(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def made_up_texts() -> list[str | None]:
    """Invented words: a chain of overlapping texts, many near copies of one, texts that share a half, and odd ones."""
    rng = np.random.default_rng(5)
    word = lambda i: f"w{i}"
    long = [word(i) for i in range(900)]
    chain = [" ".join(long[i:i + 120]) for i in range(0, 700, 5)]
    broken = [" ".join(word(5000 + i) for i in range(k, k + 100)) for k in range(0, 900, 15)]
    base = [word(10_000 + i) for i in range(150)]
    copies = []
    for k in range(120):
        own = list(base)
        own[int(rng.integers(150))] = f"n{k}"
        copies.append(" ".join(own))
    half = [" ".join(base[:75] + [f"h{k}x{i}" for i in range(25)]) for k in range(60)]
    texts = chain + broken + copies + half + [None, "", " \n", "one", "one", "two words"]
    return [texts[i] for i in rng.permutation(len(texts))]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 3, 0.85).collect()}
    assert [got[i] for i in range(len(texts))] == groups_of_all_pairs(texts, 3, 85)


def test_a_chain_is_compared_in_proportion_to_its_length(spark, monkeypatch):
    """Each text overlaps its neighbours by half: keys join them all, but few of the pairs are compared."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    met = []
    confirm = near_duplicates.confirm_links

    def counted(docs, classes, places, *rest):
        met.append(places.selectExpr("sum(size(meetings))").first()[0] or 0)
        return confirm(docs, classes, places, *rest)

    monkeypatch.setattr(near_duplicates, "confirm_links", counted)
    work = []
    for n in (100, 400):
        texts = [(i, " ".join(f"w{j}" for j in range(i * 30, i * 30 + 100))) for i in range(n)]
        met.clear()
        groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 3, 0.8)
        assert groups.where("kept").count() == n
        work.append(sum(met))
    assert 0 < work[1] <= 6 * work[0]
