"""Benchmark overlap and quality counts against plain Python, and the stages of the corpus pipeline, on made-up texts."""

import re

import numpy as np

import corpus_pipeline
from postpulse.llm import decontamination, quality_rules

RNG = np.random.default_rng(11)
SEPARATORS = [" ", " ", " ", "\n", ", ", "-", "\t", "\x0b", "  "]


def random_text(words: int, vocabulary: list[str]) -> str:
    return "".join(str(RNG.choice(vocabulary)) + str(RNG.choice(SEPARATORS)) for _ in range(words))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def hits(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    """Words, hit words and items of one text, by trying every window at every place."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = word.findall(lower(text)), set(), set()
    for item_id, item in items:
        own = word.findall(lower(item))
        for start in range(max(1, len(own) - window + 1)) if own else ():
            part = own[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_overlap_equals_trying_every_window(spark):
    few = ["a", "B", "é", "7"]
    texts = [random_text(int(n), few) for n in RNG.integers(0, 120, 60)] + [None, "", "...", "A" * 50]
    items = [(i, random_text(int(n), few)) for i, n in enumerate(RNG.integers(0, 14, 25))] + [(3, "a b é 7 a"), (90, None), (91, "?")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in found.collect()}
    assert got == {i: hits(t, items, 5) for i, t in enumerate(texts)}


def test_quality_counts_equal_plain_counting(spark):
    some = ["one", "two", "#3", "ünf", "<six>", "seven.", "a|b", "eight", "nine", "Ten"]
    texts = [random_text(int(n), some[:int(k)]) for n, k in zip(RNG.integers(0, 80, 80), RNG.integers(2, 11, 80))]
    texts += [None, "", "\n\n", "one\none\n one\none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.clean_documents(docs).collect():
        text = texts[r.doc_id] or ""
        split = re.compile(r"[^\x20\x09-\x0D]+")
        words, lines = split.findall(text), [x for x in text.split("\n") if split.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_stages_drop_what_they_should_and_keep_columns(spark, tmp_path):
    """Every stage before packing, on its own input: harmful, poor, copied and benchmark texts go, the rest stays."""
    names = [f"{a}{b}" for a in ("stone", "river", "garden", "winter", "market") for b in ("", "s", "side", "light", "walk", "keeper")]
    prose = lambda: " ".join(RNG.choice(names, 40)) + " and so the day went on."
    abuse = lambda: prose() + " You are a blithering nincompoop, nincompoop!"  # made-up insult
    texts = [abuse() if i % 4 == 0 else prose() for i in range(80)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)]
    question = " ".join(RNG.choice(names, 15))
    texts += [texts[1], prose() + " " + question + ".", "Home | News | Contact", None]
    docs = spark.createDataFrame([(i, t, "en", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def left(stage: str) -> set[int]:
        kept = stages[stage](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.collect()]
        assert len(ids) == len(set(ids))
        return set(ids)

    everything = set(range(len(texts)))
    assert left("toxicity") == everything - set(range(0, 80, 4))
    assert left("quality rules") == everything - {82, 83}
    assert left("near duplicates") == everything - {80}
    assert left("benchmark decontamination") == everything - {81}
