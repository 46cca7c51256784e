"""The learned sentence classifier and the label-derived lexicon."""

import os
from collections import defaultdict
from postpulse.plans import score_queries


def test_lexicon_from_labels_brute_force(spark, data_root):
    import regex

    base = os.path.join(data_root, "sf0.01")
    got = {r["token"]: (r["sentences"], r["mean_class"], r["weight"])
           for r in score_queries.lexicon_from_labels(spark, base).collect()}
    classes = {"very negative": -2, "negative": -1, "neutral": 0, "positive": 1, "very positive": 2}
    seen = defaultdict(list)
    for r in spark.read.parquet(f"{base}/labelled_sentences.parquet").where("split = 'train'").collect():
        c = classes.get((r["label"] or "").strip().lower())
        if c is None:
            continue
        for tok in {t.lower() for t in regex.findall(r"\p{L}+", r["text"])}:
            seen[tok].append(c)
    want = {}
    for tok, cs in seen.items():
        if len(cs) >= 5:
            mean = sum(cs) / len(cs)
            want[tok] = (len(cs), mean, int(mean + 0.5) if mean >= 0 else -int(-mean + 0.5))
    assert got.keys() == want.keys()
    for tok in want:
        assert got[tok][0] == want[tok][0] and abs(got[tok][1] - want[tok][1]) < 1e-12 and got[tok][2] == want[tok][2]


def test_learned_scorer_agrees_with_people_and_needs_no_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    compared = score_queries.compare_post_scorers(spark, base)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ArrowEvalPython" in plan
    rows = compared.collect()
    known = [r for r in rows if r["human_label"] and r["model_label"]]
    assert sum(r["human_label"] == r["model_label"] for r in known) >= 0.6 * len(known) > 0
    assert all((r["lexicon_score"] is None) == (r["model_score"] is None) for r in rows)
