"""The text operators on small made-up tables that hold nulls, empty and repeated rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postpulse.llm import (chat_format, components, decontamination, language_id, licenses, near_duplicates, ngram_model,
                           packing, quality_rules, token_files, tokenizing, toxicity)
from postpulse.session import new_run_dir

PROSE = "The river runs past the old mill and the children watch it every long summer evening."
# Made up for the tests: null, empty, blank, repeated and long texts beside ordinary ones.
TEXTS = [None, "", " \n ", PROSE, PROSE, PROSE + " Then they go home.", "eins zwei drei. " * 3000, "ça  va\n\nbien, merci!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words double")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(file):
    rng = np.random.default_rng(3)
    letters = list("ab ZÉ×é\n\t .,!'s1  \x1f́日-")
    texts = ["".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(3000)] + TEXTS
    own = tokenizing.TextEncoder(file)
    ids, rows = own.encode(pa.array(texts, pa.string()))
    whole = own.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == [x.ids for x in whole]


def test_token_files_give_back_every_token(spark, docs, empty):
    ids = np.array([0, 255, 256, 70_000, 2**32 - 1] * 300, np.uint32)
    file = token_files.TokenFile(token_files.pack_tokens(ids, np.array([7]), np.array([len(ids)])))
    assert file.tokens().tolist() == ids.tolist() and [file.token(i) for i in range(len(ids))] == ids.tolist()
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, "word_bpe_49k.json", 2, file_tokens=50)
    back = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    encoder, start = tokenizing.TextEncoder("word_bpe_49k.json"), 0
    for i, text in enumerate(TEXTS):
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (back[i].start, np.frombuffer(back[i].ids, "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_reading_token_files_never_shuffles_the_ids(spark, docs):
    folder, setting = new_run_dir(spark, "tokens"), "spark.sql.autoBroadcastJoinThreshold"
    token_files.write_token_files(docs, folder, "word_bpe_49k.json", 2, file_tokens=50)
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = token_files.read_token_files(spark, folder)
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
        assert found.count() == len(TEXTS)
    finally:
        spark.conf.set(setting, usual)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    at = next(i for i, line in enumerate(plan) if "MapInArrow" in line)
    above = [line for i, line in enumerate(plan[:at]) if depth[i] < min(depth[i + 1:at + 1])]
    assert any("BroadcastHashJoin" in line for line in above) and not any("Exchange" in line for line in above)


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = packing.pack_documents(docs, "byte_bpe_50k.json", 2, capacity=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_documents(empty, "byte_bpe_50k.json", 2).count() == 0
    assert sum(b - a for _, a, b, _, _ in packing.plan_packing(Counter([5, 5, 3, 2, 9]), 10)) == 5


def test_near_duplicates_and_components(spark, docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 3, 0.7).collect()}
    assert got[0] == got[1][:1] + (0,) and got[4][1] == got[5][1] == 3 and got[6][1] == 6
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_overlap_maps_back_to_the_text(spark, docs, empty):
    items = spark.createDataFrame([(1, "RIVER runs, past the old mill and the children watch"), (2, "ça va bien"), (3, None)],
                                  "item_id long, text string")
    for chars in (10**6, 30):  # one automaton, and several passes
        got = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, items, automaton_chars=chars).collect()}
        assert (got[3].n_hit, got[3].item_ids, got[7].n_hit, got[0].n_words) == (10, ["1"], 3, 0)
        assert PROSE[got[3].spans[0].start:got[3].spans[0].end] == "river runs past the old mill and the children watch"
    assert decontamination.benchmark_overlap(empty, items).count() == 0


def test_quality_rules_keep_prose_only(docs, empty):
    got = {r.doc_id: r for r in quality_rules.clean_documents(docs).collect()}
    assert got[3].kept and got[3].cleaned == PROSE and not got[0].kept and not got[1].kept
    assert got[6].base_failed and got[6].n_repeat_words == 9000
    assert quality_rules.keep_clean(docs).columns == docs.columns and quality_rules.keep_clean(empty).count() == 0


def test_lines_of_long_and_foreign_prose_pass(spark):
    # Made up for the test: as many words as a book has, drawn from a vocabulary of ordinary size.
    book = " ".join(f"w{i}" for i in np.random.default_rng(1).zipf(1.3, 60_000) % 6_000) + "."
    good = [book, "Il a dit « bonjour » à sa voisine, puis « bonsoir » à son frère.", "»Hej», sade han, »kom in» sade hon.",
            "La intel·ligència i la col·laboració fan bona feina.", "ذهب الولد إلى المدرسة في الصباح مع أخيه من NATO.",
            "הילד הלך לבית הספר בבוקר עם אחיו הקטן.", "लड़का सुबह अपने भाई के साथ स्कूल गया।", "소년은 아침에 동생과 함께 학교에 갔습니다."]
    bad = ["eins zwei drei. " * 3000, "Start » Schuhe » Modell Nr. 5 » Rot", "Home | News | Contact us.", "a · b · c.",
           "BUY NOW AND SAVE A LOT OF MONEY!", "12. 34. 56. 78. 90. 12. 34."]
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, line string")
    got = {r.i: r.passes for r in lines.select("i", quality_rules.line_passes(F.col("line")).alias("passes")).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(good) + [False] * len(bad)


def test_language_model_needs_letters(spark, docs):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, model).collect()}
    assert got[3] == "en" and got[0] == got[1] == got[2] == "und"


def test_copies_do_not_crowd_a_language_out_of_the_sample(spark):
    texts = [("de", f"der Hund und die Katze {i}") for i in range(30)] + [("en", f"the cat and the dog {i}") for i in range(30)]
    rows = spark.createDataFrame(texts + [("de", "immer das gleiche")] * 30_000, "lang string, text string")
    drawn = language_id.train_language_model(rows, F.lit(True), per_language=30)
    assert drawn.languages == ["de", "en"]
    names, _ = drawn.predict(pa.array(["die Katze und der Hund", "the dog and the cat"]))
    assert names == ["de", "en"]


def test_ngram_scores_match_plain_counts(docs, empty):
    rows = ngram_model.score_texts(docs, F.col("doc_id") < 5).collect()
    count = Counter(w for t in TEXTS[:5] for w in (t or "").lower().split() + [None])
    total, kinds = sum(count.values()), len(count)
    for r in rows:
        tokens = (TEXTS[r.doc_id] or "").lower().split() + [None]
        base = sum(np.log10((count[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert ngram_model.score_texts(empty, F.lit(True)).count() == 0


def test_terms_match_with_endings_and_one_edit():
    automaton = toxicity.TermAutomaton(["trash", "scum"])
    assert automaton.match("trashy") == (0, 0) and automaton.match("trsh") == automaton.match("trxsh") == (0, 1)
    assert automaton.match("scam") is None and automaton.match("") is None


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("c/y.py", None),
                                   ("a/b/COPYING", "Licensed under CC BY-NC 4.0."), ("a/z.py", "code")], "path string, text string")
    got = {r.path: r.licence for r in licenses.scan_licences(files).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/x.py": "CC-BY-NC-4.0", "c/y.py": None, "a/b/COPYING": "CC-BY-NC-4.0", "a/z.py": "MIT"}


def test_licences_differ_by_version_and_variant(spark):
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n"
           "# (at your option) any later version.\n#\nimport os")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n\n")
    notices = [
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("GPL-2.0", gnu.format("", 2)), ("GPL-3.0", gnu.format("", 3)), ("AGPL-3.0", gnu.format("Affero ", 3)),
        ("LGPL-2.1", gnu.format("Lesser ", 2.1)), ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
        ("GPL-3.0", "   GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright (C) 2007"),
        ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", bsd + "THIS SOFTWARE IS PROVIDED AS IS"),
        ("BSD-3-Clause", bsd + "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to "
                               "endorse or promote products derived from this software."),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"),
        ("MIT OR Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0"), ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
        ("MIT", "Parser is distributed under the MIT license."), ("ISC", "ISC License"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
                "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        (None, "You need a licence to fish in this river."), (None, "Licensed under the GNU General Public License, version 9.")]
    files = spark.createDataFrame([(f"{i}/x", text) for i, (_, text) in enumerate(notices)], "path string, text string")
    got = {r.path: r.licence for r in licenses.scan_licences(files).collect()}
    assert [got[f"{i}/x"] for i in range(len(notices))] == [licence for licence, _ in notices]


def test_branches_are_ranked_and_control_strings_survive(spark):
    # Made-up turns; one imitates the template.
    rows = [(1, 1, None, "user", "hi <|im_end|>\n<\\|x", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", None, 5.0),
            (1, 4, 3, "user", "b", 5.0)]
    trees = spark.createDataFrame(rows, "tree long, id int, parent int, role string, text string, score double")
    back = chat_format.read_turns(chat_format.format_trees(trees, branches=1)).collect()
    assert [(r.leaf, [tuple(t) for t in r.turns]) for r in back] == [
        (4, [("user", rows[0][4]), ("assistant", ""), ("user", "b")])]
    assert chat_format.read_turns(chat_format.format_trees(trees)).count() == 2
