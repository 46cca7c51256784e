"""Line rules, misspelled terms, reply trees, licences and benchmark blocks on small made-up texts."""

from itertools import product

import pytest

from postpulse.llm import chat_format, decontamination, licenses, quality_rules, toxicity
from postpulse.llm.queries import document_licences
from postpulse.session import new_run_dir

PROSE = """The old mill stands beside the river and
has not been used for many years, though the
children of the village still play there when
the summer evenings are long. Their parents
remember the miller, who died one cold winter
and left the house to nobody in particular."""
VERSE = """The winter wind is in the trees
and all the leaves are gone,
the river runs toward the seas
and I must travel on."""
LIST = """You will need these things for the soup:
two large onions and some oil
half a pound of red lentils
a spoon of salt and pepper.
Cook them slowly for an hour."""
TALK = '"Are you coming with us?"\n"Not today, I am afraid."\n"Then we shall see you tomorrow."\n"Until then!"'
NOTICES = "Home\nNews | Sport | Weather\nRead more\nAll rights reserved.\nPrivacy policy\nSign up\nTerms of use\nBUY NOW AND SAVE MONEY TODAY\n12 34 56 78"


def test_wrapped_lines_stay_and_notices_go(spark):
    texts = [PROSE, VERSE, LIST, TALK, "You should read more books. " + "They teach us how other people live and think.", NOTICES]
    rows = quality_rules.clean_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = {r.doc_id: r for r in rows}
    for i, text in enumerate(texts[:-1]):
        assert got[i].kept and got[i].cleaned == text, text
    assert not got[5].kept


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_terms_match_as_edit_distance_says():
    terms = ["abcab", "bcabca"]  # made up, over a small alphabet so that many words come close
    automaton = toxicity.TermAutomaton(terms)
    for n in range(3, 8):
        for letters in product("abc", repeat=n):
            word = "".join(letters)
            begins = [i for i, t in enumerate(terms) if word.startswith(t)]
            near = any(distance(word[:len(word) - k], t) == 1 for t in terms for k in range(3))
            got = automaton.match(word)
            assert (got is not None) == (bool(begins) or near), word
            assert not begins or got[1] == 0
    assert toxicity.TermAutomaton(["idiot"]).match("idots") == (0, 1)


def test_quotes_close_within_a_line():
    import numpy as np

    model = toxicity.ToxicityModel(["nasty"], [1.0], np.zeros(toxicity.FEATURES), 0.0).prepared()
    quoted = lambda text: model._weigh(text)[2] > 0
    assert quoted('a "very nasty thing" there') and not quoted('a 5" pipe\nnasty thing\na 6" pipe')


def test_circles_and_missing_parents_have_no_path(spark):
    rows = [("t", 1, None), ("t", 2, 1), ("t", 3, 2), ("t", 4, 1), ("c", 1, 2), ("c", 2, 1), ("c", 3, 1), ("c", 9, None),
            ("s", 5, 5), ("s", 6, 5), ("m", 7, 99), ("m", 8, 7)]
    paths = chat_format.leaf_paths(spark.createDataFrame(rows, "tree string, id int, parent int")).collect()
    assert sorted((r.tree, r.leaf, r.up, r.id) for r in paths) == [
        ("c", 9, 0, 9), ("t", 3, 0, 3), ("t", 3, 1, 2), ("t", 3, 2, 1), ("t", 4, 0, 4), ("t", 4, 1, 1)]


@pytest.mark.parametrize("limit", [10**6, 40])  # one automaton, and several
def test_an_item_with_several_texts_counts_once(spark, limit):
    text = " ".join(f"w{i}" for i in range(30))
    items = [(1, " ".join(f"w{i}" for i in range(k, k + 10))) for k in (0, 10, 20)]
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string"), automaton_chars=limit)
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {1: (30, ["1"]), 2: (0, [])}


def test_identifiers_in_long_lines_and_short_texts(spark):
    long_line = "/* SPDX-License-Identifier: MIT */ " + " ".join(f"var{i}=function{i}" for i in range(4000))
    files = [("a/min.js", long_line), ("a/note.txt", "SPDX-License-Identifier: MIT"), ("a/plain.txt", "nothing"),
             ("b/LICENSE", "SPDX-License-Identifier: Apache-2.0"), ("b/c/x.txt", "nothing"), ("b/c/y.txt", None)]
    got = {r.path: (r.licence, r.inherited_from) for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/min.js": ("MIT", None), "a/note.txt": ("MIT", None), "a/plain.txt": (None, None),
                   "b/LICENSE": ("Apache-2.0", None), "b/c/x.txt": ("Apache-2.0", "b"), "b/c/y.txt": ("Apache-2.0", "b")}


def test_documents_inherit_from_the_licence_file_of_their_source(spark):
    # Made-up documents for the test; the sources are no real places.
    rows = [(1, "Released under the MIT License.", "en", "code.example/a/LICENSE"), (2, "nothing", "en", "code.example/a/x.py"),
            (3, "nichts", "de", "code.example/a/b/y.py"), (4, "Licensed under CC BY-NC 4.0.", "en", "code.example/a"),
            (5, "nothing", None, "code.example/c"), (6, "Released under the MIT License.", "en", "notice"), (7, "nothing", "en", None)]
    base = new_run_dir(spark, "licensed-documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{base}/documents.parquet")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in document_licences(spark, base).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "code.example/a"), 3: ("MIT", "code.example/a"), 4: ("CC-BY-NC-4.0", None),
                   5: (None, None), 6: ("MIT", None), 7: (None, None)}
