"""Sentence splitting and scoring against a plain Python model on random text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse.functions.text import Lexicon, score_text, sentence_rows

WEIGHTS = {"good": 1, "bad": -1, "awesome": 2, "terrible": -2, "bön": 1, "最悪": -2}
PIECES = ["good", "Good", "GOOD", "bad", "awesome", "terrible", "bön", "BÖN", "最悪", "coin", "x", "7", "42",
          ".", "!", "?", "...", " ", "  ", "\t", "\n", "\r\n", "​", " ", "😂", "#", "@", "-", "é"]


def model(text):
    """Plain statement of the rules: cut, trim, keep pieces with a letter or digit, weigh letter runs."""
    if text is None:
        return 0, None
    pieces = [p.strip(" \t\r\n") for p in regex.split(r"[.!?]+[ \t\r\n]+|\n+", text)]
    sentences = [p for p in pieces if regex.search(r"[\p{L}\p{Nd}]", p)]
    values = []
    for s in sentences:
        total = sum(WEIGHTS.get(t.lower(), 0) for t in regex.findall(r"\p{L}+", s))
        values.append(max(-2, min(2, total)))
    return len(values), (sum(values) / len(values) if values else None)


texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_scores_match_plain_model(spark, batch):
    lex = Lexicon(spark.createDataFrame([(k, v, "x") for k, v in WEIGHTS.items()], "term STRING, weight INT, lang STRING"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id INT, text STRING")
    got = {r["id"]: (r["sentences"], r["score"]) for r in score_text(df, "text", lex).collect()}
    for i, t in enumerate(batch):
        n, score = model(t)
        assert got[i][0] == n, (t, got[i])
        assert (score is None and got[i][1] is None) or abs(got[i][1] - score) < 1e-12, (t, got[i])
    rows = sentence_rows(df, "text", ["id"], lex).collect()
    assert len(rows) == sum(model(t)[0] for t in batch)
