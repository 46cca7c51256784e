"""Sentence splitting, tokens, lexicon scoring, class labels and display formatting."""

import pytest
from pyspark.sql import functions as F
from postpulse.functions.text import Lexicon, score_text, sentence_rows


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("good", 1, "en"), (" Bad", -1, "en"), ("bad ", -1, "en"), ("awesome", 2, "en"), ("terrible", -2, "en"),
            ("bön", 1, "de"), ("最悪", -2, "ja")]
    return spark.createDataFrame(rows, "term STRING, weight INT, lang STRING")


def _score(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    out = score_text(df, "text", Lexicon(lexicon)).orderBy("id").collect()
    return [(r["sentences"], r["score"]) for r in out]


def test_mean_of_sentence_values(spark, lexicon):
    got = _score(spark, lexicon, ["This coin is good. Markets open today.", "", "!!!", None, "   \n ",
                                  "GOOD good GOOD.", "awesome awesome!", "bad. BAD! bad?", "😂 🚀"])
    assert got == [(2, 0.5), (0, None), (0, None), (0, None), (0, None), (1, 2.0), (1, 2.0), (3, -2.0 / 1 * 1),
                   (0, None)]


def test_another_classifier_can_score_sentences(spark):
    class Length:
        def sentence_value(self, tokens):
            return F.least(F.size(tokens), F.lit(2))

    df = spark.createDataFrame([("One. Two words. Three more words.",), ("?",)], "text STRING")
    assert [r["score"] for r in score_text(df, "text", Length()).collect()] == [5 / 3, None]


def test_large_lexicon_scores_streams_as_batches(spark, tmp_path):
    terms = ["".join(chr(97 + i // 26 ** p % 26) for p in range(4)) for i in range(5000)]
    weights = {t: i % 5 - 2 for i, t in enumerate(terms)}
    lexicon = Lexicon(spark.createDataFrame([(t, w, "en") for t, w in weights.items()], "term STRING, weight INT, lang STRING"))
    texts = [f"{terms[i]} {terms[-i]}. {terms[7 * i]}" for i in range(1, 200)]
    posts, out = str(tmp_path / "posts"), str(tmp_path / "out")
    spark.createDataFrame([(t,) for t in texts], "text STRING").write.parquet(posts)
    stream = score_text(spark.readStream.schema("text STRING").parquet(posts), "text", lexicon)
    (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
     .trigger(availableNow=True).start(out).awaitTermination())
    clamp = lambda x: max(-2, min(2, x))
    want = sorted((t, 2, (clamp(weights[a] + weights[b]) + weights[c]) / 2)
                  for t in texts for a, b, c in [t.replace(".", "").split()])
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == want
    assert sorted(map(tuple, score_text(spark.read.parquet(posts), "text", lexicon).collect())) == want


def test_sentence_rules(spark, lexicon):
    text = "First one!! second​part. Third?\n\nFourth 123\t.  ...  Fifth"
    df = spark.createDataFrame([(1, text)], "id INT, text STRING")
    rows = sentence_rows(df, "text", ["id"], Lexicon(lexicon)).orderBy("position").collect()
    assert [r["sentence"] for r in rows] == ["First one", "second​part", "Third", "Fourth 123",
                                             " Fifth"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[1]["tokens"] == ["second", "part"]
    assert rows[3]["tokens"] == ["fourth"]


def test_tokens_accents_and_clamp(spark, lexicon):
    df = spark.createDataFrame([(1, "Bön bon. 最悪 最悪 最悪 terrible. 最悪だ")], "id INT, text STRING")
    rows = sentence_rows(df, "text", ["id"], Lexicon(lexicon)).orderBy("position").collect()
    assert [(r["value"], r["label"]) for r in rows] == [(1, "Positive"), (-2, "Very negative"), (0, "Neutral")]
