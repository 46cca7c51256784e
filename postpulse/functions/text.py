"""Sentence splitting and lexicon scoring as JVM-side column expressions.

A text is cut into sentences at every run of ``.``, ``!`` or ``?`` followed by
whitespace and at every run of line feeds; pieces are trimmed and kept only when
they hold a letter or digit. Tokens are maximal runs of Unicode letters,
lower-cased. A sentence's value is the sum of its tokens' lexicon weights clamped
to [-2, 2]; a text's score is the unweighted mean of its sentence values.

The lexicon is a small table whose size does not grow with the posts. Its weighted
terms travel inside the plan as literal sets, so scoring is a per-row projection
fused into the scan stage, with no shuffle, and works alike in batches and streams.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace as the splitter understands it: space, tab, CR and LF only.
WHITESPACE = " \t\r\n"
# A sentence ends at punctuation followed by whitespace, or at line feeds.
SENTENCE_BREAK = r"[.!?]+[ \t\r\n]+|\n+"
# A piece counts as a sentence when it holds a Unicode letter or decimal digit.
HAS_WORD = r"[\p{L}\p{Nd}]"
# A token is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def sentence_pieces(text: Column) -> Column:
    """array<string> of the sentences of ``text`` (null for a null text)."""
    parts = F.split(text, SENTENCE_BREAK, -1)
    trimmed = F.transform(parts, lambda p: F.trim(p, F.lit(WHITESPACE)))
    return F.filter(trimmed, lambda p: p.rlike(HAS_WORD))


def has_sentence(text: Column) -> Column:
    """True exactly when the text has at least one sentence, i.e. its score is not null.

    Cut characters and trimmed whitespace are never letters or digits, so a text
    yields a sentence if and only if it holds a letter or digit anywhere. Testing
    that directly keeps filters on "scored" cheap: they never re-run the scorer.
    """
    return F.coalesce(text.rlike(HAS_WORD), F.lit(False))


def sentence_tokens(sentence: Column) -> Column:
    """array<string> of the lower-cased letter runs of one sentence."""
    return F.transform(F.regexp_extract_all(sentence, F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def text_tokens(text: Column) -> Column:
    """Tokens of a whole text, sentence boundaries ignored."""
    return sentence_tokens(text)


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """Terms trimmed and lower-cased; terms that then coincide add their weights."""
    return (lexicon
            .select(F.lower(F.trim(F.col("term"), F.lit(WHITESPACE))).alias("term"),
                    F.col("weight").cast("int").alias("weight"))
            .groupBy("term")
            .agg(F.sum("weight").cast("int").alias("weight")))


class SentenceClassifier(Protocol):
    """What scores a sentence; any object with this method can take the lexicon's place."""

    def sentence_value(self, tokens: Column) -> Column:
        """A whole number from -2 (very negative) to 2 (very positive) for a sentence's tokens (array<string>).

        A classifier that judges all sentences of a text at once has ``sentence_values`` instead, from the
        sentences' tokens (array<array<string>>) to their values (array<int>).
        """


class Lexicon:
    """A term-weight lexicon prepared for scoring: its weighted terms by weight."""

    def __init__(self, lexicon: DataFrame):
        rows = normalized_lexicon(lexicon).where(F.col("weight") != 0).collect()
        self.classes: dict[int, list[str]] = {}
        for r in sorted(rows, key=lambda r: r["term"] or ""):
            if r["term"] is not None:
                self.classes.setdefault(int(r["weight"]), []).append(r["term"])

    def sentence_value(self, tokens: Column) -> Column:
        """Clamped sum of token weights.

        Term lists are literal ``isin`` lists, which the optimizer turns into
        prebuilt hash sets: each token costs one hash probe whatever the
        lexicon's size, and only tokens that are terms are split by weight.
        ``tokens`` should be a column or lambda variable, as it is read once.
        """
        if not self.classes:
            return F.lit(0)
        all_terms = sorted(t for terms in self.classes.values() for t in terms)
        # One probe per token against all weighted terms; only the few hits are split by weight.
        hits = F.filter(tokens, _member_of(all_terms))
        total = F.lit(0)
        for weight, terms in sorted(self.classes.items()):
            total = total + F.lit(weight) * F.size(F.filter(hits, _member_of(terms)))
        return F.least(F.greatest(total, F.lit(-2)), F.lit(2))


def _member_of(terms: list[str]):
    return lambda t: t.isin(*terms)


def _score_from_values(values: Column) -> tuple[Column, Column]:
    n = F.size(values)
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda a, v: a + v)
    return (F.coalesce(n, F.lit(0)).cast("int"),
            F.try_divide(total.cast("double"), n.cast("double")))


def score_text(df: DataFrame, text_col: str, classifier: SentenceClassifier,
               sentences_col: str = "sentences", score_col: str = "score") -> DataFrame:
    """Add the sentence count and the mean sentence value of ``text_col``.

    The score is null when the text has no sentence (never NaN).
    """
    token_lists = F.transform(sentence_pieces(F.col(text_col)), sentence_tokens)
    whole_text = getattr(classifier, "sentence_values", None)
    values = whole_text(token_lists) if whole_text else F.transform(token_lists, classifier.sentence_value)
    with_values = df.withColumn("_sentence_values", values)
    n, score = _score_from_values(F.col("_sentence_values"))
    return (with_values.withColumn(sentences_col, n)
            .withColumn(score_col, score)
            .drop("_sentence_values"))


def sentence_rows(df: DataFrame, text_col: str, keep: list[str], lexicon: Lexicon | None = None) -> DataFrame:
    """One row per sentence of ``text_col``: ``keep`` columns, position (from 1),
    sentence, tokens and, with a lexicon, value and label."""
    exploded = df.select(*keep, F.posexplode(sentence_pieces(F.col(text_col))).alias("_pos", "sentence"))
    out = exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "sentence",
                          sentence_tokens(F.col("sentence")).alias("tokens"))
    if lexicon is None:
        return out
    from .labels import class_label
    valued = out.withColumn("value", lexicon.sentence_value(F.col("tokens")).cast("int"))
    return valued.withColumn("label", class_label(F.col("value")))
