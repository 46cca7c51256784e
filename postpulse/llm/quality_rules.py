"""Line-first cleaning: judge every line, drop those that fail, reject texts that lose too much.

Everything is a column expression, so it runs inside the scan without a shuffle or Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
#: Phrases of site furniture that no prose line has (lower case).
BOILERPLATE = ("lorem ipsum", "enable javascript", "javascript is disabled", "cookie policy", "accept cookies",
               "privacy policy", "terms of use", "terms of service", "all rights reserved", "sign up", "log in to",
               "subscribe to our newsletter", "read more", "share on facebook", "click here")
#: Site furniture stands in short lines.
FURNITURE_CHARS = 200
#: A mark that ends a sentence, somewhere in the line; those of scripts that leave no space behind them stand alone.
_SENTENCE = r"""[.!?…:;؟؛](?:["'”’»)\]\s]|$)|[。！？।॥۔։።။។]"""
#: At least four words.
_SEVERAL_WORDS = r"\S+(?:\s+\S+){3}"
#: Two separators as in menus. Between letters a middle dot is spelling (Catalan) or a semicolon (Greek).
_MENU = r"(?:[|•]|(?<=\s)·(?=\s)).*(?:[|•]|(?<=\s)·(?=\s))"
#: Breadcrumbs, in short lines only: quotations open with another guillemet or have a word right beside theirs.
_BREADCRUMBS = r"^[^«‹]*\s[»›]\s[^«‹]*\s[»›]\s[^«‹]*$"
#: A long line in capitals or without letters; scripts without case have letters that are neither (ª and º are none).
_SHOUTED = r"^[[^\p{Ll}\p{Lo}]ªº]{20,}$"
#: Words repeat more the longer a text is, so variety is measured in stretches of so many words.
VARIETY_WORDS = 100
_NO_SYMBOL = r"[^#*$%&|<>]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def runs_of(words: Column, width: int = 5) -> Column:
    """A hash of every run of ``width`` words."""
    return F.when(F.size(words) < width, F.array().cast("array<bigint>")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
            F.sequence(F.lit(0), F.size(hashes) - width),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(width)]))))


def repeated_words(runs: Column, width: int = 5) -> Column:
    """Words inside runs that the text has more than once, first occurrences included, from the hashes of its runs."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def twice(ordered: Column) -> Column:
        same = lambda e, k: F.coalesce(F.get(ordered, k)["h"] == e["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"])

    by_hash = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    # Most texts repeat nothing, which a set of the runs tells cheaply.
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
        let(F.sort_array(let(by_hash, twice)), covered)).cast("long")


def line_passes(line: Column, beside: Column | None = None) -> Column:
    """Whether a line reads like prose: has a sentence, is no menu or boilerplate, not shouted, not littered with
    symbols, not a few words over and over.

    Wrapped prose, verse and lists end few of their lines with a mark, so for a line of several words one in
    ``beside``, the lines before and after it, will do. Phrases of site furniture count where they make up
    at least half of the line.
    """
    def furniture(low: Column) -> Column:
        found = F.lit(0)
        for phrase in BOILERPLATE:
            found = found + F.when(F.contains(low, F.lit(phrase)), len(phrase)).otherwise(0)
        return 2 * found >= F.length(low)

    def variety(words: Column) -> Column:
        stretches = F.sequence(F.lit(1), F.size(words), F.lit(VARIETY_WORDS))
        return F.when(F.size(words) <= VARIETY_WORDS, F.size(F.array_distinct(words))).otherwise(F.aggregate(
            stretches, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(words, i, VARIETY_WORDS)))))

    monotone = let(words_of(line), lambda w: (F.size(w) >= 10) & (variety(w) * 5 < F.size(w)))
    sentence = line.rlike(_SENTENCE)
    if beside is not None:
        sentence = sentence | (line.rlike(_SEVERAL_WORDS) & beside.rlike(_SENTENCE))
    return (sentence & ~line.rlike(_MENU) & ~line.rlike(_SHOUTED)
            & ~((F.length(line) <= FURNITURE_CHARS) & line.rlike(_BREADCRUMBS))
            & (F.length(F.regexp_replace(line, _NO_SYMBOL, "")) * 20 < F.length(line))
            & ~((F.length(line) <= FURNITURE_CHARS) & let(F.lower(line), furniture)) & ~monotone)


def judge_rows(docs: DataFrame, most_lost: float = 0.5, least_words: int = 10, most_repeated: float = 0.2) -> DataFrame:
    """Every row as ``row``, with its findings as ``found``; see ``clean_documents``."""
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    beside = lambda x, i: F.concat_ws("\n", F.slice(x, F.greatest(i - 1, F.lit(1)), F.lit(5)))  # two lines on either side
    counted = rows.select(
        "row",
        let(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            runs_of(w).alias("runs"))).alias("w"),
        F.length(F.regexp_replace("text", _NO_SYMBOL, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.aggregate(x, F.lit(0), lambda total, y: total + F.length(y)).alias("chars"),
            F.array_join(F.filter(x, lambda y, i: line_passes(y, beside(x, i))), "\n").alias("cleaned"))).alias("l"))
    flat = counted.withColumn("repeated", repeated_words(F.col("w.runs")))
    failed = (F.col("w.n_words") < least_words) | (F.col("repeated") > most_repeated * F.col("w.n_words"))
    kept = ~failed & (F.length(F.replace("l.cleaned", F.lit("\n"), F.lit(""))) >= (1 - most_lost) * F.col("l.chars"))
    return flat.select("row", F.struct(
        F.col("l.cleaned").alias("cleaned"), "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines",
        F.col("repeated").alias("n_repeat_words"), failed.alias("base_failed"), kept.alias("kept")).alias("found"))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """One row per document: doc_id, cleaned, the counts below, base_failed, kept.

    Words are runs without white space. ``word_chars`` are code points in words, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word runs that occur more than once. ``base_failed``: fewer than
    ``least_words`` words, or more than ``most_repeated`` of them repeated. ``cleaned`` has the lines that
    pass; a document is kept if it is sound and loses at most ``most_lost`` of its characters.
    A null text counts as empty and fails; repeated rows are judged each; other columns are ignored.
    """
    return judge_rows(docs, **limits).select("row.doc_id", "found.*")


def keep_clean(docs: DataFrame, **limits) -> DataFrame:
    """The documents that are kept, with all their columns, the cleaned text and its length in ``n_chars`` if there is one."""
    judged = judge_rows(docs, **limits).where("found.kept")
    new = {"text": F.col("found.cleaned"), "n_chars": F.length("found.cleaned").cast("long")}
    return judged.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
