"""Licences of files: notices in their text, else the licence of the nearest directory above.

Lines and whole paragraphs that speak of a licence are compared with the names and notices of common
licences by the cosine of sparse vectors of inverse document frequencies. Relatives such as two versions share most
words, so a licence counts only if its version and variant stand in the passage too. An SPDX identifier line
is taken as it is. A licence file covers its directory and everything below; files without a notice
inherit from the nearest such directory. All steps are DataFrame operations.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .licence_texts import LICENCES, term_weights, terms_of
from .quality_rules import let

#: A passage without any of these says nothing about a licence (lower case); searched as plain text, which is quick.
CUES = ("licens", "licenc", "permission is", "permission to use", "redistribut", "free software", "unencumbered", "spdx", "gpl",
        "wtfpl", "creative commons", "creativecommons", "cc0", "cc by", "cc-by")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"
#: A line without letters and digits, as inside comments, ends a paragraph unless a numbered or listed condition follows.
_PARAGRAPH = (r"(?i)\n[^\p{L}\p{N}\n]*(?=\n)(?![^\p{L}\p{N}]*"
              r"(?:[1-9][.)]|redistributions |neither the name|all advertising materials))")
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"


def _speaks_of_licence(text: Column) -> Column:
    return let(F.lower(text), lambda low: functools.reduce(Column.__or__, [F.contains(low, F.lit(cue)) for cue in CUES]))


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=[^\p{N}]|$)"), "")


def _squares(terms: Column, weights: dict[str, float]) -> Column:
    """Squared length of the vector of distinct terms; a term of no notice weighs as much as one of a single licence."""
    names, squares = F.lit(list(weights)), F.lit([w * w for w in weights.values()])
    other = F.lit(math.log(1 + len(LICENCES)) ** 2)
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total + F.coalesce(
        F.get(squares, (F.array_position(names, t) - 1).cast("int")), other))


def _agreeing(plain: Column) -> Column:
    """The licences whose family, version and variant stand in a passage."""
    families: dict[str, list[Column]] = {}
    for name, (marks, _) in LICENCES.items():
        agrees = F.lit(True)
        for pattern in marks.needed:
            agrees = agrees & plain.rlike(pattern)
        if marks.barred:
            agrees = agrees & ~plain.rlike(marks.barred)
        families.setdefault(marks.family, []).append(F.when(agrees, F.lit(name)))
    return F.array_compact(F.flatten(F.array(*[
        F.when(plain.rlike(family), F.array(*names)).otherwise(F.array(F.lit(None).cast("string")))
        for family, names in families.items()])))


def find_notices(files: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """The licence that each file's own text states: path, licence, cosine; files without one are absent.

    Of several notices the one most like its template counts, and of equals the first.
    """
    weights = term_weights()
    templates = files.sparkSession.createDataFrame(
        [(k, terms_of(n), sum(weights[t] ** 2 for t in terms_of(n))) for k, x in LICENCES.items() for n in x.notices],
        "licence string, template array<string>, template_squares double")
    # A passage with more words foreign to all notices than this is too long a vector to reach the cosine with any.
    longest = max(sum(weights[t] ** 2 for t in terms_of(n)) for x in LICENCES.values() for n in x.notices)
    most_foreign = longest * (1 / least_cosine ** 2 - 1) / math.log(1 + len(LICENCES)) ** 2
    paragraphs = F.filter(F.split("text", _PARAGRAPH), lambda x: F.contains(F.trim(x), F.lit("\n")))
    passages = (files.where(_speaks_of_licence(F.col("text")))
                .select("path", F.posexplode(F.filter(F.concat(F.split("text", "\n"), paragraphs), _speaks_of_licence))
                        .alias("at", "passage")))
    identifier = F.regexp_replace(F.regexp_extract("passage", _SPDX, 1), r"(GPL-[0-9.]+[0-9])(?:-only|-or-later|\+)", "$1")
    words = (passages.select("path", "at", _terms(F.col("passage")).alias("terms"), identifier.alias("stated"))
             .where((F.col("stated") != "") | (F.size(F.array_except("terms", F.lit(list(weights)))) <= most_foreign)))
    alike = (words.select("path", "at", F.array_distinct("terms").alias("terms"), "stated",
                          F.when(F.col("stated") != "", F.array("stated")).otherwise(let(F.array_join("terms", " "), _agreeing))
                          .alias("licences"))
             .select("path", "at", "terms", "stated", _squares(F.col("terms"), weights).alias("squares"), F.explode("licences").alias("licence"))
             .join(F.broadcast(templates), "licence", "left")
             .select("path", "at", "licence", F.when(F.col("stated") != "", F.lit(1.0)).otherwise(F.round(
                 _squares(F.array_intersect("terms", "template"), weights) / F.sqrt(F.col("squares") * F.col("template_squares")), 6))
                 .alias("cosine"))
             .where(F.col("cosine") >= least_cosine))
    return (alike.groupBy("path")
            .agg(F.max(F.struct("cosine", (-F.col("at")).alias("first"), "licence")).alias("best"))
            .select("path", "best.licence", "best.cosine"))


def scan_licences(files: DataFrame) -> DataFrame:
    """One row per file of ``files(path, text)``: path, licence, cosine, inherited_from.

    A file whose text states a licence has it, with the cosine to the template. Otherwise it
    inherits from the nearest directory above that holds a licence file (``LICENSE``, ``COPYING`` or ``NOTICE``,
    with any ending); ``inherited_from`` names that directory. Files
    with neither have nulls. A null path inherits nothing; rows with the same path are one file and share
    the best notice; other columns are ignored.
    """
    rows = files.select(F.col("path").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = find_notices(rows)
    parents = F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1)
    is_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    directories = (rows.where(is_licence).select("path", F.array_join(parents, "/").alias("directory"))
                   .join(own, "path").groupBy("directory")
                   .agg(F.max(F.struct("cosine", "licence")).alias("above")))
    paths = rows.select("path").groupBy("path").agg(F.count("*").alias("copies"))
    places = paths.select("path", F.array_join(parents, "/").alias("folder")).where("path IS NOT NULL")
    # Directories are fewer than files, so ancestors are listed once for each directory.
    folders = places.select("folder").distinct().withColumn("steps", F.split("folder", "/"))
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("steps")), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice("steps", 1, n), "/").alias("directory")))).alias("a"))
    inherited = (above.select("folder", "a.depth", "a.directory").join(directories, "directory").groupBy("folder")
                 .agg(F.max(F.struct("depth", "directory", "above")).alias("nearest")))
    found = places.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path", F.coalesce("licence", "nearest.above.licence").alias("licence"), "cosine",
        F.when(F.col("licence").isNull(), F.col("nearest.directory")).alias("inherited_from"))
    return rows.select("path").join(found, "path", "left")
