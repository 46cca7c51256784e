"""Toxic documents by a lexicon that tolerates misspelling and endings.

The lexicon is learned from labelled documents: word beginnings that occur far more
often in toxic than in other documents. Its trie is intersected with Levenshtein automata:
a state holds every trie node that the letters read so far can reach with the edits spent,
and transitions are worked out once and kept. A word matches a term if it begins with it, or
if it is one edit away from a longer term, with or without an ending. Words around each match tell quotation
from abuse, and a logistic model turns the evidence into a score.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, prepared
from .words import HashTable, hash_words, string_buffers

#: Every ASCII character that is no letter ends a word.
_BREAK = np.array([not (65 <= c <= 90 or 97 <= c <= 122 or c >= 128) for c in range(256)])
_WORD = re.compile(r"[A-Za-z\x80-\U0010FFFF]+")
_QUOTES = "\"“”„«»"
#: Words that report what someone else said.
REPORTING = frozenset("said says wrote called quote quoted word term sagte schrieb wort zitat dit écrit mot "
                      "cité dijo escribió palabra cita".split())
#: Words that address a person.
ADDRESS = frozenset("you your u ur du dich dein ihr tu te toi ton vous votre tú ti usted vosotros".split())
CONTEXT_WORDS = 5
FEATURES = 6
_FUZZY_LENGTH = 5  # shorter terms must match exactly
_ENDING = 2  # letters that may follow a misspelled term


class TermAutomaton:
    """Trie of terms intersected with Levenshtein automata of one edit, made deterministic as words are read."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, int] = {}
        self.depth = [0]
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][c]
            self.term[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.exact: list[int] = []  # term that the letters read so far spell exactly, or -1
        self._number(frozenset())
        self.start = self._number(self._closed({(0, 0)}))

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.exact.append(max((self.term.get(node, -1) for node, edits in state if edits == 0), default=-1))
        return self.numbers[state]

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached when the word lacks a letter of the term."""
        return frozenset(states | {(child, 1) for node, edits in states if edits == 0
                                   for child in self.children[node].values()})

    def _move(self, state: int, letter: str) -> int:
        out = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if edits == 0:
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = found = self._number(self._closed(out))
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(term number, edits) of the longest term that begins the word, else of one that is one edit from it.

        A misspelled term may have an ending of up to two letters.
        """
        state, found, passed = self.start, -1, []
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not state:  # no term is within reach
                break
            passed.append(state)
            if self.exact[state] >= 0:
                found = self.exact[state]
        if found >= 0:
            return found, 0
        for state in reversed(passed[max(0, len(word) - 1 - _ENDING):]):
            near = [self.term[node] for node, edits in self.states[state]
                    if edits == 1 and node in self.term and self.depth[node] >= _FUZZY_LENGTH]
            if near:
                return min(near), 1
        return None


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]
    coefficients: np.ndarray
    bias: float
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def prepared(self) -> ToxicityModel:
        """The process's copy of the model, with its automaton and the words already judged."""
        def prepare() -> ToxicityModel:
            self.automaton, self.seen = TermAutomaton(self.terms), HashTable()
            return self

        return prepared(self.name, prepare)

    def features(self, column: pa.Array) -> np.ndarray:
        """Evidence in each text: direct, misspelled and quoted weight, address near a match, matches, share of words."""
        out = np.zeros((len(column), FEATURES))
        hashes, rows, starts, ends = hash_words(column, _BREAK, spans=True)
        known = self.seen.find(hashes)
        new = np.flatnonzero(known < 0)
        if len(new):
            data = string_buffers(column)[0].tobytes()
            keys, at = np.unique(hashes[new], return_index=True)
            judged = [self.automaton.match(data[starts[i]:ends[i]].decode("utf-8", "replace").lower()) for i in new[at]]
            if len(self.seen) > 2_000_000:
                self.seen = HashTable()
                return self.features(column)
            self.seen.add(keys, np.array([0 if x is None else 1 for x in judged], np.int32))
            known[new] = self.seen.find(hashes[new])
        hits = np.flatnonzero(known == 1)
        for row in np.unique(np.searchsorted(rows, hits, "right") - 1):
            out[row] = self._weigh(column[int(row)].as_py())
        return out

    def _weigh(self, text: str) -> np.ndarray:
        words = list(_WORD.finditer(text))
        lower = [w[0].lower() for w in words]
        out = np.zeros(FEATURES)
        quotes = [m.start() for m in re.finditer(f"[{_QUOTES}]", text)]
        for i, word in enumerate(lower):
            found = self.automaton.match(word)
            if found is None:
                continue
            around = lower[max(0, i - CONTEXT_WORDS):i] + lower[i + 1:i + 1 + CONTEXT_WORDS]
            at = words[i].start()
            line = text.rfind("\n", 0, at), (text.find("\n", at) + len(text) + 1) % (len(text) + 1)  # quotes close within a line
            first, before, last = np.searchsorted(quotes, (line[0], at, line[1]))
            quoted = ((before - first) % 2 == 1 and before < last) or any(w in REPORTING for w in around[:CONTEXT_WORDS])
            out[2 if quoted else found[1]] += self.weights[found[0]]
            out[3] += any(w in ADDRESS for w in around)
            out[4] += 1
        out[5] = 100 * out[4] / max(len(words), 1)
        return np.log1p(out)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.coefficients + self.bias)))


def learn_terms(sample: DataFrame, least_share: float = 0.01, least_ratio: float = 12.0) -> tuple[list[str], list[float]]:
    """Words and word beginnings that mark toxic documents, and their log-odds, from ``sample(text, toxic)``."""
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"))
    starts = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= 4),
        lambda w: F.array_append(F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(10))), lambda n: F.substring(w, F.lit(1), n)), w))))
    totals = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return [], []
    counted = (sample.select("toxic", F.explode(starts).alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
               .withColumn("ratio", (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1)))
               .where((F.col("t") >= max(4.0, least_share * toxic)) & (F.col("ratio") >= least_ratio)))
    # At most 1 / least_share times the words of a toxic document can pass: a bounded list.
    found = {r["term"]: (r["t"], r["c"], math.log(r["ratio"])) for r in counted.collect()}
    chosen: dict[str, float] = {}
    for term in sorted(found, key=lambda x: (-found[x][0] * found[x][2], len(x), x)):
        t, c, weight = found[term]
        longer = [x for x in found if x.startswith(term) and found[x][0] >= 0.95 * t]
        term = max(longer, key=lambda x: (len(x), x))
        if not any(term.startswith(x) or x.startswith(term) for x in chosen):
            chosen[term] = found[term][2]
    return list(chosen), list(chosen.values())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 40) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w)),
                               x.T @ (p - y) / len(x) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, allowed: Column, most_documents: int = 12_000) -> ToxicityModel:
    """Learn from labelled documents for which ``allowed`` holds, about ``most_documents`` of them at most.

    ``labels`` has doc_id and toxic (0 or 1; others are left out). The sample is drawn by a hash of
    the ids, so the share of toxic documents stays as it is.
    """
    usable = (labels.where(allowed & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, most_documents / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # Bounded by most_documents short rows.
    sample = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .groupBy("text").agg(F.max("toxic").alias("toxic")))  # copies count once
    model = ToxicityModel(*learn_terms(sample), np.zeros(FEATURES), 0.0)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = model.prepared()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = ready.features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(list(found), pa.list_(pa.float64()))],
                                                 ["toxic", "features"])

    rows = map_arrow(sample.select("toxic", "text"), evidence, "toxic int, features array<double>").collect()
    if rows:
        x, y = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float)
        model.coefficients, model.bias = fit_logistic(x, y)
    return ToxicityModel(model.terms, model.weights, model.coefficients, model.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), matches, from the whole text alone.

    Null and empty texts, and texts without a match, get the score of no evidence. Repeated rows are
    scored each; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = model.prepared()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = ready.features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ready.score(found)),
                     pa.array(np.rint(np.expm1(found[:, 4])).astype(np.int64))], ["doc_id", "score", "matches"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score,
                     "doc_id long, score double, matches long")


def keep_harmless(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents whose score is below ``limit``, with all their columns."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = model.prepared()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                text = part.column(part.schema.get_field_index("text"))
                yield part.filter(pa.array(ready.score(ready.features(text)) < limit))

    return map_arrow(docs, select, docs.schema)
