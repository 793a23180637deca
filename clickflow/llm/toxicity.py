"""Score documents for abuse with a lexicon that tolerates misspelling.

Word stems that mark toxic documents are learned from labelled rows and kept in
a trie. A Levenshtein automaton runs along the trie, so a word counts as a hit
when it starts with a stem, or is one edit after the first letter away from
being one. Edits at both ends or before an ending would also reach harmless
words of clean documents. Each hit is then read in its context: inside quotation marks or after a reporting word it
is a quotation, elsewhere it is abuse. A logistic model weighs the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that the lexicon and the weights are learned from.
TRAINING_ROWS = 20_000
# A stem marks toxic text if this share of toxic training rows have it, and this share of its rows are toxic.
STEM_SHARE, STEM_PRECISION = 0.01, 0.95
STEM_LETTERS = 4
# Words on each side of a hit that decide whether it is quoted.
CONTEXT_WORDS = 8

_WORD = re.compile(r"\w+")
_QUOTES = re.compile(r"[\"“”„«»]")
# Words that introduce what somebody else said.
_REPORTING = frozenset("said says wrote writes called quote quoted quoting quotes reported alleged".split())


class StemAutomaton:
    """Trie of stems, searched with one edit allowed in whole words of five letters or more.

    A state is the set of trie nodes reachable with none or one edit; states
    are made when a word first needs them. The first letter must be right.
    """

    def __init__(self, stems: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for stem in stems:
            node = 0
            for char in stem:
                if char not in self.nodes[node]:
                    self.nodes[node][char] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][char]
            self.ends[node] = len(stem)
        self.start = frozenset({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset | None] = {}

    def _step(self, state: frozenset, char: str) -> frozenset | None:
        """The next state; None once a stem is complete."""
        reached = set()
        for node, edits in state:
            children = self.nodes[node]
            if char in children:
                reached.add((children[char], edits))
            if node and not edits:
                reached.add((node, 1))  # a letter too many
                reached.update((child, 1) for child in children.values())  # a wrong letter
                for child in children.values():  # a letter too few
                    if char in self.nodes[child]:
                        reached.add((self.nodes[child][char], 1))
        if any(node in self.ends and not edits for node, edits in reached):
            return None
        return frozenset(reached)

    def matches(self, word: str) -> bool:
        state = self.start
        for char in word:
            key = (state, char)
            if key not in self.steps:
                self.steps[key] = self._step(*key)
            state = self.steps[key]
            if state is None:
                return True
            if not state:
                return False
        return any(self.ends.get(node, 0) > STEM_LETTERS for node, _ in state)


class ToxicityModel(NamedTuple):
    stems: list[str]
    harmless: frozenset[str]  # words near a stem that clean documents use
    weights: tuple[float, ...]


class HitCounter:
    """Counts abusive and quoted hits of a text; remembers the words it has seen."""

    MOST_WORDS = 1_000_000

    def __init__(self, stems: list[str], harmless: frozenset[str]):
        self.automaton, self.harmless = StemAutomaton(stems), harmless
        self.seen: set[str] = set()
        self.toxic: set[str] = set()

    def count(self, text: str) -> tuple[int, int]:
        text = text.lower()
        words = set(_WORD.findall(text))
        new = words - self.seen
        self.toxic.update(word for word in new if word not in self.harmless and self.automaton.matches(word))
        self.seen |= new
        hits = words & self.toxic
        if len(self.seen) > self.MOST_WORDS:
            self.seen, self.toxic = set(), set()
        return self._in_context(text, hits) if hits else (0, 0)

    @staticmethod
    def _in_context(text: str, hits: set[str]) -> tuple[int, int]:
        abusive = quoted = 0
        words = list(_WORD.finditer(text))
        for i, word in enumerate(words):
            if word[0] in hits:
                first, last = words[max(0, i - CONTEXT_WORDS)], words[min(len(words) - 1, i + CONTEXT_WORDS)]
                before, after = text[first.start() : word.start()], text[word.end() : last.end() + 1]
                between = len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after)
                reported = any(w[0] in _REPORTING for w in words[max(0, i - CONTEXT_WORDS // 2) : i])
                quoted += bool(between or reported)
                abusive += not (between or reported)
        return abusive, quoted


def _features(abusive: np.ndarray, quoted: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(abusive)), np.minimum(abusive, 1), np.log1p(abusive), np.log1p(quoted)])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-3] + [0.1] * (features.shape[1] - 1))
    for _ in range(25):
        score = _logistic(features @ weights)
        slope = features.T @ (score - labels) + penalty @ weights
        weights -= np.linalg.solve((features.T * (score * (1 - score))) @ features + penalty, slope)
    return tuple(map(float, weights))


def _hit_counts(docs: DataFrame, stems: list[str], harmless: frozenset[str], *keep: str) -> DataFrame:
    schema = docs.select(*keep).schema.add("abusive", "long").add("quoted", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = HitCounter(stems, harmless)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(len(keep))]
            columns = [*batch.columns[: len(keep)], *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*keep, "text").mapInArrow(count, schema)


def distinct_stems(found: dict[str, int]) -> list[str]:
    """The shortest stems of ``found`` (with their rows), each as long as hardly a row is lost."""
    longest = []
    for stem in found:
        if not any(stem[:n] in found for n in range(STEM_LETTERS, len(stem))):
            rows = found[stem]
            for longer in sorted((s for s in found if s.startswith(stem)), key=len):
                if longer.startswith(stem) and found[longer] >= STEM_PRECISION * rows:
                    stem = longer
            longest.append(stem)
    return sorted(longest)


def learn(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from ``text, toxic`` rows, of which at most ``training_rows`` are used, picked by hash.

    Without toxic rows, or without clean ones, the model gives every text the share of toxic rows.
    """
    chosen = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = chosen.orderBy(F.xxhash64("text"), "toxic").limit(training_rows)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)")))
    # Near copies agree in their words of least hash; one of them is enough, lest words that only they have look toxic.
    least = F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word))), 1, 3)
    sample = sample.withColumn("words", words).withColumn("least", least).dropDuplicates(["least"]).persist()
    totals = sample.agg(F.count("*"), F.sum("toxic")).first()
    rows, toxic = totals[0], totals[1] or 0
    words = sample.select("toxic", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).persist()
    lengths = F.sequence(F.lit(STEM_LETTERS), F.length("word"))
    stems = counts.where(F.length("word") >= STEM_LETTERS).select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "bad", "good")
    stems = stems.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # So few toxic rows and no clean one would happen by chance to less than one of all the words.
    chance = np.log(max(counts.count(), 2)) / -np.log((toxic + 1) / (rows + 2))
    marked = stems.where((F.col("bad") >= float(max(chance, STEM_SHARE * toxic))) & (F.col("bad") >= STEM_PRECISION * (F.col("bad") + F.col("good"))))
    # One stem per share of toxic rows at most, times the words of a row: bounded by the sample.
    chosen_stems = distinct_stems({row.stem: row.bad for row in marked.select("stem", "bad").collect()})

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = StemAutomaton(chosen_stems)
        for batch in batches:
            yield batch.filter(pa.array([automaton.matches(word) for word in batch.column(0).to_pylist()], pa.bool_()))

    clean = counts.where("good > bad").select("word").mapInArrow(near, "word string")
    harmless = frozenset(row.word for row in clean.collect())
    hits = _hit_counts(sample, chosen_stems, harmless, "toxic").toPandas()
    weights = _fit(_features(hits["abusive"].to_numpy(), hits["quoted"].to_numpy()), hits["toxic"].to_numpy()) if rows else (0.0,) * 4
    counts.unpersist()
    sample.unpersist()
    return ToxicityModel(chosen_stems, harmless, weights)


def toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, abusive, quoted, score`` for every row; null texts score as empty ones."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hits = _hit_counts(rows, model.stems, model.harmless, "doc_id")
    intercept, some, abusive, quoted = map(F.lit, model.weights)
    total = intercept + some * F.least("abusive", F.lit(1)) + abusive * F.log1p("abusive") + quoted * F.log1p("quoted")
    return hits.withColumn("score", 1 / (1 + F.exp(-total)))
