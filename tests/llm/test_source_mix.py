"""Mixing of sources: targets, the min-cost flow against all possible plans, and the documents taken."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from clickflow.llm.source_mix import mix_sources, source_targets, words_taken


def test_targets_stop_at_three_times_the_source():
    targets = source_targets({"a": 10, "b": 1000, None: 90}, {"a": 5, "b": 1, None: 1}, 1100)
    assert targets == {"a": 30, None: 270, "b": 800}
    assert source_targets({"a": 0}, {"a": 1}, 0) == {"a": 0}
    assert source_targets({"a": 5, "b": 5}, {"a": 0, "b": 1}, 10) == {"a": 0, "b": 10}


def test_flow_equals_the_best_of_all_plans():
    words = {("a",): 2, ("a", "b"): 3, ("b", "c"): 1, (): 4}
    for quotas in itertools.product(range(0, 7, 2), repeat=3):
        quota = dict(zip("abc", quotas))
        best = None
        for a, ab_a, ab_b, bc_b, bc_c in itertools.product(range(7), range(10), range(10), range(4), range(4)):
            sent = {("a",): a, ("a", "b"): ab_a + ab_b, ("b", "c"): bc_b + bc_c, (): 0}
            if a + ab_a > quota["a"] or ab_b + bc_b > quota["b"] or bc_c > quota["c"] or any(sent[s] > 3 * n for s, n in words.items()):
                continue
            repeats = sum((0, 1, 3)[i // n] for s, n in words.items() for i in range(sent[s]))
            best = min(best or (1, 0), (-sum(sent.values()), repeats))
        taken = words_taken(words, quota)
        repeats = sum((0, 1, 3)[i // n] for s, n in words.items() for i in range(taken[s]))
        assert (-sum(taken.values()), repeats) == best, quota


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \t ", *(" ".join(["w"] * (i * 7 % 50 + 1)) for i in range(200)), "long " * 3000]
    rows = [(i, text, ["web", "books", "\U0001f600", None][i % 4 if i % 8 else 0], 1, 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, source string, size int, part int, sources int")


def test_sources_meet_their_targets(docs):
    rows = mix_sources(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count()
    by_source: dict = {}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        totals = by_source.setdefault(row.sources[0], [0, 0, row.source_sizes[0], row.targets[0]])
        totals[0] += row.size
        totals[1] += row.taken
    assert all(size == source_size and abs(taken - target) <= 1 for size, taken, source_size, target in by_source.values())
    sizes = {source: totals[2] for source, totals in by_source.items()}
    # Code point order: books, web, then the emoji, null last.
    weights = {"books": 5, "web": 2, "\U0001f600": 1, None: 5}
    assert {source: totals[3] for source, totals in by_source.items()} == source_targets(sizes, weights, sum(sizes.values()))


def test_same_seed_same_mix_whatever_the_layout(docs, monkeypatch):
    def taken(df, **options):
        return sorted((row.doc_id, row.taken) for row in mix_sources(df, (1, 3), **options).collect())

    first = taken(docs)
    assert taken(docs.repartition(5)) == first
    assert taken(docs, seed=1) != first
    monkeypatch.setattr("clickflow.llm.source_mix.ORDERED_ROWS", 10)
    parts = taken(docs)
    assert sum(words for _, words in parts) == sum(words for _, words in first)


def test_documents_of_several_sources(docs):
    both = F.when(F.col("doc_id") % 2 == 0, F.array(F.lit("a"), F.lit("b"))).when(F.col("doc_id") % 3 == 0, F.array(F.lit("b"))).otherwise(
        F.array().cast("array<string>")
    )
    rows = mix_sources(docs, {"a": 1, "b": 1}, sources=both).collect()
    assert all(row.taken == 0 for row in rows if not row.sources)
    total = sum(row.size for row in rows if row.sources)
    assert abs(sum(row.taken for row in rows) - total) <= 2


def test_empty_table(docs):
    assert mix_sources(docs.limit(0), (1,)).count() == 0
