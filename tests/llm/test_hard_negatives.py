"""Hard negatives against a comparison of every anchor with every row, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import length_buckets
from clickflow.llm.hard_negatives import hard_negatives
from clickflow.llm.length_buckets import NO_SCORE, Limits, Rows

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int, limits int"


def _plain(rows, anchor, positives, negatives):
    rows = [(i, np.floor(np.float64(v) * 256).astype(int), label) for i, v, label in rows]
    result = []
    for a, vector, own in rows:
        if a % anchor == 0:
            scored = sorted((-int(vector @ v), i, label == own) for i, v, label in rows if i != a)
            for score, p, _ in [row for row in scored if row[2]][:positives]:
                fits = [(s, i) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score]
                result += [(a, p, n + 1, i, -score, -s) for n, (s, i) in enumerate(fits[:negatives])]
    return sorted(result)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 1, (6, 8))
    values = centres[rng.integers(0, 6, 400)] * rng.lognormal(0, 0.8, (400, 1)) + rng.normal(0, 0.1, (400, 8))
    values[100:160] = values[0]  # ties
    return [(i, value.astype(np.float32).tolist(), int(label)) for i, (value, label) in enumerate(zip(values, rng.integers(0, 3, 400)))]


def test_equals_comparison_with_every_row(spark, vectors, monkeypatch):
    monkeypatch.setattr(length_buckets, "BUCKET_ROWS", 16)
    odd = [(1000, None, 1), (1001, [0.1, None], 1), (1010, [float("inf")] * 8, 1), (1020, [0.1] * 8, None), (None, [9.0] * 8, 1)]
    df = spark.createDataFrame([(*row, "x", 1, 2) for row in [*vectors, *odd]], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == _plain(vectors, 10, 3, 4)


def test_empty_table_and_label_without_partners(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", 0, 0), (2, [1.0], 2, "", 0, 0), (3, [], 2, "", 0, 0)], SCHEMA)
    assert [tuple(row) for row in hard_negatives(one, F.col("vec_id") == 1).collect()] == []
    # The empty vector scores 0 with everything; so does its only positive.
    assert [row.negative_id for row in hard_negatives(one, F.col("vec_id") == 3).collect()] == [1]


def test_lists_leave_few_rows_to_compare(vectors):
    """A high threshold must not lead to a comparison with the whole bucket."""
    values = np.floor(np.array([row[1] for row in vectors]) * 256).astype(int)
    rows = Rows(np.arange(len(values)), np.zeros(len(values), int), values)
    bucket = length_buckets.length_buckets(rows)[0]
    unit = values[5] / np.linalg.norm(values[5])
    focus = np.argsort(-np.abs(unit))[:4]
    near = bucket.candidates(unit, focus, 0.995)
    cosines = (bucket.rows.vectors @ unit) / np.maximum(1, np.linalg.norm(bucket.rows.vectors, axis=1))
    assert set(np.flatnonzero(cosines >= 0.995)) <= set(near.tolist()) and len(near) < len(values) / 2


def test_limits_and_rising_threshold(vectors):
    values = np.floor(np.array([row[1] for row in vectors]) * 256).astype(int)
    rows = Rows(np.arange(len(values)), np.array([row[2] for row in vectors]), values)
    scores = values @ values[3]
    highest = int(np.sort(scores)[-20])
    found = length_buckets.search(
        length_buckets.length_buckets(rows), rows.take(np.array([3])), Limits(np.array([NO_SCORE]), np.array([highest])), False, 7
    )
    fits = sorted((-s, i) for i, s in enumerate(scores) if s <= highest and rows.labels[i] != rows.labels[3])[:7]
    assert list(zip((-found.scores).tolist(), found.ids.tolist())) == fits
