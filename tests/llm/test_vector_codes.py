"""Vector compression against plain Lloyd's rounds, on made-up vectors with unusable and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import vector_codes
from clickflow.llm.cover_tree import assign, build_trees
from clickflow.llm.text_hashing import positions

SCHEMA = "vec_id long, embedding array<float>, label string, code int, vector string"


def _vectors(count: int = 300, length: int = 8):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.2, (count, length)).astype(np.float32)
    values[50:120] = values[7]  # many copies of one vector
    rows = [(i * 11 % 1000, vector.tolist(), "x", 0, "y") for i, vector in enumerate(values)]
    odd = [None, [0.1] * 7 + [None], [float("nan")] * length, [0.0] * 7 + [float("inf")]]
    return [*rows, *((2000 + i, vector, "x", 0, "y") for i, vector in enumerate(odd)), (3000, [0.5], None, 0, None), rows[3]]


def _plain_codes(vectors: dict | list, parts: int, entries: int, rounds: int):
    ids = [row[0] for row in vectors]
    whole = np.array([np.floor(np.float64(row[1]) * 256) for row in vectors]).astype(int).reshape(len(ids), parts, -1)
    books = whole[np.lexsort((whole[:, 0, 0], ids))[:entries]].transpose(1, 0, 2).copy()

    def distances():
        return np.array([[np.square(row[p] - books[p]).sum(1) for p in range(parts)] for row in whole])

    for _ in range(rounds):
        nearest = distances().argmin(2)
        for p in range(parts):
            for entry in set(nearest[:, p]):
                members = whole[nearest[:, p] == entry, p]
                books[p, entry] = members.sum(0) // len(members)
    last = distances()
    return sorted(zip(ids, map(bytes, last.argmin(2).astype(np.uint8).tolist()), last.min(2).sum(1).tolist())), books


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 70)  # several trees in a task
    rows = _vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    codes, books = vector_codes.compress_vectors(df, F.col("vec_id"), "embedding", parts=4, entries=10)
    usable = [row for row in rows if row[0] < 2000] + [(3000, [0.5] + [0.0] * 7)]
    expected, expected_books = _plain_codes(usable, 4, 10, 2)
    assert sorted((row.row, bytes(row.code), row.error) for row in codes.collect()) == expected
    assert (books == expected_books).all()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_no_usable_vectors(spark, rows):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), F.struct("vec_id", "label"), "embedding")
    assert codes.count() == 0 and books.size == 0


def test_fewer_vectors_than_entries_are_kept_exactly(spark):
    rows = [(2, [0.25] * 4, "a", 0, ""), (1, [-0.5] * 4, None, 0, "")]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id"), "embedding", parts=2)
    assert sorted((row.row, bytes(row.code), row.error) for row in codes.collect()) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]


@pytest.mark.parametrize("width,spread", [(1, 3), (4, 60), (24, 60)])
def test_subtrees_get_the_entry_nearest_to_every_point(width, spread):
    rng = np.random.default_rng(width)
    points = rng.integers(-spread, spread, (2 * 900, width))
    books = np.stack([points[:30], points[900:930]])
    trees = build_trees(points, 2)
    found = assign(trees, points, books)
    entries = np.full(len(points), -1)
    entries[trees.order[positions(found.begins, found.ends - found.begins)]] = np.repeat(found.entries, found.ends - found.begins)
    plain = [np.square(point - books[i // 900]).sum(1).argmin() for i, point in enumerate(points)]
    assert entries.tolist() == plain


def test_equal_points_move_together():
    points = np.tile([[5, 5]], (5000, 1))
    found = assign(build_trees(points, 1), points, np.array([[[0, 0], [5, 4], [5, 4]]]))
    assert (found.begins.tolist(), found.ends.tolist(), found.entries.tolist()) == ([0], [5000], [1])
