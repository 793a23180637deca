"""The rows with the highest inner products with some queries, by pruned search.

Rows lie in buckets of similar length, the longest first, and every bucket has
a sorted list of each coordinate of its unit vectors. A query needs a minimum
cosine with a row of the bucket to reach its threshold, which bounds the angle
between them. So each coordinate where the query is large (a focus coordinate)
confines the rows to a range of its list. Only rows that lie in the ranges of
all focus coordinates are compared exactly. The threshold rises as rows are found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickflow.llm.vectors import inner_products

BUCKET_ROWS = 4096
FOCUS_COORDINATES = 4
# Covers the rounding of lengths, angles and 32-bit coordinates; a wider range never loses a row.
SLACK = 1e-6
NO_SCORE = np.iinfo(np.int64).min


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> Rows:
        return Rows(*(column[chosen] for column in self))


class Limits(NamedTuple):
    """The lowest and highest score that each query accepts, both included."""

    lowest: np.ndarray
    highest: np.ndarray


class Found(NamedTuple):
    """Rows found for queries, by query; the best first."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Bucket:
    """Rows of similar length with the sorted lists of their coordinates."""

    def __init__(self, rows: Rows, lengths: np.ndarray):
        self.rows, self.longest = rows, lengths.max()
        self.units = (rows.vectors / np.maximum(lengths, 1)[:, None]).astype(np.float32)
        self.lists = np.argsort(self.units, axis=0).astype(np.uint16)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may reach the cosine with the query; None for all rows."""
        angle, own = np.arccos(np.clip(cosine, -1, 1)), np.arccos(np.clip(unit[focus], -1, 1))
        least = np.cos(np.minimum(own + angle, np.pi)) - SLACK
        most = np.cos(np.maximum(own - angle, 0)) + SLACK
        ranges = []
        for coordinate, low, high in zip(focus, least, most):
            column, ranked = self.units[:, coordinate], self.lists[:, coordinate]
            begin, end = np.searchsorted(column, low, "left", ranked), np.searchsorted(column, high, "right", ranked)
            ranges.append(ranked[begin:end])
        rows = min(ranges, key=len)
        if 2 * len(rows) > len(self.lists):
            return None
        values = self.units[rows[:, None], focus]
        return rows[((values >= least) & (values <= most)).all(1)]


def length_buckets(rows: Rows) -> list[Bucket]:
    lengths = np.sqrt(np.square(rows.vectors.astype(np.float64)).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(rows.take(part), lengths[part]) for part in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS)) if len(part)]


def _best(found: Found, count: int) -> Found:
    """The first ``count`` rows of each query: highest scores, then smallest ids."""
    order = np.lexsort((found.ids, -found.scores, found.queries))
    found = Found(*(column[order] for column in found))
    first = np.searchsorted(found.queries, found.queries)
    return Found(*(column[np.arange(len(first)) - first < count] for column in found))


def search(buckets: list[Bucket], queries: Rows, limits: Limits, same_label: bool, count: int) -> Found:
    """For each query, the best ``count`` rows within its limits that have its label (or another one).

    Rows with the id of the query do not count.
    """
    lengths = np.sqrt(np.square(queries.vectors.astype(np.float64)).sum(1))
    units = queries.vectors / np.maximum(lengths, 1)[:, None]
    focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS_COORDINATES]
    lowest = limits.lowest.copy()
    empty = np.zeros(0, np.int64)
    found = Found(empty, empty, empty)
    for bucket in buckets:
        reach = np.maximum(lengths * bucket.longest, 1)
        cosines = np.where(lowest == NO_SCORE, -1, lowest / reach) - SLACK
        whole, hits = [], []
        for query in np.flatnonzero(cosines <= 1):
            rows = bucket.candidates(units[query], focus[query], cosines[query]) if cosines[query] > 0 else None
            if rows is None:
                whole.append(query)
            elif len(rows):
                scores = inner_products(queries.vectors[query : query + 1], bucket.rows.vectors[rows])[0]
                hits.append((np.full(len(rows), query), rows, scores))
        if whole:
            # Queries that no list narrows down are compared with the whole bucket at once.
            chosen = np.array(whole)
            scores = inner_products(queries.vectors[chosen], bucket.rows.vectors)
            fits = (scores >= lowest[chosen, None]) & (scores <= limits.highest[chosen, None])
            fits &= (queries.labels[chosen, None] == bucket.rows.labels) == same_label
            fits &= queries.ids[chosen, None] != bucket.rows.ids
            if len(bucket.rows.ids) > count:
                # The score that ``count`` rows of this bucket reach; worse ones cannot be among the best.
                place = len(bucket.rows.ids) - count
                fits &= scores >= np.partition(np.where(fits, scores, NO_SCORE), place, axis=1)[:, place, None]
            query, row = np.nonzero(fits)
            hits.append((chosen[query], row, scores[query, row]))
        if not hits:
            continue
        query, row, score = (np.concatenate(column) for column in zip(*hits))
        ids = bucket.rows.ids[row]
        fits = (score >= lowest[query]) & (score <= limits.highest[query]) & (ids != queries.ids[query])
        fits &= (bucket.rows.labels[row] == queries.labels[query]) == same_label
        new = Found(query[fits], ids[fits], score[fits])
        found = _best(Found(*(np.concatenate(pair) for pair in zip(found, new))), count)
        last = np.flatnonzero(np.bincount(found.queries, minlength=len(lowest)) == count)
        ends = np.searchsorted(found.queries, last, "right") - 1
        lowest[last] = np.maximum(lowest[last], found.scores[ends])
    return found
