"""Compress embedding vectors to a byte per part, with codebooks learned by Lloyd's rounds.

Vectors are cut into equal parts, and every part position has its own codebook.
Each task arranges its vectors in cover trees once. Every round then moves whole
subtrees to an entry by one comparison and adds their cumulative sums; only
nodes that lie between entries are looked into. All arithmetic is in whole
numbers, so the result does not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from clickflow.llm.cover_tree import CoverTrees, Ranges, assign, build_trees
from clickflow.llm.tables import written
from clickflow.llm.text_hashing import positions
from clickflow.llm.vectors import matrix, whole_vectors

# Vectors that share their trees: about 10 MB.
TREE_VECTORS = 16_384
_TREE_FIELDS = "points array<int>, order array<int>, begins array<int>, ends array<int>, parents array<int>, radii array<double>"


def _by_part(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The parts of all vectors, one position after the other."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2).reshape(len(vectors) * parts, -1)


def _plant(vectors: DataFrame, parts: int, dimensions: int) -> DataFrame:
    """Rows of ``rows, points`` and the trees over them, each for up to ``TREE_VECTORS`` vectors."""
    schema = StructType([StructField("rows", ArrayType(vectors.schema["row"].dataType)), *StructType.fromDDL(_TREE_FIELDS)])

    def tree_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        points = _by_part(matrix(table.column("vector"), dimensions).astype(np.int64), parts)
        rows = table.column("row").combine_chunks()
        trees = build_trees(points, parts)
        columns = [rows, pa.array(points.ravel(), pa.int32()), *(pa.array(v, pa.int32()) for v in trees[:4]), pa.array(trees.radii)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in columns]
        return pa.RecordBatch.from_arrays(lists, schema.names)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = TREE_VECTORS - sum(part.num_rows for part in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if waiting[-1].num_rows == room:
                    yield tree_row(waiting)
                    waiting = []
        if waiting:
            yield tree_row(waiting)

    return vectors.mapInArrow(plant, schema)


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, CoverTrees, Ranges]]:
    """For each row of trees: its rows, points, trees and the entries of its points."""
    for i in range(batch.num_rows):
        rows, points, *trees = (column[i].values for column in batch.columns)
        points = points.to_numpy().reshape(-1, codebooks.shape[2]).astype(np.int64)
        forest = CoverTrees(*(column.to_numpy() for column in trees))
        yield rows, points, forest, assign(forest, points, codebooks)


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for _, points, forest, found in _assigned(batch, codebooks):
                counted = np.c_[points[forest.order], np.ones(len(points), np.int64)]
                cumulative = np.r_[np.zeros((1, width + 1), np.int64), np.cumsum(counted, axis=0)]
                entry = found.begins // (len(points) // parts) * entries + found.entries
                np.add.at(sums, entry, cumulative[found.ends] - cumulative[found.begins])
        used = np.flatnonzero(sums[:, -1])
        place = np.tile(np.arange(width + 1), len(used))
        columns = [np.repeat(used, width + 1), place, sums[used].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["entry", "place", "total"])

    sums = np.zeros((parts * entries, width + 1), object)
    added = trees.mapInArrow(totals, "entry long, place long, total long").groupBy("entry", "place")
    for row in added.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # as many as components
        sums[row.entry, row.place] = int(row.total)
    used, result = np.flatnonzero(sums[:, -1]), codebooks.reshape(parts * entries, width).copy()
    result[used] = sums[used, :-1] // sums[used, -1:]
    return result.reshape(codebooks.shape)


def compress_vectors(
    rows: DataFrame, keep: Column, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``row, code, error`` for each usable vector, and the codebooks (part, entry, component).

    ``keep`` is what ``row`` holds, such as an id; the codebooks start as the
    vectors with the smallest ones. ``code`` has a byte per part, the number of
    the nearest entry, the first of equally near ones. ``error`` is the squared
    distance between a vector and what its code stands for, in units of 1/256.
    Vectors that are null or hold null, NaN or infinite components are left
    out. Vectors are cut or filled up with zeros to the length of the longest of
    those first ones. Repeated rows each get their code. Without usable vectors both
    results are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has a byte per part, so a codebook has 1 to 256 entries")
    vectors = whole_vectors(rows, keep, vector)
    first = vectors.orderBy("row", "vector").limit(entries).collect()
    width = -(-max((len(row.vector) for row in first), default=0) // parts)
    codebooks = np.zeros((parts, len(first), width), np.int64)
    for i, row in enumerate(first):
        padded = np.zeros(parts * width, np.int64)
        padded[: len(row.vector)] = row.vector[: parts * width]
        codebooks[:, i] = padded.reshape(parts, width)
    schema = StructType([vectors.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    if not width:
        empty = vectors.select("row", F.lit(b"\0" * parts).alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, codebooks
    trees = written(_plant(vectors, parts, parts * width), "vector-trees")
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, points, forest, found in _assigned(batch, codebooks):
                codes = np.empty(len(points), np.int64)
                codes[forest.order[positions(found.begins, found.ends - found.begins)]] = np.repeat(
                    found.entries, found.ends - found.begins
                )
                codes = codes.reshape(parts, -1)
                nearest = codebooks[np.arange(parts)[:, None], codes].reshape(points.shape)
                errors = np.square(points - nearest).sum(1).reshape(parts, -1).sum(0)
                code = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(parts), len(errors), [None, pa.py_buffer(np.ascontiguousarray(codes.T.astype(np.uint8)))]
                )
                yield pa.RecordBatch.from_arrays([kept, code.cast(pa.binary()), pa.array(errors)], schema.names)

    return trees.mapInArrow(encode, schema), codebooks
