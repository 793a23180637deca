"""Embedding vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

SCALE = 256
# Larger whole numbers count as this one, so that sums of squares fit 64 bits.
LARGEST = 1 << 26
# Sums of products up to here are exact in floating point, which is much faster.
EXACT_FLOAT = 1 << 53


def whole_vectors(rows: DataFrame, keep: Column, vector: str, scale: int = SCALE) -> DataFrame:
    """``row, vector``: each usable vector with its components as ``floor(scale * x)``.

    ``keep`` is what stays of a row beside its vector. Rows whose vector is null
    or holds a null, NaN or infinite component are left out.
    """
    picked = rows.select(keep.alias("row"), F.col(vector).cast("array<double>").alias("vector")).where(F.col("vector").isNotNull())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = np.floor(column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * scale)
            row_of = np.repeat(np.arange(len(lengths)), lengths)
            usable = np.bincount(row_of[~np.isfinite(numbers)], minlength=len(lengths)) == 0
            numbers = np.clip(numbers[usable[row_of]], -LARGEST, LARGEST).astype(np.int32)
            offsets = np.r_[0, np.cumsum(lengths[usable])].astype(np.int32)
            vectors = pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), vectors], ["row", "vector"])

    schema = StructType([picked.schema["row"], StructField("vector", ArrayType(IntegerType()))])
    return picked.mapInArrow(convert, schema)


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """A list column as a matrix; short vectors are filled up with zeros, long ones cut to ``dimensions``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    dimensions = int(lengths.max(initial=0)) if dimensions is None else dimensions
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    result = np.zeros((len(lengths), dimensions), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row_of = np.repeat(np.arange(len(lengths)), lengths)
    result[row_of[place < dimensions], place[place < dimensions]] = values[place < dimensions]
    return result


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float64 if bound < EXACT_FLOAT else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
