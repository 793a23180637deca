"""Aggregates and co-groups with functions that the caller writes in Python.

Partial results are built where the rows are and merged after the shuffle, so a
hot key sends one partial result per task instead of all its rows. Groups that
must be seen whole are read from sorted Arrow batches, one after the other, so
there is no start-up cost per group.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Partial results that a task holds before it sends them on.
HELD_RESULTS = 50_000


class Aggregate(NamedTuple):
    """A mergeable aggregate over the rows of a key.

    ``create()`` gives the result of no rows. ``add(result, rows)`` takes rows as
    a dict of lists, one per column; ``merge`` takes two results. Both return
    the new result, which must not depend on how rows were divided. ``finish``
    turns it into the value of the output column. Results must pickle.
    """

    create: Callable[[], Any]
    add: Callable[[Any, dict[str, list]], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def _codes(column: pa.Array) -> np.ndarray:
    """A number for each distinct value, null included."""
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)


def _runs(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of each run of equal keys, which are the first columns."""
    if not batch.num_rows:
        return
    codes = np.stack([_codes(batch.column(i)) for i in range(keys)])
    begins = np.flatnonzero(np.r_[True, (codes[:, 1:] != codes[:, :-1]).any(0)])
    values = zip(*(batch.column(i).take(pa.array(begins)).to_pylist() for i in range(keys)))
    for key, begin, end in zip(values, begins.tolist(), [*begins[1:].tolist(), batch.num_rows]):
        yield key, batch.slice(begin, end - begin)


def _sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[pa.RecordBatch]]]:
    """All rows of each key, from batches in which equal keys stand together."""
    current, parts = None, []
    for batch in batches:
        for key, rows in _runs(batch, keys):
            if parts and key != current:
                yield current, parts
                parts = []
            current = key
            parts.append(rows)
    if parts:
        yield current, parts


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def aggregate_with(rows: DataFrame, keys: list[str], aggregate: Aggregate, output: str) -> DataFrame:
    """``keys`` and the aggregate of each key's rows; ``output`` is its name and type, such as ``"total long"``.

    Null is a key like any other. Columns other than the keys are handed to ``add``.
    """
    others = [name for name in rows.columns if name not in keys]
    rows = rows.select(*keys, *others)
    key_schema = rows.select(*keys).schema
    partial = StructType([*key_schema, *StructType.fromDDL("partial binary")])
    result = StructType([*key_schema, *StructType.fromDDL(output)])

    partial_arrow, result_arrow = to_arrow_schema(partial), to_arrow_schema(result)

    def table(found: Iterable[tuple[tuple, Any]], schema: pa.Schema) -> pa.RecordBatch:
        return _batch([(*key, value) for key, value in found], schema)

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}
        for batch in batches:
            order = np.lexsort([_codes(batch.column(i)) for i in range(len(keys))])
            batch = batch.take(pa.array(order))
            columns = {name: batch.column(len(keys) + i).to_pylist() for i, name in enumerate(others)}
            begin = 0
            for key, group in _runs(batch, len(keys)):
                end = begin + group.num_rows
                part = {name: values[begin:end] for name, values in columns.items()}
                held[key] = aggregate.add(held[key] if key in held else aggregate.create(), part)
                begin = end
            if len(held) > HELD_RESULTS:
                yield table(((key, pickle.dumps(value)) for key, value in held.items()), partial_arrow)
                held = {}
        if held:
            yield table(((key, pickle.dumps(value)) for key, value in held.items()), partial_arrow)

    def merge_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for key, parts in _sorted_groups(batches, len(keys)):
            total = None
            for value in (value for part in parts for value in part.column(len(keys)).to_pylist()):
                value = pickle.loads(value)
                total = value if total is None else aggregate.merge(total, value)
            found.append((key, aggregate.finish(total)))
            if len(found) == HELD_RESULTS:
                yield table(found, result_arrow)
                found = []
        if found:
            yield table(found, result_arrow)

    partials = rows.mapInArrow(add_rows, partial)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge_results, result)


def cogroup_with(
    left: DataFrame, right: DataFrame, keys: list[str], function: Callable[[tuple, pa.Table, pa.Table], Iterable[tuple]], output: str
) -> DataFrame:
    """What ``function(key, left rows, right rows)`` returns for each key of either side, as rows of type ``output``.

    The rows have all their columns; either table may be empty. A key's rows are held in memory, so let the
    keys include a time window if one value can have very many rows.
    """
    sides = [df.select(*keys, F.struct(*df.columns).alias(side)) for df, side in ((left, "l"), (right, "r"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    schema = StructType.fromDDL(output)
    arrow = to_arrow_schema(schema)

    def side_table(group: pa.Table, side: str) -> pa.Table:
        rows = group.column(side).combine_chunks()
        return pa.Table.from_struct_array(rows.filter(pc.is_valid(rows)))

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _sorted_groups(batches, len(keys)):
            group = pa.Table.from_batches(parts)
            if rows := list(function(key, side_table(group, "l"), side_table(group, "r"))):
                yield _batch(rows, arrow)

    return both.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(call, schema)
