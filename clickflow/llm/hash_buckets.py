"""Find which hashes of a corpus occur more than once, without a row per hash.

Every document has hundreds of word runs, so one Spark row per run would make
the shuffle many times larger than the text. Here each Arrow batch of documents
sends one row per hash bucket, holding 32 bits of every hash in it and the
documents they belong to. A bucket holds about the same number of hashes at any
corpus size, so the bits kept tell its hashes apart equally well at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.tables import power_of_two, text_bytes
from clickflow.llm.text_hashing import mix

# Hashes of a bucket: 8 MB of hashes and a few times as much to sort them.
BUCKET_HASHES = 2_000_000
BYTES_PER_WORD = 6
# Hashes of an Arrow batch that are sorted at a time.
STEP_HASHES = 1 << 19


def bucket_count(docs: DataFrame, column: str = "text") -> int:
    """Buckets for one hash per word of ``docs``: a power of two, 16 at least."""
    return power_of_two(max(16, text_bytes(docs, column) / BYTES_PER_WORD / BUCKET_HASHES))


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, from its highest bits."""
    bits = buckets.bit_length() - 1
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def in_steps(parts: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[list[np.ndarray]]:
    """The columns of all parts put together, some whole buckets at a time.

    The first column holds the hashes. Equal ones come in the same step, and the
    memory for a step does not grow with the batch.
    """
    steps = min(buckets, power_of_two(sum(len(part[0]) for part in parts) / STEP_HASHES))
    for step in range(steps if parts else 0):
        chosen = [np.flatnonzero(bucket_of(part[0], steps) == step) for part in parts]
        yield [np.concatenate([column[rows] for column, rows in zip(columns, chosen)]) for columns in zip(*parts)]


def short_hash(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32).view(np.int32)


def pack(doc_ids: np.ndarray, owner: np.ndarray, bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its values and the documents they belong to.

    ``owner`` is the index in ``doc_ids`` of each value's document; values of a
    document must stand together.
    """
    order = np.argsort(bucket.astype(np.uint16) if not len(bucket) or bucket.max() < 1 << 16 else bucket, kind="stable")
    bucket, owner = bucket[order], owner[order]
    new_doc = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])][: len(owner)])
    new_bucket = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    doc_offsets = np.r_[np.searchsorted(new_doc, new_bucket), len(new_doc)]
    columns = [
        pa.array(bucket[new_bucket], pa.int32()),
        lists(doc_ids[owner[new_doc]], doc_offsets, pa.int64()),
        lists(np.diff(new_doc, append=len(owner)), doc_offsets, pa.int32()),
        lists(values[order], np.r_[new_bucket, len(bucket)], pa.from_numpy_dtype(values.dtype)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "doc_ids", "counts", "hashes"])


def packed_schema(value_type: str) -> str:
    return f"bucket int, doc_ids array<long>, counts array<int>, hashes array<{value_type}>"


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All elements of a list column as one NumPy array."""
    chunks = [chunk.flatten() for chunk in table.column(column).chunks]
    return np.concatenate([chunk.to_numpy(zero_copy_only=False) for chunk in chunks]) if chunks else np.zeros(0, int)


def home_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which all that concerns a document comes together."""
    return bucket_of(mix(doc_ids.astype(np.int64).view(np.uint64)), buckets)


def to_documents(doc_ids: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Packed rows that send each value back to the bucket of its document."""
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, values = doc_ids[order].astype(np.int64), values[order]
    packed = pack(doc_ids, np.searchsorted(doc_ids, doc_ids), home_bucket(doc_ids, buckets), values)
    return pa.Table.from_batches([packed])


def by_document(packed: DataFrame, value_type: str) -> DataFrame:
    """``doc_id, keys``: all values of each document, from rows made by ``to_documents``."""
    arrow_type = {"long": pa.int64(), "int": pa.int32()}[value_type]

    def gather(bucket: pa.Table) -> pa.Table:
        doc_ids, values = np.repeat(flat(bucket, "doc_ids"), flat(bucket, "counts")), flat(bucket, "hashes")
        order = np.argsort(doc_ids, kind="stable")
        doc_ids = doc_ids[order]
        begins = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]][: len(doc_ids)])
        columns = [pa.array(doc_ids[begins], pa.int64()), lists(values[order], np.r_[begins, len(order)], arrow_type)]
        return pa.Table.from_arrays(columns, ["doc_id", "keys"])

    return packed.groupBy("bucket").applyInArrow(gather, f"doc_id long, keys array<{value_type}>")


def marked(
    packed: DataFrame, choose: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]], buckets: int, value_type: str
) -> DataFrame:
    """``doc_id, keys``: what ``choose`` returns for the hashes of each bucket, by document.

    ``choose`` gets the number of the bucket and its hashes and returns which
    of them to keep and a key (``long`` or ``int``) for each one kept.
    """

    def select(bucket: pa.Table) -> pa.Table:
        doc_ids = np.repeat(flat(bucket, "doc_ids"), flat(bucket, "counts"))
        chosen, keys = choose(bucket.column("bucket")[0].as_py(), flat(bucket, "hashes"))
        return to_documents(doc_ids[chosen], keys, buckets)

    return by_document(packed.groupBy("bucket").applyInArrow(select, packed_schema(value_type)), value_type)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurs."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def concatenated(parts: Iterator[np.ndarray] | list[np.ndarray], kind: type) -> np.ndarray:
    parts = list(parts)
    return np.concatenate(parts).astype(kind, copy=False) if parts else np.zeros(0, kind)
