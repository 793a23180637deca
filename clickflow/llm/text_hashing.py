"""Vectorised hashing of the words of an Arrow column of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the column's byte buffer with NumPy,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Text bytes hashed at a time: keeps the temporary arrays in the CPU caches.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240506)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[list(SPACES)] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
# Two bases give a run of words two independent hashes.
RUN_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


class Words(NamedTuple):
    """The words of some texts, in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BYTE_BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``slice_bytes`` of text each, and at least one row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + slice_bytes, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield begin, end
        begin = end


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named column as plain strings, a null counting as an empty text."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.string()).fill_null("")


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words and word hashes of the texts; ``lower`` hashes A-Z as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    bounds = offsets - base
    empty = np.zeros(0, np.int64)
    if not size:
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, base)
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < size)]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(texts) + 1, np.int64), data)
    lengths = np.diff(starts, append=size)
    place = np.arange(starts[0], size) - np.repeat(starts, lengths)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data[starts[0] :]]
    values *= _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]) + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def run_hashes(hashes: np.ndarray, length: int, base: np.uint64 = RUN_BASES[0]) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= base
        total += hashes[i : i + count]
    return mix(total)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions of the words at which a run of ``length`` words of one text starts."""
    return positions(first[:-1], np.maximum(np.diff(first) - length + 1, 0))


def positions(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[i], begins[i] + 1, ...``, ``counts[i]`` of them, for each ``i`` in turn."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)
