"""Find documents with the same text.

A Grace hash join of the corpus with itself: texts are dealt into buckets by
the first bits of their hash, a bucket whose distinct texts would not fit in
memory is dealt again by the next bits, and each bucket goes through an
open-addressing table that compares whole texts. The buckets are Spark
partitions and the spill files its shuffle files, so nothing is lost with an
executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written

# Distinct text that one table may hold.
TABLE_BYTES = 32 << 20
# Hash bits by which the corpus, and later each bucket that is too large, is dealt.
FIRST_BITS, MORE_BITS = 4, 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class ContentTable:
    """Open-addressing hash table of texts with the largest id and the number of rows of each."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.entries: list[list] = []  # hash, text, largest id, rows

    def _slot(self, text_hash: int, text: str) -> int:
        mask = len(self.slots) - 1
        place = (text_hash ^ (text_hash >> 17)) & mask
        while (entry := self.slots[place]) >= 0:
            found = self.entries[entry]
            if found[0] == text_hash and found[1] == text:
                break
            place = (place + 1) & mask
        return place

    def add(self, text_hash: int, text: str, doc_id: int | None, rows: int) -> None:
        place = self._slot(text_hash, text)
        if self.slots[place] >= 0:
            entry = self.entries[self.slots[place]]
            entry[2] = doc_id if entry[2] is None else entry[2] if doc_id is None else max(entry[2], doc_id)
            entry[3] += rows
            return
        self.slots[place] = len(self.entries)
        self.entries.append([text_hash, text, doc_id, rows])
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for number, (old_hash, old_text, *_) in enumerate(self.entries):
                self.slots[self._slot(old_hash, old_text)] = number


def _bucket(bits: Column) -> Column:
    """The first ``bits`` bits of the hash after a one, so that buckets of any depth differ."""
    return F.expr("shiftrightunsigned(hash, 64 - bits)") + F.expr("shiftleft(1L, bits)")


def deal(prints: DataFrame, table_bytes: int) -> DataFrame | None:
    """``hash, bits`` of every text, deep enough that each bucket's texts fit; None if the first deal does."""
    texts = prints.groupBy("hash").agg(F.max("bytes").alias("bytes")).withColumn("bits", F.lit(first_bits(prints, table_bytes)))
    dealt_again = None
    while True:
        sizes = texts.withColumn("bucket", _bucket(F.col("bits"))).groupBy("bucket")
        large = sizes.agg(F.sum("bytes").alias("total"), F.count("*").alias("texts"))
        large = large.where((F.col("total") > table_bytes) & (F.col("texts") > 1)).select("bucket")
        if large.isEmpty():
            return dealt_again
        marked = texts.withColumn("bucket", _bucket(F.col("bits"))).join(large.withColumn("large", F.lit(True)), "bucket", "left")
        more = F.when(F.col("large"), F.least(F.col("bits") + MORE_BITS, F.lit(62))).otherwise(F.col("bits"))
        texts = dealt_again = written(marked.select("hash", "bytes", more.alias("bits")), "buckets")


def first_bits(prints: DataFrame, table_bytes: int) -> int:
    total = prints.agg(F.sum("bytes")).first()[0] or 0
    return max(FIRST_BITS, int(2 * total // table_bytes).bit_length())


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a batch, so that common texts are sent once per batch."""
    for batch in batches:
        table = ContentTable()
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            table.add(row[1], row[2], row[3], row[4])
        bucket_of = dict(zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()))
        columns = [[bucket_of[entry[0]] for entry in table.entries], *map(list, zip(*table.entries))]
        if table.entries:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, batch.schema)], batch.schema.names)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket through one table for each bucket."""
    bucket, table = None, ContentTable()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != bucket:
                yield from _classes(table)
                bucket, table = row[0], ContentTable()
            table.add(*row[1:])
    yield from _classes(table)


def _classes(table: ContentTable) -> Iterator[pa.RecordBatch]:
    if table.entries:
        digests = [hashlib.sha256(entry[1].encode()).hexdigest() for entry in table.entries]
        columns = [pa.array(digests), pa.array([e[2] for e in table.entries], pa.int64()), pa.array([e[3] for e in table.entries])]
        yield pa.RecordBatch.from_arrays(columns, ["text_sha256", "keep_id", "group_size"])


def lowered(text: str) -> Column:
    """A text column with A-Z in lower case and nulls as empty texts."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


def text_digest(text: str) -> Column:
    """The ``text_sha256`` that ``exact_duplicates`` gives a text."""
    return F.sha2(lowered(text), 256)


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same after lower-casing A-Z; a null text
    equals an empty one. Of equal texts the row with the largest id is kept. If
    several rows have that id, or none has an id, one of them is kept.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), lowered(text).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    prints = written(
        rows.select("doc_id", "hash", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("text_sha256")),
        "fingerprints",
    )
    deeper = deal(prints, table_bytes)
    rows = rows.withColumn("bits", F.lit(first_bits(prints, table_bytes))) if deeper is None else rows.join(deeper.drop("bytes"), "hash")
    sent = rows.select(_bucket(F.col("bits")).alias("bucket"), "hash", "text", "doc_id", F.lit(1).cast("long").alias("rows"))
    sent = sent.mapInArrow(_combine, sent.schema).repartition("bucket").sortWithinPartitions("bucket")
    classes = sent.mapInArrow(_compare, "text_sha256 string, keep_id long, group_size long")
    found = prints.join(written(classes, "classes"), "text_sha256")
    largest = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    first = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("hash")) == 1
    others = found.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).withColumn("kept", F.lit(False))
    return largest.withColumn("kept", first).unionByName(others).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
