"""Remove passages that repeat across a corpus.

A window of ``window`` words is repeated when the same words start earlier: in
a document with a smaller id, or further up in the same one. Every word that a
repeated window covers is removed.

Fixed blocks find the repeats. Cut into blocks of half a window, every window
of a document holds at least one whole block. So the blocks are the index, each
run of that many words anywhere is a probe, and a repeated window always holds
a block that some probe meets. Only the windows round such blocks are then
compared whole, by a 64-bit hash and the bucket bits of a second one;
overlapping repeats join to maximal passages.

What repeats within one Arrow batch of documents is settled there. Of a passage
that very many documents share, a batch sends one copy to be compared with other
batches and tells the rest straight to their documents, so no task gets a row
for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import hash_buckets as hb
from clickflow.llm.tables import written
from clickflow.llm.text_hashing import (
    RUN_BASES,
    run_hashes,
    run_starts,
    text_column,
    text_slices,
    words_of,
)

WINDOW = 20

_WINDOWS = "bucket int, repeated boolean, doc_ids array<long>, starts array<int>, hashes array<long>"


def _block_words(window: int) -> int:
    return max(1, window // 2)


def anchor_hits(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, keys``: hashes of a document's blocks whose words also stand elsewhere.

    A window that is repeated holds one of its own document's blocks, and the
    window's other copy holds the same words as a probe. So only blocks need an
    answer; probes travel without their documents, once per batch.
    """
    buckets, block = hb.bucket_count(docs), _block_words(window)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = text_column(batch, "text"), []
            for begin, end in text_slices(texts):
                words = words_of(texts.slice(begin, end - begin))
                starts = run_starts(words.first, block)
                owner = np.searchsorted(words.first, starts, "right") - 1
                is_block = (starts - words.first[owner]) % block == 0
                found.append((run_hashes(words.hashes, block)[starts], (owner + begin).astype(np.int32), is_block))
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            owners, answers = [], []
            for runs, owner, is_block in hb.in_steps(found, buckets):
                order = np.argsort(runs, kind="stable")
                leads = np.flatnonzero(np.r_[True, runs[order[1:]] != runs[order[:-1]]][: len(order)])
                copies = np.diff(leads, append=len(order))
                repeated = np.zeros(len(order), bool)
                repeated[order] = np.repeat(copies > 1, copies)
                low = runs.astype(np.uint32) & np.uint32(0xFFFFFFFE)

                asked = np.flatnonzero(is_block & ~repeated)
                probes = order[leads]
                probes = probes[~is_block[probes] | repeated[probes]]
                sent = np.r_[probes, asked]
                flagged = low[sent] | np.repeat(np.array([0, 1], np.uint32), [len(probes), len(asked)])
                # All probes stand under one made-up document, the first.
                sender = np.r_[np.zeros(len(probes), np.int64), owner[asked] + 1]
                packed = hb.pack(np.r_[0, doc_ids], sender, hb.bucket_of(runs[sent], buckets), flagged.view(np.int32))
                yield _with_known(packed, False)

                known = np.flatnonzero(is_block & repeated)
                owners.append(owner[known])
                answers.append(low[known].view(np.int32))
            owner, answer = hb.concatenated(owners, np.int32), hb.concatenated(answers, np.int32)
            for settled in hb.to_documents(doc_ids[owner], answer, buckets).to_batches():
                yield _with_known(settled, True)

    def met(bucket: pa.Table) -> pa.Table:
        known = bucket.column("known")
        compared, settled = bucket.filter(pc.invert(known)), bucket.filter(known)
        hashes = hb.flat(compared, "hashes")
        runs = hashes & -2
        chosen = np.flatnonzero((hashes & 1).astype(bool) & (hb.occurrences(runs) > 1))
        doc_ids = np.r_[_owners(compared)[chosen], _owners(settled)]
        return hb.to_documents(doc_ids, np.r_[runs[chosen], hb.flat(settled, "hashes")].astype(np.int32), buckets)

    sent = docs.mapInArrow(send, hb.packed_schema("int") + ", known boolean")
    return hb.by_document(sent.groupBy("bucket").applyInArrow(met, hb.packed_schema("int")), "int")


def _with_known(packed: pa.RecordBatch, known: bool) -> pa.RecordBatch:
    return packed.append_column("known", pa.array(np.full(packed.num_rows, known)))


def _owners(packed: pa.Table) -> np.ndarray:
    """The document of each value in packed rows."""
    return np.repeat(hb.flat(packed, "doc_ids"), hb.flat(packed, "counts"))


def candidate_windows(touched: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows that hold a hit, by bucket of one hash and with the other.

    Of equal windows in one Arrow batch only the earliest is compared with the
    rest of the corpus. The others are known to be repeated and go to the bucket
    of their document.
    """
    block = _block_words(window)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            keys = batch.column(2)
            key_bounds = np.r_[0, np.cumsum(keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
            key_values = keys.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.int64)
            found = []
            for begin, end in text_slices(texts):
                words = words_of(texts.slice(begin, end - begin))
                doc = np.repeat(np.arange(end - begin), np.diff(words.first))
                starts = run_starts(words.first, block)
                runs = (run_hashes(words.hashes, block)[starts].astype(np.uint32) & np.uint32(0xFFFFFFFE)).astype(np.int64)
                own = np.repeat(np.arange(end - begin), np.diff(key_bounds[begin : end + 1]))
                wanted = own << 32 | key_values[key_bounds[begin] : key_bounds[end]]
                hit = np.zeros(len(doc) + window + 1, np.int64)
                hit[starts[np.isin(doc[starts] << 32 | runs, wanted)] + 1] = 1
                hits = np.cumsum(hit)
                starts = run_starts(words.first, window)
                starts = starts[hits[starts + window - block + 1] > hits[starts]]
                first, second = (run_hashes(words.hashes, window, base)[starts] for base in RUN_BASES)
                owner, places = doc[starts] + begin, starts - words.first[doc[starts]]
                found.append((second, first, owner.astype(np.int32), places.astype(np.int32)))
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            known = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
            for second, first, owner, places in hb.in_steps(found, buckets):
                doc_ids, bucket = all_ids[owner], hb.bucket_of(second, buckets)
                repeated = later_copies(first, bucket, doc_ids, places)
                known.append((owner[repeated], places[repeated]))
                rest = ~repeated
                yield _windows_by_bucket(bucket[rest], doc_ids[rest], places[rest], first[rest].view(np.int64))
            owner, places = (hb.concatenated(column, np.int32) for column in zip(*known))
            yield _windows_by_bucket(hb.home_bucket(all_ids[owner], buckets), all_ids[owner], places)

    return touched.select("doc_id", "text", "keys").mapInArrow(send, _WINDOWS)


def _windows_by_bucket(
    bucket: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    """One row per bucket with its windows; without ``hashes`` they are known to be repeated."""
    order = np.argsort(bucket, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0][: len(order)])
    bounds, known = np.r_[begins, len(order)], hashes is None
    columns = [
        pa.array(bucket[order[begins]], pa.int32()),
        pa.array(np.full(len(begins), known)),
        hb.lists(doc_ids[order], bounds, pa.int64()),
        hb.lists(starts[order], bounds, pa.int32()),
        hb.lists(np.zeros(0, np.int64), np.zeros(len(bounds)), pa.int64()) if known else hb.lists(hashes[order], bounds, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "repeated", "doc_ids", "starts", "hashes"])


def later_copies(hashes: np.ndarray, bucket: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for each window that equals one with a smaller document id or start."""
    order = np.lexsort((starts, doc_ids, hashes, bucket))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
    leads = np.flatnonzero(np.r_[True, ~same][: len(order)])
    lead = order[np.repeat(leads, np.diff(leads, append=len(order)))]
    later = np.zeros(len(order), bool)
    later[order] = (doc_ids[order] != doc_ids[lead]) | (starts[order] != starts[lead])
    return later


def repeated_windows(candidates: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, starts``: the word positions at which repeated windows of a document start."""

    def settle(bucket: pa.Table) -> pa.Table:
        known = bucket.column("repeated")
        compared = bucket.filter(pc.invert(known))
        doc_ids, starts = hb.flat(compared, "doc_ids"), hb.flat(compared, "starts")
        hashes = hb.flat(compared, "hashes")
        later = later_copies(hashes, np.zeros(len(hashes), np.int64), doc_ids, starts)
        settled = bucket.filter(known)
        doc_ids = np.r_[doc_ids[later], hb.flat(settled, "doc_ids")].astype(np.int64)
        starts = np.r_[starts[later], hb.flat(settled, "starts")].astype(np.int32)
        return hb.to_documents(doc_ids, starts, buckets)

    windows = candidates.groupBy("bucket").applyInArrow(settle, hb.packed_schema("int"))
    return hb.by_document(windows, "int").withColumnRenamed("keys", "starts")


def _without_passages(rows: DataFrame, window: int) -> DataFrame:
    """Cut the windows at ``starts`` (null: none) from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, before, kept = [], [], [], []
            for text, starts in zip(text_column(batch, "text"), batch.column(2)):
                words = text.as_buffer().to_pybytes().split()
                whole = b" ".join(words)
                before.append(hashlib.sha256(whole).hexdigest())
                counts.append(len(words))
                if starts.is_valid and len(starts):
                    begins = np.array(starts.values)
                    begins = begins[begins <= len(words) - window]
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begins, 1)
                    np.add.at(change, begins + window, -1)
                    stays = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    removed.append(len(words) - len(stays))
                    whole = b" ".join([words[i] for i in stays])
                else:
                    removed.append(0)
                kept.append(whole.decode())
            columns = [batch.column(0), *map(pa.array, (counts, removed)), pa.array(before, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "words_sha256", "kept_text"]
            )

    schema = "doc_id long, n_words long, n_removed long, words_sha256 string, kept_text string"
    return rows.select("doc_id", "text", "starts").mapInArrow(cut, schema)


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Every document's words, and the documents that lose some.

    Returns two tables of ``doc_id, n_words, n_removed, words_sha256,
    kept_text``: one row per row of ``docs`` as if nothing were removed, and one
    for each distinct document with removed words; ``doc_id`` and
    ``words_sha256`` (of the words joined by a space) tie them together. The
    second table replaces rows of the first.

    Texts are split at ASCII white space. Null texts, and texts shorter than a
    window, lose nothing, and neither do rows without an id. Rows that repeat an
    id count as one document; equal ones both stay.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = docs.where("doc_id is not null")
    touched = written(named.join(anchor_hits(named, window), "doc_id"), "touched")
    buckets = hb.bucket_count(touched)
    repeated = written(repeated_windows(candidate_windows(touched, window, buckets), buckets), "repeated")
    whole = _without_passages(docs.withColumn("starts", F.lit(None).cast("array<int>")), window)
    # Rows of one document are told apart by their words before the cut: there they
    # already lie together by id, so no text is shuffled once more.
    words = F.sha2(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), 256)
    cut = touched.join(repeated, "doc_id").withColumn("words", words).dropDuplicates(["doc_id", "words"])
    return whole, _without_passages(cut, window).where("n_removed > 0")
