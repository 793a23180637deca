"""Pack tokenised documents into training sequences with little padding.

A cutting-stock problem: sequences are the stock, documents the pieces to cut.
A document longer than a sequence first fills whole ones. The number of pieces
of each length class is all that the plan needs, so its size does not depend on
the corpus. Column generation solves the linear program over patterns: dynamic
programming for a knapsack finds the pattern worth most at the current prices.
Patterns are rounded down, what is left is filled greedily, and each class
hands its pieces to the patterns by rank.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written
from clickflow.llm.text_hashing import positions, text_column, text_slices, words_of
from clickflow.llm.token_counts import byte_letters

SEQUENCE_TOKENS = 4096
# Lengths are rounded up to a multiple of this in the plan.
CLASS_TOKENS = 16
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces of one class that one task ranks.
RANKED_ROWS = 200_000
# A special token of the tokenizer, which no other token can run into.
SEPARATOR = "<|endoftext|>"
# Latin letters and then ASCII signs other than an apostrophe: the tokenizer splits such a word once, between the two.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_KEPT_WORDS = 1_000_000
# Ids of these words; only very long words reach this bound first.
_KEPT_IDS = 8 * _KEPT_WORDS

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class KnownWords:
    """Token ids of words by the words' hashes, in flat arrays, which take far less memory than a dictionary."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the ``hashes`` that are not here yet."""
        after = np.searchsorted(self.hashes, hashes, "right")
        return np.flatnonzero(after == np.searchsorted(self.hashes, hashes))

    def add(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """New words with their ids; ``hashes`` ascend."""
        counts = np.fromiter(map(len, words), np.int64, len(words)) // 4
        begins = len(self.ids) + np.cumsum(counts) - counts
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.begins = np.insert(self.begins, places, begins)
        self.counts = np.insert(self.counts, places, counts)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(words), "<u4")])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``ids``, and how many there are."""
        places = np.searchsorted(self.hashes, hashes)
        return self.begins[places], self.counts[places].astype(np.int64)


class WordTokenizer:
    """Token ids of texts through a tokenizer that treats every white-space-separated word alone."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.letters = byte_letters()
        self.known = KnownWords()
        self.signs: dict[str, bytes] = {"": b""}
        # Whether plain words can go straight to the tokenizer's model depends on the tokenizer.
        samples = ["Straße", "Word.", "ÀB,***", "a_"]
        self.has_plain_words = [self._plain(word) for word in samples] == self._through_text(samples)

    def _part(self, part: str) -> bytes:
        """The ids of a part that the tokenizer does not split further."""
        symbols = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def _plain(self, word: str) -> bytes | None:
        """The ids of a plain word, None for any other."""
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return None
        letters, signs = match.groups()
        if signs not in self.signs:
            if len(self.signs) > _KEPT_WORDS:
                self.signs = {"": b""}
            self.signs[signs] = self._part(signs)
        return self._part(letters.lower()) + self.signs[signs]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        encoded = [self._plain(word) for word in words] if self.has_plain_words else [None] * len(words)
        others = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(others, self._through_text([words[i] for i in others])):
            encoded[i] = ids
        return encoded

    def _through_text(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words go through the tokenizer in long texts, a special token between them."""
        if self.separator is None or any(SEPARATOR[:2] in word for word in words):
            encoded = self.tokenizer.encode_batch(words, add_special_tokens=False)
            return [np.array(word.ids, "<u4").tobytes() for word in encoded]
        result: list[bytes] = []
        for begin in range(0, len(words), 1000):
            text = SEPARATOR.join([*words[begin : begin + 1000], ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.separator)).tolist()
            content = ids.tobytes()
            result += [content[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]
        return result

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids begin."""
        words = words_of(texts, lower=True)  # the tokenizer lower-cases as well
        hashes, place, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known.hashes) > _KEPT_WORDS or len(self.known.ids) > _KEPT_IDS:
            self.known = KnownWords()
        new = self.known.missing(hashes)
        if len(new):
            content, places = words.data.tobytes(), place[new]
            bounds = zip(words.starts[places].tolist(), words.ends[places].tolist())
            self.known.add(hashes[new], self._encode([content[start:end].decode() for start, end in bounds]))
        begins, lengths = self.known.find(hashes)
        total = np.r_[0, np.cumsum(lengths[inverse])]
        return self.known.ids[positions(begins[inverse], lengths[inverse])], total[words.first]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that they share the words it has seen."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str | None, sequence_tokens: int) -> DataFrame:
    """Each document's ids and the end token, cut into whole sequences and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end_token = np.array([END_TOKEN], np.uint32)
        for batch in batches:
            texts, doc_ids, rows = text_column(batch, "text"), batch.column(0).to_pylist(), []
            for begin, end in text_slices(texts, 2 << 20):
                ids, first = encoder.ids(texts.slice(begin, end - begin))
                for row in range(end - begin):
                    doc = np.concatenate([ids[first[row] : first[row + 1]], end_token]).astype("<u4")
                    for start in range(0, len(doc), sequence_tokens):
                        piece = doc[start : start + sequence_tokens]
                        rows.append((doc_ids[begin + row], start, len(piece), zlib.crc32(piece.tobytes()), len(doc)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, PIECES)


class Pattern(NamedTuple):
    """Pieces of each length class in a sequence, and how many sequences are cut so."""

    pieces: dict[int, int]
    times: int


def _best_pattern(prices: np.ndarray, units: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: the pattern of classes 1 to ``units`` worth most."""
    worth, last = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        totals = worth[room - 1 :: -1][:room] + prices[1 : room + 1]
        last[room] = int(np.argmax(totals)) + 1
        worth[room] = totals[last[room] - 1]
        if worth[room] <= worth[room - 1]:
            worth[room], last[room] = worth[room - 1], 0
    pattern, room = np.zeros(units + 1), units
    while room:
        pattern[last[room]] += last[room] > 0
        room -= last[room] or 1
    return worth[units], pattern


def plan_patterns(counts: dict[int, int], units: int) -> list[Pattern]:
    """Patterns that hold ``counts[c]`` pieces of each class c (its size in units)."""
    classes = np.array(sorted(c for c, count in counts.items() if count), int)
    need = np.array([counts[c] for c in classes], float)
    plan: list[Pattern] = []
    if len(classes):
        # Revised simplex, from the patterns that repeat one class.
        basis = np.diag((units // classes).astype(float))
        inverse, times = np.diag(1 / np.diag(basis)), need / np.diag(basis)
        while True:
            prices = np.zeros(units + 1)
            prices[classes] = np.maximum(np.ones(len(classes)) @ inverse, 0)
            worth, pattern = _best_pattern(prices, units)
            if worth <= 1 + 1e-6:
                break
            column = pattern[classes]
            change = inverse @ column
            ratios = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
            out = int(np.argmin(ratios))
            step = ratios[out]
            times = np.maximum(times - step * change, 0)
            times[out] = step
            basis[:, out] = column
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
        for column, count in zip(basis.T, np.floor(times + 1e-6)):
            if count:
                plan.append(Pattern({int(c): int(n) for c, n in zip(classes, column) if n}, int(count)))
    left = dict(counts)
    for pattern in plan:
        for c, n in pattern.pieces.items():
            left[c] -= n * pattern.times
    return plan + _fill(left, units)


def _fill(left: dict[int, int], units: int) -> list[Pattern]:
    """Sequences for the pieces that rounding left over: the largest that fits goes first."""
    left, plan = {c: n for c, n in left.items() if n > 0}, []
    while left:
        room, pieces = units, {}
        for c in sorted(left, reverse=True):
            if take := min(left[c], room // c):
                pieces[c] = take
                room -= take * c
        times = min(left[c] // n for c, n in pieces.items())
        plan.append(Pattern(pieces, times))
        for c, n in pieces.items():
            left[c] -= n * times
            if not left[c]:
                del left[c]
    return plan


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``rank`` of each piece in its class, from 0; large classes are ranked in parts."""
    parts = max(counts.values(), default=0) // RANKED_ROWS + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("class", "part").count()
    sizes = sizes.select("class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("class", "part").orderBy("length", "doc_id", "start", "ids_crc32"))
    return pieces.withColumn("place", inside).join(sizes, ["class", "part"]).withColumn("rank", F.col("before") + F.col("place") - 1)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``: ``length`` ids from ``start`` of the document stand at ``offset``
    of the sequence. A document's ids are those of the tokenizer and an end
    token, so a null or empty text is one token. ``tokenizer`` is the path of a
    tokenizer file on every executor, by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``. Each row of ``docs`` is packed, repeated ones too.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = written(token_pieces(rows, tokenizer, sequence_tokens), "pieces")
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS))
    units = sequence_tokens // CLASS_TOKENS
    counts = {row["class"]: row["count"] for row in pieces.groupBy("class").count().collect()}  # a row per class
    slots: dict[int, list[tuple[int, int, int]]] = {}  # class: first rank, pieces per sequence, first sequence
    used, sequences = dict.fromkeys(counts, 0), 0
    for pattern in plan_patterns(counts, units):
        for c, n in pattern.pieces.items():
            slots.setdefault(c, []).append((used[c], n, sequences))
            used[c] += n * pattern.times
        sequences += pattern.times

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {c: np.array(rows).T for c, rows in slots.items()}
        for batch in batches:
            classes, ranks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (5, 6))
            sequence = np.zeros(batch.num_rows, np.int64)
            for c in np.unique(classes):
                mine = classes == c
                first, each, start = tables[int(c)]
                slot = np.searchsorted(first, ranks[mine], "right") - 1
                sequence[mine] = start[slot] + (ranks[mine] - first[slot]) // each[slot]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)], [*batch.schema.names[:5], "sequence_id"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = _ranked(pieces, counts).select(*columns, "class", "rank").mapInArrow(place, PIECES + ", sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    before = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(before, F.lit(0)))
