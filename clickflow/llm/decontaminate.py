"""Find benchmark items that stand in documents, with a few characters changed.

An item that occurs with at most e edits, cut into e + 1 pieces, leaves one
piece unharmed. An Aho-Corasick automaton finds the pieces of all items in one
pass over a text; Myers' bit-parallel algorithm then measures the edit distance
round each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import text_bytes, written

# Edits allowed in each 100 characters of an item.
PERCENT = 5
# Text of the items that a task holds at a time; a larger benchmark goes in several passes.
BLOCK_BYTES = 8 << 20

MATCHES = "doc_id long, item_id long, start long, length long, edits int"


def normalise(text: str | None) -> str:
    """Lower case with single spaces, so that layout and case do not count as edits."""
    return " ".join((text or "").lower().split())


def distances(pattern: str, text: str, anchored: bool = False) -> Iterator[int]:
    """For each end in ``text``, from 0 on, the least edit distance of ``pattern`` to a part that ends there.

    ``anchored`` parts begin where the text begins.
    """
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    yield score
    for char in text:
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        right_plus, right_minus = (minus | ~(diagonal | plus)) & full, plus & diagonal
        score += bool(right_plus & top) - bool(right_minus & top)
        right_plus, right_minus = (right_plus << 1 | anchored) & full, right_minus << 1 & full
        vertical = equal | minus
        plus, minus = (right_minus | ~(vertical | right_plus)) & full, right_plus & vertical
        yield score


def best_match(pattern: str, text: str, most: int) -> tuple[int, int, int] | None:
    """``edits, start, length`` of the part of ``text`` nearest to ``pattern``, if at most ``most`` edits away.

    Of equally near parts, one whose length is closest to the pattern's, and the
    first of these. The same algorithm run backwards from an end finds the start.
    """
    scores = list(distances(pattern, text))
    edits = min(scores)
    if edits > most:
        return None
    parts = []
    for end in (end for end, score in enumerate(scores) if score == edits):
        if not edits:
            return 0, end - len(pattern), len(pattern)
        before = text[max(0, end - len(pattern) - edits) : end]
        lengths = enumerate(distances(pattern[::-1], before[::-1], anchored=True))
        parts += [(abs(length - len(pattern)), end - length, length) for length, score in lengths if score == edits]
    return edits, *min(parts)[1:]


class ItemFinder:
    """Searches texts for all items of a benchmark block."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = items
        self.edits = [len(text) * percent // 100 for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            count = self.edits[number] + 1
            bounds = [len(text) * i // count for i in range(count + 1)]
            for begin, end in zip(bounds, bounds[1:]):
                pieces.setdefault(text[begin:end], []).append((number, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``item_id, start, length, edits`` of the best occurrence of each item in ``text``."""
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int, int]] = {}
        for last, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                start, edits = last + 1 - length - offset, self.edits[number]
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                pattern = self.items[number][1]
                begin = max(0, start - edits)
                match = best_match(pattern, text[begin : start + len(pattern) + edits], edits)
                if match and match[0] < found.get(number, (edits + 1,))[0]:
                    found[number] = (match[0], begin + match[1], match[2])
        return [(self.items[number][0], first, size, score) for number, (score, first, size) in found.items()]


def _search(docs: DataFrame, items: list[tuple[int, str]], percent: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, percent)
        names = ["doc_id", "item_id", "start", "length", "edits"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += [(doc_id, *match) for match in finder.find(normalise(text.as_py()))]
            if rows:
                types = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.mapInArrow(search, MATCHES)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id, item_id, start, length, edits``: each item found in each document.

    ``start`` and ``length`` refer to the text in lower case with single spaces.
    An item has at most one row per row of ``docs``, that of its best match. Null
    and blank texts match nothing, on either side. Items are ``item_id, text``;
    equal items are reported one by one.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("length(trim(text)) > 0")
    blocks = text_bytes(items) // block_bytes + 1
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        cleaned = [(row.item_id, normalise(row.text)) for row in rows]
        cleaned = [item for item in cleaned if item[1]]
        if cleaned:
            matches = _search(docs, cleaned, percent)
            found = matches if blocks == 1 else found.union(written(matches, "matches"))
    return found
