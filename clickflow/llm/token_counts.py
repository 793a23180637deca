"""Count the word pieces of texts by greedy longest match, without building the pieces.

The vocabulary is a trie. Where a word leaves the trie, a failure link says how
many pieces the longest match so far is worth and at which node to go on, so
every character is read once. The vocabulary marks pieces that end a word; a
last character is therefore a symbol of its own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.text_hashing import text_column, text_slices, words_of

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
# Words as the vocabulary has them: letters, single digits, or other signs, and common English endings.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[^\s\w]+|_+")
_KEPT_WORDS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class LongestMatch:
    """Numbers of pieces that greedy longest match cuts words into.

    Every single letter, at the end of a word or not, must be a piece.
    """

    def __init__(self, pieces: list[str]):
        self.letters = byte_letters()
        self.children: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for symbol in self._symbols(piece.removesuffix(WORD_END), piece.endswith(WORD_END)):
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    is_piece.append(False)
                node = self.children[node][symbol]
            is_piece[node] = node > 0
        # Pieces popped on failure at each node, and the node to go on from.
        self.popped, self.link = [0] * len(is_piece), [-1] * len(is_piece)
        queue = [0]
        for node in queue:
            for symbol, child in self.children[node].items():
                queue.append(child)
                if is_piece[child]:
                    self.popped[child], self.link[child] = 1, 0
                    continue
                at, count = self.link[node], self.popped[node]
                while at >= 0 and symbol not in self.children[at]:
                    at, count = self.link[at], count + self.popped[at]
                if at >= 0:
                    self.popped[child], self.link[child] = count, self.children[at][symbol]

    @staticmethod
    def _symbols(letters: str, ends: bool) -> list[str]:
        symbols = list(letters)
        if ends and symbols:
            symbols[-1] += WORD_END
        return symbols

    def count(self, word: str) -> int:
        node = pieces = 0
        for symbol in self._symbols("".join(map(self.letters.__getitem__, word.encode())), True):
            while symbol not in self.children[node]:
                pieces += self.popped[node]
                node = self.link[node]
            node = self.children[node][symbol]
        while node:
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


def load_pieces(path: str) -> list[str]:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", ())}
    return [piece for piece in content["model"]["vocab"] if piece not in special]


def token_counts(
    docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer file on every executor, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Texts are lower-cased and split
    at white space, then into runs of letters, digits and signs. Null and blank
    texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        matcher = LongestMatch(load_pieces(path))
        known: dict[int, int] = {}
        for batch in batches:
            texts, n_words, n_tokens = text_column(batch, "text"), [], []
            for begin, end in text_slices(texts, 4 << 20):
                words = words_of(texts.slice(begin, end - begin))
                hashes, place, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
                if len(known) > _KEPT_WORDS:
                    known = {}
                content = words.data.tobytes()
                for i, value in enumerate(hashes.tolist()):
                    if value not in known:
                        word = content[words.starts[place[i]] : words.ends[place[i]]].decode().lower()
                        known[value] = sum(map(matcher.count, _PARTS.findall(word)))
                tokens = np.fromiter(map(known.__getitem__, hashes.tolist()), np.int64, len(hashes))
                total = np.r_[0, np.cumsum(tokens[inverse])]
                n_words.append(np.diff(words.first))
                n_tokens.append(np.diff(total[words.first]))
            columns = [batch.column(0), *(pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (n_words, n_tokens))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
