"""A hidden Markov language model trained on the whole corpus, with emissions for every word.

The table of emissions grows with the vocabulary, so no process holds all of it.
Texts lie in blocks of some million words, each with a list of its distinct
words. In a round of Baum-Welch every block sends what it expects of each of its
words to the word's hash bucket, which adds up the blocks and answers them:

    P(word | state) = (expected(word, state) + 0.1 * share(state)) / weight(state)

where ``expected`` sums up to the word's count over the states, and the weight
makes the words and one unknown word sum up to one. The end of a text is a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import hash_buckets as hb
from clickflow.llm.tables import power_of_two
from clickflow.llm.text_hashing import mix, text_column, text_slices, words_of
from clickflow.session import checkpoint_root, run_folder

STATES = 8
ROUNDS = 5
ADDED = 0.1
# Tokens whose state probabilities a task holds at a time. Longer texts are walked in several windows.
WINDOW_TOKENS = 600_000
# Probabilities are scaled to one every so many tokens, which keeps them in the range of 32-bit numbers.
SCALE_STEPS = 4
# Tokens of a block: the more, the fewer words are listed in several blocks.
BLOCK_TOKENS = 2_500_000
# Words with their states that a task adds up at a time: about 100 MB.
BUCKET_WORDS = 700_000
END = np.uint64(0x5851F42D4C957F2D)  # stands for the hash of the end of a text

_BLOCK = "block long, doc_ids array<long>, learn array<boolean>, lengths array<int>, words array<long>, places binary"
_SENT = "bucket int, block long, words array<long>, times array<int>, states binary, moves array<double>"
_LEARNED = "bucket int, block long, times array<long>, states binary, totals array<double>"


# Shuffle files go as soon as what was made of them is written, or those of all rounds would pile up.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a while."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class Model(NamedTuple):
    """What all words share; ``expected`` and ``share`` are by state."""

    start: np.ndarray
    move: np.ndarray  # state, next state
    expected: np.ndarray  # training tokens
    tokens: int
    types: int

    @property
    def share(self) -> np.ndarray:
        return self.expected / self.expected.sum() if self.tokens else np.full(STATES, 1 / STATES)

    @property
    def total(self) -> float:
        return self.tokens + ADDED * (self.types + 1)


def first_model() -> Model:
    """States that tend to stay."""
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return Model(np.full(STATES, 1 / STATES), move, np.zeros(STATES), 0, 0)


def first_tilts(words: np.ndarray) -> np.ndarray:
    """Each word's own random tilt towards some states, between 0.5 and 1.5."""
    steps = np.arange(1, STATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return 0.5 + (mix(words[:, None] + steps) >> np.uint64(11)) / float(1 << 53)


def tilts(times: np.ndarray, states: np.ndarray, model: Model) -> np.ndarray:
    """``P(word | state) / P(word)`` of words seen ``times`` times, ``states`` of which fell to each state."""
    weight = model.expected + ADDED * model.share * (model.types + 1)
    return (times[:, None] * states + ADDED * model.share) / (times[:, None] + ADDED) * (model.total / weight)


def text_blocks(docs: DataFrame) -> DataFrame:
    """The texts of ``doc_id, learn, text`` as blocks, partitioned by ``block``: ``places`` are compressed indexes in ``words``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, parts = TaskContext.get().partitionId() << 24, 0, []

        def block() -> pa.RecordBatch:
            ids, learn, lengths, hashes = (np.concatenate(column) for column in zip(*parts))
            parts.clear()
            words, places = np.unique(hashes, return_inverse=True)
            one = [hb.lists(v, np.array([0, len(v)]), t) for v, t in ((lengths, pa.int32()), (words.view(np.int64), pa.int64()))]
            flags = pa.ListArray.from_arrays(pa.array([0, len(learn)], pa.int32()), pa.array(learn, pa.bool_()))
            doc_ids = pa.array([ids.tolist()], pa.list_(pa.int64()))
            columns = [pa.array([number]), doc_ids, flags, *one, pa.array([pa.compress(places.astype("<u4"), "zstd", asbytes=True)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "learn", "lengths", "words", "places"])

        for batch in batches:
            texts = text_column(batch, "text")
            ids = np.array(batch.column(0).to_pylist(), object)
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            for begin, end in text_slices(texts):
                words = words_of(texts.slice(begin, end - begin), lower=True)
                hashes = np.insert(words.hashes, words.first[1:], END)
                parts.append((ids[begin:end], learn[begin:end], np.diff(words.first) + 1, hashes))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, size = number + 1, 0
        if parts:
            yield block()

    spark = docs.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An adaptive plan does not say how its result is partitioned, and each round would shuffle the blocks again.
    with _settings(spark, {"spark.sql.adaptive.enabled": "false", **_DROP_SHUFFLES}):
        return docs.mapInArrow(encode, _BLOCK).repartition(partitions, "block").checkpoint()


class _Window:
    """Tokens ``begin`` to ``end`` of several texts, the longest first: all first tokens, all second ones and so on."""

    def __init__(self, flat: np.ndarray, begins: np.ndarray, running: np.ndarray, begin: int, end: int):
        self.begin, self.running = begin, running[begin:end]
        self.bounds = np.r_[0, np.cumsum(self.running)]
        place = np.repeat(np.arange(begin, end), self.running)
        text = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.running)
        self.tokens = flat[begins[text] + place]
        self.goes_on = text < np.repeat(np.r_[self.running[1:], 0], self.running)

    def forward(self, before: np.ndarray | None, model: Model, emit: np.ndarray) -> None:
        """``P(state | text so far)`` of each token, up to a factor, from the state after the last window."""
        start, move = model.start.astype(np.float32), model.move.astype(np.float32)
        self.emit = emit[self.tokens]
        self.states = np.empty_like(self.emit)
        self.scales = {}
        for step, (count, low, high) in enumerate(zip(self.running.tolist(), self.bounds[:-1].tolist(), self.bounds[1:].tolist())):
            now = self.states[low:high]
            if before is None:
                np.multiply(start, self.emit[low:high], out=now)
            else:
                np.matmul(before[:count], move, out=now)
                now *= self.emit[low:high]
            if step % SCALE_STEPS == 0:
                self.scales[step] = now.sum(axis=1, keepdims=True)
                now /= self.scales[step]
            before = now

    def backward(self, after: np.ndarray, model: Model) -> np.ndarray:
        """Adds what follows to each token, and returns it for the last token of the window before.

        ``after`` has the factor of texts that go on in the next window. Turns
        ``emit`` into the factors that the moves to each token need.
        """
        back = np.ascontiguousarray(model.move.T, np.float32)
        self.later = np.empty_like(self.emit)
        bounds = self.bounds.tolist()
        for step in range(len(self.running) - 1, -1, -1):
            low, high = bounds[step], bounds[step + 1]
            later, ahead, go_on = self.later[low:high], self.emit[low:high], len(after)
            later[:go_on] = after
            if go_on < high - low:
                # Texts that end here: from now on the products of both directions sum up to one.
                later[go_on:] = 1 / self.states[low + go_on : high].sum(axis=1, keepdims=True)
            ahead *= later
            if step in self.scales:
                ahead /= self.scales[step]
            after = ahead @ back
        return after


def expected_counts(
    sequences: list[np.ndarray], model: Model, emit: np.ndarray, window_tokens: int = WINDOW_TOKENS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts over whole texts: of starts, moves and emissions (a row per row of ``emit``).

    Texts with more than ``window_tokens`` tokens in all are walked in windows.
    Only the states at the borders are kept on the way forward, and the rest is
    computed anew on the way back.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    order = np.argsort(-lengths, kind="stable")
    flat, lengths = np.concatenate([sequences[i] for i in order]).astype(np.int64), lengths[order]
    begins = np.cumsum(lengths) - lengths
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    filled = np.cumsum(running) // window_tokens
    bounds = np.flatnonzero(np.r_[True, filled[1:] > filled[:-1], True])
    emit = emit.astype(np.float32)

    borders: list[np.ndarray | None] = [None]
    for begin, end in zip(bounds[:-1], bounds[1:]):
        window = _Window(flat, begins, running, begin, end)
        window.forward(borders[-1], model, emit)
        borders.append(window.states[window.bounds[-2] :].copy())

    moves, emissions = np.zeros((STATES, STATES)), np.zeros((len(emit), STATES))
    after = np.zeros((0, STATES), np.float32)
    for number in range(len(bounds) - 2, -1, -1):
        if number < len(bounds) - 2:
            window = _Window(flat, begins, running, bounds[number], bounds[number + 1])
            window.forward(borders[number], model, emit)
        after = window.backward(after, model)
        inside = window.running[0]
        moves += window.states[window.goes_on].T @ window.emit[inside:]
        if number:
            moves += borders[number][:inside].T @ window.emit[:inside]
        window.states *= window.later
        for k in range(STATES):
            emissions[:, k] += np.bincount(window.tokens, window.states[:, k], len(emit))
    return window.states[: window.running[0]].sum(axis=0, dtype=float), moves * model.move, emissions


def _places(block: pa.Table) -> np.ndarray:
    size = 4 * int(hb.flat(block, "lengths").sum(dtype=np.int64))
    return np.frombuffer(pa.decompress(block.column("places")[0].as_buffer(), size, "zstd"), "<u4")


def _sequences(block: pa.Table) -> list[np.ndarray]:
    return np.split(_places(block), np.cumsum(hb.flat(block, "lengths"))[:-1])


def _groups(sequences: list[np.ndarray], most_tokens: int = WINDOW_TOKENS // 2) -> Iterator[list[np.ndarray]]:
    """The sequences in groups of like length and about ``most_tokens``."""
    group, size = [], 0
    for sequence in sorted(sequences, key=len):
        group.append(sequence)
        size += len(sequence)
        if size >= most_tokens:
            yield group
            group, size = [], 0
    if group:
        yield group


def _answers(learned: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts and state shares of a block's words, in the order of its list."""
    learned = learned.sort_by("bucket")
    states = np.frombuffer(b"".join(learned.column("states").to_pylist()), "<f2").reshape(-1, STATES)
    return hb.flat(learned, "times"), states.astype(float)


def train(blocks: DataFrame, rounds: int = ROUNDS) -> tuple[Model, DataFrame]:
    """Baum-Welch over all training texts: the model, and for each block what was learned of its words."""
    entries = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    buckets = power_of_two(max(16, entries / BUCKET_WORDS))

    def send(block: pa.Table, emit: np.ndarray) -> pa.Table:
        words = hb.flat(block, "words").view(np.uint64)
        learned = [s for s, learn in zip(_sequences(block), hb.flat(block, "learn")) if learn]
        moves, states = np.zeros((1 + STATES, STATES)), np.zeros((len(words), STATES))
        times = np.zeros(len(words), np.int64)
        for group in _groups(learned):
            start, move, emissions = expected_counts(group, model, emit)
            moves += np.vstack([start, move])
            states += emissions
            times += np.bincount(np.concatenate(group), minlength=len(words))
        states = (states / np.maximum(times, 1)[:, None]).astype("<f2")
        # Words are in the order of their hashes, so those of a bucket stand together.
        bucket = hb.bucket_of(words, buckets)
        begins = np.flatnonzero(np.r_[True, np.diff(bucket) > 0])
        bounds = np.r_[begins, len(words)]
        columns = [
            pa.array(bucket[begins], pa.int32()),
            pa.array(np.full(len(begins), block.column("block")[0].as_py())),
            hb.lists(words.view(np.int64), bounds, pa.int64()),
            hb.lists(times, bounds, pa.int32()),
            pa.array([states[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            # What the block says of starts and moves stands in its first row.
            hb.lists(moves.ravel(), np.r_[0, np.full(len(begins), moves.size)], pa.float64()),
        ]
        return pa.Table.from_arrays(columns, ["bucket", "block", "words", "times", "states", "moves"])

    def add(bucket: pa.Table) -> pa.Table:
        sizes = np.array([len(words) for words in bucket.column("words")])
        words, place = np.unique(hb.flat(bucket, "words"), return_inverse=True)
        sent = hb.flat(bucket, "times")
        states = np.frombuffer(b"".join(bucket.column("states").to_pylist()), "<f2").reshape(-1, STATES)
        times = np.bincount(place, sent, len(words)).astype(np.int64)
        summed = np.column_stack([np.bincount(place, sent * states[:, k].astype(float), len(words)) for k in range(STATES)])
        summed = (summed / np.maximum(times, 1)[:, None]).astype("<f2")
        moves = hb.flat(bucket, "moves").reshape(-1, (1 + STATES) * STATES).sum(axis=0)
        # The sums are those of the rounded shares, so that probabilities add up to one.
        totals = np.r_[times.sum(), (times > 0).sum(), times @ summed.astype(float), moves]
        bounds = np.r_[0, np.cumsum(sizes)]
        columns = [
            bucket.column("bucket").combine_chunks(),
            bucket.column("block").combine_chunks(),
            hb.lists(times[place], bounds, pa.int64()),
            pa.array([summed[place[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            hb.lists(totals, np.r_[0, np.full(len(sizes), len(totals))], pa.float64()),
        ]
        return pa.Table.from_arrays(columns, ["bucket", "block", "times", "states", "totals"])

    spark, model, learned, folder = blocks.sparkSession, first_model(), None, None
    for _ in range(rounds):
        if learned is None:
            sent = blocks.groupBy("block").applyInArrow(lambda block: send(block, first_tilts(hb.flat(block, "words").view(np.uint64))), _SENT)
        else:
            sent = with_answers(blocks, learned, lambda block, answers: send(block, tilts(*answers, model)), _SENT)
        last, folder = folder, run_folder(spark, "word_states")
        with _settings(spark, _DROP_SHUFFLES):
            sent.groupBy("bucket").applyInArrow(add, _LEARNED).write.mode("overwrite").parquet(folder)
        learned = spark.read.schema(_LEARNED).parquet(folder)
        if last:  # written by the round before, and read for the last time
            path = spark._jvm.org.apache.hadoop.fs.Path(last)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        rows = learned.where("size(totals) > 0").select("totals").collect()  # one short row per bucket
        totals = np.sum([row.totals for row in rows], axis=0) if rows else np.zeros(2 + STATES * (2 + STATES))
        start, move = totals[2 + STATES : 2 + 2 * STATES] + 1, totals[2 + 2 * STATES :].reshape(STATES, STATES) + 1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), totals[2 : 2 + STATES], int(totals[0]), int(totals[1]))
    return model, learned


def with_answers(blocks: DataFrame, learned: DataFrame, use: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``use`` applied to each block and what was learned of its words; only the latter is shuffled."""
    answers = learned.select("bucket", "block", "times", "states").groupBy("block")
    return blocks.groupBy("block").cogroup(answers).applyInArrow(lambda block, rows: use(block, _answers(rows)), schema)


def log_likelihoods(sequences: list[np.ndarray], model: Model, emit: np.ndarray) -> np.ndarray:
    """log10 of the probability of each whole sequence by the scaled forward recursion."""
    lengths = np.array([len(sequence) for sequence in sequences])
    order = np.argsort(-lengths, kind="stable")
    flat, lengths = np.concatenate([sequences[i] for i in order]).astype(np.int64), lengths[order]
    begins = np.cumsum(lengths) - lengths
    result = np.zeros(len(order))
    now = None
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left") if len(lengths) else ()
    for t, active in enumerate(running):
        now = (model.start if t == 0 else now[:active] @ model.move) * emit[flat[begins[:active] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        result[:active] += np.log10(scale)
    unsorted = np.empty(len(order))
    unsorted[order] = result
    return unsorted


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """How probable each text is, learned from the rows for which ``learn`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per
    row; both scores are log10 probabilities of the whole text and its end,
    ``base_score`` that of independent words. A-Z count as a-z. A null or empty
    text is its end alone. Without training rows every word is unknown.
    """
    blocks = text_blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text")))
    model, learned = train(blocks, rounds)

    def score(block: pa.Table, answers: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        times, lengths = answers[0], hb.flat(block, "lengths")
        places = _places(block)
        begins = np.cumsum(lengths) - lengths
        base = np.add.reduceat(np.log10((times + ADDED) / model.total)[places], begins)
        columns = {
            "doc_id": pa.concat_arrays([chunk.flatten() for chunk in block.column("doc_ids").chunks]),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat((times > 0)[places].astype(np.int64), begins),
            "train_tokens": np.full(len(lengths), model.tokens),
            "base_score": base,
            "score": base + log_likelihoods(_sequences(block), model, tilts(*answers, model)),
        }
        return pa.table(columns)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_answers(blocks, learned, score, schema)
