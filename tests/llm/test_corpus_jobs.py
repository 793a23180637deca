"""Each corpus job against a plain version of the same rule, on small made-up texts.

The rows hold nulls, blank and very short texts, copies, a repeated row and a
long text. Toxic words, benchmark items and pages are invented for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import (
    decontaminate,
    exact_dedup,
    hash_buckets,
    hidden_markov,
    jobs,
    ngram_join,
    overlaps,
    packing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from clickflow.llm.text_hashing import words_of


def _texts():
    random.seed(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(random.choices(letters, k=random.randint(2, 8))) for _ in range(400)]
    passage = " ".join(random.choices(vocabulary, k=40))
    texts = [" ".join(random.choices(vocabulary, k=random.randint(1, 120))) for _ in range(60)]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(12)]
    for i in range(12):  # near copies: one word changed
        words = texts[60 + i].split()
        words[i % len(words)] = "changed"
        texts.append("\n".join(words))
    return [*texts, texts[3].upper(), texts[3], None, "", "  \t ", "one", "One", "a b c", f"{passage} {passage}", "w " * 6000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1000, text, "en") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, cluster string")


def _rows(docs):
    return [(row.doc_id, row.text) for row in docs.collect()]


def _words(text, lower=False):
    words = (text or "").encode().split()
    return [bytes(b + 32 if 65 <= b <= 90 else b for b in word) for word in words] if lower else words


def test_similar_documents(spark, docs):
    sets, parent = {}, {}
    for doc_id, text in _rows(docs):
        words = _words(text, lower=True)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = {(doc_id, len(found), root(doc_id)) for doc_id, found in sets.items()}
    assert set(map(tuple, ngram_join.similar_documents(docs).collect())) == want
    # The same with clusters so small that they have to be split.
    assert set(map(tuple, ngram_join.similar_documents(docs, cluster_tokens=100).collect())) == want


def test_thousands_of_near_copies_are_compared_in_seconds():
    rng = np.random.default_rng(3)
    text, sets = np.arange(400), []
    for number in range(3000):
        # Most copies differ from the text by less than the limit, every third one by far more.
        changed = rng.choice(400, 200 if number % 3 == 0 else 20, replace=False)
        copy = text.copy()
        copy[changed] = 1000 * (number + 1) + changed
        sets.append(np.sort(copy))
    began = time.process_time()
    found = overlaps.components(np.full(3000, 400), np.concatenate(sets), 80)
    assert time.process_time() - began < 40
    assert found.tolist() == [number if number % 3 == 0 else 1 for number in range(3000)]


def test_near_copies_in_a_split_cluster_keep_all_links(spark):
    # A chain: each text is linked with the next one only, so one lost link would cut it.
    texts = [" ".join(f"w{word}" for word in range(6 * i, 6 * i + 64)) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngram_join.similar_documents(docs, cluster_sets=40).collect()
    assert len(got) == 150 and {row.component_id for row in got} == {0}


def test_repeated_passages(spark, docs):
    seen, want = set(), {}
    for doc_id, text in sorted(_rows(docs), key=lambda row: row[0]):
        words = _words(text)
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(word for i, word in enumerate(words) if i not in covered)
        want[doc_id] = (len(words), len(covered), kept.decode())
    whole, changed = substring_dedup.remove_repeated_passages(docs)
    got = {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in whole.collect()}
    got |= {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in changed.collect()}
    assert got == want and any(removed for _, removed, _ in want.values())


def test_a_passage_in_every_third_document_is_compared_once_per_batch(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    texts = [f"{passage} own{i}" if i % 3 == 0 else f"text{i} without it" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).persist()
    touched = docs.join(substring_dedup.anchor_hits(docs, 20), "doc_id").repartition(4)
    windows = substring_dedup.candidate_windows(touched, 20, 16).selectExpr("repeated", "size(starts) AS n")
    sent = {row.repeated: row.n for row in windows.groupBy("repeated").agg(F.sum("n").alias("n")).collect()}
    # Each document has 21 windows inside the passage and one more that ends in its own word.
    assert sent[False] <= 4 * 21 + 1000 and sum(sent.values()) == 22 * 1000


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 2_000])
def test_exact_duplicates(spark, docs, table_bytes):
    rows = docs.union(docs.limit(1))  # a repeated row
    groups = defaultdict(list)
    for doc_id, text in _rows(rows):
        groups[b"".join(bytes([b + 32 if 65 <= b <= 90 else b]) for b in (text or "").encode())].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        for place, doc_id in enumerate(sorted(ids, reverse=True)):
            want[doc_id, max(ids), len(ids), place == 0, hashlib.sha256(text).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(rows, table_bytes=table_bytes).collect())) == want


def test_shards_hold_every_row_once(spark, docs):
    for shards, rows in ((7, docs), (5, docs.limit(3)), (3, docs.limit(0))):
        got = sharding.write_shards(rows, shards, bucket_bytes=5_000).collect()
        slots = defaultdict(list)
        for row in got:
            slots[row.shard].append(row.slot)
        assert Counter((r.row.doc_id, r.row.text) for r in got) == Counter(_rows(rows))
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        sizes = [len(slots[shard]) for shard in range(shards)]
        assert max(sizes) - min(sizes) <= 1


def test_shards_of_more_rows_than_32_bits_count(spark):
    total, shards = 7_000_000_003, 24
    place = spark.range(0, total, 99_999_989).union(spark.range(total - 3, total))
    got = place.select("id", *(column.alias(name) for name, column in zip("ab", sharding.shard_and_slot(F.col("id"), total, shards)))).collect()
    size, longer = divmod(total, shards)
    for row in got:
        before = row.a * size + min(row.a, longer)
        assert before + row.b == row.id and 0 <= row.b < size + (row.a < longer)


def test_shards_keep_columns_with_any_name(spark):
    rows = spark.createDataFrame([(1, "a", 5, "b", 7)], "doc_id long, text string, shard int, slot string, bucket long")
    assert [tuple(row.row) for row in sharding.write_shards(rows, 2).collect()] == [(1, "a", 5, "b", 7)]


def _edit_distances(pattern, text):
    """The least distance of the pattern to any part of the text, from the whole table."""
    above = [0] * (len(text) + 1)
    for i, char in enumerate(pattern, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (char != other)))
        above = row
    return above


def test_matches_equal_the_table_of_edit_distances():
    random.seed(3)
    for _ in range(400):
        pattern = "".join(random.choices("abc", k=random.randint(1, 9)))
        text = "".join(random.choices("abc", k=random.randint(0, 20)))
        scores = _edit_distances(pattern, text)
        assert list(decontaminate.distances(pattern, text)) == scores
        edits, start, length = decontaminate.best_match(pattern, text, 99)
        assert edits == min(scores)
        parts = [(a, b) for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
        near = [(abs(b - a - len(pattern)), a, b - a) for a, b in parts if _whole_distance(pattern, text[a:b]) == edits]
        assert (start, length) == min(near)[1:]


def _whole_distance(one, other):
    above = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        row = [i]
        for j, letter in enumerate(other, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (char != letter)))
        above = row
    return above[-1]


def test_matches_with_letters_left_out_or_added(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards box quietly near the old harbour"
    texts = [f"before: {edited} after" for edited in (item, item.replace("quick", "qik"), item.replace("lazy", "lahhzy"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    size = len(item)
    assert sorted(map(tuple, found.collect())) == [(0, 5, 8, size, 0), (1, 5, 8, size - 2, 2), (2, 5, 8, size + 2, 2)]
    assert decontaminate.benchmark_matches(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards box quietly near the old harbour"
    edited = item.replace("lazy", "laxy").replace("quietly", "quitly").upper()
    rows = [(1, f"before {item} after"), (2, f"x\n{edited}\ny"), (3, item[:60]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, ""), (12, None)], "item_id long, text string")
    for block_bytes in (decontaminate.BLOCK_BYTES, 40):
        found = decontaminate.benchmark_matches(docs, benchmark, block_bytes=block_bytes)
        assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 10, 0), (2, 10, 2)}


def test_toxic_words_misspelt_and_quoted(spark):
    random.seed(8)
    plain = [" ".join(random.choices("river stone cloud window garden paper silver motion".split(), k=12)) + f" n{i}" for i in range(400)]
    rows = [(text if i % 4 else f"{text} you grumblewort", int(i % 4 == 0)) for i, text in enumerate(plain)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.stems == ["grumblewort"]
    tests = [(1, "such a grumblewort"), (2, "such a grumblewart"), (3, "a garden"), (4, None), (5, 'he said "grumblewort" there')]
    scores = {r.doc_id: r.score for r in toxicity.toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5
    assert scores[3] < 0.5 and scores[4] < 0.5 and scores[5] < scores[1]


def test_packed_pieces_rebuild_every_document(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in _rows(docs):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        end = 0
        for piece in sorted(pieces[doc_id], key=lambda piece: piece.start):
            assert piece.start == end and piece.doc_tokens == len(ids)
            end += piece.length
            assert zlib.crc32(ids[piece.start : end].tobytes()) == piece.ids_crc32
        assert end == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_known_words_take_little_memory():
    encoder = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    random.seed(11)
    words = ["".join(random.choices("abcdefghij", k=8)) for _ in range(50_000)]
    texts = [" ".join(words[i : i + 10_000]) for i in range(0, 50_000, 5_000)]  # half of each text is new
    tracemalloc.start()
    try:
        found = [encoder.ids(pa.array([text, ""])) for text in texts]
        lengths = [len(ids) for ids, _ in found]
        sample = found[3][0].tolist()
        del found
        assert tracemalloc.get_traced_memory()[0] < 80 * len(words)
    finally:
        tracemalloc.stop()
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert lengths == [len(ids) for ids in expected] and sample == expected[3]


PIECES = ["a", "b", "c", "a</w>", "b</w>", "c</w>", "ab", "abc", "bcab", "ca</w>", "abcabc</w>"]


def _greedy(word):
    symbols, count = [*word[:-1], word[-1] + "</w>"], 0
    while symbols:
        size = max(n for n in range(1, len(symbols) + 1) if "".join(symbols[:n]) in PIECES)
        symbols, count = symbols[size:], count + 1
    return count


def test_token_counts_are_those_of_greedy_matching():
    matcher = token_counts.LongestMatch(PIECES)
    random.seed(2)
    words = ["".join(random.choices("abc", k=random.randint(1, 12))) for _ in range(500)]
    assert [matcher.count(word) for word in words] == [_greedy(word) for word in words]


def test_token_counts_of_whole_texts(spark, scratch):
    vocabulary = f"{scratch}/pieces.json"
    with open(vocabulary, "w", encoding="utf-8") as file:
        json.dump({"model": {"vocab": {piece: i for i, piece in enumerate(PIECES)}}}, file)
    random.seed(3)
    texts = [" ".join("".join(random.choices("abcABC", k=random.randint(1, 9))) for _ in range(n)) for n in (1, 7, 40, 30_000)]
    rows = list(enumerate([*texts, texts[1], None, "", " \t\n ", "ab\x0bcab"])) + [(None, "abc"), (1, texts[1])]
    got = token_counts.token_counts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary)
    want = [(doc_id, len(_words(text)), sum(_greedy(word.lower()) for word in (text or "").split())) for doc_id, text in rows]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_language_model_is_a_distribution_and_beats_single_words(spark):
    random.seed(4)
    languages = [[f"{name}{i}" for i in range(30)] for name in ("x", "y")]
    rows = [(i, " ".join(random.choices(languages[i % 2], k=40))) for i in range(300)] + [(300, None), (300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = hidden_markov.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    assert len(scored) == len(rows)
    held_out = [row for row in scored if row.doc_id % 10 == 0 and row.n_tokens > 1]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out) + 5 * len(held_out)
    # Every sequence of two tokens, over all words and an unknown one, has a probability of one in total.
    blocks = hidden_markov.text_blocks(docs.select("doc_id", F.lit(True).alias("learn"), "text").coalesce(1))
    model, learned = hidden_markov.train(blocks)
    rows = learned.orderBy("bucket").collect()
    times = np.array([n for row in rows for n in row.times] + [0])
    states = np.frombuffer(b"".join(row.states for row in rows) + bytes(2 * hidden_markov.STATES), "<f2").reshape(len(times), -1)
    emit = hidden_markov.tilts(times, states.astype(float), model) * ((times + hidden_markov.ADDED) / model.total)[:, None]
    assert len(times) == 62 and emit.sum(axis=0) == pytest.approx(1)
    pair = model.start * emit.sum(axis=0) @ model.move * emit.sum(axis=0)
    assert pair.sum() == pytest.approx(1)


def _plain_counts(sequences, model, emit):
    """Baum-Welch counts token by token."""
    starts, moves, emissions = np.zeros(len(model.start)), np.zeros(model.move.shape), np.zeros(emit.shape)
    for sequence in sequences:
        forward, scales = [], []
        for token in sequence:
            now = (forward[-1] @ model.move if forward else model.start) * emit[token]
            scales.append(now.sum())
            forward.append(now / scales[-1])
        later = np.ones(len(starts))
        for t in range(len(sequence) - 1, -1, -1):
            emissions[sequence[t]] += forward[t] * later
            ahead = emit[sequence[t]] * later / scales[t]
            if t:
                moves += np.outer(forward[t - 1], ahead) * model.move
            else:
                starts += forward[0] * later
            later = model.move @ ahead
    return starts, moves, emissions


@pytest.mark.parametrize("window_tokens", [10_000, 900, 50])
def test_model_learns_from_whole_texts(window_tokens):
    rng = np.random.default_rng(1)
    states = hidden_markov.STATES
    model = hidden_markov.first_model()._replace(move=rng.dirichlet(np.ones(states), states), start=rng.dirichlet(np.ones(states)))
    emit = rng.lognormal(0, 1, (40, states))
    sequences = [rng.integers(0, 40, size) for size in (1, 700, 2, 129, 1, 1500, 128)]
    for got, want in zip(hidden_markov.expected_counts(sequences, model, emit, window_tokens), _plain_counts(sequences, model, emit)):
        assert got == pytest.approx(want, rel=1e-3, abs=1e-3)


def test_scores_equal_direct_sums(spark, docs):
    texts = {doc_id: [*_words(text, lower=True), None] for doc_id, text in _rows(docs)}
    counts = Counter(word for doc_id, words in texts.items() if doc_id % 3 for word in words)
    total = sum(counts.values())
    for row in hidden_markov.score_texts(docs, F.col("doc_id") % 3 != 0, rounds=1).collect():
        words = texts[row.doc_id]
        base = sum(np.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base)
    rng = np.random.default_rng(2)
    model, emit = hidden_markov.first_model(), rng.lognormal(0, 1, (9, hidden_markov.STATES))
    sequences = [rng.integers(0, 9, size) for size in (1, 4, 30)]
    direct = []
    for sequence in sequences:
        now = model.start * emit[sequence[0]]
        for token in sequence[1:]:
            now = now @ model.move * emit[token]
        direct.append(np.log10(now.sum()))
    assert hidden_markov.log_likelihoods(sequences, model, emit) == pytest.approx(direct)


def test_language_model_tells_words_with_like_hashes_apart(spark):
    random.seed(6)
    by_bits = []
    for name in ("x", "y"):
        words = [f"{name}{i}" for i in range(8000)]
        hashes = words_of(pa.array([" ".join(words)]), lower=True).hashes
        by_bits.append(dict(zip((hashes & np.uint64(8191)).tolist(), words)))
    shared = sorted(by_bits[0].keys() & by_bits[1].keys())[:30]
    languages = [[words[bits] for bits in shared] for words in by_bits]
    rows = [(i, " ".join(random.choices(languages[i // 10 % 2], k=40))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = hidden_markov.score_texts(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out) + 5 * len(held_out)


def test_archives_return_every_page(spark):
    page = "<html>" + "x" * 200 + "</html>"
    rows = [(3, "http://a/", page), (1, "http://b/\r\nX: y", page), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(warc.page_rows(pages), file_bytes=600)
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(manifest).collect()}
    want = {(3, 213, "revisit", 1), (1, 213, "response", None), (2, 5, "response", None), (4, 5, "response", None)}
    assert got == want | {(5, 0, "response", None), (None, 0, "response", None)}


@pytest.mark.parametrize("job,sql", [(jobs.exact_duplicates, jobs.EXACT_DUPLICATES_SQL), (jobs.page_archives, jobs.PAGE_ARCHIVES_SQL)])
def test_jobs_match_reference_statements(spark, sf_medium, job, sql):
    import duckdb

    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_medium}/{name}.parquet')")
    assert Counter(map(tuple, job(spark, sf_medium).collect())) == Counter(con.execute(sql).fetchall())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert ngram_join.similar_documents(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none)[0].count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert token_counts.token_counts(none).count() == 0
    assert hidden_markov.score_texts(none, F.lit(True)).count() == 0
    assert warc.read_archives(warc.write_archives(warc.page_rows(none, "doc_id", "cluster", "text"))).count() == 0
    model = toxicity.learn(none.select("text", F.lit(1).alias("toxic")))
    assert toxicity.toxicity(none, model).count() == 0


def test_hashes_of_a_large_batch_are_taken_in_small_steps():
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 2_000_000, dtype=np.uint64)
    places = np.arange(3_000_000)
    parts = [(hashes, places[:2_000_000]), (hashes[:1_000_000], places[2_000_000:])]
    steps = list(hash_buckets.in_steps(parts, 64))
    assert max(len(step[0]) for step in steps) < 1.1 * hash_buckets.STEP_HASHES
    assert sorted(np.concatenate([step[1] for step in steps])) == list(places)
    met = [set(hash_buckets.bucket_of(step[0], 64)) for step in steps]
    assert sum(map(len, met)) == len(set.union(*met)) == 64
