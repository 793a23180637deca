"""The corpus jobs as queries ``(spark, data_dir) -> DataFrame`` over the stored tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import decontaminate, exact_dedup, hidden_markov, ngram_join, packing, sharding, source_mix, substring_dedup, token_counts, toxicity, vector_codes, warc
from clickflow.llm.tables import read_corpus, written


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 of their five-word shingles."""
    return ngram_join.similar_documents(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more seen earlier."""
    whole, changed = substring_dedup.remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    changed = changed.select(
        "doc_id", "words_sha256", F.col("n_removed").alias("cut"), F.sha2("kept_text", 256).alias("cut_sha256")
    )
    return whole.join(changed, ["doc_id", "words_sha256"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("cut", "n_removed").alias("n_removed"),
        F.coalesce("cut_sha256", "words_sha256").alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

SHARDS = 24


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards with row counts at most one apart."""
    text = F.coalesce("row.text", F.lit(""))
    return sharding.write_shards(read_corpus(spark, data_dir, "documents"), SHARDS).select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with up to five edits in 100 characters."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontaminate.benchmark_matches(read_corpus(spark, data_dir, "documents"), benchmark)


def held_out(parts: int) -> Column:
    """True for the documents that nothing may be learned from: one in ``parts``, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from labelled documents that are not held out."""
    known = labels.where(~held_out(5) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # The bound of the training sample keeps this table small enough to broadcast.
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(toxicity.TRAINING_ROWS)
    return toxicity.learn(docs.join(F.broadcast(known), "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity_model(docs, read_corpus(spark, data_dir, "labels")))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.token_counts(read_corpus(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives, as their records read back."""
    manifest = warc.write_archives(warc.page_rows(read_corpus(spark, data_dir, "pages")))
    return warc.read_archives(manifest).drop("url", "payload")


PAGE_ARCHIVES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN first = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN first <> page_id THEN first END AS refers_to
FROM firsts
"""


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a hidden Markov model finds each document; a tenth of them is held out."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = hidden_markov.score_texts(docs, ~held_out(10))
    return scored.select("doc_id", held_out(10).alias("held_out"), *scored.columns[1:])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of all sources mixed so that sources share all words 5 to 2 to 1, in turn by name."""
    mix = source_mix.mix_sources(read_corpus(spark, data_dir, "documents"), (5, 2, 1))
    source_size, target = F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target")
    return mix.select("doc_id", "size", source_size, target, "taken")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with its error, the error of its label and a digest of the codebooks."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    codes, codebooks = vector_codes.compress_vectors(vectors, F.struct("vec_id", "label"), "embedding")
    codes = written(codes.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
