"""From raw documents to training sequences.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import decontaminate, exact_dedup, jobs, ngram_join, packing, tables, toxicity

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic, as learned from the labelled ones."""
    model = jobs.toxicity_model(docs, tables.read_corpus(spark, sf_dir, "labels"))
    whole_rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.toxicity(whole_rows, model, doc_id="row").where(F.col("score") < TOXIC).select("doc_id.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    # The hash stands for the id in the join, because a null id must meet itself.
    keys = kept.select(F.xxhash64("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    keyed = docs.select(F.xxhash64("doc_id").alias("id"), exact_dedup.text_digest("text").alias("digest"), F.struct(*docs.columns).alias("row"))
    return keyed.join(keys, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    others = ngram_join.similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    leaks = decontaminate.benchmark_matches(docs, tables.read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    result = tables.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = tables.written(stage(spark, result, sf_dir), "pipeline")
    return result
