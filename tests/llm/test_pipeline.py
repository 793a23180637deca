"""The corpus pipeline on small tables made up for the test, with one kind of unwanted document for each stage."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def _tables():
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(900)]
    # Clean texts, and texts with an invented insult that the labels mark as toxic.
    texts = {i: " ".join(rng.choices(vocabulary, k=60)) for i in range(300)}
    toxic = {i: f"{' '.join(rng.choices(vocabulary, k=30))} you grumblewort" for i in range(300, 360)}
    item = " ".join(rng.choices(vocabulary, k=25))
    unwanted = {
        400: texts[5].upper(),
        401: " ".join([*texts[6].split()[:-1], "changed"]),
        402: f"{texts[7][:80]} {item} {texts[8][:80]}",
        403: f"{texts[9][:100]} you grumblewort",
    }
    odd = {500: None, 501: "", 502: "one word"}
    labels = [(i, 0) for i in texts] + [(i, 1) for i in toxic]
    return texts, toxic | unwanted | odd, labels, [(1, item), (2, None)]


def test_each_stage_drops_its_kind_and_keeps_clean_documents(spark, scratch):
    clean, others, labels, items = _tables()
    rows = [(i, text, "x", "y") for i, text in (clean | others).items()]
    spark.createDataFrame(rows, "doc_id long, text string, digest string, row string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id for row in docs.collect()}
        docs = corpus_pipeline.tables.written(stage(spark, docs, scratch), "test-pipeline")
        assert docs.columns == columns
        kept[name] = before - {row.doc_id for row in docs.collect()}
    assert kept["toxicity"] == {*range(300, 360), 403}
    # Of equal texts the one with the largest id stays; a null text equals an empty one.
    assert kept["exact dedup"] == {5, 500}
    assert kept["n-gram Jaccard join"] == {401}
    assert kept["benchmark decontamination"] == {402}
    pieces = defaultdict(int)
    for row in corpus_pipeline.run(spark, scratch).collect():
        pieces[row.doc_id] += row.length
        assert row.doc_tokens >= 1
    assert set(pieces) == (set(clean) | {400, 501, 502}) - {5}
