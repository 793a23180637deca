"""Preparation of text corpora for language-model training.

Deduplication (exact, near and by passage), benchmark decontamination, toxicity
scoring, token counting, sequence packing, language-model scoring, sharding and
WARC archives, each as a Spark job over a table of documents or pages.
"""
