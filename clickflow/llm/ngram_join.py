"""Join documents whose sets of word n-grams are similar, and group them.

Two documents are linked when the Jaccard similarity of their sets of n-word
shingles reaches a threshold; the result names the component of each document.
All links are found:

1. Two linked documents share most of their shingles, so a document of which
   too few shingles occur anywhere else is out at once.
2. Documents with equal sets count as one.
3. Shingles have one global order, rare ones first. Linked sets share a token among
   the first few of each, so sets that share none are never compared.
4. What is left falls into clusters. The sets of a small cluster are stored in a
   prefix tree, which each set searches as it is added. In a large one, mostly
   near copies of one text, the overlaps of all sets are counted; if it is too
   large for one task, each task takes two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import hash_buckets as hb
from clickflow.llm import overlaps
from clickflow.llm.components import connected_components
from clickflow.llm.prefix_tree import PrefixTree
from clickflow.llm.tables import written
from clickflow.llm.text_hashing import mix, run_hashes, run_starts, text_column, text_slices, words_of

NGRAM = 5
PERCENT = 80
# Tokens (8 bytes each) and sets of a cluster that one task takes.
CLUSTER_TOKENS, CLUSTER_SETS = 4_000_000, 8_000
# Up to so many sets are searched in a tree; of more, all overlaps are counted.
TREE_SETS = 64


def shingle_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Row index and hash of each distinct shingle of each text, sorted by both.

    A text of fewer words than ``ngram`` has its whole word sequence as one
    shingle; a text without words has none. A-Z count as a-z.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.first)
    starts = run_starts(words.first, ngram)
    owner = [np.repeat(np.arange(len(texts)), np.maximum(counts - ngram + 1, 0))]
    hashes = [run_hashes(words.hashes, ngram)[starts]]
    for length in range(1, ngram):
        short = np.flatnonzero(counts == length)
        if len(short):
            owner.append(short)
            hashes.append(run_hashes(words.hashes, length)[words.first[short]])
    owner, hashes = np.concatenate(owner), np.concatenate(hashes).view(np.int64)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])][: len(owner)]
    return owner[new], hashes[new]


def _sets_of_batch(batch: pa.RecordBatch, text: str, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    texts = text_column(batch, text)
    parts = [(begin, shingle_sets(texts.slice(begin, end - begin), ngram)) for begin, end in text_slices(texts)]
    owner = hb.concatenated([begin + part[0] for begin, part in parts], np.int64)
    return owner, hb.concatenated([part[1] for _, part in parts], np.int64)


def shingle_summary(docs: DataFrame, doc_id: str, text: str, ngram: int) -> DataFrame:
    """``doc_id, n_shingles, digest_a, digest_b`` per row; equal sets have equal digests."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = _sets_of_batch(batch, text, ngram)
            sums = []
            for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                total = np.r_[np.uint64(0), np.cumsum(mix(hashes.view(np.uint64) ^ np.uint64(salt)))]
                bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            columns = [batch.column(0), pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(sums[1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest_a", "digest_b"])

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text)
    return columns.mapInArrow(summarise, "doc_id long, n_shingles long, digest_a long, digest_b long")


def shared_shingles(docs: DataFrame, doc_id: str, text: str, ngram: int) -> DataFrame:
    """``doc_id, keys``: a key for each shingle of a document that some other row has too.

    Keys sort rare shingles first, by the number of rows that have them, and
    are equal for equal shingles. Documents without any are left out. A hash
    collision may add a key, never lose one.
    """
    buckets = hb.bucket_count(docs, text)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = _sets_of_batch(batch, text, ngram)
            hashes = hashes.view(np.uint64)
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield hb.pack(doc_ids, owner, hb.bucket_of(hashes, buckets), hb.short_hash(hashes))

    def rare_first(bucket: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = hb.occurrences(hashes)
        shared = rows > 1
        rank = (16 * np.log2(rows[shared])).astype(np.int64)
        return shared, rank << 53 | np.int64(bucket) << 32 | hashes[shared].view(np.uint32)

    columns = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), text)
    return hb.marked(columns.mapInArrow(send, hb.packed_schema("int")), rare_first, buckets, "long")


def token_sets(docs: DataFrame, text: str, ngram: int) -> DataFrame:
    """``doc_id, tokens``: the sorted shingle hashes of each row that has any."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = _sets_of_batch(batch, text, ngram)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            columns = [batch.column(0), hb.lists(hashes, bounds, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens"])

    return docs.select("doc_id", text).mapInArrow(collect, "doc_id long, tokens array<long>").where(F.size("tokens") > 0)


def candidate_clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """``node, component``: groups of documents such that linked documents are in one group.

    ``nodes`` has ``doc_id, n_shingles, keys``. With all shingles in one global
    order, two linked sets of which one has n share one among the first
    ``n - ceil(n * percent / 100) + 1`` of each. Shingles that no other document
    has come first in the order and need no key. Each other one ties its
    documents to the smallest of them.
    """
    length = f"size(keys) - int(ceil(n_shingles * {percent} / 100.0)) + 1"
    first = F.expr(f"slice(array_sort(keys), 1, {length})")
    prefixes = written(nodes.select("doc_id", F.explode(first).alias("token")), "prefixes")
    ties = prefixes.groupBy("token").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("w")).where("v <> w")
    return connected_components(prefixes.join(ties, "token").select(F.col("doc_id").alias("u"), "v"))


def blocks_of_clusters(sets: DataFrame, cluster_tokens: int, cluster_sets: int) -> DataFrame:
    """``cluster, blocks``: into how many blocks to deal each cluster that is too large for one task.

    Any two blocks together are within the limits, as far as hashing deals evenly.
    """
    sizes = sets.groupBy("cluster").agg(F.sum(F.size("tokens")).alias("tokens"), F.count("*").alias("sets"))
    excess = F.greatest(F.col("tokens") / cluster_tokens, F.col("sets") / cluster_sets)
    return sizes.where(excess > 1).select("cluster", F.ceil(2 * excess).cast("int").alias("blocks"))


def deal_pairs_of_blocks(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """``sets`` with columns ``a, b``: each set once for every pair of blocks that has its own.

    So any two sets of a cluster meet in some pair. A cluster without blocks is one group.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = sets.join(blocks, "cluster", "left").withColumn("own", F.coalesce(own, F.lit(0)))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: block != F.col("own"))
    dealt = dealt.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0)))))
    pair = [F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")]
    return dealt.select(*sets.columns, *pair)


def join_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``u, v`` from each set of a group ``cluster, a, b`` to the smallest id of its component."""

    def search(cluster: pa.Table) -> pa.Table:
        doc_ids = cluster.column("doc_id").to_numpy()
        if len(doc_ids) > TREE_SETS:
            sizes = pc.list_value_length(cluster.column("tokens")).to_numpy().astype(np.int64)
            roots = overlaps.components(sizes, hb.flat(cluster, "tokens"), percent)
        else:
            tree = PrefixTree(percent)
            for chunk in cluster.column("tokens").chunks:
                for tokens in chunk:
                    tree.add(tokens.values.to_numpy())
            roots = np.array([tree.component(i) for i in range(len(doc_ids))])
        smallest = np.full(len(doc_ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, doc_ids)
        return pa.table({"u": doc_ids, "v": smallest[roots]})

    return sets.groupBy("cluster", "a", "b").applyInArrow(search, "u long, v long")


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ngram: int = NGRAM,
    percent: int = PERCENT,
    cluster_tokens: int = CLUSTER_TOKENS,
    cluster_sets: int = CLUSTER_SETS,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id reachable over links, the
    document's own without links. Null and wordless texts have no shingles and
    are linked with nothing. Rows that repeat a document id count as one
    document with the links of all of them; a row without an id gets a
    component only from rows with the same shingles.
    """
    summary = written(shingle_summary(docs, doc_id, text, ngram), "shingles")
    digest = ["digest_a", "digest_b", "n_shingles"]
    shared = shared_shingles(docs, doc_id, text, ngram)
    classes = summary.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    alike = summary.join(classes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    alike = alike.join(shared, "doc_id").where(100 * F.size("keys") >= percent * F.col("n_shingles"))
    clusters = candidate_clusters(alike.where("n_shingles > 0"), percent).toDF("doc_id", "cluster")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).join(clusters, "doc_id")
    clustered = token_sets(texts, text, ngram).distinct().join(clusters, "doc_id")
    clustered = written(clustered, "clusters")
    blocks = written(blocks_of_clusters(clustered, cluster_tokens, cluster_sets), "blocks")
    edges = join_clusters(deal_pairs_of_blocks(clustered, blocks), percent)
    # Components of different pairs of blocks may still be tied by a set that is in both.
    components = edges.toDF("node", "component") if blocks.isEmpty() else connected_components(edges)
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "node", "doc_id"))
    return (
        summary.join(classes, digest, "left")
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
    )
