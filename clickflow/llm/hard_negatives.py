"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Each task holds a block of all rows in length buckets and searches it for every
anchor, so an anchor travels once to each block and a row to one block only.
Blocks have a fixed size, whatever the table holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.length_buckets import NO_SCORE, Limits, Rows, length_buckets, search
from clickflow.llm.tables import written
from clickflow.llm.vectors import matrix, whole_vectors

# Components of the rows of a block: about 200 MB with their sorted lists.
BLOCK_COMPONENTS = 16_000_000
# Queries compared with a bucket at a time.
QUERY_ROWS = 256
HIGHEST = np.iinfo(np.int64).max


def _rows(batches: list[pa.RecordBatch], dimensions: int | None = None) -> Rows:
    table = pa.Table.from_batches(batches)
    ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
    return Rows(ids, labels, matrix(table.column("vector"), dimensions))


def _answers(rows: DataFrame, queries: DataFrame, blocks: int, same_label: bool, count: int, share: int) -> DataFrame:
    """``query, highest, id, score``: the best ``count`` rows of each query under each of its upper limits.

    ``queries`` has the columns of ``rows`` (``id, label, vector``) and
    ``limits``, an array of highest scores. With a ``share`` above 0, scores
    reach that percentage of the limit at least.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, buckets, dimensions = [], None, None
        for batch in batches:
            asks = batch.column(0).to_numpy(zero_copy_only=False)
            split = int(np.searchsorted(asks, True))
            if split:
                block.append(batch.slice(0, split))
            for begin in range(split, batch.num_rows, QUERY_ROWS):
                if buckets is None:
                    held = _rows(block) if block else None
                    buckets, dimensions = (length_buckets(held), held.vectors.shape[1]) if block else ([], 0)
                    block = []
                part = batch.slice(begin, min(QUERY_ROWS, batch.num_rows - begin))
                limits = part.column(4)
                owner = np.repeat(np.arange(part.num_rows), limits.value_lengths().to_numpy())
                highest = limits.flatten().to_numpy()
                # -(-a // b) rounds up.
                lowest = -(-share * highest // 100) if share else np.full(len(highest), NO_SCORE)
                asked = _rows([part], dimensions).take(owner)
                found = search(buckets, asked, Limits(lowest, highest), same_label, count)
                columns = [asked.ids[found.queries], highest[found.queries], found.ids, found.scores]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["query", "highest", "id", "score"])

    no_limits = F.lit(None).cast("array<long>").alias("limits")
    held = rows.select(F.lit(False).alias("asks"), *rows.columns, no_limits, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asking = queries.select(F.lit(True).alias("asks"), *rows.columns, "limits", every_block)
    dealt = held.unionByName(asking).repartitionById(blocks, "block").sortWithinPartitions("asks").drop("block")
    found = dealt.mapInArrow(find, "query long, highest long, id long, score long")
    order = Window.partitionBy("query", "highest").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score no higher.

    ``anchors`` is a condition on ``rows``. Scores are inner products of the
    vectors in units of 1/256, rounded down. An anchor's positives are the
    ``positives`` best other rows of its label. Negatives score between
    ``share`` percent of the positive and the positive itself, so a negative
    positive score has none. Of equal scores, the smaller id comes first.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id or label, or a vector that is null or
    holds null, NaN or infinite components, take no part. A shorter vector
    counts as filled up with zeros. Rows with the anchor's id are not partners
    of it; of several such rows, the least one is the anchor. Other repeated
    rows count each.
    """
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull())
    keep = F.struct(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), anchors.alias("asks"))
    whole = whole_vectors(usable, keep, vector).select("row.*", "vector")
    components = usable.agg(F.sum(F.size(vector).cast("long"))).first()[0] or 0
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, components // BLOCK_COMPONENTS + 1)
    asking = whole.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = whole.drop("asks")

    unlimited = asking.withColumn("limits", F.array(F.lit(HIGHEST)))
    best = _answers(whole, unlimited, blocks, True, positives, 0)
    best = written(best.select(F.col("query").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    limits = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    others = _answers(whole, asking.join(limits, "id"), blocks, False, negatives, share).select(
        F.col("query").alias("anchor_id"), F.col("highest").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return best.join(others, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
