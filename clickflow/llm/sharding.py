"""Shuffle a corpus larger than memory and write it as shards of equal row counts.

Two passes: rows are scattered over buckets of a bounded size by a seeded hash,
then each bucket is shuffled in memory (Spark's ``shuffle`` function draws a
Fisher-Yates permutation) and written. Buckets follow one another, so every
bucket fills one shard or two neighbouring ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import run_folder

BUCKET_BYTES = 8 << 20


def shard_and_slot(place: Column, total: int, shards: int) -> tuple[Column, Column]:
    """Where the row at ``place`` of ``total`` goes if shards are filled in turn, the first ones with one row more."""
    size, longer = (F.lit(value).cast("long") for value in divmod(total, shards))
    edge = longer * (size + 1)
    shard = F.when(place < edge, F.floor(place / (size + 1))).otherwise(longer + F.floor((place - edge) / F.greatest(size, F.lit(1))))
    return shard.cast("int"), place - shard * size - F.least(shard, longer)


def write_shards(
    docs: DataFrame, shards: int, text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all rows of ``docs`` in random order; returns ``row, shard, slot``.

    ``row`` is a struct of all columns, whatever their names. Row counts of the
    shards differ by one at most, and the slots of a shard run from 0 without a
    gap. The rows stay as they are, nulls and repeated rows included; with fewer
    rows than shards the last shards are empty. ``seed`` decides the buckets;
    the order inside a bucket differs between runs.
    """
    folder = run_folder(docs.sparkSession, "shards")
    columns = docs.columns
    sizes = docs.agg(F.count("*"), F.sum(F.octet_length(text) + F.lit(64))).first()
    total, buckets = sizes[0], max(16, (sizes[1] or 0) // bucket_bytes)
    scattered = docs.select(F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).alias("bucket"), F.struct(*columns).alias("row"))
    counts = scattered.groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
    placed = shuffled.join(offsets, "bucket").select("offset", F.posexplode("rows").alias("inside", "row"))
    shard, slot = shard_and_slot(F.col("offset") + F.col("inside"), total, shards)
    placed = placed.select("row", shard.alias("shard"), slot.alias("slot"))
    placed.write.mode("overwrite").partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
