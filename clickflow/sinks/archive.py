"""Text archives in files of limited size, with a manifest to check them by."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import run_folder

MAX_FILE_BYTES = 1 << 30
# Files' worth of text that one task writes; its last file stays smaller.
FILES_PER_TASK = 4
# Files that a task may hold open. Up to so many, its lines are written as they come, without a sort by file.
OPEN_FILES = 100
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def file_numbers(sizes: np.ndarray, written: int, limit: int) -> tuple[np.ndarray, int]:
    """For records of ``sizes`` bytes in turn, how many files were filled before each, and the bytes in the last file.

    A file takes records until it is over the limit; ``written`` is what is in it already.
    """
    totals, number, begin = np.cumsum(sizes), np.zeros(len(sizes), np.int64), -written
    while (last := int(np.searchsorted(totals, begin + limit, "right"))) < len(sizes):
        number[last + 1 :] += 1
        begin = int(totals[last])
    return number, int(totals[-1]) - begin


def write_archive(lines: DataFrame, path: str, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Write the ``value`` of each row as a line to text files under ``path`` and return the manifest.

    A file takes lines until it is over ``max_file_bytes``, so it exceeds that by
    a part of its last line at most; no line is split. Nulls are empty lines.
    The manifest has ``file_name`` (below ``path/lines``), ``record_count`` and
    ``byte_count``, and is also kept as JSON lines in ``path/manifest``. Fails if
    a file in the folder has not the size that its records add up to.
    """
    spark = lines.sparkSession
    # Written once, because the files and the manifest must agree on every record.
    source = run_folder(spark, "archive")
    lines.select(F.coalesce("value", F.lit("")).alias("value")).write.mode("overwrite").parquet(source)
    lines = spark.read.schema("value string").parquet(source)
    total = lines.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 0

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, written = 0, 0
        for batch in batches:
            if batch.num_rows:
                sizes = pc.binary_length(batch.column(0)).to_numpy().astype(np.int64) + 1
                numbers, written = file_numbers(sizes, written, max_file_bytes)
                numbers += first
                # A file that the last record filled is followed by a new one.
                first = int(numbers[-1]) + (written == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers)], ["value", "number"])

    tasks = total // (FILES_PER_TASK * max_file_bytes) + 1
    numbered = lines.coalesce(tasks).mapInArrow(number, "value string, number long")
    numbered = numbered.select("value", F.concat_ws("-", F.spark_partition_id(), "number").alias("file"))
    before = spark.conf.get(_OPEN_FILES_CONF)
    spark.conf.set(_OPEN_FILES_CONF, OPEN_FILES)
    try:
        numbered.write.mode("overwrite").partitionBy("file").text(f"{path}/lines")
    finally:
        spark.conf.set(_OPEN_FILES_CONF, before)

    records = numbered.groupBy("file").agg(F.count(F.lit(1)).alias("record_count"), F.sum(F.octet_length("value") + 1).alias("expected"))
    return _manifest(spark, records, path)


def _manifest(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    # Only names and sizes are read; the content column is pruned.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/lines").select(
        F.regexp_extract("path", "(file=[^/]*/[^/]*)$", 1).alias("file_name"),
        F.regexp_extract("path", "file=([^/]*)/[^/]*$", 1).alias("file"),
        F.col("length").alias("byte_count"),
    )
    checked = records.join(files, "file", "full").select(
        "file_name",
        "record_count",
        F.when(F.col("byte_count").eqNullSafe(F.col("expected")), F.col("byte_count"))
        .otherwise(F.raise_error(F.concat_ws(" ", F.lit("missing or cut archive file"), "file")).cast("long"))
        .alias("byte_count"),
    )
    checked.write.mode("overwrite").json(f"{path}/manifest")
    return spark.read.schema("file_name string, record_count long, byte_count long").json(f"{path}/manifest")
