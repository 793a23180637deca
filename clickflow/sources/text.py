"""Text files read as lines, in batch and as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, line_id, value``.

    ``line_id`` follows file order within each file split (partition index in
    the high bits, position in the low bits), so it is unique and increasing
    along each file; it is deterministic for the same files and split size.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value"),
    )


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they appear in ``folder``: ``file_name, value``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")
