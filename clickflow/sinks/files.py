"""Text-line and per-batch folder outputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickflow.functions.columns import event_line

# Rows per text part file; a new part file starts when a task has written
# this many lines, and a line never spans two files.
DEFAULT_LINES_PER_FILE = 1_000_000


def click_lines(clicks: DataFrame) -> DataFrame:
    """Each click as one ``Event{user='U', url='L', timestamp=T}`` text line (column ``value``)."""
    return clicks.select(event_line("user_name", "url", "ts_ms").alias("value"))


def write_lines(lines: DataFrame, path: str, lines_per_file: int = DEFAULT_LINES_PER_FILE) -> None:
    """Write a one-column ``value`` DataFrame as UTF-8 text part files, rolling every ``lines_per_file`` lines."""
    lines.write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).text(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``<path>/batch=<id>``, replacing an earlier attempt of the same batch.

    Replays of a batch after a failure overwrite the same folder, so each
    batch's rows appear once whatever the number of attempts.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch={batch_id}")


def is_written(spark: SparkSession, folder: str) -> bool:
    """True if a Parquet table has been written to ``folder``."""
    try:
        return bool(spark.read.parquet(folder).columns)
    except AnalysisException:
        return False
