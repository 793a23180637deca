"""Small helpers shared by the corpus jobs: written intermediate tables and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import run_folder


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read again.

    Cuts the lineage: what follows survives the loss of executors and does not
    compute ``df`` a second time.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Bytes of text in a column, over all rows."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def power_of_two(value: float) -> int:
    """The smallest power of two that is not below ``value``."""
    return 1 << max(0, int(value) - 1).bit_length() if value > 1 else 1
