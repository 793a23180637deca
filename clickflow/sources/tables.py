"""Batch readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.functions.columns import to_timestamp_ms


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def with_file_position(df: DataFrame, name: str = "file_pos") -> DataFrame:
    """Add the row's position in its source file, for tables whose only order is
    the order they were written in (such as ``shop_orders``).

    Built from the scan's hidden file metadata, so it costs no shuffle: the
    position is ``(file path, row index in that file)``, packed into a struct
    that sorts in file order.
    """
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def click_events(web_clicks: DataFrame) -> DataFrame:
    """Project stored browser clicks to the click record plus an event-time column.

    One row per input row: ``seq, user_name, url, ts_ms`` as stored and ``ts``,
    the UTC instant ``ts_ms`` milliseconds after the epoch. Nothing is dropped.
    """
    return web_clicks.select("seq", "user_name", "url", "ts_ms", to_timestamp_ms("ts_ms").alias("ts"))


def read_clicks(spark: SparkSession, data_dir: str, name: str = "web_clicks") -> DataFrame:
    """The click record ``seq, user_name, url, ts_ms`` of a stored click table."""
    return read_table(spark, data_dir, name).select("seq", "user_name", "url", "ts_ms")
