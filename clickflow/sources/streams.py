"""Streaming sources: stored tables and folders of arriving files, read as streams.

A table stored as a folder streams every file that appears in it. A table
stored as one ``<name>.parquet`` file streams from its parent folder with a
file-name filter, since the file source watches folders, not single files.
``max_files_per_trigger`` bounds how many new files one micro-batch takes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow import schemas


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.load(folder)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` under ``data_dir`` with its declared schema.

    A table is normally a folder of files (the only layout on object stores);
    a local table kept as one file is watched through its parent folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES[name]
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return stream_folder(spark, data_dir, schema, max_files_per_trigger, file_filter=f"{name}.parquet")
    return stream_folder(spark, path, schema, max_files_per_trigger)


def stream_clicks(spark: SparkSession, data_dir: str, name: str = "web_clicks", max_files_per_trigger: int | None = None) -> DataFrame:
    """The click record ``seq, user_name, url, ts_ms`` of a click table, as a stream."""
    return stream_table(spark, data_dir, name, max_files_per_trigger).select("seq", "user_name", "url", "ts_ms")


def kafka_lines(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Click-log lines from a Kafka topic as ``line_id, value``.

    ``line_id`` orders records within the topic: partition in the high bits,
    offset in the low bits. Spark tracks consumed offsets in the query's
    checkpoint; ``group_id`` names the consumer group the broker sees, and
    ``starting_offsets`` applies only to a query with no checkpoint yet.
    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_records_as_lines(reader.load())


def kafka_records_as_lines(records: DataFrame) -> DataFrame:
    """Kafka records (``partition, offset, value`` bytes) as ``line_id, value`` text lines.

    ``line_id`` keeps the partition in the bits above 40 and the offset below,
    so it orders records within each partition and never collides across them.
    """
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("line_id"),
        F.col("value").cast("string").alias("value"),
    )
