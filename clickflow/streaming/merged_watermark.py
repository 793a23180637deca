"""The merged watermark of two click streams, reported with each of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sinks.files import write_batch
from clickflow.streaming.bounded import StreamRun
from clickflow.streaming.carried import read_clock, write_clock

WATERMARK_OUTPUT = "channel string, seq long, watermark_ms long"


def union_watermark(run: StreamRun, web: DataFrame, app: DataFrame, delay_ms: int = 2_000) -> DataFrame:
    """Each record of two merged click streams with the merged watermark in force for its micro-batch.

    The watermark of an input is the largest event time of its earlier batches,
    less ``delay_ms`` and 1 ms. The merged watermark is the smaller of the two,
    following the slower input, and moves between batches. ``watermark_ms`` is
    null until both inputs have set one. Every record is reported, late ones and
    those without an event time included.

    Only the largest event times go from batch to batch. The tasks that read a
    batch also write it, so their number follows its files and not the number of
    shuffle partitions.
    """
    inputs = {"web": web, "app": app}
    web, app = (rows.select(F.lit(name).alias("channel"), "seq", "ts_ms") for name, rows in inputs.items())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_clock(run, batch_id)
        mark = min(before.values()) - delay_ms if len(before) == len(inputs) else 0
        marked = batch.select("channel", "seq", F.lit(mark - 1 if mark > 0 else None).cast("long").alias("watermark_ms"))
        write_batch(marked, run.output(), batch_id)
        # One row for the whole batch: grouping by channel would run every shuffle partition.
        latest = batch.agg(*(F.max(F.when(F.col("channel") == name, F.col("ts_ms"))).alias(name) for name in inputs)).first()
        after = {name: max(ms, before.get(name, ms)) for name, ms in latest.asDict().items() if ms is not None}
        write_clock(run, before | after, batch_id)

    run.process(web.unionByName(app).writeStream.foreachBatch(each_batch))
    return run.spark.read.schema(WATERMARK_OUTPUT).parquet(run.output()).select("channel", "seq", "watermark_ms")
