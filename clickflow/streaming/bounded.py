"""Running a streaming job over input that ends, and closing what stays open.

Event-time operators emit a window, a join group or a session only when the
watermark passes it. When a bounded input is used up, the watermark stops
short of the last event times, so the last results would never be emitted.
Every event-time job therefore also reads a small *control* folder next to its
checkpoint. ``finish`` drops one end-of-input record there: all fields null
except the event time, which is the last representable millisecond of year
9999. It pushes the watermark past every real event; it never joins (its keys
are null) and falls into a window that itself never closes, so it never shows
up in results. An unbounded deployment simply never calls ``finish``.

A job that is not flushed can be run again with the same folders and resumes
where it stopped. A flush has two recorded steps: the first end-of-input record
asks for it, and the folder ``finished`` says that everything is closed. A run
that stopped in between completes its flush when it is started again. After
that the job has ended, and running it again is an error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickflow.session import run_folder
from clickflow.sinks.files import is_written
from clickflow.sources.streams import stream_folder

END_OF_INPUT_MS = 253_402_300_799_999


@dataclass
class StreamRun:
    """Folders of one streaming job (checkpoint, control input, outputs) and how it runs.

    With ``interval`` unset the job processes what is available and returns
    (a bounded run, flushed at the end). With an interval such as
    ``"10 seconds"`` it runs on that processing-time trigger until the query
    is stopped, and is never flushed. With ``flush`` off, a bounded run leaves
    open windows open, and the next run with the same ``root`` goes on from there.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    flush: bool = True

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> StreamRun:
        return cls(spark, run_folder(spark, job))

    def process(self, writer: DataStreamWriter) -> None:
        """Run ``writer`` with this run's checkpoint: to completion, or continuously."""
        if self.interval:
            query = writer.option("checkpointLocation", self.checkpoint).trigger(processingTime=self.interval).start()
            query.awaitTermination()
        else:
            run_available(writer, self.checkpoint)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    def output(self, name: str = "out") -> str:
        return f"{self.root}/{name}"

    def end_markers(self, schema: StructType | str) -> DataFrame:
        """Stream of end-of-input records with ``schema`` (from the control folder)."""
        # The folder must exist before the stream starts; an empty write creates it.
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.control)
        if is_written(self.spark, self.output("finished")):
            raise RuntimeError(f"{self.root} was flushed: its watermark is at the end of time, so new input would be lost")
        return stream_folder(self.spark, self.control, schema)

    def finish(self, schema: StructType | str, time_col: str = "ts_ms") -> None:
        """Signal end of input: one record with only ``time_col`` set, at the end of time."""
        marker = self.spark.createDataFrame([], schema)
        fields = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in marker.schema.fields if f.name != time_col]
        row = self.spark.range(1).selectExpr(*fields, f"CAST({END_OF_INPUT_MS} AS BIGINT) AS `{time_col}`")
        row.select(*marker.schema.names).coalesce(1).write.mode("append").parquet(self.control)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_bounded(run: StreamRun, start: Callable[[], DataStreamWriter], marker_schema: StructType | str) -> None:
    """Run a job over all available input, then signal end of input and flush.

    One query runs throughout: it processes what is available, then each
    marker. The first marker's batch moves the watermark to the end of time,
    but a batch evicts with the watermark it *started* with, so a second
    marker gives a batch that starts with the final watermark and closes every
    remaining window, join group and session before the query stops. Markers
    left by a run that was stopped here do no harm.
    """
    if run.interval or not run.flush:
        run.process(start())
        return
    query = start().option("checkpointLocation", run.checkpoint).start()
    try:
        query.processAllAvailable()
        for _ in range(2):
            run.finish(marker_schema)
            query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    run.spark.range(1).coalesce(1).write.mode("overwrite").parquet(run.output("finished"))
