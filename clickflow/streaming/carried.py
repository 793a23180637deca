"""Streams that account for every row, with their state handed on from batch to batch as a table.

Spark's stateful operators drop rows that come after the watermark without a
trace. A job that has to hand such rows back keeps what is still open in a
table of its own. Batch n reads what batch n - 1 left, adds its rows and writes
results, rows set aside and its own state, each to a folder with its number.
A batch that runs again after a failure replaces its folders, so no row is lost
or counted twice, and a batch costs what it holds and what is open, however
many came before.

When the input has ended, the results of what is still open go to the folder
of the next batch. If more input comes after all, that batch replaces them and
the job goes on as if it had never ended.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.sinks.files import is_written, write_batch
from clickflow.streaming.bounded import StreamRun


CLOCK = "input string, latest long"


class Clock(NamedTuple):
    """The largest event time of each input that has had rows: before a batch, and with it."""

    before: dict[str, int]
    after: dict[str, int]


class CarriedJob(Protocol):
    """What a job does with a batch. Batches have a column ``input``, the name of the stream a row is from."""

    def event_time(self) -> Column:
        """The event time of a row in milliseconds; rows where it is null do not move the clock."""

    def set_aside(self, batch: DataFrame, clock: Clock) -> dict[str, DataFrame]:
        """Rows of the batch that take no part, by the name of their output."""

    def update(self, batch: DataFrame, state: DataFrame | None, clock: Clock) -> DataFrame:
        """The new state, from the other rows of the batch and the state before it."""

    def results(self, state: DataFrame) -> DataFrame:
        """What the batch with this state publishes."""

    def last_results(self, state: DataFrame) -> DataFrame:
        """What is still to be published if no more input comes."""


def _folder(run: StreamRun, name: str, batch_id: int) -> str:
    return f"{run.output(name)}/batch={batch_id}"


def read_clock(run: StreamRun, batch_id: int) -> dict[str, int]:
    """The largest event time of each input before a batch."""
    if not batch_id:
        return {}
    clocks = run.spark.read.schema(CLOCK).parquet(_folder(run, "clock", batch_id - 1))
    return {row.input: row.latest for row in clocks.collect()}


def write_clock(run: StreamRun, latest: dict[str, int], batch_id: int) -> None:
    """Keep the largest event time of each input up to a batch for the next one."""
    inputs = run.spark.createDataFrame(list(latest.items()), CLOCK)
    write_batch(inputs.coalesce(1), run.output("clock"), batch_id)


def run_carried(run: StreamRun, rows: DataFrame, job: CarriedJob) -> DataFrame:
    """Run ``job`` over the stream ``rows`` and return all it has published.

    Side outputs are folders of the run as well: ``run.output(name)``. A run
    with ``flush`` off, or on an interval, leaves open what is open.
    """
    spark = run.spark
    last, ran = -1, False

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last, ran
        batch = batch.persist()
        before = read_clock(run, batch_id)
        state = spark.read.parquet(_folder(run, "state", batch_id - 1)) if batch_id else None
        latest = batch.groupBy("input").agg(F.max(job.event_time()).alias("latest")).where("latest IS NOT NULL").collect()
        clock = Clock(before, before | {row.input: max(row.latest, before.get(row.input, row.latest)) for row in latest})
        for name, aside in job.set_aside(batch, clock).items():
            write_batch(aside, run.output(name), batch_id)
        state = job.update(batch, state, clock)
        write_batch(state, run.output("state"), batch_id)
        # Results come from the written state, so the batch is aggregated once.
        written = spark.read.schema(state.schema).parquet(_folder(run, "state", batch_id))
        write_batch(job.results(written), run.output(), batch_id)
        write_clock(run, clock.after, batch_id)
        batch.unpersist()
        last, ran = batch_id, True

    run.process(rows.writeStream.foreachBatch(each_batch))
    if last < 0:
        if is_written(spark, run.output("clock")):
            last = spark.read.parquet(run.output("clock")).agg(F.max("batch")).first()[0]
        else:
            each_batch(spark.createDataFrame([], rows.schema), 0)
    if run.flush and not run.interval and (ran or not is_written(spark, _folder(run, "out", last + 1))):
        write_batch(job.last_results(spark.read.parquet(_folder(run, "state", last))), run.output(), last + 1)
    return spark.read.parquet(run.output()).drop("batch")
