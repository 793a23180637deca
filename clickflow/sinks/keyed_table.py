"""A table of one row per key, updated by merging the batches of a stream into it.

A merge writes only the batch's rows, to a folder with its number, and a read
combines them by key: ``"add"`` columns are summed, ``"replace"`` columns take
the value of the latest batch that has the key. After a fixed number of batches
a new generation of folders begins with the whole table in one of them, so the
cost of a batch does not depend on how many came before. A batch that runs again
replaces its folder and counts once. Keys compare null-safely, so null is one key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sinks.files import is_written, write_batch


class KeyedTable:
    """The table in ``path``; ``schema`` lists the keys and combined columns.

    Batches are numbered from 0 without gaps, as ``foreachBatch`` does. Folders
    of earlier generations are no longer read and may be deleted at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Mapping[str, str],
        schema: str,
        generation_batches: int = 100,
    ):
        if unknown := set(combine.values()) - {"add", "replace"}:
            raise ValueError(f"unknown combine rules {unknown}")
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.combine = list(keys), dict(combine)
        self.generation_batches = generation_batches
        self._next: int | None = None

    def _generation(self, batch_id: int) -> str:
        return f"{self.path}/generation={batch_id // self.generation_batches}"

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch of keys and combined columns into the table."""
        if batch_id and batch_id % self.generation_batches == 0:
            write_batch(self.read(batch_id), self._generation(batch_id), batch_id - 1)
        write_batch(updates.select(*self.keys, *self.combine), self._generation(batch_id), batch_id)
        self._next = batch_id + 1

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or as it was before batch ``before``."""
        if before is None and self._next is None:
            # Opened anew: the only read that lists all generations.
            written = is_written(self.spark, self.path)
            self._next = self.spark.read.parquet(self.path).agg(F.max("batch")).first()[0] + 1 if written else 0
        end = self._next if before is None else before
        if not end:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch long").parquet(self._generation(end - 1)).where(F.col("batch") < end)
        rules = {"add": F.sum, "replace": lambda column: F.max_by(column, "batch")}
        return rows.groupBy(*self.keys).agg(*(rules[how](column).alias(column) for column, how in self.combine.items()))
