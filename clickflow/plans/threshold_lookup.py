"""For each cell of a scale, the smallest id among the rows that reach it or go beyond.

It decides which record first pushes an event-time watermark past the end of a
window. Rows are first reduced to one id per cell, with map-side combining, so
only that small table is put in order; no rows are sorted or joined by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_to_reach(rows: DataFrame, reached: Column, id_col: str, cells: DataFrame, out: str) -> DataFrame:
    """Add ``out`` to ``cells``: the smallest ``id_col`` of ``rows`` with ``reached >= _cell``, null without one.

    ``cells`` has the column ``_cell`` only, each value once. Rows with a null
    ``reached`` reach nothing.
    """
    found = rows.select(reached.alias("_cell"), F.col(id_col).alias("_id")).where("_cell is not null")
    found = found.groupBy("_cell").agg(F.min("_id").alias("_id"), F.lit(False).alias("_asked"))
    asked = cells.select("_cell", F.lit(None).cast(found.schema["_id"].dataType).alias("_id"), F.lit(True).alias("_asked"))
    from_here_on = Window.orderBy(F.desc("_cell")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    table = found.unionByName(asked).withColumn(out, F.min("_id").over(from_here_on))
    return table.where("_asked").select("_cell", out)
